"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes the documents that the one before it kept, with their columns unchanged,
and applies one operator. The last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import decontamination, language, near_duplicates, packing, quality
from fleetrisk.llm.common import numbered, read, saved

# A document is rejected only if good quality is this unlikely.
LEAST_QUALITY = 0.3
SEQUENCE_BYTES = 8192


def keep_good_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that the classifier, fitted to all labels, takes for junk."""
    score = quality.scorer(quality.train(docs, read(spark, table_dir, "labels")))
    return docs.where(score("text") >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents without letters, and those that the languages explain worse than chance."""
    identify = language.identifier(language.train(docs))
    return docs.where(identify("text")["fit"] > 0)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest doc_id if ids are unique.

    Where rows repeat an id or lack one, rows are numbered, and one row of each group stays.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    rows = docs.withColumn("row", F.col("doc_id")) if unclear.isEmpty() else numbered(docs)
    found = near_duplicates.near_duplicates(rows, words=5, percent=80, key="row")
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    leaks = decontamination.find_leaks(docs, read(spark, table_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["leak"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Places every document in training sequences, apart from others of its source."""
    sized = docs.select("doc_id", "source", "text", F.octet_length("text").alias("size"))
    return packing.pack(sized, capacity=SEQUENCE_BYTES, text="text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applies the stages to the documents in order, each one's result saved for the next."""
    docs = read(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, table_dir), f"pipeline-{name}")
    return docs
