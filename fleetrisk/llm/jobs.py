"""Corpus jobs ``(spark, table_dir) -> DataFrame``, each one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import (
    decontamination,
    divergence,
    embeddings,
    fingerprints,
    language,
    licenses,
    near_duplicates,
    packing,
    phrases,
    quality,
    sharding,
    tokens,
    warc,
)
from fleetrisk.llm.common import read
from fleetrisk.session import job_dir


def shard_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forty shards of near equal bytes, copies of a text together."""
    placed = sharding.shard_by_bytes(read(spark, table_dir, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back through their index."""
    folder = job_dir(spark, "warc")
    index = warc.write_archives(read(spark, table_dir, "pages"), folder)
    records = warc.read_records(index, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _remainder(key: str, parts: int):
    """A fixed split of the ids: the CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string")) % parts


def score_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of four fifths of the ids."""
    docs = read(spark, table_dir, "documents")
    labels = read(spark, table_dir, "labels").where(_remainder("doc_id", 5) != 0)
    score = quality.scorer(quality.train(docs, labels))
    return docs.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's main language, learned from three quarters of the ids."""
    docs = read(spark, table_dir, "documents")
    identify = language.identifier(language.train(docs.where(_remainder("doc_id", 4) != 2)))
    found = docs.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def count_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word pieces of every document under a public byte-level vocabulary from TOKENIZER_DIR."""
    pieces = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return read(spark, table_dir, "documents").select("doc_id", tokens.counter(pieces)("text").alias("n_tokens"))


def scan_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan(read(spark, table_dir, "documents"))


def pack_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document packed into sequences of 8,192 bytes, sources and near copies apart."""
    docs = read(spark, table_dir, "documents").select("doc_id", "source", "text", F.octet_length("text").alias("size"))
    return packing.pack(docs, capacity=8192, text="text")


def join_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_duplicates.near_duplicates(read(spark, table_dir, "documents"), words=3, percent=90)


def fingerprint_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of every document, and their likeness to an edited text and to the next document."""
    return fingerprints.fingerprint_edits(read(spark, table_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that repeat benchmark items."""
    return decontamination.find_leaks(read(spark, table_dir, "documents"), read(spark, table_dir, "benchmark"))


def mine_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    return phrases.collocations(read(spark, table_dir, "documents"), least=10, absorbed_percent=50, top=2000)


def audit_source_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the wording of each source lies from the others, and its 200 most telling terms."""
    return divergence.audit_sources(read(spark, table_dir, "documents"), least_docs=3, top_terms=200)


def link_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return embeddings.near_embeddings(read(spark, table_dir, "embeddings"), cosine=0.95)
