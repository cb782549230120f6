"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.session import job_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read back.

    Later jobs read the files, so a lost executor costs no recomputation and values
    such as partition numbers stay as they were written.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` saved with a number for each row, which tells repeated rows and rows without a key apart."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def read(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node that links lead to.

    Each round a node takes the smallest label among its neighbours, then the label of
    that label, so long chains shrink to half. Labels only fall, and the rounds end
    when none does. Each round is saved.
    """
    edges = saved(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select("b", "a"))
        .distinct(),
        "links",
    )
    labels = saved(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        heard = (
            edges.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("heard"))
        )
        lower = labels.join(heard, "node").select("node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        rounds = saved(
            lower.join(further, "label").select("node", "old", F.least("label", "next").alias("label")), "labels"
        )
        labels = rounds.select("node", "label")
        if rounds.where("label < old").isEmpty():
            return labels
