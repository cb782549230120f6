"""Session helpers: the shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Largest dimension (rows) that is broadcast to every executor; beyond it the
# planner's shuffle join is used instead.
BROADCAST_MAX_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Without that setting it lies in the session's
    warehouse, which all executors share.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/fleetrisk-jobs"
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return the saved copy.

    An eager checkpoint of an unpersisted plan computes it twice (once to count, once
    to write); persisting first makes both passes read the cached rows. The returned
    copy reads the reliable checkpoint files, so the cache is released at once and an
    executor loss afterwards costs nothing.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Hint a broadcast only after checking the side holds at most ``max_rows`` rows.

    ``bound`` is a table at least as large as ``df`` (the raw table a dimension was
    deduplicated or filtered from); counting it reads only Parquet metadata, not the
    rows. Larger sides are returned unhinted, so the planner (and AQE at runtime)
    picks a shuffle join.
    """
    n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
