"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrisk.schemas import FLEET_INPUTS, INPUT_SCHEMAS


class SchemaError(ValueError):
    """An input lacks a declared column or holds one of an incompatible type."""


def conform_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Check ``df`` against ``schema`` and project it to exactly the declared columns.

    A missing column fails the job; extra columns are dropped (and never read, since
    the projection reaches the scan). Columns are cast to the declared type, so a
    timestamp stored with or without a zone reads the same.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{name}: missing column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(c if have[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``{base_dir}/{name}.parquet``."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return conform_schema(df, INPUT_SCHEMAS[name], name)


def read_optional_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like read_table, but an absent table reads as empty."""
    try:
        return read_table(spark, base_dir, name)
    except Exception as exc:  # absent path
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], INPUT_SCHEMAS[name])
        raise


def read_tables(spark: SparkSession, base_dir: str, names=FLEET_INPUTS) -> dict[str, DataFrame]:
    """Read several input tables into a name -> DataFrame mapping."""
    return {n: read_table(spark, base_dir, n) for n in names}


def input_version(spark: SparkSession, base_dir: str, names=FLEET_INPUTS) -> str:
    """A short name for the present state of some input tables; it changes when their files do."""
    jvm = spark.sparkContext._jvm
    seen = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(path) if fs.exists(path) else []:
            seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join([base_dir, *sorted(seen)]).encode()).hexdigest()[:12]
