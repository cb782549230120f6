"""Versioned storage of the exception register.

Each version is a complete copy of the register in its own folder
``{root}/v{NNNNNNNN}-{attempt}``; a version counts once one attempt's ``_SUCCESS``
marker exists. Every write goes to a new attempt folder, so nothing is ever
overwritten or deleted (a write cut short leaves an incomplete folder that readers
skip), and readers always see the newest complete version. One writer at a time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.schemas import REGISTER_COLUMNS, REGISTER_SCHEMA

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def complete_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> folder of its first complete attempt."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return {}
    out: dict[int, str] = {}
    for status in sorted(fs.listStatus(path), key=lambda st: st.getPath().getName()):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if not m or int(m.group(1)) in out:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out[int(m.group(1))] = f"{root.rstrip('/')}/{name}"
    return out


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    return sorted(complete_folders(spark, root))


def read_register(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The newest complete register (or ``version``); an absent register reads as empty."""
    done = complete_folders(spark, root)
    if version is None:
        if not done:
            return spark.createDataFrame([], REGISTER_SCHEMA)
        version = max(done)
    return spark.read.schema(REGISTER_SCHEMA).parquet(done[version])


def write_register(register: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``register`` as a new version (the next number unless given) and return it."""
    spark = register.sparkSession
    if version is None:
        versions = complete_versions(spark, root)
        version = versions[-1] + 1 if versions else 1
    attempt = f"{root.rstrip('/')}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    register.select(*REGISTER_COLUMNS).write.parquet(attempt)
    return version
