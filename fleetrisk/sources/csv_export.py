"""Writing report tables as UTF-8 CSV with a header, verified by reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetrisk.session import job_dir

# Quotes are doubled inside quoted fields; null is written as \N so that it stays
# apart from an empty string (written as "") when the file is read back.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": "\\N",
    # Padding is data here (raw hostnames and statuses); keep it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files, each with a header row, to a new folder ``path``; quotes,
    commas and line breaks are quoted."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def table_digest(df: DataFrame) -> Row:
    """The row count and two checksums of all rows, in one pass and in any order of rows.

    Each row is hashed with the places of its nulls, which a hash of values passes over.
    Hashes are summed, so a row that comes twice counts twice.
    """
    nulls = F.concat(F.lit(""), *(F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns))
    sums = [
        F.sum(F.xxhash64(F.lit(seed), nulls, *(F.col(f"`{c}`") for c in df.columns)).cast("decimal(38,0)")).alias(f"sum{seed}")
        for seed in range(2)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *sums).first()


def export_verified(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and check that reading it back gives the same rows.

    The rows are saved first, so both sides of the comparison come from one run of the
    report. Returns the row count; raises if the round trip loses or changes any row.
    """
    rows = job_dir(df.sparkSession, "report_rows")
    df.write.parquet(rows)
    df = df.sparkSession.read.schema(df.schema).parquet(rows)
    write_csv(df, path)
    written, read = table_digest(df), table_digest(read_csv(df.sparkSession, path, df.schema))
    if written != read:
        raise ValueError(f"CSV round trip of {path} changed the rows ({written.row_count} written, {read.row_count} read)")
    return written.row_count
