"""Keep-first deduplication of devices and dimension rows.

Both are ``row_number() == 1`` over a window partitioned by the key and ordered by
the tie-break keys. Spark plans this with a partial window group limit on every map
task before the shuffle, so a hostname (or the null hostname) holding a third of all
rows reaches the shuffle as at most one row per map task: no group is gathered whole
into one task. Unlike an aggregate over a whole-row struct, the window lets Catalyst
prune every column the caller does not use, down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.text import literal_map, norm_key


def source_priority(source: Column) -> Column:
    """Dedup rank of a source: CatCtr 0, PrimeAP 1, PrimeWLC 2, NA 3, anything else 9."""
    return F.coalesce(
        literal_map(config.SOURCE_PRIORITY)[source], F.lit(config.OTHER_SOURCE_PRIORITY)
    )


def keep_first(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One whole row per key: the row smallest in ``order``; output is ``columns``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).select(*columns)


def dedup_by_priority(union: DataFrame, columns: list[str]) -> DataFrame:
    """One row per raw hostname (case and spaces matter; nulls form one group).

    Prefers the most authoritative source, then the smallest record id; fields of
    different rows are never merged. ``union`` must carry ``record_id``.
    """
    return keep_first(
        union,
        ["hostname"],
        [source_priority(F.col("source")), F.col("record_id")],
        columns,
    )


def dedup_dimension(dim: DataFrame, code_col: str, key_name: str, columns: list[str]) -> DataFrame:
    """First row (smallest sheet_row) per trimmed, upper-cased code; blank codes dropped."""
    keyed = dim.withColumn(key_name, norm_key(code_col)).filter(
        F.col(key_name).isNotNull() & (F.col(key_name) != "")
    )
    return keep_first(keyed, [key_name], [F.col("sheet_row")], [key_name, *columns])
