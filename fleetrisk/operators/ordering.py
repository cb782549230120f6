"""Global order without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task. Instead,
rows are range-partitioned on the sort key (so a hot leading key value is still
split by the later keys), sorted within each partition, and numbered with
``monotonically_increasing_id`` (partition id in the upper 31 bits, position in
the lower 33 bits, as documented). A reliable checkpoint pins those ids; then the
count of each partition, a table with one row per partition, gives each
partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_pinned(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with ``_part`` and ``_pos`` pinned.

    ``_part`` increases with the sort order across partitions and ``_pos`` is the
    0-based position inside the partition. The result is checkpointed, so later
    jobs see the same partition boundaries even after an executor loss.
    """
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid)
    pinned = cut_lineage(tagged)
    return pinned.withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS).cast("int")).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))
    ).drop("_mid")


def partition_offsets(pinned: DataFrame, measures: dict[str, Column] | None = None) -> DataFrame:
    """Per ``_part``: rows (and ``measures`` sums) in all earlier partitions.

    The table has one row per partition, so its window and broadcast are bounded by
    the partition count, not by the data.
    """
    measures = measures or {}
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_{k}") for k, c in measures.items()]
    per = pinned.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    out = per.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset_n"),
        *[
            F.coalesce(F.sum(f"_{k}").over(before), F.lit(0).cast(per.schema[f"_{k}"].dataType)).alias(
                f"_offset_{k}"
            )
            for k in measures
        ],
    )
    return out


def row_offsets(pinned: DataFrame) -> Column:
    """Rows in earlier partitions, as a literal lookup on ``_part``.

    The counts come back to the driver as one number per partition (bounded by the
    partition count, not the data), so no join or second pass is needed.
    """
    counts = sorted((r["_part"], r["n"]) for r in pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.extend([F.lit(part), F.lit(total)])
        total += n
    if not offsets:
        return F.lit(0).cast("long")
    return F.coalesce(F.create_map(*offsets)[F.col("_part")], F.lit(0)).cast("long")


def global_row_number(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` (bigint) = 1..n in ``order``, computed without a single-task window."""
    pinned = range_pinned(df, order, partitions)
    return pinned.withColumn(name, row_offsets(pinned) + F.col("_pos") + 1).drop("_pos")


def running_totals(
    pinned: DataFrame, order: list[Column], measures: dict[str, Column], number: str | None = None
) -> DataFrame:
    """Running sums of ``measures`` (and an optional row number) over pinned, ordered rows.

    Each range partition is summed in its own task; the earlier partitions' totals
    come from the one-row-per-partition offset table.
    """
    offsets = partition_offsets(pinned, measures)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = pinned.join(F.broadcast(offsets), on="_part", how="inner")
    for k, c in measures.items():
        out = out.withColumn(k, F.col(f"_offset_{k}") + F.sum(c).over(within))
    if number:
        numbered = Window.partitionBy("_part").orderBy(*order)
        out = out.withColumn(number, F.col("_offset_n") + F.row_number().over(numbered))
    return out.drop("_offset_n", *[f"_offset_{k}" for k in measures])
