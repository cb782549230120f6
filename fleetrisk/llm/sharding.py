"""Balanced shards: longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import saved, shuffle_partitions

ROW_BYTES = 16
# Group sizes are told apart to this many leading binary digits (one part in 1,024),
# which bounds the number of size classes whatever the corpus holds.
SIZE_DIGITS = 11


def schedule(runs: Iterable[tuple[int, int]], shards: int) -> list[list[int]]:
    """How many groups of each run go to each shard.

    ``runs`` are (groups, their bytes together), largest groups first. Each group goes
    to the least-loaded shard, taken from a heap. Where all shards are level to within
    one group, whole rounds are dealt at once, so the work depends on the number of
    runs and not on the number of groups.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    out = []
    for groups, total in runs:
        size, given = total / groups, [0] * shards
        while groups:
            rounds = groups // shards
            if rounds and max(heap)[0] - heap[0][0] <= size:
                heap = [(load + rounds * size, shard) for load, shard in heap]
                given = [n + rounds for n in given]
                groups -= rounds * shards
                continue
            load, shard = heapq.heappop(heap)
            ahead = (heap[0][0] - load) // size if heap and size else 0
            take = min(groups, int(ahead) + 1)
            heapq.heappush(heap, (load + take * size, shard))
            given[shard] += take
            groups -= take
        out.append(given)
    return out


def shard_by_bytes(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with a shard from 0 to ``shards - 1`` and its slot in that shard.

    Documents with equal texts share a shard, and shards are near equal in bytes: a
    document counts its UTF-8 bytes plus 16. Groups are placed largest first, each in
    the least-loaded shard. A group larger than an even share has a shard nearly to itself.

    A null text counts as empty and is grouped with the empty texts. Repeated rows
    each get a slot. An empty table gives no rows. Other columns are ignored.

    Only sizes and digests are shuffled. The driver sees one line per size class and
    range partition.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = saved(
        docs.select(
            F.col(key).alias("doc_id"),
            (F.octet_length(content) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.md5(content).alias("digest"),
        ),
        "shard-rows",
    )
    digits = F.expr(f"greatest(length(bin(bytes)) - {SIZE_DIGITS}, 0)")
    groups = (
        rows.groupBy("digest")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("digits", digits)
        .withColumn("size_class", F.expr("shiftleft(shiftright(bytes, digits), digits)"))
        .drop("digits")
        .repartitionByRange(shuffle_partitions(spark), F.desc("size_class"), "digest")
        .withColumn("part", F.spark_partition_id())
    )
    groups = saved(groups, "shard-groups")
    runs = (
        groups.groupBy("size_class", "part")
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("bytes").alias("bytes"))
        .orderBy(F.desc("size_class"), "part")
        .collect()
    )
    given = schedule([(r["groups"], r["bytes"]) for r in runs], shards)
    plan = spark.createDataFrame(
        [(r["size_class"], r["part"], counts) for r, counts in zip(runs, given, strict=True)],
        "size_class long, part int, given array<long>",
    )
    # The groups of a run are numbered; the first given[0] go to shard 0, the next given[1] to shard 1, ...
    rank = F.row_number().over(Window.partitionBy("size_class", "part").orderBy("digest"))
    placed = (
        groups.withColumn("rank", rank)
        .join(plan, ["size_class", "part"])
        .select(
            "digest",
            F.expr(
                "aggregate(given, struct(0L AS upto, 0 AS shard),"
                " (a, n) -> struct(a.upto + n AS upto, a.shard + int(a.upto + n < rank) AS shard), a -> a.shard)"
            ).alias("shard"),
        )
    )
    return _with_slots(rows.join(placed, "digest").drop("digest"))


def _with_slots(placed: DataFrame) -> DataFrame:
    """Numbers the rows of each shard from 0 without gathering a shard in one task."""
    pinned = saved(placed.withColumn("part", F.spark_partition_id()), "shard-slots")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pinned.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (
        pinned.withColumn("within", within.cast("long"))
        .join(offsets, ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")
        )
    )
