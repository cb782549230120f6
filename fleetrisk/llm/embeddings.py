"""Near-duplicate embeddings, found by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import connected_components, saved

# Directions along which the grid is laid.
LEADING = 8
# Vectors of one interval of the order. A task holds two intervals.
INTERVAL = 1 << 13
# Vectors that are compared by one product of matrices.
TILE = 1 << 10
# Pairs of intervals in one task.
TASK_PAIRS = 4
# Two hashes tell vectors apart.
PRINTS = ["print", "other_print"]


def _far(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two runs of grid cells lie more than a cell apart in some direction."""
    return bool(((a.min(0) > b.max(0) + 1) | (b.min(0) > a.max(0) + 1)).any())


def join_runs(a: np.ndarray, b: np.ndarray, same: bool) -> Iterator[tuple[slice, slice]]:
    """The tiles of two sorted runs of cells that may hold close pairs, by halving the runs.

    With ``same``, the runs are one, and each two tiles of it come once.
    """
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if _far(a[a0:a1], b[b0:b1]):
            continue
        if max(a1 - a0, b1 - b0) <= TILE:
            yield slice(a0, a1), slice(b0, b1)
            continue
        a_cuts = [a0, (a0 + a1) // 2, a1] if a1 - a0 > TILE else [a0, a1]
        b_cuts = [b0, (b0 + b1) // 2, b1] if b1 - b0 > TILE else [b0, b1]
        for i in range(len(a_cuts) - 1):
            for j in range(len(b_cuts) - 1):
                if not same or a_cuts[i] <= b_cuts[j]:
                    todo.append((a_cuts[i], a_cuts[i + 1], b_cuts[j], b_cuts[j + 1]))


def _linked(close: np.ndarray, nodes: np.ndarray, others: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """What one tile tells of its rows: (node, links, label) for each that has links there.

    The label is the smallest node that links within the tile lead to, so a group of n close
    vectors gives n rows, not n squared.
    """
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    links = close[rows] @ weights
    close = close[np.ix_(rows, columns)]
    labels, other = nodes[rows], others[columns]
    top = np.iinfo(np.int64).max
    while True:
        other = np.minimum(other, np.where(close, labels[:, None], top).min(0))
        lower = np.minimum(labels, np.where(close, other[None, :], top).min(1))
        if (lower == labels).all():
            return pd.DataFrame({"node": nodes[rows], "links": links, "label": labels})
        labels = lower


def _read(files: Iterable[str]) -> tuple[np.ndarray, ...]:
    """The nodes, weights, unit vectors and cells of one interval, which lies in consecutive files."""
    parts = []
    for file in files:
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            parts.append(pq.read_table(source, columns=["node", "weight", "vector", "cells"]))
    table = pa.concat_tables(parts)
    sizes = np.concatenate([c.value_lengths().to_numpy() for c in table["vector"].chunks])
    values, cells = (np.concatenate([c.flatten().to_numpy() for c in table[x].chunks]) for x in ("vector", "cells"))
    vectors = np.zeros((len(sizes), sizes.max()))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values
    # Scaled by the largest component first, so that no square overflows.
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
    return table["node"].to_numpy(), table["weight"].to_numpy(), vectors, cells.reshape(len(sizes), -1)


def _compare(cosine: float):
    """Joins pairs of intervals and returns what is linked in each of their tiles."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, left = -1, ()
        for batch in batches:
            for a, b, files, other_files in batch[["a", "b", "files", "other_files"]].itertuples(index=False):
                if a != held:
                    held, left = a, _read(files)
                nodes, weights, vectors, cells = left
                others, other_weights, other_vectors, other_cells = left if a == b else _read(other_files)
                width = min(vectors.shape[1], other_vectors.shape[1])
                for r, c in join_runs(cells, other_cells, a == b):
                    close = vectors[r, :width] @ other_vectors[c, :width].T >= cosine
                    diagonal = a == b and r == c
                    if diagonal:
                        np.fill_diagonal(close, False)
                    if close.any():
                        yield _linked(close, nodes[r], others[c], other_weights[c])
                        if not diagonal:
                            yield _linked(close.T, others[c], nodes[r], weights[r])

    return compare


def _ordered(rows: DataFrame, reach: float) -> DataFrame:
    """Distinct vectors by grid cells of side ``reach`` along their leading principal directions, a file per interval."""
    total, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    filled = F.concat(F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))

    def dense(vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("dense", array_to_vector(filled))

    leading = min(LEADING, width)
    # Scaled by the largest component first, so that no square overflows.
    stages = [
        Normalizer(p=math.inf, inputCol="dense", outputCol="scaled"),
        Normalizer(p=2.0, inputCol="scaled", outputCol="unit"),
        PCA(k=leading, inputCol="unit", outputCol="main"),
    ]
    # Twice each row, since no directions are found for a single one.
    main = Pipeline(stages=stages).fit(dense(rows.union(rows) if total == 1 else rows))
    distinct = rows.groupBy(*PRINTS).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))
    cells = F.transform(vector_to_array("main"), lambda x: F.floor(x / reach).cast("int"))
    placed = main.transform(dense(distinct)).withColumn("cells", cells).drop("dense", "scaled", "unit", "main")
    order = [*(F.col("cells")[i] for i in range(leading)), F.col(PRINTS[0])]
    sorted_ = placed.repartitionByRange(total // INTERVAL + 1, *order).sortWithinPartitions(*order)
    return saved(sorted_.withColumn("node", F.monotonically_increasing_id()), "embedding-order")


def _near_intervals(ordered: DataFrame) -> DataFrame:
    """Pairs of intervals (a, b) with their files, whose cells are not provably distant, a few for each task.

    An interval is a run of consecutive files with about ``INTERVAL`` vectors, so the number of
    pairs depends on the vectors and not on how many files Spark wrote them to.
    """
    leading = ordered.select(F.size("cells")).first()[0]
    bounds = [f(F.col("cells")[i]).alias(f"{name}{i}") for i in range(leading) for name, f in (("low", F.min), ("high", F.max))]
    files = ordered.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("size"), *bounds)
    before = F.coalesce(F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    outer = [f(f"{name}{i}").alias(f"{name}{i}") for i in range(leading) for name, f in (("low", F.min), ("high", F.max))]
    runs = files.withColumn("interval", F.floor(before / INTERVAL)).groupBy("interval").agg(
        F.sort_array(F.collect_list("file")).alias("files"), *outer
    )
    runs = saved(runs, "embedding-intervals")
    # The order begins with the first direction, so an interval covers few of its cells.
    a = runs.withColumn("cell", F.explode(F.expr("sequence(low0 - 1, high0 + 1)"))).alias("a")
    b = runs.withColumn("cell", F.explode(F.expr("sequence(low0, high0)"))).alias("b")
    near = F.col("a.interval") <= F.col("b.interval")
    for i in range(leading):
        near &= (F.col(f"a.low{i}") <= F.col(f"b.high{i}") + 1) & (F.col(f"b.low{i}") <= F.col(f"a.high{i}") + 1)
    found = a.join(b, "cell").where(near).select(
        F.col("a.interval").alias("a"), F.col("b.interval").alias("b"),
        F.col("a.files").alias("files"), F.col("b.files").alias("other_files"),
    )
    pairs = saved(found.distinct(), "embedding-pairs")
    return pairs.repartitionByRange(pairs.count() // TASK_PAIRS + 1, "a", "b").sortWithinPartitions("a", "b")


def near_embeddings(embeddings: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: the key as vec_id, n_links, component_id and kept.

    Two vectors link if their cosine, in double precision, is at least ``cosine``. n_links
    counts a vector's links, and component_id is the smallest key that links lead to. kept
    marks the rows where both are the same.

    Vectors of length one are close in angle if they are close in space. They are sorted by
    grid cells along their leading principal directions, with cells as wide as the largest
    distance that links. Two intervals of this order are compared unless their cells are
    more than one apart in some direction; within a task, intervals are halved and tested
    again. What tasks return grows with the vectors that have links, not with the links.

    Equal vectors are compared once. Vectors that are null, empty, zero, or hold null or
    non-finite components have no links. A shorter vector counts as filled up with zeros.
    Rows that repeat a key are vectors of their own under one key. Rows without a key count
    as links of others, and have a component only with them. An empty table gives no rows.
    """
    prints = [F.xxhash64(F.lit(seed), vector).alias(name) for seed, name in enumerate(PRINTS)]
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), *prints)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    fit = rows.where("usable").drop("usable")
    if fit.isEmpty():
        alone = F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        return rows.select("vec_id", *alone)

    # The distance of two unit vectors at this angle, with room for rounding.
    ordered = _ordered(fit, math.sqrt(max(2 - 2 * cosine, 0)) + 1e-6)
    found = saved(_near_intervals(ordered).mapInPandas(_compare(cosine), "node long, links long, label long"), "embedding-links")
    components = connected_components(found.where("node != label").select(F.col("node").alias("a"), F.col("label").alias("b")))
    nodes = ordered.select("node", "first_id", "weight", *PRINTS).join(components, "node", "left")
    nodes = nodes.withColumn("label", F.coalesce("label", "node"))
    nodes = nodes.join(nodes.groupBy("label").agg(F.min("first_id").alias("component")), "label")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_print = nodes.join(links, "node", "left").select(
        *PRINTS, "component", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.lit(True).alias("usable")
    )
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id"))
    return rows.join(of_print, ["usable", *PRINTS], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
