"""Anomaly detection on standardized uptime, cost and risk score (isolation forest).

MLlib has no isolation forest, so it follows Liu, Ting and Zhou (2008) as Spark
jobs:

* each of the 100 trees draws min(256, n) rows by a seeded hash of the row, via a
  Bernoulli pre-filter and a per-tree top-k, so only about 100 * 768 rows ever
  leave the scan; the filter rate is raised if any tree comes up short;
* trees grow in ``applyInPandas``, one bounded group (<= 256 rows) per tree;
* the forest (at most 100 * 511 nodes, bounded by the parameters, not the data)
  is broadcast, and every row is scored in Arrow batches by ``mapInPandas``;
* the flag threshold is the exact 5th percentile of the normality value, found
  with range partitioning rather than by collecting values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from fleetrisk.functions.numeric import count_where, pct, round_half_even
from fleetrisk.operators.features import standardize
from fleetrisk.operators.ordering import range_pinned, row_offsets
from fleetrisk.operators.reports import ranked, tier_order
from fleetrisk.session import cut_lineage

Z_COLUMNS = {"uptime_days": "z_uptime", "total_cost": "z_cost", "risk_score": "z_score"}
Z = list(Z_COLUMNS.values())
N_TREES = 100
MAX_SAMPLES = 256
CONTAMINATION = 0.05
SEED = 42
_EULER = 0.5772156649015329

NODE_SCHEMA = StructType(
    [
        StructField("tree", IntegerType()),
        StructField("node", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("threshold", DoubleType()),
        StructField("left", IntegerType()),
        StructField("right", IntegerType()),
        StructField("size", LongType()),
        StructField("depth", IntegerType()),
    ]
)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def standardize_features(view: DataFrame) -> DataFrame:
    """z-scores (population std, null as 0) of uptime, cost and risk score for every row."""
    return standardize(view, Z_COLUMNS)


def _grow_tree(sample: pd.DataFrame) -> pd.DataFrame:
    tree = int(sample["tree"].iloc[0])
    x = sample.sort_values("_u")[Z].to_numpy(dtype=float)
    rng = np.random.default_rng([SEED, tree])
    limit = int(math.ceil(math.log2(max(len(x), 2))))
    rows = []

    def grow(idx: np.ndarray, depth: int) -> int:
        node = len(rows)
        rows.append(None)
        pts = x[idx]
        spread = pts.max(axis=0) - pts.min(axis=0) if len(idx) else np.zeros(len(Z))
        candidates = np.flatnonzero(spread > 0)
        if depth >= limit or len(idx) <= 1 or candidates.size == 0:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        f = int(rng.choice(candidates))
        lo, hi = pts[:, f].min(), pts[:, f].max()
        t = float(rng.uniform(lo, hi))
        go_left = pts[:, f] < t
        left = grow(idx[go_left], depth + 1)
        right = grow(idx[~go_left], depth + 1)
        rows[node] = (tree, node, f, t, left, right, len(idx), depth)
        return node

    grow(np.arange(len(x)), 0)
    return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])


def _tree_samples(rows: DataFrame, n: int, psi: int) -> DataFrame:
    """Per tree, the ``psi`` rows with the smallest seeded hash (exactly psi, or all rows)."""
    rate = min(1.0, 3.0 * psi / max(n, 1))
    trees = F.sequence(F.lit(0), F.lit(N_TREES - 1))
    while True:
        u = lambda t: (F.abs(F.xxhash64(F.lit(SEED), t, F.col("_key"))) % F.lit(1 << 40)) / F.lit(float(1 << 40))
        picked = rows.select(
            *Z, "_key", F.explode(F.filter(trees, lambda t: u(t) < F.lit(rate))).alias("tree")
        ).withColumn("_u", u(F.col("tree")))
        w = Window.partitionBy("tree").orderBy("_u", "_key")
        sample = picked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r")
        shortest = sample.groupBy("tree").count().agg(F.min("count"), F.count(F.lit(1))).first()
        if rate >= 1.0 or (shortest[1] == N_TREES and shortest[0] >= psi):
            return sample
        rate = min(1.0, rate * 2.0)


def fit_forest(z_rows: DataFrame) -> tuple[list[pd.DataFrame], int]:
    """Grow the forest on bounded per-tree samples; returns the trees and the sample size."""
    n = z_rows.count()
    psi = min(MAX_SAMPLES, n)
    sample = _tree_samples(z_rows, n, psi)
    nodes = sample.groupBy("tree").applyInPandas(_grow_tree, NODE_SCHEMA)
    pdf = nodes.toPandas()  # bounded: at most N_TREES * (2 * psi - 1) rows
    return [g.sort_values("node") for _, g in pdf.groupby("tree")], psi


def _scorer(trees: list[pd.DataFrame], psi: int):
    packed = [
        (
            t["feature"].to_numpy(),
            t["threshold"].to_numpy(),
            t["left"].to_numpy(),
            t["right"].to_numpy(),
            t["size"].to_numpy(dtype=float),
            t["depth"].to_numpy(dtype=float),
        )
        for t in trees
    ]
    c_psi = float(average_path_length(np.array([psi]))[0]) or 1.0

    def score(batches):
        for pdf in batches:
            x = pdf[Z].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for feature, threshold, left, right, size, depth in packed:
                node = np.zeros(len(pdf), dtype=int)
                while True:
                    f = feature[node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    rows = np.flatnonzero(inner)
                    go_left = x[rows, f[rows]] < threshold[node[rows]]
                    node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
                total += depth[node] + average_path_length(size[node])
            s = np.power(2.0, -(total / len(packed)) / c_psi)
            out = pdf.drop(columns=Z)
            out["_normality"] = -s
            yield out

    return score


def _exact_percentile(df: DataFrame, col: str, q: float, n: int) -> float:
    """Linear-interpolated percentile of ``col`` (n rows) via range partitioning."""
    pos = q * (n - 1)
    lo_k, hi_k = int(math.floor(pos)), int(math.ceil(pos))
    pinned = range_pinned(df.select(col), [F.col(col)])
    idx = pinned.select(col, (row_offsets(pinned) + F.col("_pos")).alias("_k"))
    vals = {r["_k"]: r[col] for r in idx.filter(F.col("_k").isin(lo_k, hi_k)).collect()}
    return vals[lo_k] + (pos - lo_k) * (vals[hi_k] - vals[lo_k])


def detect_anomalies(view: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every row with anomaly_score (0..100, higher is stranger) and is_anomaly (about 5%)."""
    keep = keep or ["device_id", "hostname"]
    z = standardize_features(view).select(*keep, *Z)
    z = z.withColumn("_key", F.xxhash64(*[F.col(c) for c in z.columns]))
    trees, psi = fit_forest(z)
    schema = StructType([f for f in z.schema.fields if f.name not in Z] + [StructField("_normality", DoubleType())])
    scored = cut_lineage(z.mapInPandas(_scorer(trees, psi), schema))
    n = scored.count()
    if n == 0:
        return scored.select(*keep, F.lit(0.0).alias("anomaly_score"), F.lit(False).alias("is_anomaly"))
    offset = _exact_percentile(scored, "_normality", CONTAMINATION, n)
    d = F.col("_normality") - F.lit(offset)
    lo = scored.select(F.min(d)).scalar()
    hi = scored.select(F.max(d)).scalar()
    score = round_half_even((F.lit(1.0) - (d - lo) / (hi - lo + F.lit(1e-9))) * F.lit(100.0), 1)
    return scored.select(*keep, score.alias("anomaly_score"), (d < 0).alias("is_anomaly"))


def anomaly_kpis(scored: DataFrame) -> DataFrame:
    flagged = F.col("is_anomaly")
    agg = scored.agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(flagged).alias("flagged"),
        count_where(flagged & F.col("risk_tier").isin("Low", "Medium")).alias("flagged_low_medium"),
        F.avg(F.when(flagged, F.col("anomaly_score"))).alias("_avg"),
    )
    return agg.select(
        "flagged",
        pct(F.col("flagged"), F.col("_n")).alias("flagged_pct"),
        "flagged_low_medium",
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_flagged_score"),
    )


def anomalies_by_tier(scored: DataFrame) -> DataFrame:
    per = scored.filter(F.col("is_anomaly")).groupBy("risk_tier").agg(F.count(F.lit(1)).alias("flagged"))
    return per.select("risk_tier", tier_order(F.col("risk_tier")).alias("tier_order"), "flagged")


def top_anomalies(scored: DataFrame, k: int = 30) -> DataFrame:
    out = ranked(scored.filter(F.col("is_anomaly")), [F.desc("anomaly_score"), F.asc("device_id")], k)
    return out.select(
        F.col("rank").cast("int").alias("rank"), "device_id", "hostname", "device_type", "state", "model",
        "risk_tier", "risk_score", "uptime_days", "total_cost", "anomaly_score",
    )
