"""Predicting end-of-life status of devices without lifecycle dates.

Gradient-boosted trees (MLlib) learn ``is_past_eol`` from eight encoded features of
labeled devices; unlabeled devices are scored with the same codes and medians.
Everything is a DataFrame job. Trees tell a feature's values apart only by bins, so
devices that fall into the same bins are counted, and the trees learn from these
weighted rows: their number depends on how varied the fleet is, not on its size.
For the same reason the trees score each combination of bins once, and devices look
their probability up.
Permutation importance scores a row once for all features in a repeat. A fitted
model is saved with its codes, medians and holdout rows, and can be loaded again.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fleetrisk.functions.numeric import pct, round_half_even
from fleetrisk.operators import features as feat
from fleetrisk.operators.ordering import global_row_number
from fleetrisk.operators.views import labeled as labeled_rows
from fleetrisk.operators.views import unlabeled as unlabeled_rows
from fleetrisk.session import broadcast_if_small, cut_lineage

MIN_LABELED = 50
GBT_PARAMS = dict(maxIter=150, stepSize=0.1, maxDepth=4, subsamplingRate=0.8, seed=42)
# Bins that the trees can tell apart in a feature.
BINS = 32
BIN_COLUMNS = [f"{c}_bin" for c in feat.FEATURE_COLUMNS]
# No weighted row stands for more than this share of the training devices, so that each tree's
# subsample stays as even as one of single devices.
LARGEST_SHARE = 1 / 200_000
ROWS_PER_TASK = 25_000
# Most combinations of bins (a number and a probability each) that are sent to every executor.
BROADCAST_MAX_BINS = 2_000_000
REPEATS = 10
PREDICTED = ["predicted_eol_probability", "predicted_lifecycle_tier"]
HOLDOUT_COLUMNS = ["device_id", "hostname", "is_past_eos", "label", "split"]
LIKELY_EOL = "Likely Past EoL"
LIKELY_EOS = "Likely Past EoS Only"
LIKELY_ACTIVE = "Likely Active"


class TooFewLabeledRows(ValueError):
    """Training needs at least 50 labeled devices."""


@dataclass
class LifecycleModel:
    """A fitted model (bins and trees) with its feature encoding, holdout rows and metrics."""

    model: PipelineModel
    encoding: feat.FeatureEncoding
    test: DataFrame
    n_train: int
    n_test: int
    holdout_accuracy: float

    def metrics(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.n_train, self.n_test, self.holdout_accuracy)],
            "n_train bigint, n_test bigint, holdout_accuracy double",
        )

    def save(self, path: str) -> None:
        """Save the bins and trees, codes, medians, holdout rows and metrics under ``path`` (a new folder)."""
        self.model.write().save(f"{path}/trees")
        self.encoding.codes.write.parquet(f"{path}/codes")
        self.encoding.medians.write.parquet(f"{path}/medians")
        self.test.write.parquet(f"{path}/holdout")
        self.metrics(self.encoding.codes.sparkSession).write.parquet(f"{path}/metrics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LifecycleModel:
        """The model that ``save`` wrote to ``path``."""
        metrics = spark.read.parquet(f"{path}/metrics").first()
        return cls(
            model=PipelineModel.load(f"{path}/trees"),
            encoding=feat.FeatureEncoding(
                codes=spark.read.parquet(f"{path}/codes"), medians=spark.read.parquet(f"{path}/medians")
            ),
            test=spark.read.parquet(f"{path}/holdout"),
            **metrics.asDict(),
        )


def _binning(train: DataFrame) -> Bucketizer:
    """Puts each feature's values into the bins that the training rows give; NaN has its own, the last."""
    edges = feat.bin_edges(train, feat.FEATURE_COLUMNS, BINS)
    return Bucketizer(
        inputCols=list(feat.FEATURE_COLUMNS),
        outputCols=BIN_COLUMNS,
        # A feature of one value needs some edge too.
        splitsArray=[[-math.inf, *(edges[c] or [0.0]), math.inf] for c in feat.FEATURE_COLUMNS],
        handleInvalid="keep",
    )


def weighted_rows(binned: DataFrame, largest_share: float = LARGEST_SHARE) -> DataFrame:
    """(bins, label, weight): rows of equal bins and label as one, or as several of equal weight.

    The weights add up to the number of rows, and none is above ``largest_share`` of it (or above 1,
    if that is more). Rows are dealt and sorted by their values, so that training can be repeated.
    Bins are plain numbers here: trees would split the categories of a Bucketizer into any sets, not by order.
    """
    columns = [*BIN_COLUMNS, "label"]
    plain = binned.select(*[F.col(c).alias(c, metadata={}) for c in columns])
    counts = cut_lineage(plain.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    parts = F.ceil(F.col("n") / max(1.0, total * largest_share)).cast("int")
    rows = counts.select(*columns, (F.col("n") / parts).alias("weight"), F.explode(F.sequence(F.lit(1), parts)).alias("part"))
    tasks = rows.count() // ROWS_PER_TASK + 1
    return cut_lineage(rows.repartition(tasks, *columns, "part").sortWithinPartitions(*columns, "part")).drop("part")


def with_probability(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Encoded ``rows`` with ``_p``, the model's probability of being past end of life.

    Rows in the same bins have the same probability, so the trees score each combination
    of bins once. A combination travels as one number, whose digits are the bins.
    """
    binning, assembler, trees = model.stages
    base, number = BINS + 1, F.lit(0).cast("long")
    for c in BIN_COLUMNS:
        number = number * base + F.col(c).cast("long")
    numbered = binning.transform(rows).withColumn("_bins", number).drop(*BIN_COLUMNS)
    digits = [
        F.expr(f"double(_bins div {base**place} % {base})").alias(c) for place, c in enumerate(reversed(BIN_COLUMNS))
    ]
    scored = trees.transform(assembler.transform(numbered.select("_bins").distinct().select("_bins", *digits)))
    found = cut_lineage(scored.select("_bins", vector_to_array("probability")[1].alias("_p")))
    return numbered.join(broadcast_if_small(found, BROADCAST_MAX_BINS), "_bins").drop("_bins")


def train_lifecycle_model(view: DataFrame) -> LifecycleModel:
    """Fit codes and medians on labeled rows, split 80/20, train on train, score holdout."""
    labeled = labeled_rows(view)
    n = labeled.count()
    if n < MIN_LABELED:
        raise TooFewLabeledRows(f"{n} labeled devices; at least {MIN_LABELED} are needed")
    enc = feat.fit_encoding(labeled)
    enc = feat.FeatureEncoding(codes=enc.codes.cache(), medians=enc.medians.cache())
    used = ["device_id", "hostname", "is_past_eos", "is_past_eol", *(t for t, _ in feat.TEXT_FEATURES), *feat.NUMERIC_FEATURES]
    split = feat.with_split(labeled.select(*used), used).withColumn("label", feat.label())
    rows = feat.encode(split, enc, HOLDOUT_COLUMNS)
    train = rows.filter(F.col("split") == "train").select(*feat.FEATURE_COLUMNS, "label").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.filter(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    bins = _binning(train)
    assembler = VectorAssembler(inputCols=BIN_COLUMNS, outputCol="features")
    learner = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxBins=BINS + 1, **GBT_PARAMS)
    weighted = weighted_rows(bins.transform(train))
    train.unpersist()
    model = PipelineModel([bins, assembler, learner.fit(assembler.transform(weighted))])
    stats = with_probability(test, model).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(((F.col("_p") >= 0.5).cast("int") == F.col("label")).cast("double")).alias("acc"),
    ).first()
    n_test = int(stats["n_test"])
    return LifecycleModel(
        model=model,
        encoding=enc,
        test=test,
        n_train=n - n_test,
        n_test=n_test,
        holdout_accuracy=float(stats["acc"] or 0.0),
    )


def likely_tier(p: Column) -> Column:
    return F.when(p >= 0.65, LIKELY_EOL).when(p >= 0.40, LIKELY_EOS).otherwise(LIKELY_ACTIVE)


def predict_lifecycle(view: DataFrame, fitted: LifecycleModel, keep: list[str] | None = None) -> DataFrame:
    """Unlabeled rows with the probability of being past end of life (4 decimals) and a tier."""
    keep = keep or ["device_id", "hostname", "device_type", "state"]
    # Kept columns travel under their own names, apart from the filled feature values.
    carried = unlabeled_rows(view).select("*", *[F.col(c).alias(f"_keep_{c}") for c in keep])
    rows = feat.encode(carried, fitted.encoding, [f"_keep_{c}" for c in keep])
    return _with_tier(with_probability(rows, fitted.model)).select(*[F.col(f"_keep_{c}").alias(c) for c in keep], *PREDICTED)


def _with_tier(scored: DataFrame) -> DataFrame:
    rounded = scored.withColumn("predicted_eol_probability", round_half_even(F.col("_p"), 4))
    return rounded.withColumn("predicted_lifecycle_tier", likely_tier(F.col("predicted_eol_probability")))


def prediction_check(fitted: LifecycleModel) -> DataFrame:
    """What each predicted tier really holds among the labeled devices kept out of training.

    One row per tier, also for a tier that no device was given.
    """
    tiers = fitted.test.sparkSession.createDataFrame(
        [(t,) for t in (LIKELY_EOL, LIKELY_EOS, LIKELY_ACTIVE)], "predicted_lifecycle_tier string"
    )
    past_eol, past_eos = F.col("label") == 1, F.coalesce(F.col("is_past_eos"), F.lit(False))
    counts = {"devices": F.lit(True), "past_eol_count": past_eol, "past_eos_only_count": past_eos & ~past_eol,
              "active_count": ~past_eos & ~past_eol}
    found = _with_tier(with_probability(fitted.test, fitted.model)).groupBy("predicted_lifecycle_tier").agg(
        F.avg("predicted_eol_probability").alias("mean_probability"), *[F.count_if(c).alias(name) for name, c in counts.items()]
    )
    return tiers.join(found, "predicted_lifecycle_tier", "left").fillna(0, list(counts)).select(
        "predicted_lifecycle_tier", "devices", "mean_probability", "past_eol_count", "past_eos_only_count", "active_count"
    )


def shuffle_steps(n: int, variants: int, seed: int) -> list[tuple[int, int]]:
    """For each variant (a, b) such that i -> (a i + b) mod n maps 0..n-1 one to one onto itself."""
    draw, steps = random.Random(seed), []
    while len(steps) < variants:
        a = draw.randrange(1, min(n, 1 << 31) + 1)
        if math.gcd(a, n) == 1:
            steps.append((a, draw.randrange(n)))
    return steps


_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def leaf_tables(trees: list) -> tuple[np.ndarray, np.ndarray]:
    """(leaves, values) of each tree: the leaves, as bits, that a feature's bin leaves open, and the leaves' values.

    The leaf that is open for all features of a row is the one that the row falls into.
    """
    leaves = np.full((len(trees), len(BIN_COLUMNS), BINS + 1), 0xFFFF, dtype=np.uint16)
    values = np.zeros((len(trees), 1 << GBT_PARAMS["maxDepth"]))
    for tree, open_leaves, value in zip(trees, leaves, values):
        nodes, numbers = _NODE.finditer(tree.toDebugString), iter(range(len(value)))

        def below() -> int:
            feature, threshold, predicted = next(nodes).groups()
            if predicted:
                value[number := next(numbers)] = float(predicted)
                return 1 << number
            left, right = below(), below()
            goes_left = np.arange(BINS + 1) <= float(threshold)
            open_leaves[int(feature)] &= np.where(goes_left, 0xFFFF ^ right, 0xFFFF ^ left).astype(np.uint16)
            return left | right

        open_leaves &= np.uint16(below())
    return leaves, values


def _permuted_hits(trees: list, weights: list[float], repeats: int):
    """Scores rows (label, r, own bins, met bins) once per feature, that feature's bin being the met one."""
    leaves, values = leaf_tables(trees)
    values = values * np.array(weights)[:, None]
    features = range(len(BIN_COLUMNS))
    number = np.zeros((1 << 15) + 1, dtype=np.uint8)
    number[1 << np.arange(16)] = np.arange(16)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own, met = ([rows[f"{name}{f}"].to_numpy() for f in features] for name in ("own", "met"))
            margins = np.zeros((len(features), len(rows)))
            for table, value in zip(leaves, values):
                opened = [table[f][own[f]] for f in features]
                # Leaves open for all later features, then those for all earlier ones.
                later = [np.uint16(0xFFFF)]
                for o in opened[:0:-1]:
                    later.append(later[-1] & o)
                earlier = np.uint16(0xFFFF)
                for f in features:
                    margins[f] += value[number[earlier & later[-1 - f] & table[f][met[f]]]]
                    earlier = earlier & opened[f]
            hits = (1 / (1 + np.exp(-2 * margins)) >= 0.5) == (rows["label"].to_numpy() == 1)
            for f in features:
                found = np.bincount(rows["r"], weights=hits[f], minlength=repeats).astype(int)
                yield pd.DataFrame({"f": f, "r": range(repeats), "hits": found})

    return score


def permutation_importance(fitted: LifecycleModel, repeats: int = REPEATS, seed: int = 42) -> DataFrame:
    """Mean and population std of the accuracy drop when each feature is permuted.

    The holdout rows are numbered once, in the order of a hash. In each repeat row i meets
    row (a i + b) mod n, where a has no divisor in common with n: a true permutation that
    needs no sort. Row i is then scored for each feature, with that feature's value taken
    from the row it met; what the trees say of its other values is worked out once.
    """
    binning, _, trees = fitted.model.stages
    test = fitted.test.select("label", *feat.FEATURE_COLUMNS)
    test = test.withColumn("_row", F.xxhash64(*[F.col(c) for c in test.columns]))
    values = F.array(*[F.col(c).cast("byte") for c in BIN_COLUMNS])
    binned = binning.transform(test).select("label", "_row", values.alias("_own"))
    base = global_row_number(binned, [F.col("_row"), F.col("_own")], "_i")
    base = base.select("label", "_own", (F.col("_i") - 1).alias("_i"))
    n = fitted.n_test
    meetings = [
        F.struct(F.lit(r).alias("r"), F.pmod(F.col("_i") * F.lit(a) + F.lit(b), F.lit(n)).alias("_donor"))
        for r, (a, b) in enumerate(shuffle_steps(n, repeats, seed))
    ]
    donors = base.select(F.col("_i").alias("_donor"), F.col("_own").alias("_met"))
    met = base.select("label", "_own", F.inline(F.array(*meetings))).join(broadcast_if_small(donors), "_donor")
    bins = [F.col(f"_{name}")[f].alias(f"{name}{f}") for name in ("own", "met") for f in range(len(BIN_COLUMNS))]
    hits = met.select("label", "r", *bins).mapInPandas(
        _permuted_hits(trees.trees, trees.treeWeights, repeats), "f int, r int, hits long"
    )
    acc = hits.groupBy("f", "r").agg((F.sum("hits") / F.lit(n)).alias("acc"))
    drops = acc.withColumn("drop", F.lit(fitted.holdout_accuracy) - F.col("acc"))
    out = drops.groupBy("f").agg(
        round_half_even(F.avg("drop"), 5).alias("importance_mean"),
        round_half_even(F.stddev_pop("drop"), 5).alias("importance_std"),
    )
    return out.select(
        F.array(*[F.lit(name) for name in feat.FEATURE_NAMES])[F.col("f")].alias("feature"), "importance_mean", "importance_std"
    ).orderBy(F.desc("importance_mean"), "feature")


def prediction_kpis(predictions: DataFrame, fitted: LifecycleModel) -> DataFrame:
    tier = F.col("predicted_lifecycle_tier")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("unlabeled"),
        F.count_if(tier == LIKELY_EOL).alias("likely_past_eol"),
        F.count_if(tier == LIKELY_EOS).alias("likely_eos_only"),
    )
    return agg.select(
        "unlabeled",
        "likely_past_eol",
        pct(F.col("likely_past_eol"), F.col("unlabeled")).alias("likely_past_eol_pct"),
        "likely_eos_only",
        pct(F.col("likely_eos_only"), F.col("unlabeled")).alias("likely_eos_only_pct"),
        F.lit(fitted.holdout_accuracy).alias("holdout_accuracy"),
        F.lit(fitted.n_test).cast("long").alias("n_test"),
    )


def predicted_tier_by_type(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("device_type", "predicted_lifecycle_tier").agg(F.count(F.lit(1)).alias("devices"))


def top_hidden_risk(predictions: DataFrame, k: int = 20) -> DataFrame:
    from fleetrisk.operators.reports import ranked

    likely = predictions.filter(F.col("predicted_lifecycle_tier") == LIKELY_EOL)
    out = ranked(likely, [F.desc("predicted_eol_probability"), F.asc("device_id")], k)
    return out.select(
        F.col("rank").cast("int").alias("rank"), "device_id", "hostname", "device_type", "state",
        "affiliate_code", "model", "predicted_eol_probability", "predicted_lifecycle_tier", "total_cost",
        "risk_score",
    )


def explain_devices(view: DataFrame, devices: DataFrame) -> DataFrame:
    """Each chosen device's eight features beside the fleet's typical value.

    Text features compare with the most frequent non-null value (smallest on a tie);
    numbers with the mean of non-null values. Numbers print with two decimals.
    """
    text_feats = [t for t, _ in feat.TEXT_FEATURES]

    def num_text(c: Column) -> Column:
        return F.format_string("%.2f", round_half_even(c, 2))

    modes = None
    for t in text_feats:
        counts = view.filter(F.col(t).isNotNull()).groupBy(F.col(t).cast("string").alias("value")).count()
        w = Window.orderBy(F.desc("count"), F.asc("value"))
        top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        part = top.select(F.lit(t).alias("feature"), F.col("value").alias("fleet_value"))
        modes = part if modes is None else modes.unionByName(part)
    means = view.agg(*[F.avg(c).alias(c) for c in feat.NUMERIC_FEATURES])
    stack = ", ".join(f"'{c}', `{c}`" for c in feat.NUMERIC_FEATURES)
    means = means.selectExpr(f"stack({len(feat.NUMERIC_FEATURES)}, {stack}) as (feature, m)").select(
        "feature", F.when(F.col("m").isNotNull(), num_text(F.col("m"))).alias("fleet_value")
    )
    typical = modes.unionByName(means)
    values = F.array(
        *[F.struct(F.lit(t).alias("feature"), F.col(t).cast("string").alias("device_value")) for t in text_feats],
        *[
            F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), num_text(F.col(c))).alias("device_value"))
            for c in feat.NUMERIC_FEATURES
        ],
    )
    per_device = devices.select("device_id", F.explode(values).alias("kv")).select(
        "device_id", "kv.feature", "kv.device_value"
    )
    return per_device.join(F.broadcast(typical), on="feature", how="left").select(
        "device_id", "feature", "device_value", "fleet_value"
    )
