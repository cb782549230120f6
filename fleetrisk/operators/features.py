"""Model features of devices: category codes, median fills, split and standardization.

Codes and medians are fitted on labeled devices (those with a lifecycle date) and
applied unchanged to unlabeled ones. Vocabularies are distinct category values
(types, affiliates, states, sources), so the code tables are small and broadcast;
medians are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.operators.ordering import global_row_number, range_pinned, running_totals
from fleetrisk.session import broadcast_if_small, cut_lineage

UNKNOWN = "UNKNOWN"
# (source column, code column) of the text features, in feature order.
TEXT_FEATURES = (
    ("device_type", "type_code"),
    ("affiliate_code", "affiliate_code_idx"),
    ("state", "state_code"),
    ("source", "source_code"),
)
NUMERIC_FEATURES = ("uptime_days", "total_cost", "device_cost", "labor_cost")
FEATURE_NAMES = tuple(t for t, _ in TEXT_FEATURES) + NUMERIC_FEATURES
FEATURE_COLUMNS = tuple(c for _, c in TEXT_FEATURES) + NUMERIC_FEATURES
SEED = 42
TEST_SHARE = 0.2
# The split counts devices by the upper 12 bits of their hash.
HASH_RANGE_BITS = 52
ROWS_PER_SORT = 100_000


@dataclass
class FeatureEncoding:
    """Fitted codes (feature, value, code) and medians (feature, median)."""

    codes: DataFrame
    medians: DataFrame


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN))


def _counted_values(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(feature, value, n, last, size, values): each non-null value with its number of rows and its last place in order.

    ``size`` and ``values`` are the feature's numbers of rows and of different values. Equal
    values are counted before they are sorted, and the sorted counts are summed in ranges, so
    no task gathers a column. NaN counts as the greatest value.
    """
    # Values are counted by their column's place, and only the counts carry its name.
    placed = F.posexplode(F.array(*(F.col(c).cast("double") for c in columns))).alias("place", "value")
    counts = rows.select(placed).where("value IS NOT NULL").groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.array(*map(F.lit, columns))[F.col("place")].alias("feature"), "value", "n")
    order = [F.col("feature"), F.col("value")]
    upto = running_totals(range_pinned(counts, order), order, {"upto": F.col("n")})
    # The totals run on through all features; each feature's places end at its largest total.
    sizes = upto.groupBy("feature").agg(
        F.sum("n").alias("size"), F.max("upto").alias("end"), F.count(F.lit(1)).alias("values")
    )
    return upto.join(F.broadcast(sizes), "feature").withColumn("last", F.col("upto") - F.col("end") + F.col("size"))


def exact_medians(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(feature, median) of each column over its non-null values; null without any."""
    # One value covers the middle place, or two share it.
    middle = (F.col("last") >= F.expr("(size + 1) div 2")) & (F.col("last") - F.col("n") < F.expr("size div 2 + 1"))
    found = _counted_values(rows, columns).where(middle).groupBy("feature").agg(
        ((F.min("value") + F.max("value")) / 2).alias("median")
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return cut_lineage(names.join(F.broadcast(found), "feature", "left"))


def bin_edges(rows: DataFrame, columns: tuple[str, ...], bins: int) -> dict[str, list[float]]:
    """Values that cut each column into at most ``bins`` bins of near equal numbers of rows.

    A column of few different values gets a bin for each. An edge lies midway between the
    values beside it. A column of one value has no edge.
    """
    share = F.floor((F.col("last") - F.col("n")) * bins / F.col("size")).cast("double")
    key = F.when(F.col("values") <= bins, F.col("value")).otherwise(share)
    found = _counted_values(rows, columns).groupBy("feature", key.alias("bin")).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    edges: dict[str, list[float]] = {c: [] for c in columns}
    spans = sorted((r["feature"], r["low"], r["high"]) for r in found.where("NOT isnan(high)").collect())
    for (feature, _, high), (following, low, _) in pairwise(spans):
        if feature == following and math.isfinite(edge := (high + low) / 2):
            edges[feature].append(edge)
    return edges


def fit_encoding(labeled: DataFrame) -> FeatureEncoding:
    """Codes: 0-based rank of each distinct value (null as UNKNOWN) in code-point order.
    Medians: exact median of each numeric feature over non-null values (null if none)."""
    # The rows are read once, for the different combinations of all text features.
    seen = labeled.select(*[_text(src).alias(src) for src, _ in TEXT_FEATURES]).distinct()
    named = F.array(*[F.struct(F.lit(src).alias("feature"), F.col(src).alias("value")) for src, _ in TEXT_FEATURES])
    vocab = seen.select(F.inline(named)).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    codes = vocab.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    return FeatureEncoding(codes=codes, medians=exact_medians(labeled, NUMERIC_FEATURES))


def encode(df: DataFrame, enc: FeatureEncoding, keep: list[str] | None = None) -> DataFrame:
    """Apply fitted codes and medians.

    A value seen in fitting keeps its code; an unseen one takes UNKNOWN's code when
    UNKNOWN was seen, else 0. Null numbers take the fitted median (0 without one).
    """
    keep = list(keep or [])
    codes = enc.codes
    out = df
    for src, code_col in TEXT_FEATURES:
        # Code of an unseen value: UNKNOWN's code when UNKNOWN was seen (scalar subquery).
        unseen = codes.filter((F.col("feature") == src) & (F.col("value") == UNKNOWN)).select(F.max("code")).scalar()
        vocab = broadcast_if_small(
            codes.filter(F.col("feature") == src).select(
                F.col("value").alias(f"_v_{src}"), F.col("code").alias(f"_c_{src}")
            )
        )
        out = (
            out.withColumn(f"_v_{src}", _text(src))
            .join(vocab, on=f"_v_{src}", how="left")
            .withColumn(code_col, F.coalesce(F.col(f"_c_{src}"), unseen, F.lit(0)).cast("int"))
        )
    for c in NUMERIC_FEATURES:
        median = enc.medians.filter(F.col("feature") == c).select(F.max("median")).scalar()
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), median, F.lit(0.0)))
    return out.select(*keep, *FEATURE_COLUMNS)


def label() -> Column:
    return F.col("is_past_eol").cast("int")


def encode_labeled(labeled: DataFrame, enc: FeatureEncoding) -> DataFrame:
    """Feature rows of labeled devices with their label (1 if past end of life)."""
    with_label = labeled.withColumn("label", label())
    return encode(with_label, enc, ["device_id", "hostname", "label"]).select(
        "device_id", "hostname", *FEATURE_COLUMNS, "label"
    )


def class_quotas(counts: dict[int, int], share: float = TEST_SHARE) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in total, each class within 1 of share * its size."""
    n = sum(counts.values())
    total = math.ceil(share * n)
    base = {k: math.floor(share * v) for k, v in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(share * counts[k] - base[k]), k))
    for k in order[:rest]:
        base[k] += 1
    return base


def with_split(
    labeled: DataFrame, keep: list[str] | None = None, share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """``labeled`` with a split 'train' or 'test' on each row, stratified on is_past_eol.

    Only the columns in ``keep`` are returned, if given. Within each class, rows are ordered by a seeded hash of
    the device id (then the row itself), and the first quota rows go to test. Counts by ranges of the hash tell
    in which range the quota ends; only that range's rows are sorted, the others are decided by their range.
    """
    keep = keep or labeled.columns
    keyed = labeled.select(
        *dict.fromkeys([*keep, "device_id"]),
        label().alias("_class"),
        F.xxhash64(F.lit(seed), F.col("device_id")).alias("_h"),
        F.xxhash64(*[F.col(c) for c in labeled.columns]).alias("_row"),
    ).withColumn("_range", F.shiftright("_h", HASH_RANGE_BITS))
    counts: dict[int, dict[int, int]] = {}
    for r in keyed.groupBy("_class", "_range").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r["_class"], {})[r["_range"]] = r["n"]
    quotas = class_quotas({k: sum(sizes.values()) for k, sizes in counts.items()}, share)
    last, quota, sorted_rows = F.lit(None).cast("long"), F.lit(0), 0
    for k in sorted(counts):
        before = 0
        for end, n in sorted(counts[k].items()):
            if before + n >= quotas[k]:
                break
            before += n
        last = F.when(F.col("_class") == k, F.lit(end)).otherwise(last)
        # Ranks run on through the classes.
        quota = F.when(F.col("_class") == k, F.lit(sorted_rows + quotas[k] - before)).otherwise(quota)
        sorted_rows += n

    def split(in_test: Column) -> Column:
        return F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias("split")

    ranked = global_row_number(
        keyed.filter(F.col("_range") == last),
        [F.col("_class"), F.col("_h"), F.col("device_id"), F.col("_row")],
        "_rank",
        partitions=sorted_rows // ROWS_PER_SORT + 1,
    )
    decided = keyed.filter(F.col("_range") != last).select(*keep, split(F.col("_range") < last))
    return decided.unionByName(ranked.select(*keep, split(F.col("_rank") <= quota)))


def stratified_split(labeled: DataFrame, share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """The split of each labeled row."""
    return with_split(labeled, ["device_id", "hostname", "is_past_eol"], share, seed)


def approx_feature_medians(labeled: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and exact non-null count of each numeric feature.

    ``percentile_approx`` keeps a bounded sketch per task, so it scales to fleets
    where exact medians would need every distinct value in one place. Its rank
    error is at most n / accuracy.
    """
    agg = labeled.agg(
        *[F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(f"m_{c}") for c in NUMERIC_FEATURES],
        *[F.count(F.col(c)).alias(f"n_{c}") for c in NUMERIC_FEATURES],
    )
    stack = ", ".join(f"'{c}', `m_{c}`, `n_{c}`" for c in NUMERIC_FEATURES)
    return agg.selectExpr(f"stack({len(NUMERIC_FEATURES)}, {stack}) as (feature, approx_median, non_null)")


def standardize(view: DataFrame, columns: dict[str, str]) -> DataFrame:
    """z = (x - mean) / population std over all rows, null as 0; a constant column gives 0."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns}
    stats = view.agg(
        *[F.avg(x).alias(f"mean_{c}") for c, x in filled.items()],
        *[F.stddev_pop(x).alias(f"std_{c}") for c, x in filled.items()],
    ).first()
    return view.withColumns(
        {
            z: (filled[c] - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"std_{c}"]) if stats[f"std_{c}"] else F.lit(0.0)
            for c, z in columns.items()
        }
    )
