"""Report aggregations over the default view.

Every report is a ``groupBy`` (partial aggregation on each task, then a small final
aggregation) or a top-k (``orderBy().limit()``, planned as a per-task top-k and a
merge). Windows only ever run over already-aggregated rows, whose count is bounded
by the number of states, types, tiers or years, never by the number of devices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.numeric import (
    count_where,
    mean_one_decimal,
    pct,
    round_half_even,
    sum_or_zero,
    tenths_count,
    tenths_sum,
)
from fleetrisk.operators.views import has_lifecycle_data
from fleetrisk.session import cut_lineage



def _critical() -> Column:
    return F.col("risk_tier") == "Critical"


def _high() -> Column:
    return F.col("risk_tier") == "High"


def tier_order(c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in config.TIER_ORDER]), c).cast("int")


def ranked(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Top ``k`` rows of ``df`` by ``order`` numbered 1..k (all rows when k is None).

    With k set, the sort is a per-task top-k and the numbering runs over at most k
    rows. Without k it is meant for small aggregated inputs only.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w))


def fleet_kpis(view: DataFrame) -> DataFrame:
    """Device counts by risk, cost, exposure and data gaps (one row)."""
    no_dates = F.col("eos_date").isNull() & F.col("eol_date").isNull()
    agg = view.agg(
        F.count(F.lit(1)).alias("devices"),
        count_where(_critical()).alias("critical_count"),
        count_where(_high()).alias("high_count"),
        count_where(F.col("is_past_eol")).alias("past_eol_count"),
        count_where(F.col("is_past_eos")).alias("past_eos_count"),
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
        sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        count_where(no_dates).alias("no_lifecycle_count"),
        count_where(F.col("support_level").isNull()).alias("no_support_count"),
    )
    return agg.select(
        "devices",
        "critical_count",
        "high_count",
        "past_eol_count",
        "past_eos_count",
        "total_cost",
        "total_exposure",
        "no_lifecycle_count",
        pct(F.col("no_lifecycle_count"), F.col("devices")).alias("no_lifecycle_pct"),
        "no_support_count",
        pct(F.col("no_support_count"), F.col("devices")).alias("no_support_pct"),
    )


def coverage_summary(view: DataFrame) -> DataFrame:
    """Devices, distinct models, site names and states, and coordinate coverage (one row)."""
    return view.agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_distinct("model").alias("distinct_models"),
        F.count_distinct("site_name").alias("distinct_site_names"),
        F.count_distinct("state").alias("distinct_states"),
        pct(count_where(F.col("latitude").isNotNull()), F.count(F.lit(1))).alias("pct_with_latitude"),
    )


def approx_coverage_summary(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Coverage with HyperLogLog++ distinct counts: one pass, no shuffle of distinct values."""
    return view.agg(
        F.count(F.lit(1)).alias("devices"),
        F.approx_count_distinct("model", rsd).cast("double").alias("distinct_models"),
        F.approx_count_distinct("site_name", rsd).cast("double").alias("distinct_site_names"),
        F.approx_count_distinct("state", rsd).cast("double").alias("distinct_states"),
        pct(count_where(F.col("latitude").isNotNull()), F.count(F.lit(1))).alias("pct_with_latitude"),
    )


def tier_distribution(view: DataFrame) -> DataFrame:
    """Count and share of each risk tier present."""
    per = view.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("devices"))
    total = F.sum("devices").over(Window.partitionBy())
    return per.select(
        "risk_tier",
        tier_order(F.col("risk_tier")).alias("tier_order"),
        "devices",
        pct(F.col("devices"), total).alias("share_pct"),
    )


def _bucket(unknown_label: str) -> Column:
    stage = F.col("lifecycle_stage")
    return (
        F.when(stage == config.STAGE_CRITICAL, "Critical")
        .when(stage == config.STAGE_UNKNOWN, unknown_label)
        .otherwise("At Risk")
    )


def stage_bucket_distribution(view: DataFrame) -> DataFrame:
    """Devices per lifecycle bucket: Critical, At Risk (incl. Active - Supported), Unknown."""
    per = view.groupBy(_bucket("Unknown").alias("bucket")).agg(F.count(F.lit(1)).alias("devices"))
    order = F.array_position(F.array(F.lit("Critical"), F.lit("At Risk"), F.lit("Unknown")), F.col("bucket"))
    return per.select("bucket", order.cast("int").alias("bucket_order"), "devices")


def _with_total(per: DataFrame, key: str, measure: str, total_name: str) -> DataFrame:
    # A window over aggregated rows: at most (distinct keys x tiers) rows.
    return per.withColumn(total_name, F.sum(measure).over(Window.partitionBy(key)))


def state_priority_matrix(view: DataFrame) -> DataFrame:
    """Per-state mean score and cost, flagged as priority when both reach the cross-state median."""
    per = view.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.avg("risk_score").alias("avg_risk_score"),
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
        F.count(F.lit(1)).alias("devices"),
        count_where(_critical()).alias("critical_count"),
        sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
    )
    # Saved, so that the medians and the states compared with them come from the same sums.
    per = cut_lineage(per)
    med_score = per.select(F.median("avg_risk_score")).scalar()
    med_cost = per.select(F.median("total_cost")).scalar()
    return per.select(
        "state",
        "avg_risk_score",
        "total_cost",
        "devices",
        "critical_count",
        "total_exposure",
        F.coalesce(
            (F.col("avg_risk_score") >= med_score) & (F.col("total_cost") >= med_cost),
            F.lit(False),
        ).alias("is_priority"),
    )


def type_by_tier(view: DataFrame) -> DataFrame:
    per = view.groupBy("device_type", "risk_tier").agg(F.count(F.lit(1)).alias("devices"))
    return _with_total(per, "device_type", "devices", "type_total")


def support_by_tier(view: DataFrame) -> DataFrame:
    level = F.coalesce(F.col("support_level"), F.lit(config.NOT_AVAILABLE)).alias("support_level")
    per = view.groupBy(level, "risk_tier").agg(F.count(F.lit(1)).alias("devices"))
    return _with_total(per, "support_level", "devices", "level_total")


def state_risk_summary(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            count_where(_critical()).alias("critical_count"),
            F.count(F.lit(1)).alias("devices"),
            F.avg("risk_score").alias("avg_risk_score"),
            sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        )
    )


def county_risk_summary(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("state").isNotNull() & F.col("county").isNotNull())
        .groupBy("state", "county")
        .agg(
            count_where(_critical()).alias("critical_count"),
            F.count(F.lit(1)).alias("devices"),
            tenths_sum(F.col("risk_score")).alias("_s"),
            tenths_count(F.col("risk_score")).alias("_n"),
            sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        )
        .select(
            "state", "county", "critical_count", "devices",
            mean_one_decimal(F.col("_s"), F.col("_n")).alias("avg_risk_score"), "total_exposure",
        )
        .orderBy(F.desc("critical_count"), "state", "county")
    )


def device_type_summary(view: DataFrame) -> DataFrame:
    return view.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("devices"),
        count_where(_critical()).alias("critical_count"),
        count_where(_high()).alias("high_count"),
        count_where(F.col("is_past_eol")).alias("past_eol_count"),
        count_where(F.col("is_past_eos")).alias("past_eos_count"),
        tenths_sum(F.col("risk_score")).alias("_s"),
        tenths_count(F.col("risk_score")).alias("_n"),
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
    ).select(
        "device_type", "devices", "critical_count", "high_count", "past_eol_count", "past_eos_count",
        mean_one_decimal(F.col("_s"), F.col("_n")).alias("avg_risk_score"), "total_cost",
    ).orderBy(F.desc("critical_count"), "device_type")


def lifecycle_kpis(view: DataFrame) -> DataFrame:
    agg = view.agg(
        F.count(F.lit(1)).alias("devices"),
        count_where(has_lifecycle_data()).alias("with_dates"),
        count_where(F.col("is_past_eol")).alias("past_eol_count"),
        count_where(F.col("is_past_eos")).alias("past_eos_count"),
    )
    return agg.select(
        "devices",
        "with_dates",
        (F.col("devices") - F.col("with_dates")).alias("without_dates"),
        "past_eol_count",
        "past_eos_count",
        pct(F.col("past_eol_count"), F.col("devices")).alias("past_eol_pct"),
        pct(F.col("past_eos_count"), F.col("devices")).alias("past_eos_pct"),
    )


def eol_wave(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("eol_date").isNotNull())
        .groupBy(F.year("eol_date").alias("eol_year"), "device_type")
        .agg(F.count(F.lit(1)).alias("devices"), sum_or_zero(F.col("total_cost")).alias("total_cost"))
    )


def eos_wave(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("eos_date").isNotNull())
        .groupBy(F.year("eos_date").alias("eos_year"), "device_type")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def histogram(view: DataFrame, value: Column, lo: float, hi: float, bins: int, by: list[Column]) -> DataFrame:
    """Counts in ``bins`` equal bins over [lo, hi]; the top edge falls in the last bin.

    Bin b holds lo + b*w/bins <= v < lo + (b+1)*w/bins with the edges computed
    exactly so; the first guess floor((v-lo)*bins/w) is moved by one when floating
    point puts it on the wrong side of an edge.
    """
    width = hi - lo

    def edge(b: Column) -> Column:
        return F.lit(lo) + b * F.lit(width) / F.lit(bins)

    raw = F.floor((value - F.lit(lo)) * F.lit(bins) / F.lit(width)).cast("int")
    adj = F.when(value < edge(raw), raw - 1).when(value >= edge(raw + 1), raw + 1).otherwise(raw)
    b = F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1)).cast("int")
    per = view.filter(value.isNotNull()).groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("devices"))
    return per.withColumn("bin_low", edge(F.col("bin"))).withColumn("bin_high", edge(F.col("bin") + 1))


def risk_histogram(view: DataFrame, bins: int = 40) -> DataFrame:
    h = histogram(view, F.col("risk_score"), 0.0, 100.0, bins, [F.col("risk_tier")])
    return h.select("risk_tier", "bin", "bin_low", "bin_high", "devices")


def projection_window(view: DataFrame, as_of: dt.date = config.AS_OF, years: int = 5) -> DataFrame:
    """Rows whose EoL falls after ``as_of`` and no later than 31 December of as_of's year + years."""
    end = dt.date(as_of.year + years, 12, 31)
    return view.filter((F.col("eol_date") > F.lit(as_of)) & (F.col("eol_date") <= F.lit(end)))


def capital_projection(view: DataFrame, as_of: dt.date = config.AS_OF, years: int = 5) -> DataFrame:
    """Capital per EoL year and type, with year totals and a grand total."""
    base = (
        projection_window(view, as_of, years)
        .groupBy(F.year("eol_date").alias("eol_year"), "device_type")
        .agg(sum_or_zero(F.col("total_cost")).alias("total_cost"), F.count(F.lit(1)).alias("devices"))
    )
    typed = base.select(F.lit("type").alias("level"), "eol_year", "device_type", "total_cost", "devices")
    yearly = base.groupBy("eol_year").agg(
        F.sum("total_cost").alias("total_cost"), F.sum("devices").alias("devices")
    ).select(F.lit("year").alias("level"), "eol_year", F.lit(None).cast("string").alias("device_type"),
             "total_cost", "devices")
    total = base.agg(
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
        F.coalesce(F.sum("devices"), F.lit(0)).cast("long").alias("devices"),
    ).select(F.lit("total").alias("level"), F.lit(None).cast("int").alias("eol_year"),
             F.lit(None).cast("string").alias("device_type"), "total_cost", "devices")
    return typed.unionByName(yearly).unionByName(total)


def cumulative_capital(view: DataFrame, as_of: dt.date = config.AS_OF, years: int = 5) -> DataFrame:
    """Capital per year from as_of's year for ``years`` more years, gaps as 0, with a running sum."""
    first = as_of.year
    spark = view.sparkSession
    calendar = spark.range(first, first + years + 1).select(F.col("id").cast("int").alias("eol_year"))
    annual = (
        projection_window(view, as_of, years)
        .groupBy(F.year("eol_date").alias("eol_year"))
        .agg(F.sum("total_cost").alias("annual_cost"))
    )
    w = Window.orderBy("eol_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(annual, "eol_year", "left")
        .select("eol_year", F.coalesce(F.col("annual_cost"), F.lit(0.0)).alias("annual_cost"))
        .withColumn("cumulative_cost", F.sum("annual_cost").over(w))
    )


def projection_detail(view: DataFrame, as_of: dt.date = config.AS_OF, years: int = 5) -> DataFrame:
    return projection_window(view, as_of, years).select(
        "device_id",
        "hostname",
        "device_type",
        "model",
        "state",
        "affiliate_code",
        F.year("eol_date").cast("string").alias("eol_year"),
        round_half_even(F.col("total_cost"), 0).alias("total_cost"),
        "risk_tier",
    )


def stage_by_source(view: DataFrame) -> DataFrame:
    per = view.groupBy("source", "lifecycle_stage").agg(F.count(F.lit(1)).alias("devices"))
    return _with_total(per, "source", "devices", "source_total")


def support_by_stage(view: DataFrame) -> DataFrame:
    level = F.coalesce(F.col("support_level"), F.lit(config.NOT_AVAILABLE)).alias("support_level")
    per = view.groupBy(_bucket("Unknowns").alias("bucket"), level).agg(F.count(F.lit(1)).alias("devices"))
    return _with_total(per, "bucket", "devices", "bucket_total")


def cost_kpis(view: DataFrame) -> DataFrame:
    agg = view.agg(
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
        sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        sum_or_zero(F.when(_critical(), F.col("total_cost"))).alias("critical_cost"),
        sum_or_zero(F.when(F.col("is_past_eol"), F.col("total_cost"))).alias("past_eol_cost"),
        F.avg("total_cost").alias("avg_cost"),
    )
    return agg.select(
        "total_cost",
        "total_exposure",
        "critical_cost",
        "past_eol_cost",
        pct(F.col("total_exposure"), F.col("total_cost")).alias("exposure_pct"),
        "avg_cost",
    )


def state_cost_ranking(view: DataFrame, top: int | None = None) -> DataFrame:
    """States by risk-weighted replacement cost; ``top`` keeps the first ranks only."""
    per = view.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("devices"),
        count_where(_critical()).alias("critical_count"),
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
        sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    out = ranked(per, [F.desc("total_exposure"), F.asc("state")], top, "exposure_rank")
    return out.select(
        "state", "devices", "critical_count", "total_cost", "total_exposure", "avg_risk_score",
        F.col("exposure_rank").cast("int").alias("exposure_rank"),
    )


def cost_by_type_tier(view: DataFrame) -> DataFrame:
    per = view.groupBy("device_type", "risk_tier").agg(sum_or_zero(F.col("total_cost")).alias("total_cost"))
    return _with_total(per, "device_type", "total_cost", "type_total_cost")


def top_risk_devices(view: DataFrame, k: int = 10) -> DataFrame:
    out = ranked(view, [F.desc("risk_score"), F.asc("device_id"), F.asc("total_cost")], k)
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "device_id", "hostname", "device_type", "model", "state", "site_name",
        "lifecycle_stage", "risk_score", "risk_tier", "total_cost",
    )


def _first_by_hostname(c: str) -> Column:
    # Value from the row with the smallest hostname among rows where it is non-null;
    # rows without a hostname come last, and the smaller value wins a hostname tie.
    order = F.when(
        F.col(c).isNotNull(),
        F.struct(F.col("hostname").isNull().alias("_nh"), F.col("hostname").alias("_h"), F.col(c).alias("_v")),
    )
    return F.min_by(F.col(c), order)


def top_at_risk_models(view: DataFrame, k: int = 20) -> DataFrame:
    """Raw models with the most devices past EoL or EoS, with first known lifecycle values."""
    past = view.filter((F.col("is_past_eol") | F.col("is_past_eos")) & F.col("model").isNotNull())
    per = past.groupBy("model").agg(
        F.count(F.lit(1)).alias("devices"),
        tenths_sum(F.col("risk_score")).alias("_s"),
        tenths_count(F.col("risk_score")).alias("_n"),
        sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        _first_by_hostname("eol_date").alias("eol_date"),
        _first_by_hostname("eos_date").alias("eos_date"),
        _first_by_hostname("replacement_model").alias("replacement_model"),
        _first_by_hostname("device_cost").alias("device_cost"),
    ).withColumn("avg_risk_score", mean_one_decimal(F.col("_s"), F.col("_n")))
    out = ranked(per, [F.desc("devices"), F.asc("model")], k)
    return out.select(
        F.col("rank").cast("int").alias("rank"), "model", "devices", "avg_risk_score", "total_exposure",
        "eol_date", "eos_date", "replacement_model", "device_cost",
    )


def location_coverage(view: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return view.agg(
        count_where(located).alias("located"),
        count_where(~located).alias("unlocated"),
        count_where(located & _critical()).alias("critical_located"),
    )
