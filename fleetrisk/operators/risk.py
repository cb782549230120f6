"""Costing, lifecycle flags and stage, rule-based risk score, tier and exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.config import DEFAULT_RULES, RiskRules
from fleetrisk.functions.dates import days_from
from fleetrisk.functions.numeric import round_half_even
from fleetrisk.functions.text import literal_map, normalize_device_type


def fill_costs(df: DataFrame) -> DataFrame:
    """Canonical device type, fallback device and labor costs, and total replacement cost.

    Null device/labor cost takes the type's fallback (types without one stay null);
    null material and tax become 0; a catalog cost of 0 stays 0.
    """
    dev = literal_map({k: v[0] for k, v in config.FALLBACK_COSTS.items()})
    lab = literal_map({k: v[1] for k, v in config.FALLBACK_COSTS.items()})
    zero = F.lit(0.0)
    typed = df.withColumn("device_type", normalize_device_type("raw_device_type"))
    t = F.col("device_type")
    filled = typed.withColumns(
        {
            "device_cost": F.coalesce(F.col("device_cost"), dev[t]),
            "labor_cost": F.coalesce(F.col("labor_cost"), lab[t]),
            "material_cost": F.coalesce(F.col("material_cost"), zero),
            "tax_oh": F.coalesce(F.col("tax_oh"), zero),
        }
    )
    return filled.withColumn(
        "total_cost",
        F.coalesce(F.col("device_cost"), zero)
        + F.coalesce(F.col("labor_cost"), zero)
        + F.col("material_cost")
        + F.col("tax_oh"),
    )


def lifecycle_flags(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Days to EoS/EoL from the evaluation date and the past/approaching flags (never null)."""
    eos = F.col("days_to_eos")
    eol = F.col("days_to_eol")
    no = F.lit(False)
    days = df.withColumns(
        {
            "days_to_eos": days_from(F.col("eos_date"), rules.as_of),
            "days_to_eol": days_from(F.col("eol_date"), rules.as_of),
        }
    )
    return days.withColumns(
        {
            "is_past_eos": F.coalesce(eos < 0, no),
            "is_past_eol": F.coalesce(eol < 0, no),
            "is_approaching_eol": F.coalesce(eol.between(0, rules.approaching_eol_days), no),
            "is_approaching_eos": F.coalesce(eos.between(0, rules.approaching_eos_days), no),
        }
    )


def lifecycle_stage_expr() -> Column:
    """First matching stage of six, from the parsed dates and the flags."""
    return (
        F.when(F.col("eos_date").isNull() & F.col("eol_date").isNull(), config.STAGE_UNKNOWN)
        .when(F.col("is_past_eol"), config.STAGE_CRITICAL)
        .when(F.col("is_past_eos"), config.STAGE_HIGH)
        .when(F.col("is_approaching_eol"), config.STAGE_APPROACHING_EOL)
        .when(F.col("is_approaching_eos"), config.STAGE_APPROACHING_EOS)
        .otherwise(config.STAGE_ACTIVE)
    )


def lifecycle_stage(df: DataFrame) -> DataFrame:
    return df.withColumn("lifecycle_stage", lifecycle_stage_expr())


def raw_risk(rules: RiskRules = DEFAULT_RULES) -> Column:
    """Unscaled score: flag points plus up to 7 points of uptime age (null uptime as 0)."""
    points = (
        F.col("is_past_eol").cast("int") * rules.past_eol_points
        + F.col("is_past_eos").cast("int") * rules.past_eos_points
        + F.col("is_approaching_eol").cast("int") * rules.approaching_eol_points
        + F.col("is_approaching_eos").cast("int") * rules.approaching_eos_points
    )
    age = F.least(
        F.greatest(F.coalesce(F.col("uptime_days"), F.lit(0.0)) / F.lit(rules.uptime_full_days), F.lit(0.0)),
        F.lit(1.0),
    ) * F.lit(rules.uptime_points)
    return points.cast("double") + age


def risk_tier_expr(score: Column, rules: RiskRules = DEFAULT_RULES) -> Column:
    """Tier of a rounded score; bins are closed on the right, so 75.0 is High."""
    expr = None
    for bound, name in rules.tier_bounds:
        expr = (F.when(score <= bound, name) if expr is None else expr.when(score <= bound, name))
    return expr.otherwise(rules.top_tier)


def risk_score(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Score 0..100 relative to the highest raw score of the whole table, and its tier.

    The table maximum is a scalar subquery (partial max per task, then one value),
    never a window over all rows. The input is read twice, so callers should pass a
    materialized table when it is expensive.
    """
    scored = df.withColumn("_raw_risk", raw_risk(rules))
    top = scored.select(F.max("_raw_risk")).scalar()
    score = F.when(
        top > 0,
        round_half_even(F.col("_raw_risk") / top * F.lit(100.0), 1),
    ).otherwise(F.lit(0.0))
    with_score = scored.withColumn("risk_score", score)
    return with_score.withColumn("risk_tier", risk_tier_expr(F.col("risk_score"), rules)).drop("_raw_risk")


def with_raw_risk(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Adds ``_raw_risk``, the unscaled score, so its table maximum can be taken while writing."""
    return df.withColumn("_raw_risk", raw_risk(rules))


def scale_risk(df: DataFrame, raw_max: float | None, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Score and tier from a stored ``_raw_risk`` and the table maximum already known.

    Same arithmetic as ``risk_score``, with the maximum as a literal.
    """
    top = F.lit(float(raw_max or 0.0))
    score = F.when(top > 0, round_half_even(F.col("_raw_risk") / top * F.lit(100.0), 1)).otherwise(F.lit(0.0))
    with_score = df.withColumn("risk_score", score)
    return with_score.withColumn("risk_tier", risk_tier_expr(F.col("risk_score"), rules)).drop("_raw_risk")


def risk_exposure(df: DataFrame) -> DataFrame:
    """Replacement cost weighted by risk score, rounded to cents (half to even)."""
    return df.withColumn(
        "risk_cost_exposure",
        round_half_even(F.col("total_cost") * (F.col("risk_score") / F.lit(100.0)), 2),
    )
