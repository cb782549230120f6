"""Reconciliation and planning jobs that combine feeds, clusters and the refresh plan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.numeric import round_half_even, sum_or_zero
from fleetrisk.functions.text import strip_model_suffix, trim_ws
from fleetrisk.operators import budget, geo, reports, risk, views
from fleetrisk.plans import fleet as fleet_plan
from fleetrisk.plans import steps
from fleetrisk.plans.budget import PLAN_CTES, plan_ctes
from fleetrisk.plans.fleet_sql import catalog_date_sql, strip_suffix_sql, with_fleet, with_view
from fleetrisk.plans.geo import REPORT_RADIUS_MILES, clusters_sql
from fleetrisk.plans.reports import CAPITAL_PROJECTION_SQL, COST_BY_TYPE_TIER_SQL, COST_KPIS_SQL, FLEET_KPIS_SQL
from fleetrisk.plans.views import default_view, planning_view, fleet, register
from fleetrisk.session import job_dir
from fleetrisk.sources.tables import read_table

HOSTNAME_COLUMNS = {
    "wired_inventory": "host_name",
    "wireless_inventory": "hostname",
    "ap_inventory": "name",
    "controller_inventory": "device_name",
}


def duplicate_serials(spark: SparkSession, table_dir: str) -> DataFrame:
    """Serial numbers that two feeds report under different hostnames: likely one device counted twice.

    Rows without a serial number say nothing and are left out, so they form no group.
    """
    serial = F.upper(trim_ws("serial_number"))
    rows = (
        steps.union_feeds(spark, table_dir)
        .where(F.col("hostname").isNotNull() & (serial != ""))
        .select(serial.alias("serial_number"), "source", "hostname")
        .distinct()
    )
    # Joined on counts rather than collected per serial number, so a common junk value stays spread out.
    counts = rows.groupBy("serial_number").agg(
        F.countDistinct("hostname").alias("hostname_count"),
        F.min("source").alias("first_source"),
        F.max("source").alias("last_source"),
        (F.min(F.upper(trim_ws("hostname"))) == F.max(F.upper(trim_ws("hostname")))).alias("spelling_only"),
    )
    shared = counts.where("hostname_count > 1 AND first_source < last_source")
    return rows.join(shared, on="serial_number").select(
        "serial_number", "source", "hostname", "hostname_count", "spelling_only"
    )


DUPLICATE_SERIALS_SQL = steps.with_feeds("""
, s AS (SELECT DISTINCT upper(regexp_replace(serial_number, '^\\s+|\\s+$', '', 'g')) AS sn, source, hostname
        FROM unioned WHERE hostname IS NOT NULL),
g AS (SELECT sn, count(DISTINCT hostname) AS n,
        count(DISTINCT upper(regexp_replace(hostname, '^\\s+|\\s+$', '', 'g'))) = 1 AS same
      FROM s WHERE sn <> '' GROUP BY sn HAVING count(DISTINCT source) > 1 AND count(DISTINCT hostname) > 1)
SELECT s.sn AS serial_number, source, hostname, n AS hostname_count, same AS spelling_only FROM s JOIN g USING (sn)""")


def refresh_plan_by_cluster(spark: SparkSession, table_dir: str) -> DataFrame:
    """The refresh plan per five-mile project, with what a crew's visit would leave behind.

    The planned devices are written with their cluster as the crews' work list.
    """
    view = planning_view(spark, table_dir)
    clusters = geo.cluster_by_radius(view, REPORT_RADIUS_MILES).groupBy("device_id").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    plan = budget.refresh_budget_plan(view).select("priority_rank", F.lit(True).alias("planned"))
    candidates = (
        budget.rank_refresh_candidates(view)
        .join(plan, on="priority_rank", how="left")
        .join(clusters, on="device_id")
        .withColumn("planned", F.coalesce("planned", F.lit(False)))
    )
    path = job_dir(spark, "refresh_plan_by_cluster")
    candidates.write.partitionBy("planned").parquet(path)
    candidates = spark.read.schema(candidates.schema).parquet(path)

    def money(column: str, planned: bool) -> F.Column:
        exact = F.when(F.col("planned") == planned, F.col(column).cast(budget.MONEY))
        return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))

    return (
        candidates.groupBy("cluster_id")
        .agg(
            F.count_if("planned").alias("devices"),
            money("total_cost", True).alias("total_cost"),
            money("risk_cost_exposure", True).alias("total_exposure"),
            F.count_if(~F.col("planned")).alias("left_devices"),
            money("total_cost", False).alias("left_cost"),
        )
        .where("devices > 0")
        .withColumn(
            "estimated_savings",
            F.when(F.col("cluster_id") >= 0, (F.col("devices") - 1) * F.lit(config.SAVINGS_PER_CLUSTERED_DEVICE)).otherwise(0.0),
        )
    )


REFRESH_PLAN_BY_CLUSTER_SQL = (
    PLAN_CTES
    + clusters_sql(REPORT_RADIUS_MILES)
    + """,
of AS (SELECT device_id, min(cluster_id) AS cluster_id FROM clustered GROUP BY device_id),
c AS (SELECT o.cluster_id, c.total_cost AS cost, c.risk_cost_exposure AS exposure,
        c.priority_rank IN (SELECT priority_rank FROM plan) AS planned FROM cand c JOIN of o USING (device_id))
SELECT cluster_id, count(*) FILTER (WHERE planned) AS devices,
  coalesce(sum(cost) FILTER (WHERE planned), 0.0) AS total_cost,
  coalesce(sum(exposure) FILTER (WHERE planned), 0.0) AS total_exposure,
  count(*) FILTER (WHERE NOT planned) AS left_devices,
  coalesce(sum(cost) FILTER (WHERE NOT planned), 0.0) AS left_cost,
  CASE WHEN cluster_id >= 0 THEN (count(*) FILTER (WHERE planned) - 1) * 1500.0::DOUBLE ELSE 0.0 END AS estimated_savings
FROM c GROUP BY cluster_id HAVING count(*) FILTER (WHERE planned) > 0"""
)


def stage_trend_by_poll_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lifecycle stages by the month a device was first polled: do new installs arrive past end of sale?"""
    polls = reduce(
        DataFrame.union,
        [read_table(spark, table_dir, t).select(F.col(c).alias("polled"), "polled_at") for t, c in HOSTNAME_COLUMNS.items()],
    )
    first = polls.groupBy("polled").agg(F.min("polled_at").alias("first_poll"))
    view = default_view(spark, table_dir).select("hostname", "lifecycle_stage", "eos_date")
    counted = (
        view.join(first, F.col("hostname").eqNullSafe(F.col("polled")))
        .groupBy(F.date_format("first_poll", "yyyy-MM").alias("poll_month"), "lifecycle_stage")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.count_if(F.col("eos_date") < F.to_date("first_poll")).alias("past_eos_on_arrival"),
        )
    )
    months = counted.groupBy("poll_month").agg(F.sum("devices").alias("month_devices"))
    return counted.join(months, on="poll_month").select(
        "poll_month", "lifecycle_stage", "devices", "past_eos_on_arrival", "month_devices"
    )


STAGE_TREND_BY_POLL_MONTH_SQL = with_view(
    f""", polls AS ({" UNION ALL ".join(f"SELECT {c} AS h, polled_at FROM {t}" for t, c in HOSTNAME_COLUMNS.items())}),
first AS (SELECT h, CAST(min(polled_at) AS TIMESTAMP) AS first_poll FROM polls GROUP BY h),
c AS (SELECT strftime(first_poll, '%Y-%m') AS poll_month, lifecycle_stage, count(*) AS devices,
        count(*) FILTER (WHERE eos_date < CAST(first_poll AS DATE)) AS past_eos_on_arrival
      FROM view v JOIN first f ON v.hostname IS NOT DISTINCT FROM f.h GROUP BY 1, 2)
SELECT *, CAST(sum(devices) OVER (PARTITION BY poll_month) AS BIGINT) AS month_devices FROM c"""
)


def county_choices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counties of each state that has devices, to offer once states are chosen."""
    return fleet(spark, table_dir).select("state", "county").dropna().distinct()


COUNTY_CHOICES_SQL = with_fleet(
    "SELECT DISTINCT state, county FROM fleet WHERE state IS NOT NULL AND county IS NOT NULL"
)


def master_data_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Models and site codes to add to the reference sheets, by the devices they leave incomplete."""
    rows = fleet(spark, table_dir)
    no_dates = F.col("eos_date").isNull() & F.col("eol_date").isNull()
    no_place = F.col("latitude").isNull() | F.col("longitude").isNull()
    gaps = F.array(
        F.when(no_dates, F.struct(F.lit("lifecycle").alias("gap"), strip_model_suffix("model").alias("key"))),
        F.when(F.col("state").isNull(), F.struct(F.lit("address").alias("gap"), F.col("site_code").alias("key"))),
        F.when(no_place, F.struct(F.lit("location").alias("gap"), F.col("site_code").alias("key"))),
    )
    found = rows.select("total_cost", F.explode(F.array_compact(gaps)).alias("g")).select("total_cost", "g.*")
    key = F.when(trim_ws("key") != "", F.col("key")).alias("missing_key")
    return found.groupBy("gap", key).agg(
        F.count(F.lit(1)).alias("devices"), sum_or_zero(F.col("total_cost")).alias("total_cost")
    )


MASTER_DATA_GAPS_SQL = with_fleet(
    f""", g AS (
  SELECT 'lifecycle' AS gap, {strip_suffix_sql("model")} AS k, total_cost FROM fleet WHERE eos_date IS NULL AND eol_date IS NULL
  UNION ALL SELECT 'address', site_code, total_cost FROM fleet WHERE state IS NULL
  UNION ALL SELECT 'location', site_code, total_cost FROM fleet WHERE latitude IS NULL OR longitude IS NULL)
SELECT gap, CASE WHEN regexp_replace(k, '^\\s+|\\s+$', '', 'g') <> '' THEN k END AS missing_key, count(*) AS devices,
  coalesce(sum(total_cost), 0.0) AS total_cost FROM g GROUP BY 1, 2"""
)

OUTLOOK_DATES = (config.AS_OF, *(dt.date(year, 12, 31) for year in range(2026, 2032)))


def dated_views(spark: SparkSession, table_dir: str) -> Callable[[dt.date], DataFrame]:
    """The default view as it would stand on a given date, if nothing is replaced.

    Devices are joined and costed once; only flags, stages and scores depend on the date.
    """
    costed = fleet_plan.saved_devices(spark, table_dir)
    held = register(spark, table_dir)

    def at(day: dt.date) -> DataFrame:
        rules = replace(config.DEFAULT_RULES, as_of=day)
        dated = risk.lifecycle_stage(risk.lifecycle_flags(costed, rules))
        return views.exclude_exceptions(fleet_plan.score_fleet(dated, rules), held)

    return at


def deferral_outlook(spark: SparkSession, table_dir: str) -> DataFrame:
    """How risk grows year by year if nothing is replaced."""
    view_at = dated_views(spark, table_dir)

    def figures(day: dt.date) -> DataFrame:
        return view_at(day).agg(
            F.count(F.lit(1)).alias("devices"),
            F.count_if("is_past_eos").alias("past_eos_count"),
            F.count_if("is_past_eol").alias("past_eol_count"),
            F.count_if(F.col("risk_tier") == "Critical").alias("critical_count"),
            sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
            sum_or_zero(F.when(F.col("is_past_eol"), F.col("total_cost"))).alias("past_eol_cost"),
        ).select(F.lit(day).alias("as_of"), "*")

    return reduce(DataFrame.union, map(figures, OUTLOOK_DATES))


DEFERRAL_OUTLOOK_SQL = "\nUNION ALL\n".join(
    "("
    + with_view(
        """SELECT DATE '2026-02-28' AS as_of, count(*) AS devices, count(*) FILTER (WHERE is_past_eos) AS past_eos_count,
  count(*) FILTER (WHERE is_past_eol) AS past_eol_count, count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
  coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure,
  coalesce(sum(total_cost) FILTER (WHERE is_past_eol), 0.0) AS past_eol_cost FROM view"""
    ).replace("DATE '2026-02-28'", f"DATE '{day}'")
    + ")"
    for day in OUTLOOK_DATES
)

ROADMAP_DATES = {2026: config.AS_OF} | {year: dt.date(year - 1, 12, 31) for year in range(2027, 2032)}


def refresh_roadmap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which devices to refresh in each year from 2026 to 2031, with ten million dollars a year.

    Each year's plan sees the fleet as it will have aged by then, without the devices chosen
    before. The selections and the totals of each year are written to a new job folder.
    """
    return budget.refresh_roadmap(dated_views(spark, table_dir), ROADMAP_DATES, job_dir(spark, "refresh_roadmap"))


def _roadmap_sql() -> str:
    years, earlier = [], ""
    for year, day in ROADMAP_DATES.items():
        plan = plan_ctes(where=earlier).replace("DATE '2026-02-28'", f"DATE '{day}'")
        years.append(f"y{year} AS MATERIALIZED ({plan}\nSELECT {year} AS plan_year, * FROM plan)")
        earlier += f" AND device_id NOT IN (SELECT device_id FROM y{year})"
    rows = " UNION ALL ".join(
        f"SELECT plan_year, selection_rank, device_id, hostname, state, total_cost, risk_cost_exposure FROM y{year}"
        for year in ROADMAP_DATES
    )
    return "WITH " + ",\n".join(years) + f"\n{rows}"


REFRESH_ROADMAP_SQL = _roadmap_sql()


def replacement_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """What to buy for the budget plan, and which replacement models are past end of sale themselves."""
    return budget.replacement_order(default_view(spark, table_dir), read_table(spark, table_dir, "model_catalog"))


REPLACEMENT_ORDER_SQL = (
    plan_ctes(
        columns="".join(f", {c}" for c in budget.ORDER_COLUMNS),
        ties=", replacement_model NULLS LAST, labor_cost NULLS LAST",
    )
    + f""",
lines AS (
  SELECT device_type, replacement_model, count(*) AS quantity,
    sum(coalesce(device_cost, 0) + coalesce(material_cost, 0) + coalesce(tax_oh, 0)) AS hardware_cost,
    sum(coalesce(labor_cost, 0)) AS labor_cost
  FROM taken GROUP BY ALL),
ends AS (
  SELECT m.replacement_model, max({catalog_date_sql("eos")}) AS eos
  FROM (SELECT DISTINCT replacement_model FROM lines) m
  LEFT JOIN cat e ON e.exact_key = upper(regexp_replace(m.replacement_model, '^\\s+|\\s+$', '', 'g'))
  LEFT JOIN cat_fallback f ON f.strip_key = {strip_suffix_sql("m.replacement_model")} GROUP BY ALL)
SELECT device_type, l.replacement_model, quantity, hardware_cost, labor_cost, eos AS replacement_eos_date,
  coalesce(eos < DATE '2026-02-28', false) AS is_past_eos
FROM lines l LEFT JOIN ends n ON l.replacement_model = n.replacement_model"""
)

MONEY_KPIS = ("total_cost", "total_exposure", "critical_cost", "past_eol_cost", "avg_cost")


def _dollars(amount: F.Column) -> F.Column:
    return F.concat(F.lit("$"), F.format_number(round_half_even(amount, 0), 0))


def _millions(amount: F.Column) -> F.Column:
    return F.format_string("$%.1fM", round_half_even(amount / 1_000_000, 1))


def headline_brief(spark: SparkSession, table_dir: str) -> DataFrame:
    """The headline figures as text for a slide or a mail."""
    view = default_view(spark, table_dir)

    def figures(kpis: DataFrame, names: list[str]) -> DataFrame:
        def shown(name: str) -> F.Column:
            value = F.col(name)
            if name in MONEY_KPIS:
                return _dollars(value)
            return F.format_string("%.1f%%", value) if name.endswith("_pct") else F.format_number(value, 0)

        items = [
            F.struct(F.lit(n).alias("item"), F.when(F.col(n).isNull(), "\u2014").otherwise(shown(n)).alias("value"))
            for n in names
        ]
        return kpis.select(F.inline(F.array(*items))).select(F.lit("fleet").alias("section"), "item", "value")

    fleet_kpis, cost_kpis = reports.fleet_kpis(view), reports.cost_kpis(view)
    cost = F.col("type_total_cost")
    types = reports.cost_by_type_tier(view).select("device_type", "type_total_cost").distinct().select(
        F.lit("device_type").alias("section"),
        F.col("device_type").alias("item"),
        F.when(cost >= 1_000_000, _millions(cost)).otherwise(_dollars(cost)).alias("value"),
    )
    years = reports.capital_projection(view).where("level = 'year'").select(
        F.lit("eol_year").alias("section"), F.col("eol_year").cast("string").alias("item"), _millions(F.col("total_cost")).alias("value")
    )
    more = [n for n in cost_kpis.columns if n not in fleet_kpis.columns]
    return figures(fleet_kpis, fleet_kpis.columns).union(figures(cost_kpis, more)).union(types).union(years)


def _headline_sql() -> str:
    dollars = "'$' || format('{{:,}}', CAST(round_even({0}, 0) AS BIGINT))".format
    millions = "'$' || format('{{:.1f}}', round_even({0} / 1000000.0, 1)) || 'M'".format
    counts = ["devices", "critical_count", "high_count", "past_eol_count", "past_eos_count", "no_lifecycle_count", "no_support_count"]
    shown = [(n, FLEET_KPIS_SQL, f"format('{{:,}}', {n})") for n in counts]
    shown += [(n, FLEET_KPIS_SQL, f"format('{{:.1f}}%', {n})") for n in ("no_lifecycle_pct", "no_support_pct")]
    shown += [(n, COST_KPIS_SQL, dollars(n)) for n in MONEY_KPIS] + [("exposure_pct", COST_KPIS_SQL, "format('{:.1f}%', exposure_pct)")]
    rows = [f"SELECT 'fleet' AS section, '{n}' AS item, coalesce({text}, '\u2014') AS value FROM ({sql})" for n, sql, text in shown]
    rows.append(
        f"""SELECT DISTINCT 'device_type', device_type, CASE WHEN type_total_cost >= 1000000 THEN {millions("type_total_cost")}
            ELSE {dollars("type_total_cost")} END FROM ({COST_BY_TYPE_TIER_SQL})"""
    )
    rows.append(
        f"SELECT 'eol_year', CAST(eol_year AS VARCHAR), {millions('total_cost')} FROM ({CAPITAL_PROJECTION_SQL}) WHERE level = 'year'"
    )
    return "\nUNION ALL\n".join(rows)


HEADLINE_BRIEF_SQL = _headline_sql()
