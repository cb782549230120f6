"""Report jobs over the default view, each with its statement in plain SQL.

A job takes ``(spark, table_dir)`` and returns the report as a lazy DataFrame. The
``*_SQL`` constants state the same reports in SQL (DuckDB dialect) over the input
tables, as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators import reports
from fleetrisk.plans.fleet_sql import MEAN_SCORE_1DP, with_view
from fleetrisk.plans.views import default_view

_PCT = "CASE WHEN {w} = 0 THEN 0.0 ELSE CAST({p} AS DOUBLE) * 100.0::DOUBLE / CAST({w} AS DOUBLE) END"


def _pct(p: str, w: str) -> str:
    return _PCT.format(p=p, w=w)


def fleet_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.fleet_kpis(default_view(spark, table_dir))


FLEET_KPIS_SQL = with_view(
    f"""SELECT devices, critical_count, high_count, past_eol_count, past_eos_count, total_cost,
         total_exposure, no_lifecycle_count, {_pct('no_lifecycle_count', 'devices')} AS no_lifecycle_pct,
         no_support_count, {_pct('no_support_count', 'devices')} AS no_support_pct
       FROM (SELECT count(*) AS devices,
         count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
         count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
         count(*) FILTER (WHERE is_past_eol) AS past_eol_count,
         count(*) FILTER (WHERE is_past_eos) AS past_eos_count,
         coalesce(sum(total_cost), 0.0) AS total_cost,
         coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure,
         count(*) FILTER (WHERE eos_date IS NULL AND eol_date IS NULL) AS no_lifecycle_count,
         count(*) FILTER (WHERE support_level IS NULL) AS no_support_count
       FROM view)"""
)


def coverage_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.coverage_summary(default_view(spark, table_dir))


COVERAGE_SUMMARY_SQL = with_view(
    f"""SELECT count(*) AS devices, count(DISTINCT model) AS distinct_models,
         count(DISTINCT site_name) AS distinct_site_names, count(DISTINCT state) AS distinct_states,
         {_pct('count(latitude)', 'count(*)')} AS pct_with_latitude
       FROM view"""
)


def approx_coverage_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.approx_coverage_summary(default_view(spark, table_dir))


def tier_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.tier_distribution(default_view(spark, table_dir))


TIER_DISTRIBUTION_SQL = with_view(
    f"""SELECT risk_tier,
         CAST(CASE risk_tier WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
              WHEN 'Low' THEN 4 END AS INTEGER) AS tier_order,
         count(*) AS devices, {_pct('count(*)', '(SELECT count(*) FROM view)')} AS share_pct
       FROM view GROUP BY risk_tier"""
)


def stage_bucket_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.stage_bucket_distribution(default_view(spark, table_dir))


def _bucket_sql(unknown: str) -> str:
    return (
        "CASE lifecycle_stage WHEN 'Critical - Past EoL' THEN 'Critical' "
        f"WHEN 'Unknown - No Lifecycle Data' THEN '{unknown}' ELSE 'At Risk' END"
    )


STAGE_BUCKET_DISTRIBUTION_SQL = with_view(
    f"""SELECT bucket, CAST(CASE bucket WHEN 'Critical' THEN 1 WHEN 'At Risk' THEN 2 ELSE 3 END AS INTEGER)
         AS bucket_order, count(*) AS devices
       FROM (SELECT {_bucket_sql('Unknown')} AS bucket FROM view) GROUP BY bucket"""
)


def state_priority_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.state_priority_matrix(default_view(spark, table_dir))


STATE_PRIORITY_MATRIX_SQL = with_view(
    """, per AS (
         SELECT state, avg(risk_score) AS avg_risk_score, coalesce(sum(total_cost), 0.0) AS total_cost,
           count(*) AS devices, count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
           coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure
         FROM view WHERE state IS NOT NULL GROUP BY state)
       SELECT per.*, coalesce(avg_risk_score >= m.ms AND total_cost >= m.mc, false) AS is_priority
       FROM per, (SELECT median(avg_risk_score) AS ms, median(total_cost) AS mc FROM per) m"""
)


def type_by_tier(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.type_by_tier(default_view(spark, table_dir))


TYPE_BY_TIER_SQL = with_view(
    """SELECT device_type, risk_tier, count(*) AS devices,
         CAST(sum(count(*)) OVER (PARTITION BY device_type) AS BIGINT) AS type_total
       FROM view GROUP BY device_type, risk_tier"""
)


def support_by_tier(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.support_by_tier(default_view(spark, table_dir))


SUPPORT_BY_TIER_SQL = with_view(
    """SELECT support_level, risk_tier, count(*) AS devices,
         CAST(sum(count(*)) OVER (PARTITION BY support_level) AS BIGINT) AS level_total
       FROM (SELECT coalesce(support_level, 'Not Available') AS support_level, risk_tier FROM view)
       GROUP BY support_level, risk_tier"""
)


def state_risk_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.state_risk_summary(default_view(spark, table_dir))


STATE_RISK_SUMMARY_SQL = with_view(
    """SELECT state, count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count, count(*) AS devices,
         avg(risk_score) AS avg_risk_score, coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure
       FROM view WHERE state IS NOT NULL GROUP BY state"""
)


def county_risk_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.county_risk_summary(default_view(spark, table_dir))


COUNTY_RISK_SUMMARY_SQL = with_view(
    f"""SELECT state, county, count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
         count(*) AS devices, {MEAN_SCORE_1DP} AS avg_risk_score,
         coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure
       FROM view WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY state, county
       ORDER BY critical_count DESC, state, county"""
)


def device_type_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.device_type_summary(default_view(spark, table_dir))


DEVICE_TYPE_SUMMARY_SQL = with_view(
    f"""SELECT device_type, count(*) AS devices,
         count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
         count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
         count(*) FILTER (WHERE is_past_eol) AS past_eol_count,
         count(*) FILTER (WHERE is_past_eos) AS past_eos_count,
         {MEAN_SCORE_1DP} AS avg_risk_score,
         coalesce(sum(total_cost), 0.0) AS total_cost
       FROM view GROUP BY device_type ORDER BY critical_count DESC, device_type"""
)


def lifecycle_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.lifecycle_kpis(default_view(spark, table_dir))


LIFECYCLE_KPIS_SQL = with_view(
    f"""SELECT devices, with_dates, devices - with_dates AS without_dates, past_eol_count, past_eos_count,
         {_pct('past_eol_count', 'devices')} AS past_eol_pct, {_pct('past_eos_count', 'devices')} AS past_eos_pct
       FROM (SELECT count(*) AS devices,
         count(*) FILTER (WHERE eos_date IS NOT NULL OR eol_date IS NOT NULL) AS with_dates,
         count(*) FILTER (WHERE is_past_eol) AS past_eol_count,
         count(*) FILTER (WHERE is_past_eos) AS past_eos_count FROM view)"""
)


def eol_wave(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.eol_wave(default_view(spark, table_dir))


EOL_WAVE_SQL = with_view(
    """SELECT CAST(year(eol_date) AS INTEGER) AS eol_year, device_type, count(*) AS devices,
         coalesce(sum(total_cost), 0.0) AS total_cost
       FROM view WHERE eol_date IS NOT NULL GROUP BY ALL"""
)


def eos_wave(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.eos_wave(default_view(spark, table_dir))


EOS_WAVE_SQL = with_view(
    """SELECT CAST(year(eos_date) AS INTEGER) AS eos_year, device_type, count(*) AS devices
       FROM view WHERE eos_date IS NOT NULL GROUP BY ALL"""
)


def risk_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.risk_histogram(default_view(spark, table_dir))


RISK_HISTOGRAM_SQL = with_view(
    """SELECT risk_tier, bin, 2.5::DOUBLE * bin AS bin_low, 2.5::DOUBLE * (bin + 1) AS bin_high,
         count(*) AS devices
       FROM (SELECT risk_tier, CAST(least(floor(risk_score / 2.5::DOUBLE), 39) AS INTEGER) AS bin
             FROM view WHERE risk_score IS NOT NULL)
       GROUP BY risk_tier, bin"""
)

_PROJECTION_ROWS = "FROM view WHERE eol_date > DATE '2026-02-28' AND eol_date <= DATE '2031-12-31'"


def capital_projection(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.capital_projection(default_view(spark, table_dir))


CAPITAL_PROJECTION_SQL = with_view(
    f"""SELECT 'type' AS level, CAST(year(eol_date) AS INTEGER) AS eol_year, device_type,
         coalesce(sum(total_cost), 0.0) AS total_cost, count(*) AS devices
       {_PROJECTION_ROWS} GROUP BY 2, 3
       UNION ALL
       SELECT 'year', CAST(year(eol_date) AS INTEGER), NULL, coalesce(sum(total_cost), 0.0), count(*)
       {_PROJECTION_ROWS} GROUP BY 2
       UNION ALL
       SELECT 'total', NULL, NULL, coalesce(sum(total_cost), 0.0), count(*) {_PROJECTION_ROWS}"""
)


def cumulative_capital(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.cumulative_capital(default_view(spark, table_dir))


CUMULATIVE_CAPITAL_SQL = with_view(
    f""", annual AS (SELECT year(eol_date) AS y, sum(total_cost) AS c {_PROJECTION_ROWS} GROUP BY 1)
       SELECT CAST(y.y AS INTEGER) AS eol_year, coalesce(a.c, 0.0) AS annual_cost,
         sum(coalesce(a.c, 0.0)) OVER (ORDER BY y.y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_cost
       FROM range(2026, 2032) y(y) LEFT JOIN annual a ON a.y = y.y ORDER BY 1"""
)


def projection_detail(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.projection_detail(default_view(spark, table_dir))


PROJECTION_DETAIL_SQL = with_view(
    f"""SELECT device_id, hostname, device_type, model, state, affiliate_code,
         CAST(year(eol_date) AS VARCHAR) AS eol_year, round_even(total_cost, 0) AS total_cost, risk_tier
       {_PROJECTION_ROWS}"""
)


def stage_by_source(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.stage_by_source(default_view(spark, table_dir))


STAGE_BY_SOURCE_SQL = with_view(
    """SELECT source, lifecycle_stage, count(*) AS devices,
         CAST(sum(count(*)) OVER (PARTITION BY source) AS BIGINT) AS source_total
       FROM view GROUP BY source, lifecycle_stage"""
)


def support_by_stage(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.support_by_stage(default_view(spark, table_dir))


SUPPORT_BY_STAGE_SQL = with_view(
    f"""SELECT bucket, support_level, count(*) AS devices,
         CAST(sum(count(*)) OVER (PARTITION BY bucket) AS BIGINT) AS bucket_total
       FROM (SELECT {_bucket_sql('Unknowns')} AS bucket,
               coalesce(support_level, 'Not Available') AS support_level FROM view)
       GROUP BY bucket, support_level"""
)


def cost_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.cost_kpis(default_view(spark, table_dir))


COST_KPIS_SQL = with_view(
    f"""SELECT total_cost, total_exposure, critical_cost, past_eol_cost,
         {_pct('total_exposure', 'total_cost')} AS exposure_pct, avg_cost
       FROM (SELECT coalesce(sum(total_cost), 0.0) AS total_cost,
         coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure,
         coalesce(sum(total_cost) FILTER (WHERE risk_tier = 'Critical'), 0.0) AS critical_cost,
         coalesce(sum(total_cost) FILTER (WHERE is_past_eol), 0.0) AS past_eol_cost,
         avg(total_cost) AS avg_cost FROM view)"""
)


def state_cost_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which states carry the most risk-weighted replacement cost, ranked by exposure."""
    return reports.state_cost_ranking(default_view(spark, table_dir))


STATE_COST_RANKING_SQL = with_view(
    """SELECT *, CAST(row_number() OVER (ORDER BY total_exposure DESC, state) AS INTEGER) AS exposure_rank
       FROM (SELECT state, count(*) AS devices, count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count,
         coalesce(sum(total_cost), 0.0) AS total_cost, coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure,
         avg(risk_score) AS avg_risk_score
       FROM view WHERE state IS NOT NULL GROUP BY state)"""
)


def cost_by_type_tier(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.cost_by_type_tier(default_view(spark, table_dir))


COST_BY_TYPE_TIER_SQL = with_view(
    """SELECT device_type, risk_tier, coalesce(sum(total_cost), 0.0) AS total_cost,
         sum(coalesce(sum(total_cost), 0.0)) OVER (PARTITION BY device_type) AS type_total_cost
       FROM view GROUP BY device_type, risk_tier"""
)


def top_risk_devices(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.top_risk_devices(default_view(spark, table_dir))


TOP_RISK_DEVICES_SQL = with_view(
    """SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, device_id, total_cost) AS INTEGER) AS rank,
         device_id, hostname, device_type, model, state, site_name, lifecycle_stage, risk_score, risk_tier,
         total_cost
       FROM view ORDER BY risk_score DESC, device_id, total_cost LIMIT 10"""
)


def top_at_risk_models(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.top_at_risk_models(default_view(spark, table_dir))


def _first_sql(c: str) -> str:
    return f"arg_min({c}, struct_pack(nh := hostname IS NULL, h := hostname, v := {c})) FILTER (WHERE {c} IS NOT NULL)"


TOP_AT_RISK_MODELS_SQL = with_view(
    f"""SELECT CAST(row_number() OVER (ORDER BY devices DESC, model) AS INTEGER) AS rank, * FROM (
         SELECT model, count(*) AS devices, {MEAN_SCORE_1DP} AS avg_risk_score,
           coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure,
           {_first_sql('eol_date')} AS eol_date, {_first_sql('eos_date')} AS eos_date,
           {_first_sql('replacement_model')} AS replacement_model, {_first_sql('device_cost')} AS device_cost
         FROM view WHERE (is_past_eol OR is_past_eos) AND model IS NOT NULL GROUP BY model)
       ORDER BY devices DESC, model LIMIT 20"""
)


def location_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    return reports.location_coverage(default_view(spark, table_dir))


LOCATION_COVERAGE_SQL = with_view(
    """SELECT count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
         count(*) FILTER (WHERE NOT (latitude IS NOT NULL AND longitude IS NOT NULL)) AS unlocated,
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND risk_tier = 'Critical')
           AS critical_located
       FROM view"""
)
