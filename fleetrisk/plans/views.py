"""Jobs that read the input folder and return the fleet or one of its views.

Each job takes ``(spark, table_dir)`` and returns a DataFrame over the saved devices of
that folder, of which only the columns that the job needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators import views
from fleetrisk.plans.fleet import saved_fleet
from fleetrisk.plans.fleet_sql import with_fleet, with_view
from fleetrisk.sources.tables import read_optional_table


def fleet(spark: SparkSession, table_dir: str) -> DataFrame:
    return saved_fleet(spark, table_dir)


def register(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored exception register; an absent register reads as empty."""
    return read_optional_table(spark, table_dir, "exception_register")


def default_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fleet without devices holding an approved exception."""
    return views.exclude_exceptions(fleet(spark, table_dir), register(spark, table_dir))


def planning_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The default view with the columns that clustering, budgets, predictions and anomaly scores use."""
    return views.exclude_exceptions(saved_fleet(spark, table_dir, planning=True), register(spark, table_dir))


def exclude_exceptions(spark: SparkSession, table_dir: str) -> DataFrame:
    return default_view(spark, table_dir)


EXCLUDE_EXCEPTIONS_SQL = with_view("SELECT * FROM view")


def flag_exceptions(spark: SparkSession, table_dir: str) -> DataFrame:
    return views.flag_exceptions(fleet(spark, table_dir), register(spark, table_dir))


FLAG_EXCEPTIONS_SQL = with_fleet(
    """SELECT f.*, EXISTS (SELECT 1 FROM exception_register r WHERE r.device_id = f.device_id)
       AS is_exception FROM fleet f"""
)

# Facet selection of the sample filtered view: two states, the two top tiers, and
# devices that are supported or have no support level.
SAMPLE_FACETS = {
    "state": ["GA", "TN"],
    "risk_tier": ["Critical", "High"],
    "support_level": ["Not Available", "Supported"],
}


def filter_facets(spark: SparkSession, table_dir: str) -> DataFrame:
    return views.filter_facets(default_view(spark, table_dir), **SAMPLE_FACETS)


FILTER_FACETS_SQL = with_view(
    """SELECT * FROM view WHERE state IN ('GA', 'TN') AND risk_tier IN ('Critical', 'High')
       AND (support_level IN ('Supported') OR support_level IS NULL)"""
)

# Sample search: two model families, matched anywhere in hostname or model.
SAMPLE_SEARCH = "kx24|wc98"


def search_devices(spark: SparkSession, table_dir: str) -> DataFrame:
    hits = views.search_devices(default_view(spark, table_dir), SAMPLE_SEARCH)
    return hits.select("device_id", "hostname", "model", "device_type", "risk_tier")


SEARCH_DEVICES_SQL = with_view(
    """SELECT device_id, hostname, model, device_type, risk_tier FROM view
       WHERE coalesce(regexp_matches(hostname, '(?i)kx24|wc98'), false)
          OR coalesce(regexp_matches(model, '(?i)kx24|wc98'), false)"""
)


def facet_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return views.facet_values(fleet(spark, table_dir))


FACET_VALUES_SQL = with_fleet(
    """SELECT DISTINCT facet, value FROM (
         SELECT 'state' AS facet, state AS value FROM fleet
         UNION ALL SELECT 'county', county FROM fleet
         UNION ALL SELECT 'device_type', device_type FROM fleet
         UNION ALL SELECT 'source', source FROM fleet
         UNION ALL SELECT 'risk_tier', risk_tier FROM fleet
         UNION ALL SELECT 'lifecycle_stage', lifecycle_stage FROM fleet
         UNION ALL SELECT 'support_level', support_level FROM fleet
         UNION ALL SELECT 'support_level', 'Not Available'
       ) WHERE value IS NOT NULL"""
)


def split_by_lifecycle_data(spark: SparkSession, table_dir: str) -> DataFrame:
    return views.split_by_lifecycle_data(default_view(spark, table_dir))


SPLIT_BY_LIFECYCLE_DATA_SQL = with_view(
    """SELECT device_id, hostname, (eos_date IS NOT NULL OR eol_date IS NOT NULL) AS has_lifecycle_data
       FROM view"""
)


def inventory_listing(spark: SparkSession, table_dir: str) -> DataFrame:
    return views.inventory_listing(default_view(spark, table_dir))


def _days_text(c: str) -> str:
    return (
        f"CASE WHEN {c} < 0 THEN CAST(abs({c}) AS VARCHAR) || ' days ago' "
        f"WHEN {c} IS NOT NULL THEN 'in ' || CAST({c} AS VARCHAR) || ' days' ELSE '—' END"
    )


INVENTORY_LISTING_SQL = with_view(
    f"""SELECT hostname, device_type, model, serial_number, state, county, site_name, source,
         software_version, strftime(eos_date, '%Y-%m-%d') AS eos_date,
         strftime(eol_date, '%Y-%m-%d') AS eol_date, {_days_text('days_to_eos')} AS days_to_eos,
         {_days_text('days_to_eol')} AS days_to_eol, lifecycle_stage,
         CASE WHEN risk_score IS NULL THEN '—' ELSE format('{{:.1f}}', risk_score) END AS risk_score,
         risk_tier,
         CASE WHEN total_cost IS NULL THEN '—'
              ELSE '$' || format('{{:,}}', CAST(round_even(total_cost, 0) AS BIGINT)) END AS total_cost,
         support_level
       FROM view"""
)
