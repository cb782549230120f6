"""Jobs exposing each step of the fleet build on its own, with SQL statements of each.

They let a data team inspect one stage (a conformed feed, the dedup winners, the
catalog join) over the real exports without running the whole build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions import text
from fleetrisk.operators import conform, enrich, risk
from fleetrisk.plans import fleet as fleet_plan
from fleetrisk.plans.fleet_sql import FLEET_CTES, device_type_sql, model_list_sql, with_fleet
from fleetrisk.session import job_dir
from fleetrisk.sources.tables import read_table, read_tables
from fleetrisk.schemas import FEED_TABLES

_STD = ", ".join(conform.STANDARD)


def with_feeds(select: str) -> str:
    return f"WITH {FLEET_CTES}\n{select}"


def _with_report(rows: DataFrame, job: str, counters: dict[str, Column]) -> DataFrame:
    """Saves a step's rows and its audit counters (metric, value) in a new job folder; returns the rows."""
    out = job_dir(rows.sparkSession, job)
    rows.write.parquet(f"{out}/rows")
    saved = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/rows")
    counted = saved.agg(*(counter.alias(metric) for metric, counter in counters.items()))
    counted.unpivot([], list(counters), "metric", "value").write.parquet(f"{out}/counters")
    return saved


def conform_wired(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform.conform_wired(read_table(spark, table_dir, "wired_inventory"))


CONFORM_WIRED_SQL = with_feeds(f"SELECT {_STD} FROM conf_wired")


def conform_wireless(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform.conform_wireless(read_table(spark, table_dir, "wireless_inventory"))


CONFORM_WIRELESS_SQL = with_feeds(f"SELECT {_STD} FROM conf_wireless")


def conform_access_points(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform.conform_access_points(read_table(spark, table_dir, "ap_inventory"))


CONFORM_ACCESS_POINTS_SQL = with_feeds(f"SELECT {_STD} FROM conf_aps")


def conform_controllers(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform.conform_controllers(read_table(spark, table_dir, "controller_inventory"))


CONFORM_CONTROLLERS_SQL = with_feeds(f"SELECT {_STD} FROM conf_controllers")


def union_feeds(spark: SparkSession, table_dir: str) -> DataFrame:
    return conform.union_feeds(conform.conformed_feeds(read_tables(spark, table_dir, FEED_TABLES)))


UNION_FEEDS_SQL = with_feeds(f"SELECT {_STD} FROM unioned")


def dedup_by_priority(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per hostname; reports how many rows that removed."""
    before = union_feeds(spark, table_dir).count()
    rows = fleet_plan.deduplicated_devices(read_tables(spark, table_dir, FEED_TABLES))
    return _with_report(rows, "dedup_by_priority", {"deduped_by_hostname": F.lit(before) - F.count(F.lit(1))})


DEDUP_BY_PRIORITY_SQL = with_feeds("SELECT * FROM dedup")


def _feed_text(spark: SparkSession, table_dir: str, columns: dict[str, list[str]]) -> DataFrame:
    parts = [
        read_table(spark, table_dir, t).select(F.col(c).alias("value"))
        for t, cols in columns.items()
        for c in cols
    ]
    return conform.union_feeds(parts)


_HOST_COLUMNS = {
    "wired_inventory": ["host_name"],
    "wireless_inventory": ["hostname"],
    "ap_inventory": ["name"],
    "controller_inventory": ["device_name"],
}


def derive_host_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Affiliate and site code of every distinct hostname in the four feeds."""
    hosts = _feed_text(spark, table_dir, _HOST_COLUMNS).filter(F.col("value").isNotNull()).distinct()
    return hosts.select(
        F.col("value").alias("hostname"),
        text.affiliate_code("value").alias("affiliate_code"),
        text.site_code("value").alias("site_code"),
    )


DERIVE_HOST_CODES_SQL = with_feeds(
    """SELECT hostname,
         CASE WHEN length(k) >= 2 THEN substr(k, 1, 2) END AS affiliate_code,
         CASE WHEN length(k) >= 5 THEN substr(k, 3, 3) END AS site_code
       FROM (SELECT hostname, upper(regexp_replace(hostname, '^\\s+|\\s+$', '', 'g')) AS k FROM (
         SELECT host_name AS hostname FROM wired_inventory UNION SELECT hostname FROM wireless_inventory
         UNION SELECT name FROM ap_inventory UNION SELECT device_name FROM controller_inventory)
       WHERE hostname IS NOT NULL)"""
)


def derive_uptime_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parsed days of every distinct uptime text of the wired and wireless feeds."""
    texts = _feed_text(spark, table_dir, {"wired_inventory": ["uptime"], "wireless_inventory": ["up_time"]})
    distinct = texts.filter(F.col("value").isNotNull()).distinct()
    return distinct.select(F.col("value").alias("uptime_text"), text.uptime_days("value").alias("uptime_days"))


DERIVE_UPTIME_DAYS_SQL = with_feeds(
    """SELECT t AS uptime_text,
         CASE WHEN regexp_extract(t, '^(\\d+)(?:d|\\s*day)', 1) <> ''
              THEN TRY_CAST(regexp_extract(t, '^(\\d+)(?:d|\\s*day)', 1) AS DOUBLE) END AS uptime_days
       FROM (SELECT uptime AS t FROM wired_inventory UNION SELECT up_time FROM wireless_inventory)
       WHERE t IS NOT NULL"""
)


def clean_model_list(spark: SparkSession, table_dir: str) -> DataFrame:
    """First model of every distinct platform text of the wireless feed (null once)."""
    distinct = read_table(spark, table_dir, "wireless_inventory").select("platform_id").distinct()
    return distinct.select("platform_id", text.clean_model_list("platform_id").alias("model"))


CLEAN_MODEL_LIST_SQL = with_feeds(
    f"""SELECT platform_id, {model_list_sql('platform_id')} AS model
       FROM (SELECT DISTINCT platform_id FROM wireless_inventory)"""
)

_MODEL_COLUMNS = {
    "wired_inventory": ["device_model"],
    "wireless_inventory": ["platform_id"],
    "ap_inventory": ["model"],
    "controller_inventory": ["manufacturer_part_number"],
    "model_catalog": ["model"],
}


def strip_model_suffix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Catalog fallback key of every distinct model text in the feeds and the catalog."""
    models = _feed_text(spark, table_dir, _MODEL_COLUMNS).filter(F.col("value").isNotNull()).distinct()
    return models.select(
        F.col("value").alias("model_text"), text.strip_model_suffix("value").alias("stripped_key")
    )


STRIP_MODEL_SUFFIX_SQL = with_feeds(
    """SELECT m AS model_text,
         regexp_replace(regexp_replace(upper(regexp_replace(m, '^\\s+|\\s+$', '', 'g')),
           '[/-](K9|K9M|K8|B|E|I|T|L|S|D)$', ''), '^\\s+|\\s+$', '', 'g') AS stripped_key
       FROM (SELECT device_model AS m FROM wired_inventory UNION SELECT platform_id FROM wireless_inventory
             UNION SELECT model FROM ap_inventory UNION SELECT manufacturer_part_number FROM controller_inventory
             UNION SELECT model FROM model_catalog)
       WHERE m IS NOT NULL"""
)


def normalize_device_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Canonical type of every distinct raw type (wired types, wireless families, feed constants)."""
    raw = _feed_text(spark, table_dir, {"wired_inventory": ["device_type"], "wireless_inventory": ["family"]})
    consts = spark.createDataFrame([("Unified AP",), ("Wireless Controller",)], "value string")
    distinct = raw.unionByName(consts).distinct()
    return distinct.select(
        F.col("value").alias("raw_device_type"), text.normalize_device_type("value").alias("device_type")
    )


NORMALIZE_DEVICE_TYPE_SQL = with_feeds(
    f"""SELECT raw AS raw_device_type, {device_type_sql('raw')} AS device_type FROM (
         SELECT DISTINCT raw FROM (
           SELECT device_type AS raw FROM wired_inventory UNION ALL SELECT family FROM wireless_inventory
           UNION ALL SELECT 'Unified AP' UNION ALL SELECT 'Wireless Controller'))"""
)


def exclude_closed_sites(spark: SparkSession, table_dir: str) -> DataFrame:
    """Devices at open sites; reports how many devices that excluded."""
    tabs = read_tables(spark, table_dir, FEED_TABLES + ("closed_sites",))
    coded = enrich.add_host_codes(fleet_plan.deduplicated_devices(tabs))
    rows = enrich.exclude_closed_sites(coded, tabs["closed_sites"])
    return _with_report(rows, "exclude_closed_sites", {"decom_excluded": F.lit(coded.count()) - F.count(F.lit(1))})


EXCLUDE_CLOSED_SITES_SQL = with_feeds("SELECT * FROM open_sites")


def dedup_site_addresses(spark: SparkSession, table_dir: str) -> DataFrame:
    return enrich.site_address_dim(read_table(spark, table_dir, "site_addresses")).select(
        "site_key", *enrich.ADDRESS_COLUMNS
    )


DEDUP_SITE_ADDRESSES_SQL = with_feeds("SELECT * FROM addr")


def _located(spark: SparkSession, table_dir: str) -> tuple[DataFrame, dict]:
    tabs = read_tables(spark, table_dir)
    return fleet_plan.located_devices(fleet_plan.deduplicated_devices(tabs), tabs), tabs


def join_site_address(spark: SparkSession, table_dir: str) -> DataFrame:
    tabs = read_tables(spark, table_dir)
    coded = enrich.add_host_codes(fleet_plan.deduplicated_devices(tabs))
    open_sites = enrich.exclude_closed_sites(coded, tabs["closed_sites"])
    rows = enrich.join_site_address(open_sites, tabs["site_addresses"])
    matched = F.col("site_name").isNotNull()
    return _with_report(
        rows,
        "join_site_address",
        {"site_join_matched": F.count_if(matched), "site_join_no_match": F.count_if(~matched)},
    )


JOIN_SITE_ADDRESS_SQL = with_feeds(
    """SELECT o.*, a.site_name, a.street_address, a.city, a.state, a.zip FROM open_sites o
       LEFT JOIN addr a ON a.site_key = upper(regexp_replace(o.site_code, '^\\s+|\\s+$', '', 'g'))"""
)


def join_site_location(spark: SparkSession, table_dir: str) -> DataFrame:
    available = F.count_if(F.col("latitude").isNotNull())
    return _with_report(_located(spark, table_dir)[0], "join_site_location", {"lat_lon_available": available})


JOIN_SITE_LOCATION_SQL = with_feeds("SELECT * FROM located")


def join_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    located, tabs = _located(spark, table_dir)
    rows = enrich.join_catalog(located, tabs["model_catalog"], with_match_flag=True)
    counters = {
        "model_join_matched": F.count_if("_catalog_matched"),
        "model_join_no_match": F.count_if(~F.col("_catalog_matched")),
    }
    return _with_report(rows, "join_catalog", counters).drop("_catalog_matched")


JOIN_CATALOG_SQL = with_feeds("SELECT * EXCLUDE (catalog_matched) FROM catalogued")


def _costed(spark: SparkSession, table_dir: str) -> DataFrame:
    located, tabs = _located(spark, table_dir)
    return risk.fill_costs(enrich.join_catalog(located, tabs["model_catalog"]))


def fill_costs(spark: SparkSession, table_dir: str) -> DataFrame:
    return _costed(spark, table_dir)


FILL_COSTS_SQL = with_feeds("SELECT * FROM totalled")


def lifecycle_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    return risk.lifecycle_flags(_costed(spark, table_dir))


LIFECYCLE_FLAGS_SQL = with_feeds("SELECT * FROM flagged")


def lifecycle_stage(spark: SparkSession, table_dir: str) -> DataFrame:
    staged = risk.lifecycle_stage(risk.lifecycle_flags(_costed(spark, table_dir)))
    return staged.select("device_id", "hostname", "lifecycle_stage")


LIFECYCLE_STAGE_SQL = with_feeds("SELECT device_id, hostname, lifecycle_stage FROM staged")


def risk_score(spark: SparkSession, table_dir: str) -> DataFrame:
    scored = risk.risk_score(risk.lifecycle_flags(_costed(spark, table_dir)))
    return scored.select("device_id", "hostname", "risk_score", "risk_tier")


RISK_SCORE_SQL = with_fleet("SELECT device_id, hostname, risk_score, risk_tier FROM fleet")


def risk_exposure(spark: SparkSession, table_dir: str) -> DataFrame:
    fleet = fleet_plan.load_fleet(spark, table_dir)
    return fleet.select("device_id", "hostname", "total_cost", "risk_score", "risk_cost_exposure")


RISK_EXPOSURE_SQL = with_fleet(
    "SELECT device_id, hostname, total_cost, risk_score, risk_cost_exposure FROM fleet"
)


def audit_duplicate_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    fleet = fleet_plan.load_fleet(spark, table_dir)
    return fleet.agg((F.count(F.lit(1)) - F.count_distinct("device_id")).alias("duplicate_device_ids"))


AUDIT_DUPLICATE_IDS_SQL = with_fleet(
    "SELECT count(*) - count(DISTINCT device_id) AS duplicate_device_ids FROM fleet"
)


def build_fleet(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the fleet build job (fleet table and quality report written under the shared
    folder, replaced whole on a rerun) and return the written fleet table."""
    out = fleet_plan.fleet_build_dir(spark, table_dir)
    written = fleet_plan.run_fleet_build(spark, read_tables(spark, table_dir), out)
    return spark.read.parquet(written.fleet_path)


BUILD_FLEET_SQL = with_fleet("SELECT * FROM fleet")


def fleet_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 24 audit counters of a fleet build over ``table_dir``."""
    return fleet_plan.quality_report(read_tables(spark, table_dir))


FLEET_QUALITY_REPORT_SQL = with_feeds(
    """, counts AS (
  SELECT
    (SELECT count(*) FROM wired_inventory) AS na_raw_rows,
    (SELECT count(*) FROM wireless_inventory) AS catctr_raw_rows,
    (SELECT count(*) FROM ap_inventory) AS prime_ap_rows,
    (SELECT count(*) FROM controller_inventory) AS prime_wlc_rows,
    (SELECT count(*) FROM wired_inventory WHERE NOT coalesce(lower(regexp_replace(device_status, '^\\s+|\\s+$', '', 'g')) = 'active', false)) AS na_inactive_excluded,
    (SELECT count(*) FROM wired_inventory WHERE coalesce(lower(regexp_replace(device_status, '^\\s+|\\s+$', '', 'g')) = 'active', false)
       AND coalesce(lower(regexp_replace(device_type, '^\\s+|\\s+$', '', 'g')) = 'wireless controller', false)) AS na_wireless_ctrl_excluded,
    (SELECT count(*) FROM conf_wired) AS na_active_kept,
    (SELECT count(*) FROM wireless_inventory WHERE NOT coalesce(lower(regexp_replace(family, '^\\s+|\\s+$', '', 'g')) IN ('unified ap', 'wireless controller'), false)) AS catctr_non_ap_wlc_excluded,
    (SELECT count(*) FROM wireless_inventory WHERE coalesce(lower(regexp_replace(family, '^\\s+|\\s+$', '', 'g')) IN ('unified ap', 'wireless controller'), false)) - (SELECT count(*) FROM conf_wireless) AS catctr_unreachable_excluded,
    (SELECT count(*) FROM conf_wireless) AS catctr_ap_wlc_kept,
    (SELECT count(*) FROM conf_aps) AS prime_ap_kept,
    (SELECT count(*) FROM controller_inventory) - (SELECT count(*) FROM conf_controllers) AS prime_wlc_unreachable_excluded,
    (SELECT count(*) FROM conf_controllers) AS prime_wlc_kept,
    (SELECT count(*) FROM unioned) AS combined_pre_dedup,
    (SELECT count(*) FROM unioned) - (SELECT count(*) FROM dedup) AS deduped_by_hostname,
    (SELECT count(*) FROM dedup) AS combined_pre_decom,
    (SELECT count(*) FROM dedup) - (SELECT count(*) FROM open_sites) AS decom_excluded,
    (SELECT count(*) FROM located WHERE site_name IS NOT NULL) AS site_join_matched,
    (SELECT count(*) FROM located WHERE site_name IS NULL) AS site_join_no_match,
    (SELECT count(*) FROM located WHERE latitude IS NOT NULL) AS lat_lon_available,
    (SELECT count(*) FROM catalogued WHERE catalog_matched) AS model_join_matched,
    (SELECT count(*) FROM catalogued WHERE NOT catalog_matched) AS model_join_no_match,
    (SELECT count(*) - count(DISTINCT device_id) FROM fleet) AS duplicate_device_ids,
    (SELECT count(*) FROM fleet) AS final_device_count
)
SELECT metric, CAST(value AS BIGINT) AS value FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME metric VALUE value)"""
)
