"""Jobs that hold the fleet against the feeds, the catalog and the register it was built from."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.numeric import sum_or_zero
from fleetrisk.functions.text import strip_model_suffix, trim_ws
from fleetrisk.operators import conform, enrich, risk
from fleetrisk.plans import fleet as fleet_plan
from fleetrisk.plans import steps
from fleetrisk.plans.fleet_sql import catalog_date_sql, strip_suffix_sql, with_fleet, with_view
from fleetrisk.plans.views import default_view, fleet, register
from fleetrisk.session import broadcast_if_small, cut_lineage
from fleetrisk.sources.tables import read_table, read_tables

DEVICE_PREFIX = "^(?:NA|CC|PA|WL)-"


def recover_lifecycle_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lifecycle dates that a feed row dropped as a duplicate would give to devices without any.

    Deduplication keeps one row per hostname. Where the kept row's model is unknown to the
    catalog, another feed may have named the model better.
    """
    undated = (
        fleet(spark, table_dir)
        .where("hostname IS NOT NULL")
        .groupBy("device_id", "hostname", F.col("model").alias("fleet_model"))
        .agg(F.count("eos_date").alias("eos"), F.count("eol_date").alias("eol"))
        .where("eos = 0 AND eol = 0")
        .drop("eos", "eol")
    )
    named = steps.union_feeds(spark, table_dir).where("hostname IS NOT NULL AND model IS NOT NULL")
    # The dates of each model are looked up once, not once per device.
    dates = enrich.join_catalog(named.select("model").distinct(), read_table(spark, table_dir, "model_catalog"))
    dates = dates.where("eos_date IS NOT NULL OR eol_date IS NOT NULL").select("model", "eos_date", "eol_date").distinct()
    return (
        named.select("hostname", "source", "model")
        .join(broadcast_if_small(dates), "model")
        .join(undated, "hostname")
        .select("device_id", "hostname", "fleet_model", "source", "model", "eos_date", "eol_date")
        .distinct()
    )


RECOVER_LIFECYCLE_DATES_SQL = with_fleet(f"""
, undated AS (SELECT device_id, hostname, any_value(model) AS fleet_model FROM fleet WHERE hostname IS NOT NULL
              GROUP BY device_id, hostname HAVING count(eos_date) = 0 AND count(eol_date) = 0),
dated AS (SELECT u.hostname, u.source, u.model, {catalog_date_sql('eos')} AS eos_date, {catalog_date_sql('eol')} AS eol_date
          FROM unioned u
          LEFT JOIN cat e ON e.exact_key = upper(regexp_replace(u.model, '^\\s+|\\s+$', '', 'g'))
          LEFT JOIN cat_fallback f ON f.strip_key = {strip_suffix_sql('u.model')})
SELECT DISTINCT device_id, hostname, fleet_model, source, model, eos_date, eol_date
FROM undated JOIN dated USING (hostname) WHERE eos_date IS NOT NULL OR eol_date IS NOT NULL""")


def _polls(spark: SparkSession, table_dir: str) -> DataFrame:
    """(hostname, polled_at, status, live) of every row of the four feeds, accepted or not."""
    feeds = {
        "wired_inventory": ("host_name", "device_status", conform.wired_active()),
        "wireless_inventory": ("hostname", "reachability_status", conform.wireless_reachable()),
        "ap_inventory": ("name", "status", F.lit(True)),
        "controller_inventory": ("device_name", "reachability", conform.controller_reachable()),
    }
    parts = [
        read_table(spark, table_dir, name).select(
            F.col(host).alias("hostname"), "polled_at", F.col(status).alias("status"), F.coalesce(live, F.lit(False)).alias("live")
        )
        for name, (host, status, live) in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts).where("hostname IS NOT NULL")


def departed_devices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Devices that the fleet counts although their latest poll found them retired or unreachable.

    One accepted poll is enough to enter the fleet. The latest polls of a hostname are those
    with its greatest poll time; the device has departed if none of them is live.
    """
    # Maxima and minima of structs need no list or sort of a hostname's polls.
    latest = F.max(F.struct("polled_at", "live"))
    status = F.min(F.struct(-F.unix_micros("polled_at"), F.col("status").isNull(), F.col("status").alias("status")))
    last = _polls(spark, table_dir).groupBy("hostname").agg(latest.alias("last"), status.alias("said"))
    last = last.where("NOT last.live").select(
        "hostname", F.col("last.polled_at").alias("last_polled_at"), F.col("said.status").alias("last_status")
    )
    devices = fleet(spark, table_dir).where("hostname IS NOT NULL").groupBy("device_id", "hostname").agg(
        sum_or_zero(F.col("total_cost")).alias("total_cost"), sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure")
    )
    return devices.join(last, "hostname").select(
        "device_id", "hostname", "last_polled_at", "last_status", "total_cost", "total_exposure"
    )


DEPARTED_DEVICES_SQL = with_fleet("""
, polls AS (
  SELECT host_name AS hostname, polled_at, device_status AS status,
    lower(regexp_replace(device_status, '^\\s+|\\s+$', '', 'g')) = 'active' AS live FROM wired_inventory
  UNION ALL SELECT hostname, polled_at, reachability_status,
    lower(regexp_replace(reachability_status, '^\\s+|\\s+$', '', 'g')) IN ('reachable', 'ping reachable') FROM wireless_inventory
  UNION ALL SELECT name, polled_at, status, true FROM ap_inventory
  UNION ALL SELECT device_name, polled_at, reachability,
    upper(regexp_replace(reachability, '^\\s+|\\s+$', '', 'g')) = 'REACHABLE' FROM controller_inventory),
latest AS (SELECT hostname, max(polled_at) AS last_polled_at FROM polls GROUP BY hostname),
gone AS (SELECT p.hostname, l.last_polled_at, min(p.status) AS last_status FROM polls p
         JOIN latest l ON p.hostname = l.hostname AND p.polled_at = l.last_polled_at
         GROUP BY ALL HAVING NOT bool_or(coalesce(live, false)))
SELECT device_id, f.hostname, last_polled_at, last_status, coalesce(sum(total_cost), 0.0), coalesce(sum(risk_cost_exposure), 0.0)
FROM fleet f JOIN gone g ON f.hostname = g.hostname GROUP BY ALL""")


def reconcile_exceptions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which approved exceptions no longer take effect, and why.

    A device's id begins with the feed that reports it, so an exception is lost when another
    feed takes over (``renamed``). Otherwise the device's site was closed, its feed rows are
    filtered out, or no feed knows it.
    """
    entries = register(spark, table_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("entries"))
    host = F.when(F.col("device_id").rlike(DEVICE_PREFIX), F.regexp_replace("device_id", DEVICE_PREFIX, ""))
    entries = entries.withColumn("host", host)
    devices = fleet(spark, table_dir)
    exposure = devices.groupBy(F.col("device_id").alias("current_device_id")).agg(
        sum_or_zero(F.col("risk_cost_exposure")).alias("exposure")
    )
    same = exposure.select(F.col("current_device_id").alias("device_id"), F.lit(True).alias("applies"))
    renamed = devices.groupBy(F.col("hostname").alias("host")).agg(F.min("device_id").alias("new_id")).where("host IS NOT NULL")

    # Only hosts of the register are looked for in the feeds.
    wanted = broadcast_if_small(entries.select("host").where("host IS NOT NULL").distinct())

    def known(hosts: DataFrame, name: str) -> DataFrame:
        return hosts.select(F.col("hostname").alias("host")).join(wanted, "host", "left_semi").distinct().withColumn(name, F.lit(True))

    found = (
        entries.join(same, "device_id", "left")
        .join(renamed, "host", "left")
        .join(known(steps.union_feeds(spark, table_dir), "accepted"), "host", "left")
        .join(known(_polls(spark, table_dir), "polled"), "host", "left")
        .withColumn("current_device_id", F.when(F.col("applies"), F.col("device_id")).otherwise(F.col("new_id")))
    )
    status = (
        F.when(F.col("applies"), "applies")
        .when(F.col("new_id").isNotNull(), "renamed")
        .when(F.col("accepted"), "closed_site")
        .when(F.col("polled"), "filtered_out")
        .otherwise("unknown")
    )
    registered = entries.select(F.col("device_id").alias("current_device_id"), F.lit(True).alias("exempt")).dropna()
    return (
        found.join(exposure, "current_device_id", "left")
        .join(registered, "current_device_id", "left")
        .select(
            "device_id",
            status.alias("status"),
            "current_device_id",
            F.coalesce("exempt", F.lit(False)).alias("still_exempt"),
            "entries",
            F.coalesce("exposure", F.lit(0.0)).alias("total_exposure"),
        )
    )


RECONCILE_EXCEPTIONS_SQL = with_fleet("""
, reg AS (SELECT device_id, count(*) AS entries,
            CASE WHEN regexp_matches(device_id, '^(NA|CC|PA|WL)-') THEN substr(device_id, 4) END AS host
          FROM exception_register GROUP BY device_id),
hosts AS (SELECT host_name AS h FROM wired_inventory UNION SELECT hostname FROM wireless_inventory
          UNION SELECT name FROM ap_inventory UNION SELECT device_name FROM controller_inventory),
told AS (SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM fleet f WHERE f.device_id = r.device_id) THEN 'applies'
             WHEN EXISTS (SELECT 1 FROM fleet f WHERE f.hostname = r.host) THEN 'renamed'
             WHEN EXISTS (SELECT 1 FROM dedup d WHERE d.hostname = r.host) THEN 'closed_site'
             WHEN EXISTS (SELECT 1 FROM hosts WHERE h = r.host) THEN 'filtered_out' ELSE 'unknown' END AS status FROM reg r),
now AS (SELECT t.*, CASE status WHEN 'applies' THEN device_id
            WHEN 'renamed' THEN (SELECT min(f.device_id) FROM fleet f WHERE f.hostname = t.host) END AS current FROM told t)
SELECT device_id, status, current, EXISTS (SELECT 1 FROM reg r WHERE r.device_id = n.current), entries,
  coalesce((SELECT sum(risk_cost_exposure) FROM fleet f WHERE f.device_id = n.current), 0.0) FROM now n""")


# The feed rows polled before this moment form the earlier export, the others the later one.
EXPORT_CUT = dt.datetime(2026, 2, 1, tzinfo=dt.UTC)
EARLIER_AS_OF = dt.date(2026, 1, 31)
FEEDS = ("wired_inventory", "wireless_inventory", "ap_inventory", "controller_inventory")
COMPARED = ("source", "model", "serial_number", "software_version", "lifecycle_stage", "risk_tier")


def _export_hosts(tables: dict[str, DataFrame], polled: Column, as_of: dt.date) -> DataFrame:
    """One row per hostname of the fleet built from some feed rows: its values in each compared column."""
    rules = replace(config.DEFAULT_RULES, as_of=as_of)
    tables = tables | {name: tables[name].where(polled) for name in FEEDS}
    located = fleet_plan.located_devices(fleet_plan.deduplicated_devices(tables), tables)
    costed = risk.with_raw_risk(fleet_plan.costed_devices(located, tables["model_catalog"], rules), rules)
    stored = cut_lineage(costed.select("hostname", *COMPARED[:-1], "total_cost", "_raw_risk"))
    scored = risk.scale_risk(stored, stored.agg(F.max("_raw_risk")).first()[0], rules)
    # A hostname has as many rows as the catalog lists its model. In a struct, null is a value too.
    values = [F.sort_array(F.collect_set(F.struct(c))).alias(c) for c in COMPARED]
    return scored.groupBy("hostname").agg(*values, sum_or_zero(F.col("total_cost")).alias("cost"))


def fleet_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Devices that appeared, vanished or changed between the January and the February export.

    Each export gives a fleet of its own, evaluated on its last day. Hostnames are compared as
    they are written, and all rows without one count as one hostname.
    """
    tables = read_tables(spark, table_dir)
    early = F.coalesce(F.col("polled_at") < F.lit(EXPORT_CUT), F.lit(False))
    old = _export_hosts(tables, early, EARLIER_AS_OF).alias("old")
    new = _export_hosts(tables, ~early, config.AS_OF).alias("new")
    added, removed = F.col("old.cost").isNull(), F.col("new.cost").isNull()
    changed = F.concat_ws(", ", *(F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), c) for c in COMPARED))
    return (
        old.join(new, F.col("old.hostname").eqNullSafe(F.col("new.hostname")), "full")
        .select(
            F.coalesce("old.hostname", "new.hostname").alias("hostname"),
            F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
            F.when(~added & ~removed, changed).alias("changed_columns"),
            F.col("old.cost").alias("old_cost"),
            F.col("new.cost").alias("new_cost"),
        )
        .where("changed_columns IS NULL OR changed_columns != ''")
    )


def _export_sql(polled: str, as_of: dt.date) -> str:
    values = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || {c}, ''))) AS {c}" for c in COMPARED)
    sql = with_fleet(f"SELECT hostname, true AS here, {values}, coalesce(sum(total_cost), 0.0) AS cost FROM fleet GROUP BY hostname")
    for name in FEEDS:
        sql = sql.replace(f"FROM {name}", f"FROM (SELECT * FROM {name} WHERE polled_at {polled} TIMESTAMPTZ '2026-02-01 00:00:00+00')")
    return sql.replace("DATE '2026-02-28'", f"DATE '{as_of}'")


FLEET_CHANGES_SQL = f"""
WITH o AS ({_export_sql("<", EARLIER_AS_OF)}),
n AS ({_export_sql(">=", config.AS_OF)})
SELECT * FROM (
  SELECT coalesce(o.hostname, n.hostname) AS hostname,
    CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN o.here AND n.here THEN concat_ws(', ', {", ".join(f"CASE WHEN o.{c} <> n.{c} THEN '{c}' END" for c in COMPARED)}) END AS changed_columns,
    o.cost AS old_cost, n.cost AS new_cost
  FROM o FULL JOIN n ON o.hostname IS NOT DISTINCT FROM n.hostname)
WHERE changed_columns IS NULL OR changed_columns <> ''"""


def software_backlog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per model, the devices that run older software than the newest version in use on it.

    Versions are compared by their runs of digits as whole numbers, so 17.9 is older than
    17.12. Devices past end of life among them need replacing rather than patching.
    """
    version = trim_ws("software_version")
    # Numbers of any length compare as text once their length leads.
    numbers = F.regexp_extract_all(version, F.lit("0*([0-9]+)"), F.lit(1))
    parts = F.transform(numbers, lambda x: F.concat(F.lpad(F.length(x).cast("string"), 6, "0"), x))
    rows = default_view(spark, table_dir).select(
        strip_model_suffix("model").alias("model_key"), version.alias("version"), F.when(F.size(parts) > 0, parts).alias("parts"), "is_past_eol"
    )
    # Rows of equal versions are counted first, so a very common model is spread over its tasks.
    per_version = rows.where("model_key != ''").groupBy("model_key", "parts").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_past_eol").alias("past_eol"), F.min("version").alias("version")
    )
    known = F.col("parts").isNotNull()
    per_model = per_version.groupBy("model_key").agg(
        F.sum("n").alias("devices"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unknown_count"),
        F.max(F.when(known, F.struct("parts", "version", "n", "past_eol"))).alias("newest"),
        F.coalesce(F.sum(F.when(known, F.col("past_eol"))), F.lit(0)).alias("known_past_eol"),
    )
    return per_model.select(
        "model_key",
        "devices",
        "unknown_count",
        F.col("newest.version").alias("newest_version"),
        (F.col("devices") - F.col("unknown_count") - F.coalesce("newest.n", F.lit(0))).alias("behind_count"),
        (F.col("known_past_eol") - F.coalesce("newest.past_eol", F.lit(0))).alias("behind_past_eol_count"),
    )


SOFTWARE_BACKLOG_SQL = with_view(f"""
, v AS (SELECT {strip_suffix_sql('model')} AS model_key, is_past_eol,
          regexp_replace(software_version, '^\\s+|\\s+$', '', 'g') AS version,
          list_transform(regexp_extract_all(software_version, '[0-9]+'), lambda x: CAST(x AS HUGEINT)) AS parts FROM view),
k AS (SELECT *, coalesce(len(parts), 0) > 0 AS known FROM v WHERE model_key <> ''),
newest AS (SELECT model_key, max(parts) AS top FROM k WHERE known GROUP BY model_key)
SELECT model_key, count(*), count(*) FILTER (NOT known), min(version) FILTER (known AND parts = top),
  count(*) FILTER (known AND parts < top), count(*) FILTER (known AND parts < top AND is_past_eol)
FROM k LEFT JOIN newest USING (model_key) GROUP BY model_key""")
