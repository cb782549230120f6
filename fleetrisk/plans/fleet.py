"""The fleet table: four inventory feeds to one enriched, risk-scored row per device.

Two ways to get it:

* ``build_fleet(tables)`` is one lazy plan. Reports built on it let Catalyst prune
  every column the report does not need, all the way down to the Parquet scans.
* ``run_fleet_build(...)`` is the production job. It writes the deduplicated,
  enriched and costed devices once (the only shuffle of the fact rows), then the
  scored fleet, and the 24-counter quality report. Every counter and the fleet-wide
  maximum raw score are gathered with ``observe`` during the first write, so the
  large feeds are scanned exactly once.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetrisk.config import DEFAULT_RULES, RiskRules
from fleetrisk.functions.numeric import count_where
from fleetrisk.operators import conform, enrich, risk
from fleetrisk.operators.dedup import dedup_by_priority
from fleetrisk.schemas import FLEET_COLUMNS
from fleetrisk.session import shared_dir
from fleetrisk.sources.register_store import complete_folders
from fleetrisk.sources.tables import input_version, read_tables

# Order of the 24 audit counters in the quality report.
QUALITY_METRICS = (
    "na_raw_rows",
    "catctr_raw_rows",
    "prime_ap_rows",
    "prime_wlc_rows",
    "na_inactive_excluded",
    "na_wireless_ctrl_excluded",
    "na_active_kept",
    "catctr_non_ap_wlc_excluded",
    "catctr_unreachable_excluded",
    "catctr_ap_wlc_kept",
    "prime_ap_kept",
    "prime_wlc_unreachable_excluded",
    "prime_wlc_kept",
    "combined_pre_dedup",
    "deduped_by_hostname",
    "combined_pre_decom",
    "decom_excluded",
    "site_join_matched",
    "site_join_no_match",
    "lat_lon_available",
    "model_join_matched",
    "model_join_no_match",
    "duplicate_device_ids",
    "final_device_count",
)

# What clustering, budget plans, predictions and anomaly scores use of a device.
PLANNING_COLUMNS = (
    "device_id", "hostname", "source", "model", "uptime_days", "affiliate_code", "site_name", "state", "latitude",
    "longitude", "eos_date", "eol_date", "device_cost", "labor_cost", "device_type", "total_cost", "is_past_eos",
    "is_past_eol", "risk_score", "risk_tier", "risk_cost_exposure",
)


def deduplicated_devices(tables: dict[str, DataFrame]) -> DataFrame:
    """Conform, stack and deduplicate the four feeds: one row per raw hostname."""
    feeds = conform.conformed_feeds(tables, keep_record_id=True)
    union = conform.union_feeds(feeds)
    return dedup_by_priority(union, conform.STANDARD)


def located_devices(devices: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Host codes, closed-site exclusion and both site joins."""
    coded = enrich.add_host_codes(devices)
    open_sites = enrich.exclude_closed_sites(coded, tables["closed_sites"])
    with_address = enrich.join_site_address(open_sites, tables["site_addresses"])
    return enrich.join_site_location(with_address, tables["site_locations"])


def costed_devices(located: DataFrame, catalog: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Catalog join, cost filling, lifecycle flags and stage (everything before the score)."""
    cat = enrich.join_catalog(located, catalog)
    costed = risk.fill_costs(cat)
    flagged = risk.lifecycle_flags(costed, rules)
    return risk.lifecycle_stage(flagged)


def score_fleet(costed: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Risk score, tier and exposure over the whole table; fleet column order."""
    scored = risk.risk_exposure(risk.risk_score(costed, rules))
    return scored.select(*FLEET_COLUMNS)


def build_fleet(tables: dict[str, DataFrame], rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The fleet table as one lazy plan over the eight input tables."""
    located = located_devices(deduplicated_devices(tables), tables)
    return score_fleet(costed_devices(located, tables["model_catalog"], rules), rules)


def load_fleet(spark: SparkSession, sf_dir: str, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    return build_fleet(read_tables(spark, sf_dir), rules)


def saved_devices(spark: SparkSession, table_dir: str, planning: bool = False) -> DataFrame:
    """The costed devices of an input folder, for reports: the feeds are scanned and deduplicated once.

    They are saved with their raw score, so the highest one, which all scores refer to, needs
    no second build. Reports of the same application share them until an input file changes,
    and read only the columns they use. ``planning`` saves only the planning columns, unless the
    whole devices are there already, so the others are neither shuffled nor written.
    """
    state = f"{spark.sparkContext.applicationId}-{input_version(spark, table_dir)}"
    root = f"{shared_dir(spark)}/report_devices/{state}"
    planning = planning and not complete_folders(spark, root)
    if planning:
        root = f"{shared_dir(spark)}/planning_devices/{state}"
    if not complete_folders(spark, root):
        tables = read_tables(spark, table_dir)
        located = located_devices(deduplicated_devices(tables), tables)
        costed = risk.with_raw_risk(costed_devices(located, tables["model_catalog"]))
        if planning:
            costed = costed.select(*[c for c in costed.columns if c in PLANNING_COLUMNS], "_raw_risk")
        costed.write.parquet(f"{root}/v{0:08d}-{uuid.uuid4().hex[:12]}")
    return spark.read.parquet(complete_folders(spark, root)[0])


def saved_fleet(spark: SparkSession, table_dir: str, planning: bool = False) -> DataFrame:
    """The fleet of an input folder over its saved devices, or only its planning columns."""
    devices = saved_devices(spark, table_dir, planning)
    highest = devices.agg(F.max("_raw_risk")).first()[0]
    return risk.risk_exposure(risk.scale_risk(devices, highest)).select(*(PLANNING_COLUMNS if planning else FLEET_COLUMNS))


@dataclass
class FleetBuild:
    """Where a fleet build wrote its outputs."""

    fleet_path: str
    devices_path: str
    quality_path: str


def _feed_observations(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[Observation]]:
    """Wrap each raw feed with an observation of its audit counters."""
    cnt = F.count(F.lit(1))
    specs = {
        "wired_inventory": [
            cnt.alias("na_raw_rows"),
            F.count_if(~conform.wired_active()).alias("na_inactive_excluded"),
            F.count_if(conform.wired_active() & conform.wired_is_controller()).alias("na_wireless_ctrl_excluded"),
            F.count_if(conform.wired_active() & ~conform.wired_is_controller()).alias("na_active_kept"),
        ],
        "wireless_inventory": [
            cnt.alias("catctr_raw_rows"),
            F.count_if(~conform.wireless_ap_or_controller()).alias("catctr_non_ap_wlc_excluded"),
            F.count_if(conform.wireless_ap_or_controller() & ~conform.wireless_reachable()).alias(
                "catctr_unreachable_excluded"
            ),
            F.count_if(conform.wireless_ap_or_controller() & conform.wireless_reachable()).alias(
                "catctr_ap_wlc_kept"
            ),
        ],
        "ap_inventory": [cnt.alias("prime_ap_rows"), F.count(F.lit(1)).alias("prime_ap_kept")],
        "controller_inventory": [
            cnt.alias("prime_wlc_rows"),
            F.count_if(~conform.controller_reachable()).alias("prime_wlc_unreachable_excluded"),
            F.count_if(conform.controller_reachable()).alias("prime_wlc_kept"),
        ],
    }
    observed = dict(tables)
    obs = []
    for name, exprs in specs.items():
        o = Observation(f"feed_{name}")
        observed[name] = tables[name].observe(o, *exprs)
        obs.append(o)
    return observed, obs


def run_fleet_build(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    rules: RiskRules = DEFAULT_RULES,
) -> FleetBuild:
    """Write the costed devices, the fleet table and the quality report under ``out_dir``.

    Two jobs carry the data. The first scans the feeds once, deduplicates (the only
    shuffle of the fact rows), enriches and costs the devices and writes them with
    their raw score; every audit counter and the fleet-wide maximum raw score are
    gathered with ``observe`` during that write. The second scales the stored raw
    scores by that maximum and writes the fleet.

    Each run writes a new folder ``out_dir/run-<start time>-<id>``; the quality report
    is written last, so a run is complete once it exists. A rerun after a stop thus
    replaces the output as a whole (``latest_fleet_build`` returns the newest complete
    run) and never appends to or deletes an earlier one. Returns the output paths.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    out_dir = f"{out_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"
    n = F.count(F.lit(1))
    observed, feed_obs = _feed_observations(tables)
    dedup_obs, sites_obs, catalog_obs, costed_obs = (
        Observation("dedup"), Observation("sites"), Observation("catalog"), Observation("costed")
    )
    dedup = deduplicated_devices(observed).observe(dedup_obs, n.alias("combined_pre_decom"))
    located = located_devices(dedup, observed).observe(
        sites_obs,
        n.alias("after_decom"),
        count_where(F.col("site_name").isNotNull()).alias("site_join_matched"),
        count_where(F.col("site_name").isNull()).alias("site_join_no_match"),
        count_where(F.col("latitude").isNotNull()).alias("lat_lon_available"),
    )
    matched = enrich.join_catalog(located, tables["model_catalog"], with_match_flag=True).observe(
        catalog_obs,
        count_where(F.col("_catalog_matched")).alias("model_join_matched"),
        count_where(~F.col("_catalog_matched")).alias("model_join_no_match"),
    )
    costed = risk.lifecycle_stage(risk.lifecycle_flags(risk.fill_costs(matched.drop("_catalog_matched")), rules))
    costed = risk.with_raw_risk(costed, rules).observe(
        costed_obs, n.alias("final_device_count"), F.max("_raw_risk").alias("_raw_max")
    )

    devices_path = f"{out_dir}/costed_devices"
    costed.write.parquet(devices_path)
    raw_max = costed_obs.get["_raw_max"]

    fleet_path = f"{out_dir}/fleet"
    stored = spark.read.parquet(devices_path)
    fleet = risk.risk_exposure(risk.scale_risk(stored, raw_max, rules)).select(*FLEET_COLUMNS)
    fleet.write.parquet(fleet_path)

    counters: dict[str, int] = {}
    for o in feed_obs + [dedup_obs, sites_obs, catalog_obs]:
        counters.update({k: int(v) for k, v in o.get.items()})
    counters["final_device_count"] = int(costed_obs.get["final_device_count"])
    written = spark.read.parquet(fleet_path)
    counters["duplicate_device_ids"] = int(
        written.select(F.count(F.lit(1)) - F.count_distinct("device_id")).first()[0]
    )
    counters["combined_pre_dedup"] = (
        counters["na_active_kept"]
        + counters["catctr_ap_wlc_kept"]
        + counters["prime_ap_kept"]
        + counters["prime_wlc_kept"]
    )
    counters["deduped_by_hostname"] = counters["combined_pre_dedup"] - counters["combined_pre_decom"]
    counters["decom_excluded"] = counters["combined_pre_decom"] - counters.pop("after_decom")

    quality_path = f"{out_dir}/quality_report"
    rows = [(m, counters[m]) for m in QUALITY_METRICS]
    spark.createDataFrame(rows, "metric string, value bigint").coalesce(1).write.parquet(quality_path)
    return FleetBuild(fleet_path=fleet_path, devices_path=devices_path, quality_path=quality_path)


def latest_fleet_build(spark: SparkSession, out_dir: str) -> FleetBuild | None:
    """The newest complete run under ``out_dir`` (its quality report written), if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    runs = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("run-")),
        reverse=True,
    )
    for name in runs:
        run = f"{out_dir.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/quality_report/_SUCCESS")):
            return FleetBuild(f"{run}/fleet", f"{run}/costed_devices", f"{run}/quality_report")
    return None


def fleet_build_dir(spark: SparkSession, sf_dir: str) -> str:
    """Stable output folder of the fleet build of one input folder, under the shared folder."""
    tag = hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fleet_build/{tag}"


def _tail_counters(spark: SparkSession, located: DataFrame, matched: DataFrame, fleet: DataFrame) -> DataFrame:
    """One row of the counters taken after deduplication, as scalar subqueries."""
    n = F.count(F.lit(1))
    sites = located.select(
        F.struct(
            n.alias("after_decom"),
            count_where(F.col("site_name").isNotNull()).alias("site_join_matched"),
            count_where(F.col("site_name").isNull()).alias("site_join_no_match"),
            count_where(F.col("latitude").isNotNull()).alias("lat_lon_available"),
        )
    ).scalar()
    models = matched.select(
        F.struct(
            count_where(F.col("_catalog_matched")).alias("model_join_matched"),
            count_where(~F.col("_catalog_matched")).alias("model_join_no_match"),
        )
    ).scalar()
    final = fleet.select(
        F.struct(
            (n - F.count_distinct("device_id")).alias("duplicate_device_ids"),
            n.alias("final_device_count"),
        )
    ).scalar()
    return spark.range(1).select(sites.alias("s"), models.alias("m"), final.alias("f")).select("s.*", "m.*", "f.*")


def quality_report(tables: dict[str, DataFrame], rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The 24 audit counters as a lazy (metric, value) table, without writing anything."""
    spark = tables["wired_inventory"].sparkSession
    feed = conform.feed_counters(tables)
    dedup = deduplicated_devices(tables)
    located = located_devices(dedup, tables)
    matched = enrich.join_catalog(located, tables["model_catalog"], with_match_flag=True)
    fleet = build_fleet(tables, rules)
    kept = feed.filter(F.col("metric").endswith("_kept")).select(F.sum("value")).scalar()
    pre_decom = dedup.select(F.count(F.lit(1))).scalar()
    wide = (
        _tail_counters(spark, located, matched, fleet)
        .withColumn("combined_pre_dedup", kept)
        .withColumn("combined_pre_decom", pre_decom)
        .select(
            "combined_pre_dedup",
            (F.col("combined_pre_dedup") - F.col("combined_pre_decom")).alias("deduped_by_hostname"),
            "combined_pre_decom",
            (F.col("combined_pre_decom") - F.col("after_decom")).alias("decom_excluded"),
            "site_join_matched",
            "site_join_no_match",
            "lat_lon_available",
            "model_join_matched",
            "model_join_no_match",
            "duplicate_device_ids",
            "final_device_count",
        )
    )
    names = wide.columns
    stack = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    tail = wide.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")
    order = F.array_position(F.array(*[F.lit(m) for m in QUALITY_METRICS]), F.col("metric"))
    return feed.unionByName(tail).withColumn("_o", order).orderBy("_o").drop("_o")
