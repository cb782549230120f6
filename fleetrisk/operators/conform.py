"""Conforming the four inventory exports to the standard device row.

Each conform step is a narrow filter + projection, so Catalyst fuses it with the
Parquet scan: only the named columns are read and the whole step runs in one
codegen stage per file split, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.text import clean_model_list, trim_ws, uptime_days
from fleetrisk.schemas import DEVICE_COLUMNS

STANDARD = [name for name, _ in DEVICE_COLUMNS]


def _device_id(prefix: str, hostname: Column) -> Column:
    # A missing hostname still yields an id ('NA-nan'), so device_id is never null.
    return F.concat(F.lit(prefix), F.coalesce(hostname, F.lit("nan")))


def _standard(
    *,
    prefix: str,
    hostname: Column,
    source: str,
    raw_device_type: Column,
    model: Column,
    serial_number: Column,
    ip_address: Column,
    software_version: Column,
    status_raw: Column,
    support_level: Column,
    uptime: Column,
    record_id: Column,
    keep_record_id: bool,
) -> list[Column]:
    cols = [
        _device_id(prefix, hostname).alias("device_id"),
        hostname.alias("hostname"),
        F.lit(source).alias("source"),
        raw_device_type.cast("string").alias("raw_device_type"),
        model.cast("string").alias("model"),
        serial_number.alias("serial_number"),
        ip_address.cast("string").alias("ip_address"),
        software_version.alias("software_version"),
        status_raw.alias("status_raw"),
        support_level.cast("string").alias("support_level"),
        uptime.cast("double").alias("uptime_days"),
    ]
    if keep_record_id:
        cols.append(record_id.alias("record_id"))
    return cols


def _lower_trim(c: str) -> Column:
    return F.lower(trim_ws(F.col(c)))


def _is(c: Column, *values: str) -> Column:
    """Null-safe membership: a null value is never a member."""
    return F.coalesce(c.isin(*values), F.lit(False))


# Row predicates, shared by the conform steps and the audit counters.
def wired_active() -> Column:
    return _is(_lower_trim("device_status"), "active")


def wired_is_controller() -> Column:
    return _is(_lower_trim("device_type"), "wireless controller")


def wireless_ap_or_controller() -> Column:
    return _is(_lower_trim("family"), "unified ap", "wireless controller")


def wireless_reachable() -> Column:
    return _is(_lower_trim("reachability_status"), "reachable", "ping reachable")


def controller_reachable() -> Column:
    return _is(F.upper(trim_ws(F.col("reachability"))), "REACHABLE")


def conform_wired(wired: DataFrame, keep_record_id: bool = False) -> DataFrame:
    """Active wired-manager devices that are not wireless controllers (a null type stays)."""
    kept = wired.filter(wired_active()).filter(~wired_is_controller())
    return kept.select(
        *_standard(
            prefix="NA-",
            hostname=F.col("host_name"),
            source=config.SOURCE_WIRED,
            raw_device_type=F.col("device_type"),
            model=F.col("device_model"),
            serial_number=F.col("serial_number"),
            ip_address=F.col("device_ip"),
            software_version=F.col("software_version"),
            status_raw=F.col("device_status"),
            support_level=F.lit(None),
            uptime=uptime_days("uptime"),
            record_id=F.col("record_id"),
            keep_record_id=keep_record_id,
        )
    )


def conform_wireless(wireless: DataFrame, keep_record_id: bool = False) -> DataFrame:
    """Reachable access points and controllers of the wireless-manager export."""
    kept = wireless.filter(wireless_ap_or_controller()).filter(wireless_reachable())
    return kept.select(
        *_standard(
            prefix="CC-",
            hostname=F.col("hostname"),
            source=config.SOURCE_WIRELESS,
            raw_device_type=trim_ws("family"),
            model=clean_model_list("platform_id"),
            serial_number=F.col("serial_number"),
            ip_address=F.lit(None),
            software_version=F.col("software_version"),
            status_raw=F.col("reachability_status"),
            support_level=F.col("device_support_level"),
            uptime=uptime_days("up_time"),
            record_id=F.col("record_id"),
            keep_record_id=keep_record_id,
        )
    )


def conform_access_points(aps: DataFrame, keep_record_id: bool = False) -> DataFrame:
    """Every row of the access-point manager export."""
    return aps.select(
        *_standard(
            prefix="PA-",
            hostname=F.col("name"),
            source=config.SOURCE_ACCESS_POINTS,
            raw_device_type=F.lit("Unified AP"),
            model=F.col("model"),
            serial_number=F.col("serial_number"),
            ip_address=F.col("ip_address"),
            software_version=F.col("software_version"),
            status_raw=F.col("status"),
            support_level=F.lit(None),
            uptime=F.lit(None),
            record_id=F.col("record_id"),
            keep_record_id=keep_record_id,
        )
    )


def conform_controllers(controllers: DataFrame, keep_record_id: bool = False) -> DataFrame:
    """Reachable controllers of the controller manager export."""
    kept = controllers.filter(controller_reachable())
    return kept.select(
        *_standard(
            prefix="WL-",
            hostname=F.col("device_name"),
            source=config.SOURCE_CONTROLLERS,
            raw_device_type=F.lit("Wireless Controller"),
            model=F.col("manufacturer_part_number"),
            serial_number=F.col("manufacturer_serial_number"),
            ip_address=F.col("ip_address"),
            software_version=F.col("software_version"),
            status_raw=F.col("reachability"),
            support_level=F.lit(None),
            uptime=F.lit(None),
            record_id=F.col("record_id"),
            keep_record_id=keep_record_id,
        )
    )


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Bag union of conformed feeds; every row is kept."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def conformed_feeds(tables: dict[str, DataFrame], keep_record_id: bool = False) -> list[DataFrame]:
    """The four conformed feeds in source order: wired, wireless, access points, controllers."""
    return [
        conform_wired(tables["wired_inventory"], keep_record_id),
        conform_wireless(tables["wireless_inventory"], keep_record_id),
        conform_access_points(tables["ap_inventory"], keep_record_id),
        conform_controllers(tables["controller_inventory"], keep_record_id),
    ]


def feed_counters(tables: dict[str, DataFrame]) -> DataFrame:
    """Per-feed audit counters as (metric, value) rows; each feed is scanned once.

    Each exclusion counts the rows that survived the filter before it.
    """

    def metrics(df: DataFrame, pairs: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[c.cast("long").alias(n) for n, c in pairs])
        stack = ", ".join(f"'{n}', `{n}`" for n, _ in pairs)
        return agg.selectExpr(f"stack({len(pairs)}, {stack}) as (metric, value)")

    cnt = F.count(F.lit(1))
    wired = tables["wired_inventory"]
    active = wired_active()
    wired_m = metrics(
        wired,
        [
            ("na_raw_rows", cnt),
            ("na_inactive_excluded", F.count_if(~active)),
            ("na_wireless_ctrl_excluded", F.count_if(active & wired_is_controller())),
            ("na_active_kept", F.count_if(active & ~wired_is_controller())),
        ],
    )
    wl = tables["wireless_inventory"]
    fam = wireless_ap_or_controller()
    wl_m = metrics(
        wl,
        [
            ("catctr_raw_rows", cnt),
            ("catctr_non_ap_wlc_excluded", F.count_if(~fam)),
            ("catctr_unreachable_excluded", F.count_if(fam & ~wireless_reachable())),
            ("catctr_ap_wlc_kept", F.count_if(fam & wireless_reachable())),
        ],
    )
    ap_m = metrics(
        tables["ap_inventory"], [("prime_ap_rows", cnt), ("prime_ap_kept", cnt)]
    )
    ctl_m = metrics(
        tables["controller_inventory"],
        [
            ("prime_wlc_rows", cnt),
            ("prime_wlc_unreachable_excluded", F.count_if(~controller_reachable())),
            ("prime_wlc_kept", F.count_if(controller_reachable())),
        ],
    )
    return wired_m.unionByName(wl_m).unionByName(ap_m).unionByName(ctl_m)
