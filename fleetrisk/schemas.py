"""Declared schemas of the input tables and of the standard device row."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, StructType] = {
    "wired_inventory": _schema(
        ("record_id", L), ("host_name", S), ("device_type", S), ("device_model", S),
        ("serial_number", S), ("device_ip", S), ("software_version", S),
        ("device_status", S), ("uptime", S), ("polled_at", TS),
    ),
    "wireless_inventory": _schema(
        ("record_id", L), ("hostname", S), ("family", S), ("platform_id", S),
        ("serial_number", S), ("software_version", S), ("reachability_status", S),
        ("device_support_level", S), ("up_time", S), ("polled_at", TS),
    ),
    "ap_inventory": _schema(
        ("record_id", L), ("name", S), ("model", S), ("serial_number", S),
        ("ip_address", S), ("software_version", S), ("status", S), ("polled_at", TS),
    ),
    "controller_inventory": _schema(
        ("record_id", L), ("device_name", S), ("manufacturer_part_number", S),
        ("manufacturer_serial_number", S), ("ip_address", S), ("software_version", S),
        ("reachability", S), ("polled_at", TS),
    ),
    "site_addresses": _schema(
        ("site_code", S), ("site_name", S), ("street_address_1", S), ("city", S),
        ("state", S), ("zip", S), ("sheet_row", L),
    ),
    "site_locations": _schema(
        ("site_code", S), ("latitude", D), ("longitude", D), ("county", S),
        ("call_group", S), ("owner", S), ("sheet_row", L),
    ),
    "closed_sites": _schema(("site_cd", S)),
    "model_catalog": _schema(
        ("model", S), ("eos", S), ("eol", S), ("category", S), ("repl_device", S),
        ("device_cost", D), ("labor_cost", D), ("material_cost", D), ("tax_oh", D),
        ("sheet_row", L),
    ),
    "exception_register": _schema(
        ("device_id", S), ("hostname", S), ("exception_reason", S), ("exception_date", S),
        ("exception_owner", S), ("review_date", S),
    ),
    "exception_requests": _schema(
        ("request_id", L), ("action", S), ("device_id", S), ("reason", S), ("owner", S),
        ("requested_at", TS),
    ),
}

FEED_TABLES = ("wired_inventory", "wireless_inventory", "ap_inventory", "controller_inventory")
FLEET_INPUTS = FEED_TABLES + ("site_addresses", "site_locations", "closed_sites", "model_catalog")

# The standard device row every feed is conformed to.
DEVICE_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("device_id", S), ("hostname", S), ("source", S), ("raw_device_type", S), ("model", S),
    ("serial_number", S), ("ip_address", S), ("software_version", S), ("status_raw", S),
    ("support_level", S), ("uptime_days", D),
)
DEVICE_SCHEMA = _schema(*DEVICE_COLUMNS)

SITE_COLUMNS = (
    ("affiliate_code", S), ("site_code", S), ("site_name", S), ("street_address", S),
    ("city", S), ("state", S), ("zip", S), ("latitude", D), ("longitude", D), ("county", S),
    ("call_group", S), ("owner", S),
)
CATALOG_COLUMNS = (
    ("eos_date", DateType()), ("eol_date", DateType()), ("model_category", S),
    ("replacement_model", S), ("device_cost", D), ("labor_cost", D), ("material_cost", D),
    ("tax_oh", D),
)
RISK_COLUMNS = (
    ("device_type", S), ("total_cost", D), ("days_to_eos", IntegerType()),
    ("days_to_eol", IntegerType()), ("is_past_eos", BooleanType()), ("is_past_eol", BooleanType()),
    ("is_approaching_eol", BooleanType()), ("is_approaching_eos", BooleanType()),
    ("lifecycle_stage", S), ("risk_score", D), ("risk_tier", S), ("risk_cost_exposure", D),
)
FLEET_SCHEMA = _schema(*DEVICE_COLUMNS, *SITE_COLUMNS, *CATALOG_COLUMNS, *RISK_COLUMNS)
FLEET_COLUMNS = tuple(f.name for f in FLEET_SCHEMA.fields)

REGISTER_SCHEMA = INPUT_SCHEMAS["exception_register"]
REGISTER_COLUMNS = tuple(f.name for f in REGISTER_SCHEMA.fields)
