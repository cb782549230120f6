"""Enrichment joins: host codes, closed sites, site address and location, model catalog.

Every right side here is a dimension whose size is bounded by the site-code space
(17,576 codes) or by the catalog; each is broadcast only after its row count is
checked, and otherwise left to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.dates import parse_catalog_date
from fleetrisk.functions.text import (
    affiliate_code,
    model_key,
    norm_key,
    site_code,
    strip_model_suffix,
)
from fleetrisk.operators.dedup import dedup_dimension, keep_first
from fleetrisk.session import broadcast_if_small

ADDRESS_COLUMNS = ["site_name", "street_address", "city", "state", "zip"]
LOCATION_COLUMNS = ["latitude", "longitude", "county", "call_group", "owner"]
CATALOG_PAYLOAD = [
    "eos_date",
    "eol_date",
    "model_category",
    "replacement_model",
    "device_cost",
    "labor_cost",
    "material_cost",
    "tax_oh",
]


def add_host_codes(devices: DataFrame) -> DataFrame:
    """Affiliate and site code from the trimmed, upper-cased hostname."""
    return devices.withColumns(
        {"affiliate_code": affiliate_code("hostname"), "site_code": site_code("hostname")}
    )


def closed_codes(closed_sites: DataFrame) -> DataFrame:
    """Distinct, normalized codes of decommissioned sites (nulls ignored)."""
    return (
        closed_sites.select(norm_key("site_cd").alias("site_code"))
        .filter(F.col("site_code").isNotNull())
        .distinct()
    )


def exclude_closed_sites(devices: DataFrame, closed_sites: DataFrame) -> DataFrame:
    """Drop devices at closed sites; a device with no site code is never dropped."""
    closed = broadcast_if_small(closed_codes(closed_sites), bound=closed_sites)
    return devices.join(closed, on="site_code", how="left_anti").select(*devices.columns)


def site_address_dim(site_addresses: DataFrame) -> DataFrame:
    """One address row per normalized site code: the first listed."""
    renamed = site_addresses.withColumnRenamed("street_address_1", "street_address")
    return dedup_dimension(renamed, "site_code", "site_key", ADDRESS_COLUMNS)


def site_location_dim(site_locations: DataFrame) -> DataFrame:
    """One coordinate row per normalized site code: the first listed."""
    return dedup_dimension(site_locations, "site_code", "site_key", LOCATION_COLUMNS)


def _join_site(devices: DataFrame, dim: DataFrame, raw: DataFrame) -> DataFrame:
    keyed = devices.withColumn("_site_key", norm_key("site_code"))
    right = broadcast_if_small(dim.withColumnRenamed("site_key", "_site_key"), bound=raw)
    return keyed.join(right, on="_site_key", how="left").drop("_site_key")


def join_site_address(devices: DataFrame, site_addresses: DataFrame) -> DataFrame:
    """Left join to the first address of the device's site; never adds or removes rows."""
    return _join_site(devices, site_address_dim(site_addresses), site_addresses)


def join_site_location(devices: DataFrame, site_locations: DataFrame) -> DataFrame:
    """Left join to the first coordinates of the device's site; independent of addresses."""
    return _join_site(devices, site_location_dim(site_locations), site_locations)


def _catalog_payload(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        model_key("model").alias("_exact_key"),
        strip_model_suffix("model").alias("_strip_key"),
        "sheet_row",
        F.struct(
            (F.col("eos").isNotNull() | F.col("eol").isNotNull()).alias("has_date"),
            parse_catalog_date("eos").alias("eos_date"),
            parse_catalog_date("eol").alias("eol_date"),
            F.col("category").alias("model_category"),
            F.col("repl_device").alias("replacement_model"),
            "device_cost",
            "labor_cost",
            "material_cost",
            "tax_oh",
        ).alias("_payload"),
    )


def join_catalog(devices: DataFrame, catalog: DataFrame, with_match_flag: bool = False) -> DataFrame:
    """Attach lifecycle dates and costs by exact model key, then by suffix-stripped key.

    Each exact candidate with a raw date gives its own payload; an exact candidate
    without one, or a device with no candidate, takes the fallback payload (the first
    catalog row by sheet_row with the same stripped key). A model listed twice yields
    two device rows. Match is decided on the raw text, whether or not it is a date.
    """
    cat = _catalog_payload(catalog)
    # One size check covers both sides: each is at most the catalog's row count.
    small = broadcast_if_small(catalog, bound=catalog) is not catalog
    exact = cat.filter(F.col("_exact_key").isNotNull()).select("_exact_key", F.col("_payload").alias("_exact"))
    fallback = (
        keep_first(
            cat.filter(F.col("_strip_key").isNotNull()),
            ["_strip_key"],
            [F.col("sheet_row")],
            ["_strip_key", "_payload"],
        ).withColumnRenamed("_payload", "_fallback")
    )
    if small:
        exact, fallback = F.broadcast(exact), F.broadcast(fallback)
    keyed = devices.withColumn("_exact_key", model_key("model")).withColumn(
        "_strip_key", strip_model_suffix("model")
    )
    joined = keyed.join(exact, on="_exact_key", how="left").join(fallback, on="_strip_key", how="left")
    chosen = F.when(F.coalesce(F.col("_exact.has_date"), F.lit(False)), F.col("_exact")).otherwise(
        F.col("_fallback")
    )
    out = joined.withColumn("_chosen", chosen)
    payload = [F.col(f"_chosen.{c}").alias(c) for c in CATALOG_PAYLOAD]
    keep = [c for c in devices.columns]
    extra = [F.coalesce(F.col("_chosen.has_date"), F.lit(False)).alias("_catalog_matched")] if with_match_flag else []
    return out.select(*keep, *payload, *extra)
