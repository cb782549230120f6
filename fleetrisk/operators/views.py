"""Views over the fleet: exceptions applied, facet filters, search and listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.config import NOT_AVAILABLE
from fleetrisk.functions.numeric import round_half_even
from fleetrisk.session import broadcast_if_small

FACETS = ("state", "county", "device_type", "source", "risk_tier", "lifecycle_stage", "support_level")


def registered_ids(register: DataFrame) -> DataFrame:
    """Distinct device ids of the exception register (a repeated id counts once)."""
    return register.select("device_id").filter(F.col("device_id").isNotNull()).distinct()


def exclude_exceptions(fleet: DataFrame, register: DataFrame) -> DataFrame:
    """The default view: fleet rows whose device_id holds no approved exception.

    The register grows with the fleet, so it is broadcast only when its distinct ids
    are few enough; otherwise this is a shuffle anti join on device_id.
    """
    ids = broadcast_if_small(registered_ids(register), bound=register)
    return fleet.join(ids, on="device_id", how="left_anti").withColumn("is_exception", F.lit(False))


def flag_exceptions(fleet: DataFrame, register: DataFrame) -> DataFrame:
    """Every fleet row once, with is_exception telling whether its id is registered."""
    ids = broadcast_if_small(registered_ids(register).withColumn("_registered", F.lit(True)), bound=register)
    cols = fleet.columns
    return fleet.join(ids, on="device_id", how="left").select(
        *cols, F.coalesce(F.col("_registered"), F.lit(False)).alias("is_exception")
    )


def registered_only(fleet: DataFrame, register: DataFrame) -> DataFrame:
    """Fleet rows whose device_id is registered (semi join; repeats never multiply rows)."""
    ids = broadcast_if_small(registered_ids(register), bound=register)
    return fleet.join(ids, on="device_id", how="left_semi")


def filter_facets(view: DataFrame, **facets: Sequence[str]) -> DataFrame:
    """AND of exact IN-lists per facet; an empty list is no filter.

    A null value never passes, except that 'Not Available' in the support list
    selects rows with no support level.
    """
    cond: Column = F.lit(True)
    for name, values in facets.items():
        if name not in FACETS:
            raise ValueError(f"unknown facet {name}")
        values = list(values or [])
        if not values:
            continue
        test = F.coalesce(F.col(name).isin(*values), F.lit(False))
        if name == "support_level" and NOT_AVAILABLE in values:
            test = test | F.col(name).isNull()
        cond = cond & test
    return view.filter(cond)


def search_devices(view: DataFrame, pattern: str) -> DataFrame:
    """Rows whose hostname or model matches ``pattern`` (Java regex), case-insensitive, unanchored."""
    rx = "(?i)" + pattern
    hit = F.coalesce(F.col("hostname").rlike(rx), F.lit(False)) | F.coalesce(
        F.col("model").rlike(rx), F.lit(False)
    )
    return view.filter(hit)


def facet_values(fleet: DataFrame) -> DataFrame:
    """Distinct non-null values of each facet; support also offers 'Not Available'."""
    stacked = fleet.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in FACETS])
        ).alias("kv")
    ).select("kv.facet", "kv.value")
    extra = fleet.sparkSession.range(1).select(
        F.lit("support_level").alias("facet"), F.lit(NOT_AVAILABLE).alias("value")
    )
    return stacked.filter(F.col("value").isNotNull()).unionByName(extra).distinct()


def has_lifecycle_data() -> Column:
    return F.col("eos_date").isNotNull() | F.col("eol_date").isNotNull()


def split_by_lifecycle_data(view: DataFrame) -> DataFrame:
    return view.select("device_id", "hostname", has_lifecycle_data().alias("has_lifecycle_data"))


def labeled(view: DataFrame) -> DataFrame:
    """Rows with either lifecycle date."""
    return view.filter(has_lifecycle_data())


def unlabeled(view: DataFrame) -> DataFrame:
    """Rows with neither lifecycle date."""
    return view.filter(~has_lifecycle_data())


EM_DASH = "—"


def fmt_days(c: Column) -> Column:
    """'N days ago' for a negative count, 'in N days' otherwise, an em dash for null."""
    return (
        F.when(c < 0, F.concat(F.abs(c).cast("string"), F.lit(" days ago")))
        .when(c.isNotNull(), F.concat(F.lit("in "), c.cast("string"), F.lit(" days")))
        .otherwise(F.lit(EM_DASH))
    )


def fmt_one_decimal(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(F.format_string("%.1f", c))


def fmt_dollars(c: Column) -> Column:
    """'$12,345' in whole dollars (half to even), an em dash for null."""
    whole = round_half_even(c, 0)
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(F.concat(F.lit("$"), F.format_number(whole, 0)))


def inventory_listing(view: DataFrame) -> DataFrame:
    """The 18-column display listing of devices."""
    return view.select(
        "hostname",
        "device_type",
        "model",
        "serial_number",
        "state",
        "county",
        "site_name",
        "source",
        "software_version",
        F.date_format("eos_date", "yyyy-MM-dd").alias("eos_date"),
        F.date_format("eol_date", "yyyy-MM-dd").alias("eol_date"),
        fmt_days(F.col("days_to_eos")).alias("days_to_eos"),
        fmt_days(F.col("days_to_eol")).alias("days_to_eol"),
        "lifecycle_stage",
        fmt_one_decimal(F.col("risk_score")).alias("risk_score"),
        "risk_tier",
        fmt_dollars(F.col("total_cost")).alias("total_cost"),
        "support_level",
    )
