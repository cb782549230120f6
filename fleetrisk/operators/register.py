"""The exception register: reviews, candidates, impact and merging change requests.

Merging requests is sequential only per device id: a request's outcome depends on
earlier requests for the same id, through the kind of the last state-changing
request before it. That is a segmented "last value so far" scan, run without
letting one id become one task: requests are range-partitioned on (id, request id),
each partition scans its own piece of every id, and the carry from earlier
partitions comes from a table with one row per (partition, id) pair. A device id
holding a third of all requests is thus spread over many tasks, and nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk import config
from fleetrisk.functions.dates import days_from, parse_iso_date
from fleetrisk.functions.numeric import count_where, sum_or_zero
from fleetrisk.functions.text import trim_ws
from fleetrisk.operators.ordering import range_pinned
from fleetrisk.operators.views import registered_only
from fleetrisk.schemas import REGISTER_COLUMNS

REVIEW_MONTHS = 6
UPCOMING_DAYS = 30
DEFAULT_CANDIDATE_TIERS = ("Critical", "High")


def exception_reviews(register: DataFrame, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Every register row with its review date, days to review, and overdue/upcoming flags."""
    review = parse_iso_date("review_date")
    days = days_from(review, as_of)
    return register.select(
        "device_id",
        "hostname",
        review.alias("review_date"),
        days.alias("days_to_review"),
        F.coalesce(days < 0, F.lit(False)).alias("is_overdue"),
        F.coalesce(days.between(0, UPCOMING_DAYS), F.lit(False)).alias("is_upcoming"),
    )


def exception_candidates(fleet: DataFrame, tiers: Sequence[str] = DEFAULT_CANDIDATE_TIERS) -> DataFrame:
    """Fleet rows in the chosen tiers (all tiers when empty), highest risk first."""
    rows = fleet.filter(F.col("risk_tier").isin(*tiers)) if tiers else fleet
    return rows.select(
        "device_id", "hostname", "model", "lifecycle_stage", "risk_score", "risk_tier"
    ).orderBy(F.desc("risk_score"), "device_id")


def exception_impact(fleet: DataFrame, register: DataFrame) -> DataFrame:
    """Devices, cost, exposure and critical count held back by registered exceptions."""
    held = registered_only(fleet, register)
    return held.agg(
        F.count(F.lit(1)).alias("devices"),
        sum_or_zero(F.col("total_cost")).alias("total_cost"),
        sum_or_zero(F.col("risk_cost_exposure")).alias("total_exposure"),
        count_where(F.col("risk_tier") == "Critical").alias("critical_count"),
    )


def _blank(c: Column) -> Column:
    return F.coalesce(trim_ws(c), F.lit("")) == ""


def previous_state(events: DataFrame) -> DataFrame:
    """``events`` with ``_prev``: the last non-null ``_state`` before each row of its device id.

    Rows are ordered by request id within a device id. The scan runs per range
    partition, and each partition's start value comes from the earlier partitions.
    """
    pinned = range_pinned(events, [F.col("device_id"), F.col("request_id")])
    within = (
        Window.partitionBy("_part", "device_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = pinned.withColumn("_prev_here", F.last("_state", ignorenulls=True).over(within))
    # Last state of each id in each partition, then the last one in earlier partitions.
    pieces = pinned.groupBy("_part", "device_id").agg(
        F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("request_id"))).alias("_last")
    )
    before = Window.partitionBy("device_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)).select(
        F.col("_part").alias("_in"), F.col("device_id").alias("_of"), "_carry"
    )
    # Requests that name no device belong together too.
    joined = scanned.join(carry, (F.col("_part") == F.col("_in")) & F.col("device_id").eqNullSafe(F.col("_of")), "left")
    return joined.withColumn("_prev", F.coalesce(F.col("_prev_here"), F.col("_carry"))).drop(
        "_prev_here", "_carry", "_part", "_pos", "_in", "_of"
    )


def classify_requests(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Each request with its outcome: 'accepted' or the reason it was rejected.

    Adds are rejected, in order, for a blank reason, a blank owner, or an id already
    registered at that point; removes always apply; other actions are rejected.
    """
    req = requests.select(
        "request_id",
        F.lower(trim_ws("action")).alias("action"),
        trim_ws("device_id").alias("device_id"),
        "reason",
        "owner",
        "requested_at",
    )
    is_add, is_remove = F.col("action") == "add", F.col("action") == "remove"
    valid_add = is_add & ~_blank(F.col("reason")) & ~_blank(F.col("owner"))
    state = F.when(is_remove, F.lit("remove")).when(valid_add, F.lit("add"))
    stored = register.select("device_id").filter(F.col("device_id").isNotNull()).distinct()
    stored = stored.withColumn("_stored", F.lit(True))
    staged = previous_state(req.withColumn("_state", state)).join(stored, on="device_id", how="left")
    registered_before = F.coalesce(
        F.col("_prev") == "add", F.col("_prev").isNull() & F.coalesce(F.col("_stored"), F.lit(False))
    )
    outcome = (
        F.when(is_remove, F.lit("accepted"))
        .when(~is_add, F.lit("unknown action"))
        .when(_blank(F.col("reason")), F.lit("blank reason"))
        .when(_blank(F.col("owner")), F.lit("blank owner"))
        .when(registered_before, F.lit("already registered"))
        .otherwise(F.lit("accepted"))
    )
    return staged.select(
        "request_id", "action", "device_id", "reason", "owner", "requested_at", outcome.alias("outcome")
    )


def apply_exception_requests(
    register: DataFrame, requests: DataFrame, fleet: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of requests into the register; returns (new register, rejected requests).

    Stored rows stay unless their id is removed by any request of the batch; an
    accepted add stays unless a later request removes its id. New rows carry the
    fleet's hostname for the id (else the id), trimmed reason and owner, the request
    date and a review date six calendar months on (clamped to month end).
    """
    outcomes = classify_requests(requests, register)
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    last_remove = (
        accepted.filter(F.col("action") == "remove")
        .groupBy("device_id")
        .agg(F.max("request_id").alias("_last_remove"))
    )
    kept_stored = register.join(last_remove.select("device_id"), on="device_id", how="left_anti")
    requested = accepted.select("device_id").distinct()
    hostnames = fleet.join(requested, on="device_id", how="left_semi").groupBy("device_id").agg(F.min("hostname").alias("_fleet_hostname"))
    day = F.to_date("requested_at")
    adds = (
        accepted.filter(F.col("action") == "add")
        .join(last_remove, on="device_id", how="left")
        .filter(F.col("_last_remove").isNull() | (F.col("_last_remove") < F.col("request_id")))
        .join(hostnames, on="device_id", how="left")
        .select(
            "device_id",
            F.coalesce(F.col("_fleet_hostname"), F.col("device_id")).alias("hostname"),
            trim_ws("reason").alias("exception_reason"),
            F.date_format(day, "yyyy-MM-dd").alias("exception_date"),
            trim_ws("owner").alias("exception_owner"),
            F.date_format(F.add_months(day, REVIEW_MONTHS), "yyyy-MM-dd").alias("review_date"),
        )
    )
    new_register = kept_stored.select(*REGISTER_COLUMNS).unionByName(adds)
    rejected = outcomes.filter(F.col("outcome") != "accepted").select(
        "request_id", "action", "device_id", F.col("outcome").alias("rejection_reason")
    )
    return new_register, rejected
