"""Exception register jobs: reviews, candidates, impact and merging change requests."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators import register as reg
from fleetrisk.plans.fleet import load_fleet
from fleetrisk.plans.fleet_sql import with_fleet
from fleetrisk.plans.views import fleet, register
from fleetrisk.session import shared_dir
from fleetrisk.sources import register_store
from fleetrisk.sources.tables import read_table


def exception_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    return reg.exception_reviews(register(spark, table_dir))


EXCEPTION_REVIEWS_SQL = """
SELECT device_id, hostname, review AS review_date, d AS days_to_review,
  coalesce(d < 0, false) AS is_overdue, coalesce(d BETWEEN 0 AND 30, false) AS is_upcoming
FROM (SELECT *, CAST(date_diff('day', DATE '2026-02-28', review) AS INTEGER) AS d FROM (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(regexp_replace(review_date, '^\\s+|\\s+$', '', 'g'),
    '^(\\d{4}-\\d{2}-\\d{2})$', 1), '') AS DATE) AS review FROM exception_register))"""


def exception_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    return reg.exception_candidates(fleet(spark, table_dir))


EXCEPTION_CANDIDATES_SQL = with_fleet(
    """SELECT device_id, hostname, model, lifecycle_stage, risk_score, risk_tier FROM fleet
       WHERE risk_tier IN ('Critical', 'High') ORDER BY risk_score DESC, device_id"""
)


def exception_impact(spark: SparkSession, table_dir: str) -> DataFrame:
    return reg.exception_impact(fleet(spark, table_dir), register(spark, table_dir))


EXCEPTION_IMPACT_SQL = with_fleet(
    """SELECT count(*) AS devices, coalesce(sum(total_cost), 0.0) AS total_cost,
         coalesce(sum(risk_cost_exposure), 0.0) AS total_exposure,
         count(*) FILTER (WHERE risk_tier = 'Critical') AS critical_count
       FROM fleet f WHERE EXISTS (SELECT 1 FROM exception_register r WHERE r.device_id = f.device_id)"""
)


def register_root(spark: SparkSession, table_dir: str) -> str:
    """Versioned register store of one input folder, under the shared folder."""
    tag = hashlib.sha1(table_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/exception_register/{tag}"


def merge_requests(
    spark: SparkSession, store_root: str, requests: DataFrame, fleet_df: DataFrame, version: int | None = None
) -> tuple[int, DataFrame]:
    """Apply ``requests`` to the newest stored register and write the result as a new version.

    Returns the new version number and the rejected requests (also written beside it).
    """
    current = register_store.read_register(spark, store_root)
    new_register, rejected = reg.apply_exception_requests(current, requests, fleet_df)
    written = register_store.write_register(new_register, store_root, version)
    rejected.write.parquet(f"{store_root.rstrip('/')}/rejected/v{written:08d}-{uuid.uuid4().hex[:12]}")
    return written, rejected


def apply_exception_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the request table into the register table as it is now, as a new register version.

    The table and all earlier versions stay readable. Of the fleet only hostnames are needed, once,
    so it is planned with the merge instead of being saved first.
    """
    root = register_root(spark, table_dir)
    requests = read_table(spark, table_dir, "exception_requests")
    new_register, rejected = reg.apply_exception_requests(
        register(spark, table_dir), requests, load_fleet(spark, table_dir)
    )
    version = register_store.write_register(new_register, root)
    rejected.write.parquet(f"{root}/rejected/v{version:08d}-{uuid.uuid4().hex[:12]}")
    return register_store.read_register(spark, root, version)


APPLY_EXCEPTION_REQUESTS_SQL = with_fleet(
    """, req AS (
  SELECT request_id, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act,
    regexp_replace(device_id, '^\\s+|\\s+$', '', 'g') AS id, reason, owner, requested_at,
    coalesce(regexp_replace(reason, '^\\s+|\\s+$', '', 'g'), '') <> '' AS ok_reason,
    coalesce(regexp_replace(owner, '^\\s+|\\s+$', '', 'g'), '') <> '' AS ok_owner
  FROM exception_requests),
ev AS (SELECT *, CASE WHEN act = 'remove' THEN 'remove' WHEN act = 'add' AND ok_reason AND ok_owner
                 THEN 'add' END AS st FROM req),
prev AS (SELECT *, last_value(st IGNORE NULLS) OVER (PARTITION BY id ORDER BY request_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_st FROM ev),
acc AS (SELECT * FROM prev p WHERE st = 'add' AND NOT coalesce(prev_st = 'add',
          EXISTS (SELECT 1 FROM exception_register r WHERE r.device_id = p.id))),
last_rm AS (SELECT id, max(request_id) AS m FROM ev WHERE st = 'remove' GROUP BY id),
names AS (SELECT device_id, min(hostname) AS hostname FROM fleet GROUP BY device_id)
SELECT device_id, hostname, exception_reason, exception_date, exception_owner, review_date
FROM exception_register r WHERE NOT EXISTS (SELECT 1 FROM last_rm l WHERE l.id = r.device_id)
UNION ALL
SELECT a.id, coalesce(n.hostname, a.id), regexp_replace(a.reason, '^\\s+|\\s+$', '', 'g'),
  strftime(CAST(a.requested_at AS DATE), '%Y-%m-%d'), regexp_replace(a.owner, '^\\s+|\\s+$', '', 'g'),
  strftime(CAST(a.requested_at AS DATE) + INTERVAL 6 MONTH, '%Y-%m-%d')
FROM acc a LEFT JOIN last_rm l ON l.id = a.id LEFT JOIN names n ON n.device_id = a.id
WHERE l.m IS NULL OR l.m < a.request_id"""
)
