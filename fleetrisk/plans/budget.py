"""Refresh budget jobs over the default view, with SQL statements of each.

The SQL walks the ranked candidates one by one with a recursive CTE (the
sequential definition of the greedy plan); the Spark jobs compute the same plan
in a few distributed rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.config import DEFAULT_BUDGET
from fleetrisk.operators import budget
from fleetrisk.plans.fleet_sql import VIEW_CTES
from fleetrisk.plans.views import planning_view
from fleetrisk.session import job_dir


def rank_refresh_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    return budget.rank_refresh_candidates(planning_view(spark, table_dir))


def refresh_budget_plan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The $10M refresh plan: devices taken greedily by exposure per dollar.

    The selection and its summary are written to a new job folder.
    """
    out = job_dir(spark, "refresh_budget_plan")
    plan = budget.refresh_budget_plan(planning_view(spark, table_dir), DEFAULT_BUDGET)
    plan.write.parquet(f"{out}/selection")
    plan = spark.read.schema(plan.schema).parquet(f"{out}/selection")
    budget.budget_summary(plan, DEFAULT_BUDGET).write.parquet(f"{out}/summary")
    return plan


def budget_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    plan = budget.refresh_budget_plan(planning_view(spark, table_dir), DEFAULT_BUDGET)
    return budget.budget_summary(plan, DEFAULT_BUDGET)


def budget_by_state(spark: SparkSession, table_dir: str) -> DataFrame:
    plan = budget.refresh_budget_plan(planning_view(spark, table_dir), DEFAULT_BUDGET)
    return budget.budget_by_state(plan)


def candidate_ctes(columns: str = "", ties: str = "", where: str = "") -> str:
    """CTE ``cand``: ranked candidates of ``view``, with further columns, tie-breaks and conditions."""
    return f""",
cand AS (
  SELECT CAST(row_number() OVER (ORDER BY priority_ratio DESC, device_id, total_cost{ties}) AS INTEGER)
      AS priority_rank, *
  FROM (SELECT device_id, hostname, state, total_cost, risk_cost_exposure,
          CASE WHEN isfinite(risk_cost_exposure / total_cost) THEN risk_cost_exposure / total_cost
               ELSE 0.0 END AS priority_ratio{columns}
        FROM view WHERE risk_tier IN ('Critical', 'High') AND total_cost > 0 AND NOT isnan(total_cost){where})
)"""


RANK_REFRESH_CANDIDATES_SQL = f"WITH {VIEW_CTES}{candidate_ctes()}\nSELECT * FROM cand"


def plan_ctes(columns: str = "", ties: str = "", where: str = "") -> str:
    """The WITH clause up to ``taken`` (candidates the budget buys) and ``plan`` (with running totals)."""
    return f"WITH RECURSIVE {VIEW_CTES}{candidate_ctes(columns, ties, where)}," + _WALK_CTES


_WALK_CTES = """
walk(r, remaining, took) AS (
  SELECT 0, CAST(10000000 AS DECIMAL(38, 6)), false
  UNION ALL
  SELECT c.priority_rank,
    CASE WHEN CAST(c.total_cost AS DECIMAL(38, 6)) <= w.remaining
         THEN w.remaining - CAST(c.total_cost AS DECIMAL(38, 6)) ELSE w.remaining END,
    CAST(c.total_cost AS DECIMAL(38, 6)) <= w.remaining
  FROM walk w JOIN cand c ON c.priority_rank = w.r + 1
),
walked AS (SELECT c.* FROM cand c JOIN walk w ON w.r = c.priority_rank AND w.took),
fallback AS (
  SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM walked)
  ORDER BY CAST(total_cost AS DECIMAL(38, 6)), priority_rank LIMIT 1
),
taken AS (SELECT * FROM walked UNION ALL SELECT * FROM fallback),
plan AS (
  SELECT CAST(row_number() OVER (ORDER BY priority_rank) AS INTEGER) AS selection_rank,
    priority_rank, device_id, hostname, state, total_cost, risk_cost_exposure, priority_ratio,
    CAST(sum(CAST(total_cost AS DECIMAL(38, 6))) OVER (ORDER BY priority_rank
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_cost,
    CAST(sum(CAST(risk_cost_exposure AS DECIMAL(38, 6))) OVER (ORDER BY priority_rank
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_exposure
  FROM taken
)"""

PLAN_CTES = plan_ctes()

REFRESH_BUDGET_PLAN_SQL = PLAN_CTES + "\nSELECT * FROM plan"

BUDGET_SUMMARY_SQL = (
    PLAN_CTES
    + """
SELECT devices_selected, CAST(used AS DOUBLE) AS budget_used, CAST(exp AS DOUBLE) AS exposure_eliminated,
  CASE WHEN used > 0 THEN round_even(CAST(exp AS DOUBLE) / CAST(used AS DOUBLE) * 1000.0, 0) / 1000.0
       ELSE 0.0 END AS roi_ratio,
  CAST(CAST(10000000 AS DECIMAL(38, 6)) - used AS DOUBLE) AS budget_remaining
FROM (SELECT count(*) AS devices_selected,
        coalesce(sum(CAST(total_cost AS DECIMAL(38, 6))), 0) AS used,
        coalesce(sum(CAST(risk_cost_exposure AS DECIMAL(38, 6))), 0) AS exp FROM plan)"""
)

BUDGET_BY_STATE_SQL = (
    PLAN_CTES
    + """,
per AS (SELECT state, count(*) AS devices, CAST(sum(CAST(total_cost AS DECIMAL(38, 6))) AS DOUBLE) AS total_cost
        FROM plan WHERE state IS NOT NULL GROUP BY state),
top AS (SELECT *, row_number() OVER (ORDER BY total_cost DESC, state) AS d FROM per
        ORDER BY total_cost DESC, state LIMIT 15)
SELECT state, devices, total_cost, CAST((SELECT count(*) FROM top) + 1 - d AS INTEGER) AS cost_order FROM top"""
)
