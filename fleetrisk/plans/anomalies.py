"""Anomaly jobs over the default view: standardized features, isolation forest, reports.

Standardization has a SQL statement beside it; the forest is randomized, so its
jobs are checked by their laws (share flagged, score order) in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators import anomaly
from fleetrisk.plans.fleet_sql import with_view
from fleetrisk.plans.views import planning_view

REPORT_COLUMNS = [
    "device_id", "hostname", "device_type", "state", "model", "risk_tier", "risk_score", "uptime_days",
    "total_cost",
]


def standardize_features(spark: SparkSession, table_dir: str) -> DataFrame:
    z = anomaly.standardize_features(planning_view(spark, table_dir))
    return z.select("device_id", "hostname", *anomaly.Z)


def _z(c: str) -> str:
    x = f"coalesce(CAST({c} AS DOUBLE), 0.0)"
    return (
        f"CASE WHEN (SELECT stddev_pop({x}) FROM view) > 0 "
        f"THEN ({x} - (SELECT avg({x}) FROM view)) / (SELECT stddev_pop({x}) FROM view) ELSE 0.0 END"
    )


STANDARDIZE_FEATURES_SQL = with_view(
    f"""SELECT device_id, hostname, {_z('uptime_days')} AS z_uptime, {_z('total_cost')} AS z_cost,
         {_z('risk_score')} AS z_score FROM view"""
)


def _scored(spark: SparkSession, table_dir: str) -> DataFrame:
    return anomaly.detect_anomalies(planning_view(spark, table_dir), REPORT_COLUMNS)


def detect_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    return _scored(spark, table_dir).select("device_id", "hostname", "anomaly_score", "is_anomaly")


def anomaly_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    return anomaly.anomaly_kpis(_scored(spark, table_dir))


def anomalies_by_tier(spark: SparkSession, table_dir: str) -> DataFrame:
    return anomaly.anomalies_by_tier(_scored(spark, table_dir))


def top_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    return anomaly.top_anomalies(_scored(spark, table_dir))
