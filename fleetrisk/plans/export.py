"""Exporting the report tables as CSV files, each verified by reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators import anomaly, budget, geo, lifecycle_model, reports, views
from fleetrisk.plans.anomalies import REPORT_COLUMNS as ANOMALY_COLUMNS
from fleetrisk.plans.lifecycle import PREDICTION_COLUMNS, trained
from fleetrisk.plans.views import fleet as load_fleet_job
from fleetrisk.plans.views import register as load_register
from fleetrisk.session import cut_lineage, job_dir
from fleetrisk.sources.csv_export import export_verified


def report_tables(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    """The twelve exported reports, built from the saved fleet and the classifier of its folder."""
    fleet = load_fleet_job(spark, table_dir)
    register = load_register(spark, table_dir)
    view = views.exclude_exceptions(fleet, register)
    summary = cut_lineage(geo.cluster_summary(geo.clustered_view(view, 5)))
    fitted = trained(spark, table_dir)
    predictions = lifecycle_model.predict_lifecycle(view, fitted, PREDICTION_COLUMNS)
    return {
        "fleet": fleet,
        "clusters": summary,
        "counties": reports.county_risk_summary(view),
        "inventory": views.inventory_listing(view),
        "models": reports.top_at_risk_models(view),
        "projection": reports.projection_detail(view),
        "savings": geo.top_clusters(summary),
        "states": reports.state_cost_ranking(view),
        "register": register,
        "hidden_risk": lifecycle_model.top_hidden_risk(predictions),
        "budget": budget.refresh_budget_plan(view),
        "anomalies": anomaly.top_anomalies(anomaly.detect_anomalies(view, ANOMALY_COLUMNS)),
    }


def export_report_csvs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write each report as CSV with a header under a fresh folder; return row counts."""
    out = job_dir(spark, "report_csv")
    counts = [(name, export_verified(df, f"{out}/{name}")) for name, df in report_tables(spark, table_dir).items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")
