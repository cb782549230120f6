"""Physical plans stay JVM-side and free of Cartesian products; sketches stay close."""

from __future__ import annotations

import os
import tempfile

from fleetrisk.plans import reports
from fleetrisk.plans.fleet import load_fleet
from fleetrisk.plans.views import register


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fleet_plan_has_no_cartesian_product_or_python(spark, small_dir):
    plan = _plan(load_fleet(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_report_scans_read_only_needed_columns(spark, small_dir):
    # A view cached by another test would stand in for the scans; plan from the files.
    spark.catalog.clearCache()
    plan = _plan(reports.state_cost_ranking(spark, small_dir))
    # The feeds were joined once before; the report reads the saved devices, and those only once.
    assert "wired_inventory" not in plan and plan.count("report_devices") == 1
    assert "serial_number" not in plan and "software_version" not in plan


def test_approximate_distinct_counts_within_five_percent(spark, small_dir):
    exact = reports.coverage_summary(spark, small_dir).first()
    approx = reports.approx_coverage_summary(spark, small_dir).first()
    assert approx["devices"] == exact["devices"]
    for c in ("distinct_models", "distinct_site_names", "distinct_states"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_absent_register_reads_empty(spark):
    empty_dir = tempfile.mkdtemp(prefix="no-register-")
    assert os.listdir(empty_dir) == []
    df = register(spark, empty_dir)
    assert df.count() == 0 and "device_id" in df.columns


def test_rerun_of_fleet_build_replaces_output_as_a_whole(spark, small_dir):
    from fleetrisk.plans.fleet import latest_fleet_build, run_fleet_build
    from fleetrisk.sources.tables import read_tables

    out = tempfile.mkdtemp(prefix="fleet-build-")
    first = run_fleet_build(spark, read_tables(spark, small_dir), out)
    second = run_fleet_build(spark, read_tables(spark, small_dir), out)
    latest = latest_fleet_build(spark, out)
    assert latest.fleet_path == second.fleet_path != first.fleet_path
    report = {r["metric"]: r["value"] for r in spark.read.parquet(latest.quality_path).collect()}
    assert len(report) == 24
    assert report["final_device_count"] == spark.read.parquet(latest.fleet_path).count()
    assert report["combined_pre_dedup"] - report["deduped_by_hostname"] == report["combined_pre_decom"]
