"""Fleet rules on small made-up inventories: dedup priority, catalog fallback, costs, risk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import conform, enrich, risk
from fleetrisk.operators.dedup import dedup_by_priority
from fleetrisk.schemas import INPUT_SCHEMAS
from fleetrisk.sources.tables import SchemaError, conform_schema

AS_OF = dt.date(2026, 2, 28)


def _devices(spark, rows):
    cols = conform.STANDARD + ["record_id"]
    schema = ", ".join(f"{c} {'double' if c == 'uptime_days' else 'bigint' if c == 'record_id' else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_dedup_prefers_source_then_record(spark):
    # Made-up devices: one hostname in all four feeds, and two spellings of another.
    base = [None] * 8
    rows = [
        ("NA-H1", "H1", "NA", *base, 1),
        ("CC-H1", "H1", "CatCtr", *base, 9),
        ("CC-H1", "H1", "CatCtr", *base, 5),
        ("PA-H1", "H1", "PrimeAP", *base, 2),
        ("WL-H1", "H1", "PrimeWLC", *base, 3),
        ("NA-zzabc1", "zzabc1", "NA", *base, 4),
        ("NA-ZZABC1", "ZZABC1", "NA", *base, 6),
        ("NA-nan", None, "NA", *base, 7),
        ("PA-nan", None, "PrimeAP", *base, 8),
    ]
    out = dedup_by_priority(_devices(spark, rows), conform.STANDARD + ["record_id"])
    got = {(r["hostname"], r["device_id"], r["record_id"]) for r in out.collect()}
    assert got == {("H1", "CC-H1", 5), ("zzabc1", "NA-zzabc1", 4), ("ZZABC1", "NA-ZZABC1", 6), (None, "PA-nan", 8)}


def test_wired_status_and_type_filters(spark):
    schema = INPUT_SCHEMAS["wired_inventory"]
    rows = [
        (1, "H1", None, "M", None, None, None, " ACTIVE ", None, None),
        (2, "H2", "Switch", "M", None, None, None, None, None, None),
        (3, "H3", " wireless controller", "M", None, None, None, "active", None, None),
        (4, "H4", "Access Point", "M", None, None, None, "Active", "40d:1h:0m:0s", None),
    ]
    out = conform.conform_wired(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["hostname"] for r in out) == ["H1", "H4"]
    assert {r["hostname"]: r["uptime_days"] for r in out} == {"H1": None, "H4": 40.0}


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("x",)], "host_name string")
    with pytest.raises(SchemaError):
        conform_schema(df, INPUT_SCHEMAS["wired_inventory"], "wired_inventory")


def _catalog(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS["model_catalog"])


def _located(spark, models):
    rows = [(f"NA-D{i}", f"D{i}", "NA", "Router", m) for i, m in enumerate(models)]
    return spark.createDataFrame(rows, "device_id string, hostname string, source string, raw_device_type string, model string")


def test_catalog_exact_then_fallback(spark):
    cat = _catalog(
        spark,
        [
            ("M1-E", "2020-01-01", "2021-01-01", "c", "r", 10.0, 1.0, None, None, 1),
            ("M1-S", None, None, "c2", "r2", 99.0, 9.0, None, None, 2),
            ("M2", "2030-01-01", None, "c", None, 20.0, 2.0, None, None, 3),
            ("M2", "2031-01-01", None, "c", None, 21.0, 2.0, None, None, 4),
            ("M3", "TBD", None, "c", None, None, None, None, None, 5),
        ],
    )
    out = enrich.join_catalog(_located(spark, ["M1-S", "m2 ", "M3", "M9", None]), cat, with_match_flag=True)
    got = sorted((r["model"] or "", r["device_cost"], r["_catalog_matched"], r["eos_date"]) for r in out.collect())
    assert got == [
        ("", None, False, None),
        ("M1-S", 10.0, True, dt.date(2020, 1, 1)),
        ("M3", None, True, None),
        ("M9", None, False, None),
        ("m2 ", 20.0, True, dt.date(2030, 1, 1)),
        ("m2 ", 21.0, True, dt.date(2031, 1, 1)),
    ]


def test_costs_flags_score_and_tier(spark):
    rows = [
        ("a", "Router", None, None, None, None, dt.date(2026, 2, 27), dt.date(2026, 2, 27), 3650.0),
        ("b", "Load Balancer", None, None, None, None, dt.date(2026, 2, 27), dt.date(2026, 2, 27), None),
        ("c", "Router", None, None, None, None, dt.date(2026, 2, 27), None, None),
        ("d", "Router", 0.0, None, None, None, None, dt.date(2026, 2, 28), None),
        ("e", "Router", None, None, None, None, None, dt.date(2027, 2, 28), None),
        ("f", "Router", None, None, None, None, None, dt.date(2027, 3, 1), None),
    ]
    df = spark.createDataFrame(
        rows,
        "device_id string, raw_device_type string, device_cost double, labor_cost double, material_cost double, "
        "tax_oh double, eos_date date, eol_date date, uptime_days double",
    )
    scored = risk.risk_exposure(risk.risk_score(risk.lifecycle_stage(risk.lifecycle_flags(risk.fill_costs(df)))))
    got = {r["device_id"]: r for r in scored.collect()}
    assert got["a"]["total_cost"] == 6800.0 and got["b"]["total_cost"] == 0.0
    assert got["d"]["total_cost"] == 1800.0
    assert (got["a"]["risk_score"], got["b"]["risk_score"], got["c"]["risk_score"]) == (100.0, 90.9, 26.0)
    assert got["d"]["is_approaching_eol"] and not got["d"]["is_past_eol"]
    assert got["e"]["is_approaching_eol"] and not got["f"]["is_approaching_eol"]
    assert got["a"]["lifecycle_stage"] == "Critical - Past EoL"
    assert got["f"]["lifecycle_stage"] == "Active - Supported"
    assert got["a"]["risk_tier"] == "Critical" and got["c"]["risk_tier"] == "Medium"


def test_tier_bins_are_right_closed(spark):
    df = spark.createDataFrame([(s,) for s in [0.0, 25.0, 50.0, 75.0, 75.1]], "s double")
    tiers = [r[0] for r in df.select(risk.risk_tier_expr(F.col("s"))).collect()]
    assert tiers == ["Low", "Low", "Medium", "High", "Critical"]
