"""Yearly budget plans, purchase lists, exact medians and table checksums on small built rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import tempfile

import pytest

from fleetrisk.operators import budget, features
from fleetrisk.plans import exceptions, fleet, planning
from fleetrisk.schemas import INPUT_SCHEMAS
from fleetrisk.sources.csv_export import table_digest

VIEW = (
    "device_id string, hostname string, state string, risk_tier string, total_cost double, risk_cost_exposure double, "
    "device_type string, replacement_model string, device_cost double, labor_cost double, material_cost double, tax_oh double"
)


def _device(name, cost, exposure, tier="Critical", replacement=None, labor=0.0):
    return (name, name, "GA", tier, cost, exposure, "Switch", replacement, cost - labor, labor, 0.0, None)


def test_roadmap_buys_each_device_once_and_carries_no_money_over(spark):
    now, later = dt.date(2026, 2, 28), dt.date(2026, 12, 31)
    young = [_device("a", 60.0, 60.0), _device("b", 60.0, 50.0), _device("c", 30.0, 9.0), _device("d", 40.0, 4.0, "Low")]
    # By the second date, d has aged into the candidates.
    old = [*young[:3], _device("d", 40.0, 40.0)]
    views = {now: spark.createDataFrame(young, VIEW), later: spark.createDataFrame(old, VIEW)}
    out = tempfile.mkdtemp(prefix="roadmap-")
    years = {2026: now, 2027: later, 2028: later, 2029: later}
    rows = budget.refresh_roadmap(views.get, years, out, budget=100.0).collect()
    assert sorted((r.plan_year, r.selection_rank, r.device_id) for r in rows) == [
        (2026, 1, "a"), (2026, 2, "c"), (2027, 1, "d"), (2027, 2, "b")
    ]
    totals = {r.plan_year: (r.devices_selected, r.budget_remaining) for r in spark.read.parquet(f"{out}/totals").collect()}
    assert totals == {2026: (2, 10.0), 2027: (2, 0.0), 2028: (0, 100.0), 2029: (0, 100.0)}


def test_replacement_order_adds_up_and_finds_models_past_sale(spark):
    rows = [
        _device("a", 50.0, 50.0, replacement="new-1", labor=10.0),
        _device("b", 30.0, 20.0, replacement=" NEW-1", labor=5.0),
        _device("c", 20.0, 10.0),
        # The same device twice, as when the catalog lists its model twice: only one of them fits.
        _device("e", 40.0, 1.0, replacement="z"),
        _device("e", 40.0, 1.0, replacement="new-2"),
    ]
    catalog = spark.createDataFrame(
        [{"model": "NEW-1", "eos": "2025-01-01", "sheet_row": 1}, {"model": "new-1", "eos": "2025-06-01", "sheet_row": 2}],
        INPUT_SCHEMAS["model_catalog"],
    )
    got = budget.replacement_order(spark.createDataFrame(rows, VIEW), catalog, budget=140.0).collect()
    gone = (dt.date(2025, 6, 1), True)
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [
            ("Switch", "new-1", 1, 40.0, 10.0, *gone),
            ("Switch", " NEW-1", 1, 25.0, 5.0, *gone),
            ("Switch", None, 1, 20.0, 0.0, None, False),
            ("Switch", "new-2", 1, 40.0, 0.0, None, False),
        ],
        key=str,
    )


@pytest.mark.parametrize("size", [0, 1, 2, 301, 400])
def test_exact_medians_match_sorting(spark, size):
    rng = random.Random(size)
    # A third of the rows hold one value; c has values in few rows, d in none.
    rows = [
        (rng.choice([5.0, rng.uniform(-9, 9), rng.uniform(-9, 9)]), float(rng.randrange(4)), rng.choice([None, rng.random()]), None)
        for _ in range(size)
    ]
    got = features.exact_medians(spark.createDataFrame(rows, "a double, b double, c double, d double"), tuple("abcd"))
    found = {r.feature: r.median for r in got.collect()}
    for name, column in zip("abcd", zip(*rows, strict=True) if rows else [()] * 4, strict=True):
        known = [x for x in column if x is not None]
        assert found[name] == (pytest.approx(statistics.median(known)) if known else None)


def test_digest_ignores_order_but_not_copies_nulls_or_columns(spark):
    def digest(*rows):
        return table_digest(spark.createDataFrame(rows, "a string, b string"))

    first = digest(("x", None), ("y", "z"))
    assert first == digest(("y", "z"), ("x", None))
    assert first.row_count == 2
    others = [digest((None, "x"), ("y", "z")), digest(("x", ""), ("y", "z")), digest(("x", None), ("z", "y")), digest(("x", None), ("x", None))]
    assert all(other != first for other in others)


def test_views_of_later_dates_use_the_saved_devices(spark, small_dir, monkeypatch):
    devices = fleet.saved_devices(spark, small_dir).count()
    monkeypatch.setattr(fleet, "deduplicated_devices", None)
    later = planning.dated_views(spark, small_dir)(dt.date(2030, 12, 31))
    assert 0 < later.count() <= devices


def test_planning_jobs_save_only_the_columns_they_use(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(fleet, "shared_dir", lambda spark: str(tmp_path))
    planned = fleet.saved_fleet(spark, small_dir, planning=True)
    stored = fleet.saved_devices(spark, small_dir, planning=True)
    assert set(stored.columns) <= {*fleet.PLANNING_COLUMNS, "_raw_risk"}
    whole = fleet.saved_fleet(spark, small_dir).select(*fleet.PLANNING_COLUMNS)
    assert planned.count() > 0
    assert planned.exceptAll(whole).isEmpty() and whole.exceptAll(planned).isEmpty()


def test_merging_requests_saves_no_fleet(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(fleet, "shared_dir", lambda spark: str(tmp_path))
    assert exceptions.apply_exception_requests(spark, small_dir).count() > 0
    assert not list(tmp_path.iterdir())
