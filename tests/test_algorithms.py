"""Distributed algorithms against plain sequential versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from fleetrisk.operators import budget, geo, ordering
from fleetrisk.operators import register as reg
from fleetrisk.schemas import INPUT_SCHEMAS, REGISTER_SCHEMA

MILES_PER_DEG_LAT = 69.05


def _view(spark, rows):
    return spark.createDataFrame(
        rows,
        "device_id string, hostname string, latitude double, longitude double, risk_score double, "
        "risk_tier string, state string, site_name string, total_cost double",
    )


def _brute_clusters(rows, radius_miles):
    eps = geo.eps_radians(radius_miles)
    pts = [(r[2], r[3]) for r in rows if r[2] is not None and r[3] is not None]
    if len(pts) < 2:
        return {r[0]: -2 for r in rows}
    coords = sorted(set(pts))
    parent = {c: c for c in coords}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    def dist(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
            (math.radians(b[1]) - math.radians(a[1])) / 2
        ) ** 2
        return 2 * math.asin(math.sqrt(h))

    for i, a in enumerate(coords):
        for b in coords[i + 1:]:
            if dist(a, b) <= eps:
                parent[find(a)] = find(b)
    members = {}
    for r in rows:
        if r[2] is not None and r[3] is not None:
            members.setdefault(find((r[2], r[3])), []).append(r)
    multi = [m for m in members.values() if len(m) >= 2]
    multi.sort(key=lambda m: min((x[1] is None, x[1] or "") for x in m))
    out = {r[0]: -2 for r in rows}
    for r in rows:
        if r[2] is not None:
            out[r[0]] = -1
    for i, m in enumerate(multi):
        for r in m:
            out[r[0]] = i
    return out


def test_clusters_match_brute_force(spark):
    step = 4.0 / MILES_PER_DEG_LAT  # about four miles of latitude
    rows = [
        # three points in a line four miles apart: one chained cluster at 5 miles
        ("a", "A1", 30.0, -90.0), ("b", "B1", 30.0 + step, -90.0), ("c", "C1", 30.0 + 2 * step, -90.0),
        # two devices at one remote site: a cluster; one alone elsewhere: -1; one unlocated: -2
        ("d", "D1", 40.0, -80.0), ("e", "E1", 40.0, -80.0), ("f", "F1", 45.0, -70.0), ("g", "G1", None, None),
        # a campus of many devices at one coordinate, and nulls in hostname
        *[(f"k{i}", None if i % 3 == 0 else f"K{i:02d}", 35.0, -85.0) for i in range(30)],
    ]
    rnd = random.Random(7)
    rows += [(f"r{i}", f"R{i:03d}", 33.0 + rnd.random(), -88.0 + rnd.random()) for i in range(60)]
    full = [(*r, 1.0, "Low", "AL", "S", 1.0) for r in rows]
    view = _view(spark, full)
    for radius in (1, 5, 10, 25):
        got = {r["device_id"]: r["cluster_id"] for r in geo.cluster_by_radius(view, radius).collect()}
        assert got == _brute_clusters(rows, radius), radius


def test_dense_cubes_are_split_until_a_close_pair_is_found(spark, monkeypatch):
    rnd = random.Random(11)
    # Two towns of one coordinate per device, a little less or more than the radius apart.
    for gap, clusters in ((4.9, {0}), (5.1, {0, 1})):
        rows = []
        for town, low in enumerate((0.0, 1.0 + gap)):
            rows += [(f"D{town}-{i}", f"h{town}-{i:04d}", 33.0 + (low + rnd.random()) / MILES_PER_DEG_LAT, -84.0) for i in range(400)]
        rows += [(f"E{t}", f"i{t}", 33.0 + at / MILES_PER_DEG_LAT, -84.0) for t, at in enumerate((1.0, 1.0 + gap))]
        view = spark.createDataFrame(rows, "device_id string, hostname string, latitude double, longitude double")
        for few in (4, 1_000_000):
            monkeypatch.setattr(geo, "FEW_PAIRS", few)
            assert {r["cluster_id"] for r in geo.cluster_by_radius(view, 5).collect()} == clusters


def test_fewer_than_two_located_is_all_unlocated(spark):
    view = _view(spark, [("a", "A", 30.0, -90.0, 1.0, "Low", None, None, 1.0), ("b", "B", None, None, 1.0, "Low", None, None, 1.0)])
    assert {r["cluster_id"] for r in geo.cluster_by_radius(view, 5).collect()} == {-2}


def _walk(costs, limit):
    remaining, taken = Decimal(str(limit)), []
    for i, c in enumerate(costs):
        if Decimal(str(c)) <= remaining:
            taken.append(i)
            remaining -= Decimal(str(c))
    if not taken and costs:
        taken = [min(range(len(costs)), key=lambda i: (Decimal(str(costs[i])), i))]
    return taken


def test_greedy_budget_matches_sequential_walk(spark):
    rnd = random.Random(3)
    for trial in range(4):
        n = rnd.randint(5, 60)
        costs = [rnd.choice([60.0, 50.0, 30.0, 12.5, 7.25, 100.0, 3.0]) for _ in range(n)]
        ratios = [round(rnd.random(), 3) for _ in range(n)]
        rows = [
            (f"D{i:03d}", f"h{i}", "GA", c, r * c, "Critical" if i % 2 else "High", 1.0)
            for i, (c, r) in enumerate(zip(costs, ratios))
        ]
        view = spark.createDataFrame(
            rows, "device_id string, hostname string, state string, total_cost double, risk_cost_exposure double, "
            "risk_tier string, risk_score double",
        )
        limit = rnd.choice([10.0, 100.0, 250.0, 10_000.0])
        plan = budget.refresh_budget_plan(view, limit).orderBy("selection_rank").collect()
        order = sorted(range(n), key=lambda i: (-(rows[i][4] / rows[i][3]), rows[i][0], rows[i][3]))
        expected = [order[i] for i in _walk([costs[i] for i in order], limit)]
        assert [r["device_id"] for r in plan] == [rows[i][0] for i in expected], (trial, limit)
        if plan:
            assert plan[-1]["cumulative_cost"] == float(sum(Decimal(str(costs[i])) for i in expected))


def test_walk_over_batches_equals_the_sequential_walk():
    rnd = random.Random(5)
    for _ in range(200):
        costs = [rnd.choice([1, 2, 3, 7, 20, 90]) for _ in range(rnd.randint(1, 40))]
        limit, cut = rnd.randint(1, 120), rnd.randint(0, 40)
        ranks, money = np.arange(len(costs)), np.array(costs)
        taken = list(budget.walk([(ranks[:cut], money[:cut]), (ranks[cut:], money[cut:])], limit))
        assert [int(r) for part in taken for r in part] == (_walk(costs, limit) if limit >= min(costs) else [])


def test_only_affordable_candidates_of_a_common_cost_are_walked(spark):
    rows = [(i % 3, i, Decimal(50 if i % 10 else 7)) for i in range(1, 2001)]
    cands = spark.createDataFrame(rows, "_part int, priority_rank long, _cost decimal(38, 6)")
    left = budget.affordable(cands, Decimal(500)).collect()
    assert sorted(r["priority_rank"] for r in left if r["cost"] == 50_000_000) == [i for i in range(1, 12) if i % 10][:10]
    assert sum(r["cost"] == 7_000_000 for r in left) == 500 // 7


def test_budget_examples(spark):
    rows = [("a", "h", "GA", 60.0, 54.0, "Critical", 90.0), ("b", "h", "GA", 50.0, 40.0, "Critical", 80.0),
            ("c", "h", "GA", 30.0, 21.0, "High", 70.0)]
    view = spark.createDataFrame(
        rows, "device_id string, hostname string, state string, total_cost double, risk_cost_exposure double, "
        "risk_tier string, risk_score double",
    )
    assert [r["device_id"] for r in budget.refresh_budget_plan(view, 100.0).orderBy("selection_rank").collect()] == ["a", "c"]
    small = budget.refresh_budget_plan(view, 10.0)
    assert [r["device_id"] for r in small.collect()] == ["c"]
    assert budget.budget_summary(small, 10.0).first()["budget_remaining"] == -20.0


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 5), f"k{rnd.randint(0, 999):03d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, i int")
    got = ordering.global_row_number(df, [F.desc("a"), F.asc("b"), F.asc("i")], "n", partitions=7)
    ranked = {r["i"]: r["n"] for r in got.collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [ranked[r[2]] for r in expected] == list(range(1, 501))


def _sequential_register(stored, requests, hostnames):
    reg_rows = list(stored)
    for rid, action, dev, reason, owner, at in sorted(requests):
        act, dev = (action or "").strip().lower(), (dev or "").strip()
        if act == "remove":
            reg_rows = [r for r in reg_rows if r[0] != dev]
        elif act == "add":
            if not (reason or "").strip() or not (owner or "").strip() or any(r[0] == dev for r in reg_rows):
                continue
            day = at.date()
            m = day.month - 1 + 6
            y, m = day.year + m // 12, m % 12 + 1
            last = [31, 29 if y % 4 == 0 and (y % 100 or y % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
            review = dt.date(y, m, min(day.day, last[m - 1]))
            reg_rows.append((dev, hostnames.get(dev, dev), reason.strip(), day.isoformat(), owner.strip(), review.isoformat()))
    return reg_rows


def test_register_merge_matches_sequential_loop(spark):
    t = dt.datetime(2026, 8, 31, 10, 0, tzinfo=dt.timezone.utc)
    # Made-up register entries and change requests, with blanks, repeats and odd spacing.
    stored = [("NA-A", "A", "lab", "2025-01-01", "ops", "2025-07-01"), ("NA-A", "A", "lab", "2025-01-01", "ops", "2025-07-01"),
              ("CC-B", "B", "spare", "2025-02-01", "ops", None)]
    requests = [
        (1, "add", "NA-C", "Line 1\nline 2", " owner ", t), (2, "Add", "NA-C", "again", "o", t),
        (3, "REMOVE ", "NA-A", None, None, t), (4, "add", "NA-A", "back", "o", t), (5, "add", "PA-D", "  ", "o", t),
        (6, "add", "PA-D", "why", None, t), (7, "remove", "NA-C", "", "", t), (8, "add", " NA-C ", "third", "o", t),
        (9, "rename", "CC-B", "x", "y", t), (10, "remove", "ZZ-UNKNOWN", None, None, t),
    ]
    fleet = spark.createDataFrame([("NA-C", "C"), ("NA-C", "C")], "device_id string, hostname string")
    new, rejected = reg.apply_exception_requests(
        spark.createDataFrame(stored, REGISTER_SCHEMA), spark.createDataFrame(requests, INPUT_SCHEMAS["exception_requests"]), fleet
    )
    assert sorted(tuple(r) for r in new.collect()) == sorted(_sequential_register(stored, requests, {"NA-C": "C"}))
    reasons = {r["request_id"]: r["rejection_reason"] for r in rejected.collect()}
    assert reasons == {2: "already registered", 5: "blank reason", 6: "blank owner", 9: "unknown action"}


def test_register_merge_with_a_hot_id_spread_over_partitions(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2026, 1, 31, 8, 0, tzinfo=dt.timezone.utc)
    ids = ["NA-HOT"] * 100 + [f"NA-D{i % 40}" for i in range(200)]
    rnd.shuffle(ids)
    # Made-up requests: a third name one device; actions, reasons and owners vary.
    requests = [
        (
            i + 1,
            rnd.choice(["add", "add", "remove", " Add ", "noop"]),
            dev,
            rnd.choice(["reason", "", None, "lab\nnote"]),
            rnd.choice(["team", " ", None]),
            t0 + dt.timedelta(days=i % 50),
        )
        for i, dev in enumerate(ids)
    ]
    stored = [("NA-HOT", "HOT", "r", "2025-01-01", "o", "2025-07-01"), ("NA-D3", "D3", "r", "2025-01-01", "o", None)]
    fleet = spark.createDataFrame([("NA-HOT", "HOT")], "device_id string, hostname string")
    new, _ = reg.apply_exception_requests(
        spark.createDataFrame(stored, REGISTER_SCHEMA), spark.createDataFrame(requests, INPUT_SCHEMAS["exception_requests"]), fleet
    )
    assert sorted(tuple(r) for r in new.collect()) == sorted(_sequential_register(stored, requests, {"NA-HOT": "HOT"}))
