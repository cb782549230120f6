"""Laws of the randomized jobs, stream restarts and CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import anomaly, features, lifecycle_model
from fleetrisk.plans.views import default_view
from fleetrisk.schemas import FEED_TABLES
from fleetrisk.sources.csv_export import export_verified, read_csv
from fleetrisk.sources.tables import read_tables
from fleetrisk.streaming.fleet_stream import FleetStream
from compare import assert_same_rows, rows_of_spark
from fleetrisk.plans.fleet import load_fleet


@pytest.fixture(scope="module")
def view(spark, small_dir):
    return default_view(spark, small_dir).cache()


def test_class_quotas():
    q = features.class_quotas({0: 7, 1: 4})
    assert sum(q.values()) == 3 and all(abs(q[k] - 0.2 * n) < 1 for k, n in {0: 7, 1: 4}.items())


def test_split_is_stratified_and_stable(spark, view):
    lab = view.filter(F.col("eos_date").isNotNull() | F.col("eol_date").isNotNull())
    a = features.stratified_split(lab).drop("_row")
    b = features.stratified_split(lab).drop("_row")
    rows = a.collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == -(-n * 2 // 10)
    for cls in (True, False):
        size = sum(1 for r in rows if r["is_past_eol"] == cls)
        assert abs(sum(1 for r in test if r["is_past_eol"] == cls) - 0.2 * size) < 1
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))


def test_training_needs_fifty_labeled_rows(spark, view):
    few = view.filter(F.col("eos_date").isNotNull() | F.col("eol_date").isNotNull()).limit(49)
    with pytest.raises(lifecycle_model.TooFewLabeledRows):
        lifecycle_model.train_lifecycle_model(few)


def test_unseen_category_takes_unknown_code(spark):
    lab = spark.createDataFrame(
        [("Router", "QA", None, "NA", 1.0, 2.0, 3.0, 4.0), ("Switch", "QB", "GA", "NA", None, 2.0, 3.0, 4.0)],
        "device_type string, affiliate_code string, state string, source string, uptime_days double, "
        "total_cost double, device_cost double, labor_cost double",
    )
    enc = features.fit_encoding(lab)
    new = spark.createDataFrame(
        [("Switch", "ZZ", "TX", "NA", None, None, 3.0, 4.0)],
        "device_type string, affiliate_code string, state string, source string, uptime_days double, "
        "total_cost double, device_cost double, labor_cost double",
    )
    row = features.encode(new, enc).first()
    assert row["type_code"] == 1  # known value keeps its code
    assert row["affiliate_code_idx"] == 0  # unseen, no UNKNOWN among fitted values
    assert row["state_code"] == 1  # unseen, UNKNOWN was fitted (after GA)
    assert row["uptime_days"] == 1.0 and row["total_cost"] == 2.0


def test_likely_tier_thresholds(spark):
    df = spark.createDataFrame([(0.3999,), (0.40,), (0.65,)], "p double")
    got = [r[0] for r in df.select(lifecycle_model.likely_tier(F.col("p"))).collect()]
    assert got == ["Likely Active", "Likely Past EoS Only", "Likely Past EoL"]


def test_anomaly_laws(spark, view):
    scored = anomaly.detect_anomalies(view, ["device_id", "risk_tier"]).collect()
    n = len(scored)
    flagged = [r for r in scored if r["is_anomaly"]]
    assert n == view.count()
    assert 0 < len(flagged) <= 0.05 * n + 1
    assert all(0.0 <= r["anomaly_score"] <= 100.0 for r in scored)
    lowest_flagged = min(r["anomaly_score"] for r in flagged)
    assert all(r["anomaly_score"] <= lowest_flagged for r in scored if not r["is_anomaly"])


def _split_files(src, dst_dir, parts):
    table = pq.read_table(src).sort_by("record_id")
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i:03d}.parquet"))


def test_stream_fleet_equals_batch_after_restart(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    sources = {}
    for name in FEED_TABLES:
        _split_files(os.path.join(small_dir, f"{name}.parquet"), os.path.join(scratch, name), 3)
        sources[name] = os.path.join(scratch, name)
    static = read_tables(spark, small_dir, ("site_addresses", "site_locations", "closed_sites", "model_catalog"))
    out = os.path.join(scratch, "out")
    first = FleetStream(spark, sources, static, out, files_per_trigger=1)
    query = first.start(interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    # A second run from the same checkpoint must neither lose nor repeat input.
    FleetStream(spark, sources, static, out, files_per_trigger=1, snapshot_every=2).run_available()
    # A write cut short leaves a folder without its marker, which must not be read.
    os.makedirs(os.path.join(out, "batches", "v00000099-0abc"))
    got = rows_of_spark(FleetStream(spark, sources, static, out).scored_fleet())
    assert_same_rows(got, rows_of_spark(load_fleet(spark, small_dir)))


def test_csv_round_trip_keeps_quotes_newlines_nulls(spark):
    # Made-up text with the awkward characters CSV has to carry.
    rows = [("a,b", 'say "hi"', "line 1\nline 2", None, 1.5), ("", " padded ", None, "x", None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, v double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "t")
    assert export_verified(df, path) == 2
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_register_stream_equals_batch_merge_after_restart(spark, small_dir, monkeypatch, snapshot_every):
    from fleetrisk.operators import register as reg
    from fleetrisk.plans.views import register as stored_register
    from fleetrisk.schemas import INPUT_SCHEMAS
    from fleetrisk.streaming import register_stream
    from fleetrisk.streaming.register_stream import RegisterStream

    monkeypatch.setattr(register_stream, "SNAPSHOT_EVERY", snapshot_every)
    scratch = tempfile.mkdtemp(prefix="register-stream-")
    table = pq.read_table(os.path.join(small_dir, "exception_requests.parquet")).sort_by("request_id")
    # Requests made up for the test: two that name no device.
    last = table.slice(table.num_rows - 1).to_pylist()[0]
    unnamed = [last | {"request_id": last["request_id"] + i, "device_id": None, "action": "add", "reason": "x"} for i in (1, 2)]
    table = pa.concat_tables([pa.Table.from_pylist(unnamed[:1], table.schema), table, pa.Table.from_pylist(unnamed[1:], table.schema)])
    src = os.path.join(scratch, "requests")
    os.makedirs(src)
    step = -(-table.num_rows // 3)
    for i in (1, 0, 2):  # the second third of the requests arrives first
        path = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + (1, 0, 2)[i], 1_700_000_000 + (1, 0, 2)[i]))
    fleet = load_fleet(spark, small_dir).cache()
    root = os.path.join(scratch, "store")
    first = RegisterStream(spark, src, root, fleet, files_per_trigger=1)
    first.seed(stored_register(spark, small_dir))
    first.run_available()
    # Running again from the same checkpoint must not apply any request twice.
    again = RegisterStream(spark, src, root, fleet, files_per_trigger=1)
    again.seed(stored_register(spark, small_dir))
    again.run_available()
    expected, _ = reg.apply_exception_requests(
        stored_register(spark, small_dir), spark.read.schema(INPUT_SCHEMAS["exception_requests"]).parquet(src), fleet
    )
    assert_same_rows(rows_of_spark(again.current()), rows_of_spark(expected))


def test_requests_are_merged_into_the_register_as_it_is_now(spark, small_dir, tmp_path):
    from fleetrisk.plans.exceptions import apply_exception_requests

    for name in os.listdir(small_dir):
        if name != "exception_register.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    stored = pq.read_table(os.path.join(small_dir, "exception_register.parquet"))
    pq.write_table(stored, tmp_path / "exception_register.parquet")
    full = apply_exception_requests(spark, str(tmp_path)).count()
    pq.write_table(stored.slice(0, 0), tmp_path / "exception_register.parquet")
    spark.catalog.refreshByPath(str(tmp_path / "exception_register.parquet"))
    assert apply_exception_requests(spark, str(tmp_path)).count() < full


def test_row_numbers_are_wide_enough_for_any_table(spark):
    from fleetrisk.operators.ordering import global_row_number

    assert dict(global_row_number(spark.range(5), [F.col("id")], "n").dtypes)["n"] == "bigint"
