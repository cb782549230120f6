"""Prediction and anomaly reports against counts taken from the rows behind them.

One model is trained for all tests, and one set of anomaly scores.
"""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleetrisk.operators import anomaly, features, lifecycle_model
from fleetrisk.operators.reports import histogram
from fleetrisk.plans import export, lifecycle
from fleetrisk.plans.anomalies import REPORT_COLUMNS
from fleetrisk.plans.lifecycle import PREDICTION_COLUMNS
from fleetrisk.plans.views import default_view
from fleetrisk.session import cut_lineage


@pytest.fixture(scope="module")
def view(spark, small_dir):
    return cut_lineage(default_view(spark, small_dir))


@pytest.fixture(scope="module")
def fitted(view):
    return lifecycle_model.train_lifecycle_model(view)


@pytest.fixture(scope="module")
def predictions(view, fitted):
    return cut_lineage(lifecycle_model.predict_lifecycle(view, fitted, PREDICTION_COLUMNS))


@pytest.fixture(scope="module")
def scored(view):
    return cut_lineage(anomaly.detect_anomalies(view, REPORT_COLUMNS))


def test_holdout_is_a_fifth_of_the_labeled_rows(view, fitted):
    labeled = view.where("eos_date IS NOT NULL OR eol_date IS NOT NULL").count()
    assert fitted.n_train + fitted.n_test == labeled
    assert abs(fitted.n_test - labeled / 5) < 1
    assert fitted.holdout_accuracy > 0.7


def test_every_unlabeled_device_has_a_probability_and_its_tier(view, predictions):
    rows = predictions.collect()
    assert len(rows) == view.where("eos_date IS NULL AND eol_date IS NULL").count() > 0
    for r in rows:
        p = r["predicted_eol_probability"]
        want = (
            lifecycle_model.LIKELY_EOL if p >= 0.65
            else lifecycle_model.LIKELY_EOS if p >= 0.40
            else lifecycle_model.LIKELY_ACTIVE
        )
        assert 0 <= p <= 1 and r["predicted_lifecycle_tier"] == want


def test_prediction_reports_add_up(fitted, predictions):
    rows = predictions.collect()
    tiers = Counter(r["predicted_lifecycle_tier"] for r in rows)
    kpis = lifecycle_model.prediction_kpis(predictions, fitted).first()
    assert (kpis["unlabeled"], kpis["likely_past_eol"], kpis["likely_eos_only"]) == (
        len(rows), tiers[lifecycle_model.LIKELY_EOL], tiers[lifecycle_model.LIKELY_EOS]
    )
    assert kpis["likely_past_eol_pct"] == pytest.approx(100 * kpis["likely_past_eol"] / len(rows), abs=0.051)
    by_type = {tuple(r)[:2]: r["devices"] for r in lifecycle_model.predicted_tier_by_type(predictions).collect()}
    assert by_type == Counter((r["device_type"], r["predicted_lifecycle_tier"]) for r in rows)
    bins = histogram(predictions, F.col("predicted_eol_probability"), 0.0, 1.0, 30, []).collect()
    for b in bins:
        inside = [r for r in rows if b["bin_low"] <= r["predicted_eol_probability"] < b["bin_high"] + (b["bin"] == 29)]
        assert b["devices"] == len(inside)
    assert sum(b["devices"] for b in bins) == len(rows)


def test_like_devices_are_scored_once_and_as_by_the_trees(fitted):
    binning, assembler, trees = fitted.model.stages
    scored_rows = []

    class Counted:
        def transform(self, rows):
            scored_rows.append(rows.count())
            return trees.transform(rows)

    many = fitted.test.crossJoin(fitted.test.sparkSession.range(3))
    found = lifecycle_model.with_probability(many, SimpleNamespace(stages=[binning, assembler, Counted()]))
    combinations = binning.transform(fitted.test).select(*lifecycle_model.BIN_COLUMNS).distinct().count()
    assert scored_rows == [combinations] and combinations <= fitted.n_test
    want = fitted.model.transform(many).select("device_id", "id", vector_to_array("probability")[1])
    assert Counter(map(tuple, found.select("device_id", "id", "_p").collect())) == Counter(map(tuple, want.collect()))


def test_hidden_risk_lists_the_likeliest_first(predictions):
    likely = [r for r in predictions.collect() if r["predicted_lifecycle_tier"] == lifecycle_model.LIKELY_EOL]
    likely.sort(key=lambda r: (-r["predicted_eol_probability"], r["device_id"]))
    top = sorted(lifecycle_model.top_hidden_risk(predictions).collect(), key=lambda r: r["rank"])
    assert [r["device_id"] for r in top] == [r["device_id"] for r in likely[:20]]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_shuffling_a_feature_changes_accuracy_within_bounds(fitted):
    rows = lifecycle_model.permutation_importance(fitted, repeats=2).collect()
    assert len({r["feature"] for r in rows}) == len(rows) == 8
    assert all(fitted.holdout_accuracy - 1 <= r["importance_mean"] <= fitted.holdout_accuracy for r in rows)
    # The model is far better than chance, so some feature must matter.
    assert max(r["importance_mean"] for r in rows) > 0.01


def test_rows_that_meet_themselves_lose_no_accuracy(fitted, monkeypatch):
    monkeypatch.setattr(lifecycle_model, "shuffle_steps", lambda n, variants, seed: [(1, 0)] * variants)
    rows = lifecycle_model.permutation_importance(fitted, repeats=2).collect()
    assert [(r["importance_mean"], r["importance_std"]) for r in rows] == [(0, 0)] * 8


def test_permuted_rows_are_scored_as_by_the_trees(fitted):
    binning, assembler, trees = fitted.model.stages
    columns = lifecycle_model.BIN_COLUMNS
    rows = [tuple(map(int, r)) for r in binning.transform(fitted.test).select("label", *columns).collect()]
    pairs = list(zip(rows, rows[1:] + rows[:1]))
    names = [f"{name}{f}" for name in ("own", "met") for f in range(8)]
    batch = pd.DataFrame([(own[0], 0, *own[1:], *met[1:]) for own, met in pairs], columns=["label", "r", *names])
    found = pd.concat(lifecycle_model._permuted_hits(trees.trees, trees.treeWeights, 1)(iter([batch])))
    swapped = [
        (f, own[0], *(float((met if c == f else own)[c + 1]) for c in range(8))) for own, met in pairs for f in range(8)
    ]
    spark = fitted.test.sparkSession
    scored = trees.transform(assembler.transform(spark.createDataFrame(swapped, ["f", "label", *columns])))
    want = {r["f"]: r["hits"] for r in scored.groupBy("f").agg(F.count_if(F.col("prediction") == F.col("label")).alias("hits")).collect()}
    assert dict(zip(found["f"], found["hits"])) == want


def test_trees_split_features_by_order(fitted):
    assert not any(" in {" in tree.toDebugString for tree in fitted.model.stages[-1].trees)


def test_the_split_sorts_only_rows_near_its_end(spark, monkeypatch):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("device_id"), (F.col("id") % 4 == 0).alias("is_past_eol"))
    sorted_rows = []
    number = features.global_row_number
    monkeypatch.setattr(features, "global_row_number", lambda df, *a, **k: sorted_rows.append(df.count()) or number(df, *a, **k))
    split = features.with_split(rows).groupBy("is_past_eol", "split").count().collect()
    assert {(r["is_past_eol"], r["split"]): r["count"] for r in split} == {
        (True, "test"): 1000, (True, "train"): 4000, (False, "test"): 3000, (False, "train"): 12_000,
    }
    assert sum(sorted_rows) < 100


def test_equal_rows_are_split_too(spark):
    alike = spark.range(1000).select(F.lit("D1").alias("device_id"), F.lit(True).alias("is_past_eol"))
    assert features.with_split(alike).where("split = 'test'").count() == 200


def test_shuffles_are_one_to_one():
    for n in (1, 2, 12, 97):
        steps = lifecycle_model.shuffle_steps(n, 20, seed=1)
        assert all(sorted((a * i + b) % n for i in range(n)) == list(range(n)) for a, b in steps)
    assert len(set(steps)) == 20


def test_saved_model_predicts_the_same(spark, view, fitted, predictions, tmp_path):
    fitted.save(f"{tmp_path}/model")
    loaded = lifecycle_model.LifecycleModel.load(spark, f"{tmp_path}/model")
    again = lifecycle_model.predict_lifecycle(view, loaded, PREDICTION_COLUMNS)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, predictions.collect()))
    assert loaded.metrics(spark).collect() == fitted.metrics(spark).collect()


def test_tiers_are_checked_against_the_holdout(view, fitted):
    rows = {r["predicted_lifecycle_tier"]: r for r in lifecycle_model.prediction_check(fitted).collect()}
    assert set(rows) == {lifecycle_model.LIKELY_EOL, lifecycle_model.LIKELY_EOS, lifecycle_model.LIKELY_ACTIVE}
    assert sum(r["devices"] for r in rows.values()) == fitted.n_test
    assert sum(r["past_eol_count"] for r in rows.values()) == fitted.test.where("label = 1").count()
    for r in rows.values():
        assert r["past_eol_count"] + r["past_eos_only_count"] + r["active_count"] == r["devices"]
    likely = rows[lifecycle_model.LIKELY_EOL]
    assert likely["past_eol_count"] > likely["devices"] / 2 and likely["mean_probability"] >= 0.65


def test_reports_over_unchanged_tables_train_once(spark, small_dir, fitted, monkeypatch):
    trained = []
    monkeypatch.setattr(lifecycle_model, "train_lifecycle_model", lambda view: trained.append(1) or fitted)
    for report in (lifecycle.prediction_kpis, lifecycle.predicted_tier_by_type, lifecycle.prediction_check):
        assert report(spark, small_dir).count() > 0
    assert len(trained) == 1


def test_exports_use_the_classifier_of_their_tables(spark, small_dir, fitted, monkeypatch):
    monkeypatch.setattr(lifecycle_model, "train_lifecycle_model", lambda view: fitted)
    lifecycle.trained(spark, small_dir)
    monkeypatch.setattr(lifecycle_model, "train_lifecycle_model", None)
    assert len(export.report_tables(spark, small_dir)) == 12


def test_training_rows_grow_with_variety_not_with_the_fleet(spark):
    alike = spark.range(6000).select(*[(F.col("id") % 3).alias(c) for c in lifecycle_model.BIN_COLUMNS], F.lit(1).alias("label"))
    rows = lifecycle_model.weighted_rows(alike, largest_share=0.1).collect()
    assert len(rows) == 3 * 4  # 2000 like devices, in parts of at most 600
    assert sum(r["weight"] for r in rows) == pytest.approx(6000) and max(r["weight"] for r in rows) <= 600
    assert sum(r["weight"] for r in lifecycle_model.weighted_rows(alike).collect()) == 6000


def test_bins_hold_near_equal_numbers_of_rows(spark):
    rows = spark.range(1000).selectExpr("double(id) AS many", "double(id % 3) AS few", "1D AS one")
    edges = features.bin_edges(rows, ("many", "few", "one"), 4)
    assert edges == {"many": [249.5, 499.5, 749.5], "few": [0.5, 1.5], "one": []}


def test_anomaly_reports_follow_the_flagged_rows(view, scored):
    rows = scored.collect()
    flagged = [r for r in rows if r["is_anomaly"]]
    assert len(rows) == view.count()
    assert 0.02 < len(flagged) / len(rows) <= 0.051
    assert min(r["anomaly_score"] for r in flagged) >= max(r["anomaly_score"] for r in rows if not r["is_anomaly"])
    kpis = anomaly.anomaly_kpis(scored).first()
    assert kpis["flagged"] == len(flagged)
    assert kpis["flagged_low_medium"] == sum(r["risk_tier"] in ("Low", "Medium") for r in flagged)
    assert kpis["avg_flagged_score"] == pytest.approx(sum(r["anomaly_score"] for r in flagged) / len(flagged))
    tiers = {r["risk_tier"]: r["flagged"] for r in anomaly.anomalies_by_tier(scored).collect()}
    assert tiers == Counter(r["risk_tier"] for r in flagged)
    top = sorted(anomaly.top_anomalies(scored).collect(), key=lambda r: r["rank"])
    flagged.sort(key=lambda r: (-r["anomaly_score"], r["device_id"]))
    assert [r["device_id"] for r in top] == [r["device_id"] for r in flagged[:30]]
