"""Lifecycle prediction jobs: features, split, training, prediction and its reports.

Feature encoding and the rule-score histogram have SQL statements beside them;
the model-dependent jobs are checked by their laws in the tests instead, since
boosted trees are not reproducible across libraries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.operators import features as feat
from fleetrisk.operators import lifecycle_model as lm
from fleetrisk.operators.reports import histogram, ranked
from fleetrisk.operators.views import labeled, unlabeled
from fleetrisk.plans.fleet_sql import with_view
from fleetrisk.plans.views import default_view, planning_view
from fleetrisk.schemas import FLEET_INPUTS
from fleetrisk.session import job_dir, shared_dir
from fleetrisk.sources.register_store import complete_folders
from fleetrisk.sources.tables import input_version

PREDICTION_COLUMNS = [
    "device_id", "hostname", "device_type", "state", "affiliate_code", "model", "total_cost", "risk_score",
]


def encode_features(spark: SparkSession, table_dir: str) -> DataFrame:
    lab = labeled(default_view(spark, table_dir))
    return feat.encode_labeled(lab, feat.fit_encoding(lab))


def _codes_sql(x: str) -> str:
    return (
        f"(SELECT CAST(c.code AS INTEGER) FROM codes c WHERE c.feature = '{x}' AND c.value = coalesce(v.{x}, 'UNKNOWN'))"
    )


_ENCODING_CTES = """,
lab AS (SELECT * FROM view WHERE eos_date IS NOT NULL OR eol_date IS NOT NULL),
unl AS (SELECT * FROM view WHERE eos_date IS NULL AND eol_date IS NULL),
vocab AS (
  SELECT DISTINCT 'device_type' AS feature, coalesce(device_type, 'UNKNOWN') AS value FROM lab
  UNION ALL SELECT DISTINCT 'affiliate_code', coalesce(affiliate_code, 'UNKNOWN') FROM lab
  UNION ALL SELECT DISTINCT 'state', coalesce(state, 'UNKNOWN') FROM lab
  UNION ALL SELECT DISTINCT 'source', coalesce(source, 'UNKNOWN') FROM lab),
codes AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code FROM vocab),
meds AS (SELECT median(uptime_days) AS uptime_days, median(total_cost) AS total_cost,
           median(device_cost) AS device_cost, median(labor_cost) AS labor_cost FROM lab)"""


def _encoded_sql(source: str, with_label: bool) -> str:
    def code(x: str) -> str:
        unseen = f"(SELECT CAST(c.code AS INTEGER) FROM codes c WHERE c.feature = '{x}' AND c.value = 'UNKNOWN')"
        return f"coalesce({_codes_sql(x)}, {unseen}, 0)"

    label = ", CAST(is_past_eol AS INTEGER) AS label" if with_label else ""
    nums = ", ".join(
        f"coalesce(v.{c}, (SELECT {c} FROM meds), 0.0) AS {c}" for c in feat.NUMERIC_FEATURES
    )
    return f"""SELECT device_id, hostname, {code('device_type')} AS type_code,
         {code('affiliate_code')} AS affiliate_code_idx, {code('state')} AS state_code,
         {code('source')} AS source_code, {nums}{label}
       FROM {source} v"""


ENCODE_FEATURES_SQL = with_view(_ENCODING_CTES + "\n" + _encoded_sql("lab", True))


def apply_feature_encoding(spark: SparkSession, table_dir: str) -> DataFrame:
    view = default_view(spark, table_dir)
    enc = feat.fit_encoding(labeled(view))
    return feat.encode(unlabeled(view), enc, ["device_id", "hostname"])


APPLY_FEATURE_ENCODING_SQL = with_view(_ENCODING_CTES + "\n" + _encoded_sql("unl", False))


def approx_feature_medians(spark: SparkSession, table_dir: str) -> DataFrame:
    return feat.approx_feature_medians(labeled(default_view(spark, table_dir)))


def stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    return feat.stratified_split(labeled(default_view(spark, table_dir))).drop("_row")


def trained(spark: SparkSession, table_dir: str) -> lm.LifecycleModel:
    """The end-of-life classifier of an input folder, trained once per state of its tables.

    A model counts once the row that names its folder is written, so a stopped training
    leaves nothing that is read.
    """
    state = f"{spark.sparkContext.applicationId}-{input_version(spark, table_dir, (*FLEET_INPUTS, 'exception_register'))}"
    root = f"{shared_dir(spark)}/lifecycle_models/{state}"
    if not complete_folders(spark, root):
        path = job_dir(spark, "lifecycle_model")
        lm.train_lifecycle_model(planning_view(spark, table_dir)).save(path)
        spark.createDataFrame([(path,)], "path string").write.parquet(f"{root}/v{0:08d}-{uuid.uuid4().hex[:12]}")
    return lm.LifecycleModel.load(spark, spark.read.parquet(complete_folders(spark, root)[0]).first()["path"])


def train_lifecycle_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the end-of-life classifier, save it with its codes and medians, report holdout metrics."""
    return trained(spark, table_dir).metrics(spark)


def prediction_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the predicted tiers can be trusted: their true lifecycle on held-out devices."""
    return lm.prediction_check(trained(spark, table_dir))


def _predictions(spark: SparkSession, table_dir: str) -> tuple[DataFrame, lm.LifecycleModel]:
    fitted = trained(spark, table_dir)
    return lm.predict_lifecycle(planning_view(spark, table_dir), fitted, PREDICTION_COLUMNS), fitted


def predict_lifecycle(spark: SparkSession, table_dir: str) -> DataFrame:
    preds, _ = _predictions(spark, table_dir)
    return preds.select(
        "device_id", "hostname", "device_type", "state", "predicted_eol_probability", "predicted_lifecycle_tier"
    )


def permutation_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    return lm.permutation_importance(trained(spark, table_dir))


def prediction_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    preds, fitted = _predictions(spark, table_dir)
    return lm.prediction_kpis(preds, fitted)


def predicted_tier_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    preds, _ = _predictions(spark, table_dir)
    return lm.predicted_tier_by_type(preds)


def probability_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    preds, _ = _predictions(spark, table_dir)
    h = histogram(preds, F.col("predicted_eol_probability"), 0.0, 1.0, 30, [])
    return h.select("bin", "bin_low", "bin_high", "devices")


def top_hidden_risk(spark: SparkSession, table_dir: str) -> DataFrame:
    preds, _ = _predictions(spark, table_dir)
    return lm.top_hidden_risk(preds)


LABELED_GROUP = "Labeled (Known Lifecycle)"
UNLABELED_GROUP = "Predicted Unknown"


def score_by_label_group(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule-based score histograms of devices with known lifecycle against those without."""
    view = default_view(spark, table_dir)
    group = F.when(F.col("eos_date").isNotNull() | F.col("eol_date").isNotNull(), LABELED_GROUP).otherwise(
        UNLABELED_GROUP
    )
    h = histogram(view, F.col("risk_score"), 0.0, 100.0, 30, [group.alias("group")])
    return h.select("group", "bin", "bin_low", "bin_high", "devices")


def _bin_sql(v: str, lo: float, hi: float, bins: int) -> str:
    raw = f"CAST(floor(({v} - {lo!r}::DOUBLE) * {bins} / {hi - lo!r}::DOUBLE) AS INTEGER)"

    def edge(b: str) -> str:
        return f"({lo!r}::DOUBLE + ({b}) * {hi - lo!r}::DOUBLE / {bins})"

    e0, e1 = edge(raw), edge(f"{raw} + 1")
    adj = f"CASE WHEN {v} < {e0} THEN {raw} - 1 WHEN {v} >= {e1} THEN {raw} + 1 ELSE {raw} END"
    return f"least(greatest({adj}, 0), {bins - 1})"


SCORE_BY_LABEL_GROUP_SQL = with_view(
    f"""SELECT "group", bin, 0.0::DOUBLE + bin * 100.0::DOUBLE / 30 AS bin_low,
         0.0::DOUBLE + (bin + 1) * 100.0::DOUBLE / 30 AS bin_high,
         count(*) AS devices
       FROM (SELECT CASE WHEN eos_date IS NOT NULL OR eol_date IS NOT NULL THEN '{LABELED_GROUP}'
                         ELSE '{UNLABELED_GROUP}' END AS "group",
               CAST({_bin_sql('risk_score', 0.0, 100.0, 30)} AS INTEGER) AS bin
             FROM view WHERE risk_score IS NOT NULL)
       GROUP BY 1, 2"""
)


def explain_device(spark: SparkSession, table_dir: str) -> DataFrame:
    """The top-risk devices' features beside the fleet's typical values."""
    view = default_view(spark, table_dir)
    top = ranked(view, [F.desc("risk_score"), F.asc("device_id"), F.asc("total_cost")], 10)
    first = top.groupBy("device_id").agg(F.min_by(F.struct(*[F.col(c) for c in view.columns]), F.col("rank")).alias("r"))
    devices = first.select("r.*")
    return lm.explain_devices(view, devices)


def _mode_sql(c: str) -> str:
    return f"""SELECT '{c}' AS feature, CAST(value AS VARCHAR) AS fleet_value FROM (
      SELECT {c} AS value, count(*) AS n FROM view WHERE {c} IS NOT NULL GROUP BY 1
      ORDER BY n DESC, value LIMIT 1)"""


def _mean_sql(c: str) -> str:
    return f"SELECT '{c}', printf('%.2f', round_even(avg({c}) * 100.0, 0) / 100.0) FROM view"


EXPLAIN_DEVICE_SQL = with_view(
    """,
top AS (SELECT *, row_number() OVER (ORDER BY risk_score DESC, device_id, total_cost) AS rk FROM view
        ORDER BY risk_score DESC, device_id, total_cost LIMIT 10),
dev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY rk) AS r2 FROM top)
        WHERE r2 = 1),
typical AS ("""
    + "\nUNION ALL\n".join(
        [_mode_sql(t) for t, _ in feat.TEXT_FEATURES] + [_mean_sql(c) for c in feat.NUMERIC_FEATURES]
    )
    + """),
vals AS ("""
    + "\nUNION ALL\n".join(
        [f"SELECT device_id, '{t}' AS feature, CAST({t} AS VARCHAR) AS device_value FROM dev" for t, _ in feat.TEXT_FEATURES]
        + [
            f"SELECT device_id, '{c}', CASE WHEN {c} IS NULL THEN NULL ELSE printf('%.2f', round_even({c} * 100.0, 0) / 100.0) END FROM dev"
            for c in feat.NUMERIC_FEATURES
        ]
    )
    + """)
SELECT v.device_id, v.feature, v.device_value, t.fleet_value FROM vals v LEFT JOIN typical t ON t.feature = v.feature"""
)
