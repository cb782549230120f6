"""Column functions on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetrisk.functions import dates, numeric, text


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_host_codes(spark):
    values = ["zzabc1", "ZZAB", "Z", " qaabc9 ", None]
    assert _one(spark, values, text.affiliate_code) == ["ZZ", "ZZ", None, "QA", None]
    assert _one(spark, values, text.site_code) == ["ABC", None, None, "ABC", None]


def test_uptime_days(spark):
    values = ["40d:23h:0m:0s", "1 day, 2:00:00", "12 days, 3:00:00", "5:10:00", "40D", "N/A", "", " 3d", None]
    assert _one(spark, values, text.uptime_days) == [40.0, 1.0, 12.0, None, None, None, None, None, None]


def test_clean_model_list(spark):
    values = ["['M1']", "['M1', 'M2']", "M1, M2", " M1 ", '["M3"]', None]
    assert _one(spark, values, text.clean_model_list) == ["M1", "M1", "M1", "M1", "M3", ""]


def test_strip_model_suffix(spark):
    values = ["M1-K9", "M1/K8", "M1-B-K9", "M1-X", " m1-k9m ", "M1-K9-E"]
    assert _one(spark, values, text.strip_model_suffix) == ["M1", "M1", "M1-B", "M1-X", "M1", "M1-K9"]


def test_normalize_device_type(spark):
    values = ["switch ", "Routers", "WLC", "Managed", "", None, "Load Balancer", " Unified AP"]
    assert _one(spark, values, text.normalize_device_type) == [
        "Switch", "Router", "Wireless Controller", "Switch", "Unknown", "Unknown", "Load Balancer",
        "Access Point",
    ]


def test_catalog_dates(spark):
    values = ["2026-02-28", " 2029-12-27 00:00:00", "TBD", "Not Announced", "2026-02-30", None]
    assert _one(spark, values, dates.parse_catalog_date) == [
        dt.date(2026, 2, 28), dt.date(2029, 12, 27), None, None, None, None,
    ]


def test_round_half_even_is_column_rounding(spark):
    # Values whose decimal form is a tie: binary neighbours decide, like vectorized rounding.
    values = [0.125, 0.375, 2.5, 3.5, 1.005, 99.95]
    got = _one(spark, values, lambda c: numeric.round_half_even(c, 2), "double")
    import numpy as np

    assert got == [float(np.round(v, 2)) for v in values]
