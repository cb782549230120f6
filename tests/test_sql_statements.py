"""Every job that has a SQL statement beside it gives the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables; the odd tables hold nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same_rows, duck_over, rows_of_duck, rows_of_spark

MODULES = [
    "fleetrisk.plans.steps",
    "fleetrisk.plans.views",
    "fleetrisk.plans.reports",
    "fleetrisk.plans.exceptions",
    "fleetrisk.plans.budget",
    "fleetrisk.plans.planning",
    "fleetrisk.plans.reconciliation",
    "fleetrisk.plans.geo",
    "fleetrisk.plans.lifecycle",
    "fleetrisk.plans.anomalies",
    "fleetrisk.plans.streams",
]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=f"{m.rsplit('.', 1)[1]}.{fn.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("job,sql", PAIRS)
def test_small_tables(spark, small_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, small_dir)), rows_of_duck(duck_over(small_dir), sql))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_over(odd_dir), sql))
