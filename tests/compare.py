"""Order-insensitive comparison of query results with float tolerance, and DuckDB over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import defaultdict

import duckdb

PROJECT_TABLES = (
    "wired_inventory",
    "wireless_inventory",
    "ap_inventory",
    "controller_inventory",
    "site_addresses",
    "site_locations",
    "closed_sites",
    "model_catalog",
    "exception_register",
    "exception_requests",
)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _is_float(v) -> bool:
    return isinstance(v, float)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel: float, abs_: float) -> bool:
    if _is_float(a) and _is_float(b):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if _is_float(a) and isinstance(b, int) or _is_float(b) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _rows_close(g, w, rel, abs_) -> bool:
    return len(g) == len(w) and all(_close(a, b, rel, abs_) for a, b in zip(g, w))


def assert_same_rows(got, want, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False):
    """Equal as multisets (or lists when ``ordered``); floats within a relative tolerance.

    Sums of doubles depend on the order rows are added in, so floats are never
    compared exactly.
    """
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    if ordered:
        for i, (a, b) in enumerate(zip(g, w)):
            assert _rows_close(a, b, rel, abs_), f"row {i} differs:\n{a}\n{b}"
        return

    def exact_key(r):
        return tuple(None if _is_float(v) else v for v in r)

    def float_key(r):
        return tuple((0, v) if _is_float(v) else (1, 0.0) for v in r)

    groups_g, groups_w = defaultdict(list), defaultdict(list)
    for r in g:
        groups_g[repr(exact_key(r))].append(r)
    for r in w:
        groups_w[repr(exact_key(r))].append(r)
    only_g = [k for k in groups_g if k not in groups_w]
    only_w = [k for k in groups_w if k not in groups_g]
    assert not only_g and not only_w, (
        f"rows differ\nonly in result: {[groups_g[k][0] for k in only_g[:5]]}"
        f"\nonly in expected: {[groups_w[k][0] for k in only_w[:5]]}"
    )
    for k, rg in groups_g.items():
        rw = groups_w[k]
        assert len(rg) == len(rw), f"multiplicity differs for {rg[0]}: {len(rg)} vs {len(rw)}"
        rg = sorted(rg, key=float_key)
        rw = sorted(rw, key=float_key)
        for a, b in zip(rg, rw):
            assert _rows_close(a, b, rel, abs_), f"row differs:\n{a}\n{b}"


def duck_over(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each project table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
