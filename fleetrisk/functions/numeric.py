"""Numeric helpers: rounding that matches column-wise half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, unscale.

    This is how vectorized column rounding behaves, and it differs from both
    Spark's round (half up) and bround (exact decimal half even) on values whose
    binary form sits just off a tie.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, 0 when whole is 0 or null."""
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole.cast("double")), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_or_zero(c: Column) -> Column:
    """Sum that is 0 over no rows."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def tenths_sum(c: Column) -> Column:
    """Exact sum of one-decimal values, in integer tenths (an aggregate)."""
    return F.sum(F.rint(c * F.lit(10.0)).cast("long"))


def tenths_count(c: Column) -> Column:
    return F.count(c)


def mean_one_decimal(tenths: Column, n: Column) -> Column:
    """Mean of one-decimal values rounded to one decimal, ties to even, computed exactly.

    ``tenths`` and ``n`` are the aggregated ``tenths_sum`` and ``tenths_count``. A
    floating mean sits a hair above or below a decimal tie depending on the order the
    rows were added in; integer arithmetic makes the result independent of partitioning.
    """
    r = F.pmod(tenths, n)
    q = (tenths - r) / n
    up = F.when(r * 2 > n, F.lit(1)).when((r * 2 == n) & (F.pmod(q.cast("long"), F.lit(2)) == 1), F.lit(1)).otherwise(
        F.lit(0)
    )
    return F.when(n > 0, (q + up) / F.lit(10.0))
