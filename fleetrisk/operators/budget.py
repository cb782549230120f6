"""Refresh budget allocation: rank candidates, walk them greedily, summarize.

The greedy walk takes every candidate that still fits and skips (without stopping)
those that do not. Two candidates of equal cost are taken in order of priority: if the
later one fits, the earlier one did too. So of each cost only as many candidates can
be taken as the budget pays for, and the others need not be looked at. What is left
depends on the budget and the costs, not on the size of the fleet, and is walked in
order by one task. The number of Spark jobs is the same for any fleet.

Money is compared as exact decimals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetrisk.config import AS_OF, DEFAULT_BUDGET
from fleetrisk.functions.numeric import round_half_even
from fleetrisk.operators.enrich import join_catalog
from fleetrisk.operators.ordering import range_pinned, row_offsets, running_totals
from fleetrisk.session import broadcast_if_small, cut_lineage

MONEY = DecimalType(38, 6)
MILLIONTHS = 1_000_000
CANDIDATE_TIERS = ("Critical", "High")


def priority_ratio() -> Column:
    """Exposure per dollar; a non-finite value becomes 0."""
    r = F.col("risk_cost_exposure") / F.col("total_cost")
    bad = r.isNull() | F.isnan(r) | r.isin(float("inf"), float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(r)


def _candidate_rows(view: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    cost = F.col("total_cost")
    rows = view.filter(F.col("risk_tier").isin(*CANDIDATE_TIERS) & (cost > 0) & ~F.isnan(cost))
    return rows.select(
        "device_id", "hostname", "state", "total_cost", "risk_cost_exposure",
        priority_ratio().alias("priority_ratio"), *carried,
    )


def rank_order() -> list[Column]:
    """Priority order: exposure per dollar descending, then device id, then cost."""
    return [F.desc("priority_ratio"), F.asc("device_id"), F.asc("total_cost")]


def pinned_candidates(view: DataFrame, carried: tuple[str, ...] = (), ties: tuple[str, ...] = ()) -> DataFrame:
    """Candidates range-pinned in priority order, with ``priority_rank`` and exact ``_cost``.

    ``carried`` names further columns to keep; candidates of equal priority are ordered by
    those in ``ties``, ascending with nulls last.
    """
    order = [*rank_order(), *(F.asc_nulls_last(c) for c in ties)]
    pinned = range_pinned(_candidate_rows(view, carried), order)
    return pinned.withColumns(
        {
            "priority_rank": row_offsets(pinned) + F.col("_pos") + 1,
            "_cost": F.col("total_cost").cast(MONEY),
        }
    )


def rank_refresh_candidates(view: DataFrame) -> DataFrame:
    """Critical and High devices with a positive cost, ranked by exposure per dollar."""
    ranked = pinned_candidates(view)
    return ranked.select(
        F.col("priority_rank").cast("int").alias("priority_rank"),
        "device_id", "hostname", "state", "total_cost", "risk_cost_exposure", "priority_ratio",
    )


def affordable(cands: DataFrame, budget: Decimal) -> DataFrame:
    """Of each cost, the candidates of highest priority that the budget pays for if it buys nothing else."""
    left = cands.select("_part", "priority_rank", "_cost")
    # First within each range partition, so that a very common cost reaches no task as a whole.
    for group in (["_part", "_cost"], ["_cost"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("priority_rank"))
        left = left.withColumn("_place", place).filter(F.col("_place") * F.col("_cost") <= F.lit(budget).cast(MONEY))
    return left.select("priority_rank", (F.col("_cost") * MILLIONTHS).cast("long").alias("cost"))


def walk(batches: Iterable[tuple[np.ndarray, np.ndarray]], budget: int) -> Iterator[np.ndarray]:
    """The ranks taken from (ranks, costs) in order of rank, with whole amounts of money."""
    for ranks, costs in batches:
        at = 0
        while len(fits := np.flatnonzero(costs[at:] <= budget) + at):
            # All up to the first one that no longer fits, which is skipped.
            sums = costs[fits].cumsum()
            taken = np.searchsorted(sums, budget, side="right")
            yield ranks[fits[:taken]]
            budget -= int(sums[taken - 1])
            if taken == len(fits):
                break
            at = fits[taken] + 1


def greedy_ranks(cands: DataFrame, budget: Decimal) -> DataFrame:
    """(priority_rank) of the candidates that the greedy walk takes."""
    whole = int(budget * MILLIONTHS)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = ((b["priority_rank"].to_numpy(), b["cost"].to_numpy()) for b in batches)
        return (pd.DataFrame({"priority_rank": ranks}) for ranks in walk(pairs, whole))

    ordered = affordable(cands, budget).repartition(1).sortWithinPartitions("priority_rank")
    return cut_lineage(ordered.mapInPandas(take, "priority_rank long"))


def taken_candidates(cands: DataFrame, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """The pinned candidates that the budget buys."""
    ranks = greedy_ranks(cands, Decimal(str(budget)))
    if ranks.isEmpty():
        # Nothing fits: take the single cheapest candidate anyway (ties by priority).
        ranks = cands.orderBy("_cost", "priority_rank").limit(1).select("priority_rank")
    return cands.join(broadcast_if_small(ranks), on="priority_rank", how="left_semi")


def refresh_budget_plan(view: DataFrame, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Devices chosen by the greedy walk, with selection rank and running cost and exposure."""
    taken = taken_candidates(pinned_candidates(view), budget)
    measures = {
        "cumulative_cost": F.col("_cost"),
        "cumulative_exposure": F.col("risk_cost_exposure").cast(MONEY),
    }
    totals = running_totals(taken, [F.col("priority_rank")], measures, number="selection_rank")
    return totals.select(
        F.col("selection_rank").cast("int").alias("selection_rank"),
        F.col("priority_rank").cast("int").alias("priority_rank"),
        "device_id", "hostname", "state", "total_cost",
        "risk_cost_exposure", "priority_ratio",
        F.col("cumulative_cost").cast("double").alias("cumulative_cost"),
        F.col("cumulative_exposure").cast("double").alias("cumulative_exposure"),
    )


def budget_summary(plan: DataFrame, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Devices, money used, exposure removed, return ratio and money left (one row)."""
    agg = plan.agg(
        F.count(F.lit(1)).alias("devices_selected"),
        F.coalesce(F.sum(F.col("total_cost").cast(MONEY)), F.lit(0).cast(MONEY)).alias("_used"),
        F.coalesce(F.sum(F.col("risk_cost_exposure").cast(MONEY)), F.lit(0).cast(MONEY)).alias("_exp"),
    )
    used = F.col("_used").cast("double")
    exposure = F.col("_exp").cast("double")
    return agg.select(
        "devices_selected",
        used.alias("budget_used"),
        exposure.alias("exposure_eliminated"),
        F.when(used > 0, round_half_even(exposure / used, 3)).otherwise(F.lit(0.0)).alias("roi_ratio"),
        (F.lit(Decimal(str(budget))).cast(MONEY) - F.col("_used")).cast("double").alias("budget_remaining"),
    )


def budget_by_state(plan: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states receiving the most budget, numbered cheapest (1) to costliest."""
    per = plan.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum(F.col("total_cost").cast(MONEY)).cast("double").alias("total_cost"),
    )
    top = per.orderBy(F.desc("total_cost"), F.asc("state")).limit(k)
    w = Window.orderBy(F.desc("total_cost"), F.asc("state"))
    n = Window.partitionBy(F.lit(1))
    ranked = top.withColumn("_desc_rank", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(n))
    return ranked.select(
        "state", "devices", "total_cost", (F.col("_n") + 1 - F.col("_desc_rank")).cast("int").alias("cost_order")
    )


ORDER_COLUMNS = ("device_type", "replacement_model", "device_cost", "labor_cost", "material_cost", "tax_oh")


def replacement_order(
    view: DataFrame, catalog: DataFrame, budget: float = DEFAULT_BUDGET, as_of: dt.date = AS_OF
) -> DataFrame:
    """What to buy for the budget plan, per device type and replacement model.

    quantity counts the devices taken; hardware_cost and labor_cost add up to what the plan
    spends. A replacement model may itself be listed in the catalog: replacement_eos_date is
    its latest end-of-sale date, and is_past_eos tells that it can no longer be bought. Rows
    without a replacement model are devices whose successor must still be chosen.
    """
    taken = taken_candidates(pinned_candidates(view, ORDER_COLUMNS, ties=("replacement_model", "labor_cost")), budget)

    def dollars(*columns: str) -> Column:
        return F.sum(sum(F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY)) for c in columns)).cast("double")

    lines = cut_lineage(
        taken.groupBy("device_type", "replacement_model").agg(
            F.count(F.lit(1)).alias("quantity"),
            dollars("device_cost", "material_cost", "tax_oh").alias("hardware_cost"),
            dollars("labor_cost").alias("labor_cost"),
        )
    )
    models = lines.select(F.col("replacement_model").alias("model")).dropna().distinct()
    ends = join_catalog(models, catalog).groupBy(F.col("model").alias("replacement_model")).agg(
        F.max("eos_date").alias("replacement_eos_date")
    )
    past = F.coalesce(F.col("replacement_eos_date") < F.lit(as_of), F.lit(False))
    return lines.join(ends, on="replacement_model", how="left").select(
        "device_type", "replacement_model", "quantity", "hardware_cost", "labor_cost", "replacement_eos_date",
        past.alias("is_past_eos"),
    )


def refresh_roadmap(
    view_at: Callable[[dt.date], DataFrame], years: dict[int, dt.date], out: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """A budget plan for each year, where later years leave out devices already chosen.

    ``years`` gives the evaluation date of each plan year and ``view_at`` the view of a date.
    Money left over is not carried into the next year. Each year's selection is written to
    ``{out}/selection/plan_year=...`` before the next begins, and its totals to ``{out}/totals``.
    """
    chosen, plans, totals = None, [], []
    for year, as_of in sorted(years.items()):
        view = view_at(as_of)
        if chosen is not None:
            view = view.join(broadcast_if_small(chosen), on="device_id", how="left_anti")
        plan = refresh_budget_plan(view, budget)
        path = f"{out}/selection/plan_year={year}"
        plan.write.parquet(path)
        plan = view.sparkSession.read.schema(plan.schema).parquet(path)
        plans.append(plan.withColumn("plan_year", F.lit(year)))
        totals.append(budget_summary(plan, budget).select(F.lit(year).alias("plan_year"), "*"))
        ids = plan.select("device_id").distinct()
        chosen = ids if chosen is None else chosen.union(ids)
    reduce(DataFrame.union, totals).write.parquet(f"{out}/totals")
    return reduce(DataFrame.union, plans).select(
        "plan_year", "selection_rank", "device_id", "hostname", "state", "total_cost", "risk_cost_exposure"
    )
