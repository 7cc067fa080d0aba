"""Demand scenarios: project higher (or lower) occupied counts onto the mart.

A scenario multiplies each location-day's occupied sum by a factor before
dividing by its actual sum, then flags near-full (>= 0.95) and
over-capacity (> 1.0) days.  It is a deterministic projection, not a
simulation.

For a table of factors, each task evaluates its location-days under every
factor and sums them up before the shuffle, so what travels is one row per task,
group and factor, however long the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import flag, safe_div

SCENARIO_COLUMNS = (
    C.DATE,
    C.LOCATION,
    "occupied_sum",
    "actual_sum",
    "util_base",
    "occupied_plus5",
    "util_plus5",
    "near_full_base",
    "near_full_plus5",
    "overcap_base",
    "overcap_plus5",
)

IMPACT_COLUMNS = (
    C.LOCATION,
    "pct_near_full_base",
    "pct_near_full_plus5",
    "pct_overcap_base",
    "pct_overcap_plus5",
    "delta_near_full",
    "delta_overcap",
)

BASELINE = "Baseline"
RAISED = "Demand +5%"


def _share(flag_col: Column) -> Column:
    return F.avg(flag_col.cast("double"))


def projected_utilization(factor: float | Column) -> Column:
    """(occupied_sum * factor) / actual_sum: multiply first, NULL for zero capacity."""
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return safe_div(F.col("occupied_sum") * f, F.col("actual_sum"))


def demand_scenario(location_day: DataFrame, factor: float = C.DEMAND_FACTOR) -> DataFrame:
    """Per location-day: baseline and raised utilization with near-full and over-capacity flags."""
    base = safe_div("occupied_sum", "actual_sum")
    plus_occupied = F.col("occupied_sum") * F.lit(float(factor))
    plus = safe_div(plus_occupied, F.col("actual_sum"))
    return location_day.select(
        C.DATE,
        C.LOCATION,
        "occupied_sum",
        "actual_sum",
        base.alias("util_base"),
        plus_occupied.alias("occupied_plus5"),
        plus.alias("util_plus5"),
        flag(base >= C.NEAR_FULL).alias("near_full_base"),
        flag(plus >= C.NEAR_FULL).alias("near_full_plus5"),
        flag(base > C.OVER_CAPACITY).alias("overcap_base"),
        flag(plus > C.OVER_CAPACITY).alias("overcap_plus5"),
    )


def scenario_impact(scenario: DataFrame) -> DataFrame:
    """Two rows, Baseline and Demand +5%: mean utilization and near-full and
    over-capacity shares of all location-days, with the scenario's rises."""
    agg = scenario.agg(
        F.avg("util_base").alias("u0"),
        _share(F.col("near_full_base")).alias("n0"),
        _share(F.col("overcap_base")).alias("o0"),
        F.avg("util_plus5").alias("u1"),
        _share(F.col("near_full_plus5")).alias("n1"),
        _share(F.col("overcap_plus5")).alias("o1"),
    )
    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(
            F.lit(BASELINE).alias("scenario"),
            F.col("u0").alias("avg_util"),
            F.col("n0").alias("pct_days_near_full"),
            F.col("o0").alias("pct_days_over_capacity"),
            null.alias("delta_near_full"),
            null.alias("delta_overcap"),
        ),
        F.struct(
            F.lit(RAISED).alias("scenario"),
            F.col("u1").alias("avg_util"),
            F.col("n1").alias("pct_days_near_full"),
            F.col("o1").alias("pct_days_over_capacity"),
            (F.col("n1") - F.col("n0")).alias("delta_near_full"),
            (F.col("o1") - F.col("o0")).alias("delta_overcap"),
        ),
    )
    return agg.select(F.inline(rows))


def location_impact(scenario: DataFrame) -> DataFrame:
    """Per location: near-full and over-capacity shares at baseline and raised demand."""
    return (
        scenario.groupBy(C.LOCATION)
        .agg(
            _share(F.col("near_full_base")).alias("pct_near_full_base"),
            _share(F.col("near_full_plus5")).alias("pct_near_full_plus5"),
            _share(F.col("overcap_base")).alias("pct_overcap_base"),
            _share(F.col("overcap_plus5")).alias("pct_overcap_plus5"),
        )
        .withColumns(
            {
                "delta_near_full": F.col("pct_near_full_plus5") - F.col("pct_near_full_base"),
                "delta_overcap": F.col("pct_overcap_plus5") - F.col("pct_overcap_base"),
            }
        )
        .select(*IMPACT_COLUMNS)
    )


def _scenario_grid(location_day: DataFrame, scenarios: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measures per group and listed factor, with the change against Baseline.

    The factors reach the mart as one row holding them all.
    """
    listed = F.collect_list(F.struct("scenario", F.col("factor").cast("double").alias("factor")))
    days = location_day.select(*keys, "occupied_sum", "actual_sum").crossJoin(scenarios.agg(listed.alias("listed")))
    each = days.select(*keys, "occupied_sum", "actual_sum", F.inline("listed"))
    util = projected_utilization(F.col("factor"))
    grid = each.groupBy(*keys, "scenario", "factor").agg(
        F.avg(util).alias("avg_util"),
        _share(flag(util >= C.NEAR_FULL)).alias("near_full"),
        _share(flag(util > C.OVER_CAPACITY)).alias("overcap"),
    )
    group = Window.partitionBy(*keys)
    baseline = lambda c: F.max(F.when(F.col("scenario") == BASELINE, F.col(c))).over(group)
    return grid.withColumns({
        "delta_near_full": F.col("near_full") - baseline("near_full"),
        "delta_overcap": F.col("overcap") - baseline("overcap"),
    })


def demand_scenario_grid(location_day: DataFrame, scenarios: DataFrame) -> DataFrame:
    """System-wide impact of every listed demand factor, with changes against Baseline."""
    grid = _scenario_grid(location_day, scenarios, ())
    return grid.select(
        "scenario",
        "factor",
        "avg_util",
        F.col("near_full").alias("pct_days_near_full"),
        F.col("overcap").alias("pct_days_over_capacity"),
        "delta_near_full",
        "delta_overcap",
    )


def location_scenario_grid(location_day: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per location and demand factor: near-full and over-capacity shares and their change."""
    grid = _scenario_grid(location_day, scenarios, (C.LOCATION,))
    return grid.select(
        C.LOCATION,
        "scenario",
        "factor",
        F.col("near_full").alias("pct_near_full"),
        F.col("overcap").alias("pct_overcap"),
        "delta_near_full",
        "delta_overcap",
    )
