"""Demand scenarios of any number against hand-computed shares."""

from __future__ import annotations

import pytest

from shelterspark import config as C
from shelterspark.operators import scenarios

# Location, occupied and actual sums of made-up days.
DAYS = [("A", 90.0, 100.0), ("A", 100.0, 100.0), ("A", 5.0, 0.0), ("B", 50.0, 100.0), (None, 96.0, 100.0)]


@pytest.mark.parametrize("n", [0, 5, 40])
def test_grids_of_any_length(spark, n):
    mart = spark.createDataFrame(DAYS, f"{C.LOCATION} string, occupied_sum double, actual_sum double")
    factors = {"Baseline" if i == 0 else f"s{i}": 1 + i / 50 for i in range(n)}
    listed = spark.createDataFrame(list(factors.items()), "scenario string, factor double")

    def shares(days, factor):
        util = [o * factor / a if a else None for _, o, a in days]
        known = [u for u in util if u is not None]
        count = lambda test: sum(u is not None and test(u) for u in util) / len(util)
        return sum(known) / len(known), count(lambda u: u >= 0.95), count(lambda u: u > 1)

    found = {r.scenario: r for r in scenarios.demand_scenario_grid(mart, listed).collect()}
    assert found.keys() == factors.keys()
    for name, factor in factors.items():
        util, near, over = shares(DAYS, factor)
        _, near0, over0 = shares(DAYS, 1.0)
        assert tuple(found[name])[1:] == pytest.approx((factor, util, near, over, near - near0, over - over0))
    grid = scenarios.location_scenario_grid(mart, listed).collect()
    assert len(grid) == 3 * n
    for r in grid:
        days = [d for d in DAYS if d[0] == r[C.LOCATION]]
        assert (r.pct_near_full, r.delta_overcap) == pytest.approx(
            (shares(days, r.factor)[1], shares(days, r.factor)[2] - shares(days, 1.0)[2])
        )
