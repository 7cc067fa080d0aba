"""Mart sums and rolling measures against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from shelterspark import config as C
from shelterspark.operators import marts
from shelterspark.plans import jobs


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_location_day_matches_brute_force(spark, folder):
    silver = jobs.silver(spark, folder).toPandas()
    silver = silver.dropna(subset=["LOCATION_POSTAL_CODE", "OCCUPANCY_DATE"])
    expected = silver.groupby(["LOCATION_POSTAL_CODE", "OCCUPANCY_DATE"]).agg(
        occupied_sum=("OCCUPIED_CAPACITY", "sum"),
        actual_sum=("ACTUAL_CAPACITY", "sum"),
        unavailable_sum=("UNAVAILABLE_CAPACITY", "sum"),
        n_rows=("ACTUAL_CAPACITY", "size"),
    )
    got = jobs.location_day_totals(spark, folder).toPandas()
    got = got.set_index(["LOCATION_POSTAL_CODE", "OCCUPANCY_DATE"])
    assert len(got) == len(expected)
    for key, want in expected.iterrows():
        have = got.loc[key]
        for col in ("occupied_sum", "actual_sum", "unavailable_sum"):
            assert _close(float(want[col]), float(have[col])), (key, col)
        assert int(want["n_rows"]) == int(have["n_rows"])
        util = want["occupied_sum"] / want["actual_sum"] if want["actual_sum"] else None
        assert _close(util, have["utilization"]), key
        total = want["actual_sum"] + want["unavailable_sum"]
        loss = want["unavailable_sum"] / total if total else None
        assert _close(loss, have["capacity_loss_rate"]), key
        assert bool(have["full_flag_95"]) == (util is not None and util >= 0.95)


def test_system_day_fixed_rows_equal_location_sums(spark, folder):
    loc = jobs.location_day_totals(spark, folder).toPandas()
    per_date = loc.groupby("OCCUPANCY_DATE")[["occupied_sum", "actual_sum", "n_rows"]].sum()
    system = jobs.system_day(spark, folder).toPandas()
    fixed = system[system["location_type"] == "fixed_location"].set_index("OCCUPANCY_DATE")
    assert len(fixed) == len(per_date)
    for date, want in per_date.iterrows():
        assert _close(float(want["occupied_sum"]), float(fixed.loc[date, "occupied_sum"]))
        assert _close(float(want["actual_sum"]), float(fixed.loc[date, "actual_sum"]))
        assert int(want["n_rows"]) == int(fixed.loc[date, "n_rows"])


SILVER = f"{C.DATE} date, {C.LOCATION} string, {C.SECTOR} string, {C.ACTUAL} double, {C.OCCUPIED} double, {C.UNAVAILABLE} double"


def test_totals_of_a_few_returns(spark):
    day = dt.date(2024, 1, 1)
    silver = spark.createDataFrame(
        [
            (day, "A", "Men", 100.0, 90.0, 0.0),
            (day, "A", "Women", 100.0, 104.0, None),
            (day, None, "Men", 50.0, 10.0, 50.0),
            (day, "B", None, None, None, None),
            (None, "A", "Men", 1.0, 1.0, 1.0),
        ],
        SILVER,
    )
    columns = ("occupied_sum", "actual_sum", "unavailable_sum", "n_rows", "utilization", "capacity_loss_rate")
    values = lambda df, key: {r[key]: tuple(r[c] for c in columns) for r in df.collect()}
    assert values(marts.location_day_totals(silver), C.LOCATION) == {"A": (194, 200, 0, 2, 0.97, 0), "B": (0, 0, 0, 1, None, None)}
    assert values(marts.build_system_day(silver), "location_type") == {
        "fixed_location": (194, 200, 0, 3, 0.97, 0), "temporary_or_unassigned": (10, 50, 50, 1, 0.2, 0.5)
    }
    assert values(marts.sector_day_totals(silver), C.SECTOR) == {"Men": (100, 150, 50, 2, 100 / 150, 0.25), "Women": (104, 100, 0, 1, 1.04, 0)}


def test_flags_are_counted(spark):
    day = dt.date(2024, 1, 1)
    flags = [(True, False), (True, True), (False, True), (False, False), (False, True)]
    rows = [(day, "A", "Men", 1.0, 1.0, 0.0, *pair) for pair in flags]
    (found,) = marts.location_day_totals(spark.createDataFrame(rows, f"{SILVER}, is_missing_capacity boolean, is_over_capacity boolean")).collect()
    assert (found.n_missing_capacity, found.n_over_capacity) == (2, 3)


def test_rolling_measures(spark):
    # Every second day, with some days without capacity; their order in the table is mixed.
    days = [(dt.date(2024, 1, 1) + dt.timedelta(2 * i), "A", None, 0.0 if i % 9 == 4 else 100.0, 80.0 + i * 7 % 25, i % 5 * 10.0) for i in range(40)]
    mart = marts.build_location_day(spark.createDataFrame(days[::-1], SILVER).repartition(3))
    found = sorted(mart.collect(), key=lambda r: r[C.DATE])
    util = [o / a if a else None for *_, a, o, _ in days]
    loss = [u / (a + u) if a + u else None for *_, a, _, u in days]
    assert len(found) == 40
    for i, row in enumerate(found):
        present = lambda values, n: [v for v in values[max(0, i - n + 1) : i + 1] if v is not None]
        week, frame, lost = present(util, 7), present(util, 28), present(loss, 28)
        known = len(frame) >= 7
        middle = statistics.median(frame)
        rows = min(i + 1, 7)
        expected = (
            statistics.fmean(week) if len(week) >= 3 else None,
            sum(u >= 0.95 for u in week) / rows if rows >= 3 else None,
            statistics.stdev(frame) if known else None,
            statistics.median(abs(u - middle) for u in frame) if known else None,
            float(np.quantile(frame, 0.95)) if known else None,
            statistics.fmean(lost) if len(lost) >= 7 else None,
        )
        for name, want in zip(marts.ROLLING_COLUMNS, expected, strict=True):
            assert _close(want, row[name]), (i, name)


def test_frames_are_sorted_without_calling_a_function_per_comparison(spark, capsys):
    marts.build_location_day(spark.createDataFrame([], SILVER)).select("volatility_28d_mad").explain("extended")
    plan = capsys.readouterr().out
    assert "sort_array(" in plan and "array_sort(" not in plan
