"""Relief for full locations against plain searches, on small made-up tables."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import product

import pytest

from shelterspark import config as C
from shelterspark.operators import marts, relief, reports
from shelterspark.plans import jobs


def test_new_beds_leave_the_smallest_shortfall(spark):
    rng = random.Random(1)
    days = [(code, 10.0, rng.choice([9.0, 11.4, 12.35, 13.3, 15.2]), 1.0) for code in "ABC" for _ in range(4)] + [("D", 10.0, 50.0, None)]
    table = spark.createDataFrame(days, f"{C.LOCATION} string, actual_sum double, occupied_sum double, utilization double")
    lack = {code: [max(0, o / 0.95 - a) for c, a, o, u in days if c == code and u] for code in "ABC"}
    total = lambda plan: sum(max(0, s - n) for code, n in zip("ABC", plan) for s in lack[code])
    for beds in (1, 4, 40):
        found = relief.place_new_beds(table, beds).collect()
        best = min(total(plan) for plan in product(range(min(beds, 7) + 1), repeat=3) if sum(plan) <= beds)
        plan = {r[C.LOCATION]: r.added_beds for r in found}
        assert sum(plan.values()) <= beds and total([plan.get(code, 0) for code in "ABC"]) == pytest.approx(best)
        for r in found:
            assert r.shortfall_before == pytest.approx(sum(lack[r[C.LOCATION]]))
            assert r.shortfall_after == pytest.approx(sum(max(0, s - r.added_beds) for s in lack[r[C.LOCATION]]))


def plain_placement(rows):
    """People moved one location after the other."""
    for key in {r[:2] for r in rows}:
        over = {code: sum(o - a for d, s, c, o, a in rows if (d, s) == key and c == code) for _, _, code, _, _ in [r for r in rows if r[:2] == key]}
        free = [[code, -n] for code, n in sorted(over.items(), key=lambda x: (x[1], x[0])) if n < 0]
        for code, people in sorted(over.items(), key=lambda x: (-x[1], x[0])):
            while people > 0:
                place = next((p for p in free if p[1] > 0), [None, people])
                moved = min(people, place[1])
                yield *key, code, place[0], moved
                people, place[1] = people - moved, place[1] - moved


def test_people_over_capacity_go_to_the_emptiest_places(spark, capsys):
    rng = random.Random(5)
    rows = [(date(2024, 1, d), s, f"L{i}", float(rng.randint(0, 30)), float(rng.randint(1, 25))) for d in (1, 2, 3) for s in ("Men", "Women") for i in range(7) for _ in range(2)]
    table = spark.createDataFrame(rows, f"{C.DATE} date, {C.SECTOR} string, {C.LOCATION} string, {C.OCCUPIED} double, {C.ACTUAL} double")
    silver = table.selectExpr("*", "false is_missing_capacity", "false is_missing_occupied", "false is_negative_any")
    unusable = silver.selectExpr("* except (is_negative_any)", "true is_negative_any")
    placed = relief.overflow_placement(silver.union(unusable))
    assert sorted(map(str, map(tuple, placed.collect()))) == sorted(map(str, plain_placement(rows)))
    # Such a frame is gone through again for every row, which takes the square of a day's locations.
    placed.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()


def test_watchlist_ranks_under_every_weighting(spark, small):
    found = {r[C.LOCATION]: r for r in jobs.robust_watchlist(spark, small).collect()}
    listed = [r[C.LOCATION] for r in reports.risk_watchlist(jobs.classes(spark, small)).collect() if r.pressure_index is not None]
    assert sorted(listed) == sorted(code for code, r in found.items() if r.reference_rank <= 15)
    assert {r.reference_rank for r in found.values()} == set(range(1, len(found) + 1))
    assert all(r.best_rank <= r.reference_rank <= r.worst_rank and (r.watchlist_share > 0) == (r.best_rank <= 15) for r in found.values())
    assert sum(r.watchlist_share for r in found.values()) == pytest.approx(min(15, len(found)))


def test_skipped_returns_are_filled_in(spark):
    day = lambda n: date(2024, 1, 1) + timedelta(n)
    reports_of = [("p", day(0), "Z1A", 5.0, 10.0), ("p", day(3), "Z1A", None, 20.0), ("p", day(40), "Z1A", 8.0, 10.0), ("q", day(2), "N/A", 3.0, 0.0)]
    rows = [(*r, 1, "a", "f", 1) for r in reports_of] + [("p", day(0), "Z1A", 99.0, 99.0, 0, "a", "f", 1), (None, day(1), "Z1A", 1.0, 1.0, 1, "a", "f", 1)]
    schema = f"PROGRAM_ID string, {C.DATE} date, {C.LOCATION} string, {C.OCCUPIED} double, {C.ACTUAL} double, t long, load_id string, source_file string, source_row long"
    standard = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(t) as ingestion_time")
    found = {(r[0], r[1]): tuple(r)[2:] for r in marts.system_day_without_gaps(standard).collect()}
    fixed, temporary = C.LOCATION_TYPES
    assert found == {
        (day(0), fixed): (1, 0, 5.0, 10.0, 5.0, 10.0, 0.5, 0.5),
        (day(1), fixed): (0, 1, 0.0, 0.0, 5.0, 10.0, None, 0.5),
        (day(2), fixed): (0, 1, 0.0, 0.0, 5.0, 10.0, None, 0.5),
        (day(3), fixed): (1, 0, 0.0, 20.0, 0.0, 20.0, 0.0, 0.0),
        (day(40), fixed): (1, 0, 8.0, 10.0, 8.0, 10.0, 0.8, 0.8),
        (day(2), temporary): (1, 0, 3.0, 0.0, 3.0, 0.0, None, None),
    }
