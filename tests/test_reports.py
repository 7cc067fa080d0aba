"""Profiles, rankings, risk classes and scenarios on a made-up mart with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from shelterspark import config as C
from shelterspark.operators import reports, scenarios, scoring, strain
from shelterspark.plans import jobs

DAY = dt.date(2024, 1, 1)
# Utilization in percent of each location's days; None is a day without capacity.
DAYS = {"A": [96, 98, 97, 96], "B": [50, 50, 50, 94], "b": [70, None, 92], "C": [60, 60], "D": [None]}
MART = (
    f"{C.LOCATION} string, {C.DATE} date, occupied_sum double, actual_sum double, utilization double, full_flag_95 boolean, "
    "capacity_loss_rate double, full_rate_7d double, volatility_28d_std double, p95_utilization_28d double"
)


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (code, DAY + dt.timedelta(i), float(u or 5), 100.0 if u else 0.0, u / 100 if u else None, (u or 0) >= 95,
         i / 10 if u else None, i / 4, i / 100 if i else None, u / 100 if u else None)
        for code, days in DAYS.items() for i, u in enumerate(days)
    ]
    return spark.createDataFrame(rows, MART).repartition(3).cache()


@pytest.fixture(scope="module")
def summary(mart):
    return scoring.location_summary(mart).cache()


@pytest.fixture(scope="module")
def impact(mart):
    return scenarios.location_impact(scenarios.demand_scenario(mart)).cache()


def rows(df, *columns):
    return [tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()]


def test_summary(summary):
    found = {r[0]: r[1:] for r in rows(summary, *scoring.SUMMARY_COLUMNS)}
    assert found["A"] == (4, 0.9675, 0.9785, 0.375, 0.03, 0.15, 0.011)
    assert found["B"] == (4, 0.61, 0.874, 0.375, 0.03, 0.15, 0.264)
    assert found["b"] == (3, 0.81, 0.909, 0.25, 0.02, 0.1, 0.099)
    assert found["D"] == (1, None, None, 0.0, None, None, None)


def test_index_and_classes(mart, summary):
    # Of the gaps 0, 0.011, 0.099 and 0.264, the 75th percentile is 0.099 + 0.165 / 4.
    assert rows(scoring.gap_threshold(summary), "gap_threshold") == [(0.14025,)]
    found = {r[0]: r[1:] for r in rows(scoring.risk_classes(mart), C.LOCATION, "pressure_index", "risk_type")}
    assert {code: kind for code, (_, kind) in found.items()} == {
        "A": "Chronic High Pressure", "B": "Peak Fragile", "b": "Stable", "C": "Stable", "D": "Stable"
    }
    share = lambda x, low, high: (x - low) / (high - low)
    b = 0.4 * share(0.81, 0.6, 0.9675) + 0.3 * share(0.909, 0.6, 0.9785) + 0.2 * share(0.02, 0.01, 0.03) + 0.1 * share(0.1, 0.05, 0.15)
    assert [found[c][0] for c in "AbCD"] == [pytest.approx(1, abs=1e-6), pytest.approx(b, abs=1e-6), 0.0, None]
    assert rows(scoring.risk_counts(scoring.risk_classes(mart)), "risk_type", "count") == [
        ("Stable", 3), ("Chronic High Pressure", 1), ("Peak Fragile", 1)
    ]


def test_approximations_are_close(mart, summary):
    exact = {r[0]: r[1] for r in rows(summary, C.LOCATION, "p95_util")}
    near = {r[0]: r[1] for r in rows(scoring.approx_location_summary(mart), C.LOCATION, "p95_util")}
    assert near == {"A": 0.98, "B": 0.94, "b": 0.92, "C": 0.6, "D": None} and near.keys() == exact.keys()
    assert rows(scoring.approx_gap_threshold(summary), "gap_threshold") == [(0.099,)]
    assert rows(reports.approx_mart_profile(mart), "*") == rows(reports.mart_profile(mart), "*") == [(14, 5, DAY, DAY + dt.timedelta(3))]


def test_rankings(mart, summary, impact):
    codes = lambda df: [r[0] for r in rows(df, C.LOCATION)]
    assert codes(reports.top_mean_utilization(summary)) == ["A", "b", "B", "C", "D"]
    assert codes(reports.top_resilience_gap(summary, 2)) == ["B", "b"]
    assert codes(reports.top_peak_pressure(mart, 3)) == ["A", "B", "b"]
    assert codes(reports.top_full_rate(mart, 3)) == ["A", "B", "b"]
    assert codes(reports.top_volatility(mart)) == ["A", "B", "b", "C", "D"]
    classes = scoring.risk_classes(mart)
    assert codes(reports.top_pressure_index(classes, 3)) == ["B", "b", "A"]
    assert rows(reports.risk_watchlist(classes, 1), C.LOCATION, "mean_util", "risk_type") == [("A", 0.9675, "Chronic High Pressure")]
    assert codes(reports.danger_zones(impact, 2)) == ["A", "B"]
    assert codes(reports.top_near_full_increase(impact, 2)) == ["B", "b"]


def test_raised_demand(mart, impact):
    found = {r[0]: r[1:] for r in rows(impact, *scenarios.IMPACT_COLUMNS)}
    assert found["A"] == (1.0, 1.0, 0.0, 1.0, 0.0, 1.0)
    assert found["B"] == (0.0, 0.25, 0.0, 0.0, 0.25, 0.0)
    assert found["b"] == (0.0, round(1 / 3, 9), 0.0, 0.0, round(1 / 3, 9), 0.0)
    scenario = scenarios.demand_scenario(mart)
    first = rows(reports.scenario_preview(scenario, 1), *scenarios.SCENARIO_COLUMNS)
    assert first == [(DAY, "A", 96.0, 100.0, 0.96, 100.8, 1.008, True, True, False, True)]
    base, raised = rows(scenarios.scenario_impact(scenario), "*")
    mean = sum(u for days in DAYS.values() for u in days if u) / 1200
    assert base == ("Baseline", round(mean, 9), round(4 / 14, 9), 0.0, None, None)
    assert raised == ("Demand +5%", round(mean * 1.05, 9), round(6 / 14, 9), round(4 / 14, 9), round(2 / 14, 9), round(4 / 14, 9))


def test_final_report(mart, impact):
    report = reports.final_report(scoring.risk_classes(mart), impact)
    assert rows(report, C.LOCATION, "delta_overcap")[0] == ("A", 1.0)
    assert rows(reports.risk_class_sensitivity(report), "*") == [
        ("Chronic High Pressure", 1, 0.0, 1.0), ("Peak Fragile", 1, 0.25, 0.0), ("Stable", 3, round(1 / 9, 9), 0.0)
    ]


def test_series_and_samples(mart):
    assert rows(reports.location_series(mart, "b"), "utilization") == [(0.7,), (None,), (0.92,)]
    assert rows(reports.sample_location_series(mart, 2), C.LOCATION, "utilization") == [
        (c, u / 100) for c in "AB" for u in DAYS[c]
    ]
    sample = rows(reports.sample_loss_vs_utilization(mart, 5), "*")
    assert len(set(sample)) == 5 and sample == rows(reports.sample_loss_vs_utilization(mart.repartition(2), 5), "*")
    assert len(rows(reports.sample_loss_vs_utilization(mart), "*")) == 12


def test_system_summary_and_pivot(spark):
    days = [(DAY, "fixed_location", 0.5, 0.1), (DAY + dt.timedelta(1), "fixed_location", 0.9, None), (DAY, "temporary_or_unassigned", None, None)]
    system = spark.createDataFrame(days, f"{C.DATE} date, location_type string, utilization double, capacity_loss_rate double")
    empty = ("temporary_or_unassigned", None, None, None, None, None)
    assert rows(reports.system_summary(system), "*") == [("fixed_location", 0.7, 0.88, 0.5, 0.9, 0.1), empty]
    assert rows(reports.approx_system_summary(system), "*") == [("fixed_location", 0.7, 0.9, 0.5, 0.9, 0.1), empty]
    assert rows(reports.sector_summary(system.withColumnRenamed("location_type", C.SECTOR)), "*")[0] == ("fixed_location", 0.7, 0.88, 0.5, 0.9, 0.1)
    assert rows(reports.utilization_pivot(system), "*") == [(DAY, 0.5, None), (DAY + dt.timedelta(1), 0.9, None)]
    with pytest.raises(Exception, match="two system-day rows"):
        reports.utilization_pivot(system.unionByName(system)).collect()


def test_near_full_episodes(spark):
    full = [True, True, False, True, None, False, True]
    days = [("A", DAY + dt.timedelta(3 * i), 0.95 + i / 100 if f else None, bool(f)) for i, f in enumerate(full)]
    mart = spark.createDataFrame([*days, ("B", DAY, 0.5, False)], f"{C.LOCATION} string, {C.DATE} date, utilization double, full_flag_95 boolean")
    at = lambda i: DAY + dt.timedelta(3 * i)
    assert sorted(rows(strain.near_full_episodes(mart), "*")) == [
        ("A", at(0), at(1), 2, 0.96, False), ("A", at(3), at(3), 1, 0.98, False), ("A", at(6), at(6), 1, 1.01, True)
    ]


def test_extra_capacity(spark, mart):
    listed = spark.createDataFrame([("Baseline", 1.0), ("More", 1.9)], "scenario string, factor double")
    found = {r[:2]: r[3:] for r in rows(strain.extra_capacity_needed(mart, listed), "*")}
    assert len(found) == 10
    assert found["C", "Baseline"] == (2, 0.0) and found["C", "More"] == (2, 20.0)
    assert found["D", "More"] == (0, None)
    # The two highest of A's four days, 97 and 98, at position 2.85.
    assert found["A", "Baseline"] == (4, round(97.85 / 0.95 - 100, 9))


def test_loss_effect(spark):
    rates = [("A", 0.1, 0.5), ("A", 0.2, 0.7), ("A", 0.3, 0.9), ("B", 0.1, 0.5), ("B", 0.1, 0.6), ("C", None, 0.6)]
    mart = spark.createDataFrame(rates, f"{C.LOCATION} string, capacity_loss_rate double, utilization double")
    classes = spark.createDataFrame([("A", "x"), ("B", "y"), ("C", "z")], f"{C.LOCATION} string, risk_type string")
    assert sorted(rows(strain.capacity_loss_effect(mart, classes), "*")) == [("x", 3, 1.0, 2.0), ("y", 2, None, None)]


def test_split_sites(mart):
    # B and b are one site: (50 + 70) / 200, 50 / 100, (50 + 92) / 200 and 94 / 100.
    days = (0.6, (50 + 5) / 100, 0.71, 0.94)
    assert rows(strain.site_spelling_audit(mart), "*") == [("B", 2, "B", 3, 0.61, round(sum(days) / 4, 9))]


def test_the_quality_pass_holds_its_reports(spark, small):
    found = jobs.quality_pass(spark, small).collect()
    values = lambda section: {(r.item, r.day): r.value for r in found if r.section == section}
    profile = jobs.profile(spark, small).first()
    assert values("profile") == {
        ("n_rows", None): profile.n_rows, ("n_locations", None): profile.n_locations,
        ("first_date", profile.first_date): None, ("last_date", profile.last_date): None,
    }
    assert {item for item, _ in values("top_full_rate")} == {r[0] for r in jobs.full_rate(spark, small).collect()}
    assert len(values("daily_utilization")) == jobs.system_day(spark, small).count()


def test_the_whole_analysis_ends_in_the_final_report(spark, small):
    order = lambda df: sorted((tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
    assert order(jobs.whole_analysis(spark, small)) == order(jobs.report(spark, small))
