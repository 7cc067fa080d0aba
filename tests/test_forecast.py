"""Forecasts use earlier days only and beat the share of near-full days in the week before."""

from __future__ import annotations

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.operators import forecast
from shelterspark.plans import jobs
from shelterspark.sources.layers import new_work_folder, overwrite_layer, read_layer

CUTOFF = datetime.date(2025, 7, 1)


def test_features_look_back_only(spark):
    days = [("A", datetime.date(2025, 1, d), 0.9 + d / 100, d > 4) for d in (1, 2, 3, 5, 9)]
    mart = spark.createDataFrame(days, f"{C.LOCATION} string, {C.DATE} date, utilization_capped double, full_flag_95 boolean")
    mart = mart.withColumns({"full_rate_7d": F.lit(None).cast("double"), "utilization_7d_ma": F.lit(2.0)})
    first, *_, last = forecast.with_past(mart).orderBy(C.DATE).collect()
    assert [first[name] for name in forecast.FEATURES] == [1, 0, 0, 0, 0, 0, 0, 0]
    assert [round(last[name], 6) for name in forecast.FEATURES] == [0, 1, 0, 0.95, 1, 0.25, 0.25, round(4 / C.LONG_FRAME, 6)]


def test_forecast_from_a_mart_stored_in_the_same_session(spark):
    days = [(place, datetime.date(2025, 6, 1) + datetime.timedelta(n), 0.9, n % 7 < often) for place, often in (("A", 6), ("B", 1)) for n in range(60)]
    mart = spark.createDataFrame(days, f"{C.LOCATION} string, {C.DATE} date, utilization_capped double, full_flag_95 boolean")
    mart = mart.withColumns({"full_rate_7d": F.lit(None).cast("double"), "utilization_7d_ma": F.lit(0.9)})
    path = new_work_folder(spark, "mart")
    overwrite_layer(mart, path)
    found = forecast.forecast_near_full(read_layer(spark, path), CUTOFF).groupBy(C.LOCATION).agg(F.avg("near_full_probability"), F.count("*"))
    (_, often, n), (_, seldom, _) = found.orderBy(C.LOCATION).collect()
    assert n == 30 and seldom < 0.4 < 0.6 < often


def test_forecast_beats_the_week_before(spark, small):
    mart = jobs.stored_location_day(spark, small)
    found = forecast.forecast_near_full(mart, CUTOFF)
    full = F.col("full_flag_95").cast("double")
    before = F.lag("full_rate_7d").over(Window.partitionBy(C.LOCATION).orderBy(C.DATE))
    usual = mart.where(F.col(C.DATE) < CUTOFF).agg(F.avg(full)).first()[0]
    naive = mart.withColumn("naive", F.coalesce(before, F.lit(usual))).where(F.col(C.DATE) >= CUTOFF)
    chance = F.col("near_full_probability")
    error, low, high, n = found.agg(F.avg((chance - full) ** 2), F.min(chance), F.max(chance), F.count(chance)).first()
    naive_error, expected = naive.agg(F.avg((F.col("naive") - full) ** 2), F.count("*")).first()
    assert n == expected and 0 <= low <= high <= 1
    assert error < naive_error
    assert forecast.forecast_near_full(mart, datetime.date(2000, 1, 1)).count() == 0
    # Locations without a single near-full day before still get a forecast.
    calm = mart.where(~F.col("full_flag_95") | (F.col(C.DATE) >= CUTOFF))
    assert forecast.forecast_near_full(calm, CUTOFF).where(chance.isNull()).count() == 0
