"""Early warning: how likely a location is to be near full on a day."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterspark import config as C

FEATURES = ("is_new", "last_full", "last_rate", "last_utilization", "last_mean", "month_rate", "whole_rate", "days_since")


def with_past(location_day: DataFrame) -> DataFrame:
    """``FEATURES`` of every location-day, taken from the location's earlier rows only.

    Each is 1 at most.  What is missing, as on a location's first day, is 0.
    """
    days = Window.partitionBy(C.LOCATION).orderBy(C.DATE)
    full = F.col("full_flag_95").cast("double")
    past = {
        "is_new": F.lag(C.DATE).over(days).isNull(),
        "last_full": F.lag(full).over(days),
        "last_rate": F.lag("full_rate_7d").over(days),
        "last_utilization": F.lag("utilization_capped").over(days),
        "last_mean": F.lag("utilization_7d_ma").over(days),
        "month_rate": F.avg(full).over(days.rowsBetween(-C.LONG_FRAME, -1)),
        "whole_rate": F.avg(full).over(days.rowsBetween(Window.unboundedPreceding, -1)),
        "days_since": F.date_diff(C.DATE, F.lag(C.DATE).over(days)) / C.LONG_FRAME,
    }
    known = [F.least(F.coalesce(past[name].cast("double"), F.lit(0.0)), F.lit(1.0)).alias(name) for name in FEATURES]
    return location_day.select(C.LOCATION, C.DATE, "full_flag_95", *known)


def forecast_near_full(location_day: DataFrame, cutoff: datetime.date = datetime.date(2025, 7, 1)) -> DataFrame:
    """The chance of being near full for every location-day from ``cutoff`` on.

    A logistic regression learns from all earlier rows.  Without any there is no forecast,
    and the result is empty.
    """
    rows = with_past(location_day)
    earlier = rows.where(F.col(C.DATE) < F.lit(cutoff)).withColumn("label", F.col("full_flag_95").cast("double"))
    later = rows.where(F.col(C.DATE) >= F.lit(cutoff))
    if earlier.isEmpty():
        chance, later = F.lit(0.0), later.limit(0)
    else:
        features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(family="binomial").fit(features.transform(earlier).select("features", "label"))
        # A fitted model holds on to its session, which can't always be sent to tasks; its weights can.
        weighted = (F.lit(float(weight)) * F.col(name) for name, weight in zip(FEATURES, model.coefficients))
        chance = 1 / (1 + F.exp(-sum(weighted, F.lit(model.intercept))))
    return later.select(C.LOCATION, C.DATE, chance.alias("near_full_probability"), "full_flag_95")
