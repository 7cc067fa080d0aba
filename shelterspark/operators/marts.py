"""Silver to the daily marts: location-day with rolling measures, and system-day.

Ratios in the marts are ratios of daily sums; capacity types are summed
together and quality flags never remove rows.  Daily totals are plain
``groupBy`` aggregates (partial aggregation before the shuffle, so the hub
site does not concentrate raw rows in one task).  The rolling measures run
over the aggregated location-days, at most one row per location and day, in
a single ``Window`` node shared by the 7- and 28-row frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import clip, flag, null_if_missing, safe_div
from shelterspark.operators.cleaning import require_columns, survivor_order

TOTALS_COLUMNS = (
    C.LOCATION,
    C.DATE,
    "occupied_sum",
    "actual_sum",
    "unavailable_sum",
    "n_rows",
    "n_missing_capacity",
    "n_over_capacity",
    "total_capacity_sum",
    "utilization",
    "utilization_capped",
    "full_flag_95",
    "capacity_loss_rate",
)

ROLLING_COLUMNS = (
    "utilization_7d_ma",
    "full_rate_7d",
    "volatility_28d_std",
    "volatility_28d_mad",
    "p95_utilization_28d",
    "capacity_loss_rate_28d_ma",
)

LOCATION_DAY_COLUMNS = TOTALS_COLUMNS + ROLLING_COLUMNS

SYSTEM_DAY_COLUMNS = (
    C.DATE,
    "location_type",
    "occupied_sum",
    "actual_sum",
    "unavailable_sum",
    "n_rows",
    "total_capacity_sum",
    "utilization",
    "capacity_loss_rate",
)

_REQUIRED = (C.DATE, C.LOCATION, C.ACTUAL, C.OCCUPIED, C.UNAVAILABLE)


def _sum_or_zero(c: str) -> Column:
    # The sum of a group whose values are all NULL is 0, not NULL.
    return F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0))


def _count_flag(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.count_if(F.col(name)).cast("bigint")
    return F.lit(None).cast("bigint")


def daily_totals(silver: DataFrame, keys: Sequence[str], with_flags: bool = False) -> DataFrame:
    """Summed capacities and row counts per group of ``keys``.

    Rows with a NULL in any key are left out (grouping drops missing keys).
    """
    require_columns(silver, _REQUIRED, "silver")
    present = silver
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    aggs = [
        _sum_or_zero(C.OCCUPIED).alias("occupied_sum"),
        _sum_or_zero(C.ACTUAL).alias("actual_sum"),
        _sum_or_zero(C.UNAVAILABLE).alias("unavailable_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    if with_flags:
        aggs += [
            _count_flag(silver, "is_missing_capacity").alias("n_missing_capacity"),
            _count_flag(silver, "is_over_capacity").alias("n_over_capacity"),
        ]
    return present.groupBy(*keys).agg(*aggs)


def with_day_ratios(totals: DataFrame) -> DataFrame:
    """Total capacity, utilization and capacity-loss rate of daily sums."""
    total = F.col("actual_sum") + F.col("unavailable_sum")
    return totals.withColumns(
        {
            "total_capacity_sum": total,
            "utilization": safe_div("occupied_sum", "actual_sum"),
        }
    ).withColumn("capacity_loss_rate", safe_div("unavailable_sum", "total_capacity_sum"))


def location_day_totals(silver: DataFrame) -> DataFrame:
    """One row per postal code and date with daily sums, ratios and a near-full flag."""
    totals = with_day_ratios(daily_totals(silver, (C.LOCATION, C.DATE), with_flags=True))
    return totals.withColumns(
        {
            "utilization_capped": clip(F.col("utilization")),
            "full_flag_95": flag(F.col("utilization") >= C.NEAR_FULL),
        }
    ).select(*TOTALS_COLUMNS)


def _frame(n: int) -> Window:
    return Window.partitionBy(C.LOCATION).orderBy(C.DATE).rowsBetween(-(n - 1), 0)


def _sorted_get(arr: Column, i: Column) -> Column:
    return F.get(arr, i.cast("int"))


def _median_of_sorted(arr: Column) -> Column:
    n = F.size(arr)
    lo = _sorted_get(arr, F.floor((n - 1) / 2))
    hi = _sorted_get(arr, F.floor(n / 2))
    return (lo + hi) / 2


def _quantile_of_sorted(arr: Column, q: float) -> Column:
    pos = F.lit(q) * (F.size(arr) - 1)
    lo_i, hi_i = F.floor(pos), F.ceil(pos)
    lo, hi = _sorted_get(arr, lo_i), _sorted_get(arr, hi_i)
    return lo + (hi - lo) * (pos - lo_i)


def add_rolling_measures(totals: DataFrame, *carried: str) -> DataFrame:
    """The six rolling columns over each location's rows in date order.

    Frames count rows, not calendar days; a measure needs a minimum number of
    present (non-NULL) inputs in its frame and is NULL otherwise.  The 28-row
    frame's values are collected once (at most 28 doubles) and sorted; the
    median absolute deviation (around the frame's own median) and the 95th
    percentile are read off that sorted array.  ``carried`` names further
    columns to keep.
    """
    w7, w28 = _frame(C.SHORT_FRAME), _frame(C.LONG_FRAME)
    util = F.col("utilization")
    loss = F.col("capacity_loss_rate")
    staged = totals.select(
        *TOTALS_COLUMNS,
        *carried,
        F.when(F.count(util).over(w7) >= C.SHORT_MIN, F.avg(util).over(w7)).alias(
            "utilization_7d_ma"
        ),
        F.when(
            F.count(F.lit(1)).over(w7) >= C.SHORT_MIN,
            F.avg(F.col("full_flag_95").cast("double")).over(w7),
        ).alias("full_rate_7d"),
        F.when(F.count(util).over(w28) >= C.LONG_MIN, F.stddev_samp(util).over(w28)).alias(
            "volatility_28d_std"
        ),
        F.sort_array(F.collect_list(util).over(w28)).alias("_frame28"),
        F.when(F.count(loss).over(w28) >= C.LONG_MIN, F.avg(loss).over(w28)).alias(
            "capacity_loss_rate_28d_ma"
        ),
    )
    arr = F.col("_frame28")
    enough = F.size(arr) >= C.LONG_MIN
    with_median = staged.withColumn("_median28", _median_of_sorted(arr))
    # Spark sorts arrays of plain numbers much faster if it knows that none is NULL.
    distance = lambda x: F.coalesce(F.abs(x - F.col("_median28")), F.lit(0.0))
    deviations = F.sort_array(F.transform(arr, distance))
    return with_median.select(
        *TOTALS_COLUMNS,
        "utilization_7d_ma",
        "full_rate_7d",
        "volatility_28d_std",
        F.when(enough, _median_of_sorted(deviations)).alias("volatility_28d_mad"),
        F.when(enough, _quantile_of_sorted(arr, C.PEAK_QUANTILE)).alias("p95_utilization_28d"),
        "capacity_loss_rate_28d_ma",
        *carried,
    )


def renewed_rolling_measures(totals: DataFrame, changed: DataFrame) -> DataFrame:
    """The location-days whose rolling measures differ once the ``changed`` ones have new totals.

    These are the changed days and the later ones whose frames hold them.  ``totals`` has all days of
    their locations, of which only those in a renewed day's frame are worked on.
    """
    days = Window.partitionBy(C.LOCATION).orderBy(C.DATE)
    reach = C.LONG_FRAME - 1
    marked = totals.join(changed.select(C.LOCATION, C.DATE, F.lit(True).alias("_changed")).distinct(), [C.LOCATION, C.DATE], "left")
    marked = marked.withColumn("_renewed", flag(F.max("_changed").over(days.rowsBetween(-reach, 0))))
    needed = marked.withColumn("_needed", F.max("_renewed").over(days.rowsBetween(0, reach))).where("_needed")
    return add_rolling_measures(needed, "_renewed").where("_renewed").drop("_renewed")


def build_location_day(silver: DataFrame) -> DataFrame:
    """Location-day mart: daily totals per postal code plus rolling measures."""
    return add_rolling_measures(location_day_totals(silver))


def rolling_mad(silver: DataFrame) -> DataFrame:
    """28-row rolling median absolute deviation of daily utilization per location."""
    return build_location_day(silver).select(C.LOCATION, C.DATE, "volatility_28d_mad")


def with_location_type(silver: DataFrame) -> DataFrame:
    """``location_type``: temporary or unassigned without a postal code, else fixed."""
    return silver.withColumn(
        "location_type",
        F.when(F.col(C.LOCATION).isNull(), F.lit(C.TEMPORARY_LOCATION)).otherwise(
            F.lit(C.FIXED_LOCATION)
        ),
    )


def build_system_day(silver: DataFrame) -> DataFrame:
    """System-day mart: daily totals for fixed sites versus temporary or unassigned ones."""
    totals = daily_totals(with_location_type(silver), (C.DATE, "location_type"))
    return with_day_ratios(totals).select(*SYSTEM_DAY_COLUMNS)


def system_day_without_gaps(standard: DataFrame, longest: int = 28) -> DataFrame:
    """Daily totals in which a programme's last report stands in for returns that it skipped.

    ``standard`` holds typed returns.  Up to ``longest`` dates in a row between two reports of a
    programme are filled in; a longer break means that it was closed.  Reports are picked by
    programme and date, so a report that silver gives up to another programme's counts here.
    """
    report = F.row_number().over(Window.partitionBy("PROGRAM_ID", C.DATE).orderBy(*survivor_order()))
    reports = standard.dropna(subset=["PROGRAM_ID", C.DATE]).withColumn("nth", report).where("nth = 1")
    reports = reports.withColumn(C.LOCATION, null_if_missing(F.col(C.LOCATION)))
    skipped = F.date_diff(F.lead(C.DATE).over(Window.partitionBy("PROGRAM_ID").orderBy(C.DATE)), C.DATE) - 1
    last = F.when(skipped <= longest, skipped).otherwise(0)
    days = with_location_type(reports).select(
        "PROGRAM_ID", F.col(C.DATE).alias("reported"), "location_type", C.OCCUPIED, C.ACTUAL, F.coalesce(last, F.lit(0)).alias("skipped")
    )
    days = days.withColumn("ahead", F.explode(F.sequence(F.lit(0), "skipped"))).withColumn(C.DATE, F.date_add("reported", F.col("ahead")))
    own = F.col("ahead") == 0
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    sums = days.groupBy(C.DATE, "location_type").agg(
        F.count_if(own).alias("n_reported"),
        F.count_if(~own).alias("n_filled"),
        total(F.when(own, F.col(C.OCCUPIED))).alias("occupied_reported"),
        total(F.when(own, F.col(C.ACTUAL))).alias("actual_reported"),
        total(C.OCCUPIED).alias("occupied_filled"),
        total(C.ACTUAL).alias("actual_filled"),
    )
    return sums.withColumns({f"utilization_{kind}": safe_div(f"occupied_{kind}", f"actual_{kind}") for kind in ("reported", "filled")})


def sector_day_totals(silver: DataFrame) -> DataFrame:
    """The system-day measures per date and client sector (sectors compared as stored)."""
    totals = daily_totals(silver, (C.DATE, C.SECTOR))
    return with_day_ratios(totals).select(
        C.DATE, C.SECTOR, *[c for c in SYSTEM_DAY_COLUMNS if c not in (C.DATE, "location_type")]
    )
