"""Relief for full locations: where new places help most, and where people could have gone instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterspark import config as C

# Fewer people than this are rounding errors.
NOBODY = 1e-6


def place_new_beds(location_day: DataFrame, beds: int = 500) -> DataFrame:
    """Hand out ``beds`` new places so that the days' missing places add up to as few as possible.

    A day lacks what it would take to stay at the near-full threshold.  Each further bed at a
    location helps no more than the one before, so the best plan is simply the ``beds`` most useful
    beds of all.  The k-th bed saves one place on every day that lacks k or more, and the fraction
    of a place on days that lack less than one beyond k - 1.
    """
    lack = F.greatest(F.col("occupied_sum") / C.NEAR_FULL - F.col("actual_sum"), F.lit(0.0))
    days = location_day.where("utilization is not null").select(C.LOCATION, lack.alias("lack")).where("lack > 0")
    levels = days.groupBy(C.LOCATION, F.floor("lack").alias("whole")).agg(
        F.count("*").alias("n"), F.sum(F.col("lack") - F.floor("lack")).alias("fractions")
    )
    beds_at = levels.groupBy(C.LOCATION).agg(F.sum("n").alias("days"), F.max("whole").alias("whole"))
    beds_at = beds_at.select(C.LOCATION, "days", F.explode(F.sequence(F.lit(1), F.least(F.col("whole") + 1, F.lit(beds)))).alias("nth"))
    levels = levels.select(C.LOCATION, (F.col("whole") + 1).alias("nth"), "n", "fractions")
    so_far = Window.partitionBy(C.LOCATION).orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    met = F.sum(F.coalesce("n", F.lit(0))).over(so_far)
    saved = F.round(F.col("days") - met + F.coalesce("fractions", F.lit(0.0)), 6)
    useful = beds_at.join(levels, [C.LOCATION, "nth"], "left").select(C.LOCATION, "nth", saved.alias("saved")).where("saved > 0")
    chosen = useful.orderBy(F.desc("saved"), C.LOCATION, "nth").limit(beds).groupBy(C.LOCATION).agg(F.count("*").alias("added_beds"))
    left = F.greatest(F.col("lack") - F.col("added_beds"), F.lit(0.0))
    # ``chosen`` has at most ``beds`` rows.
    return days.join(F.broadcast(chosen), C.LOCATION).groupBy(C.LOCATION, "added_beds").agg(
        F.sum("lack").alias("shortfall_before"), F.sum(left).alias("shortfall_after")
    )


def overflow_placement(silver: DataFrame) -> DataFrame:
    """Where each day's people above a location's capacity could have gone within their client sector.

    Locations with people over stand in one line, the fullest first, and free places in
    another, the emptiest location first.  Laid side by side, each stretch between two ends belongs
    to one location of either line, so no pairs have to be tried.  People beyond the last free place get a NULL.
    """
    group = [C.DATE, C.SECTOR]
    known = silver.where(~F.col("is_missing_capacity") & ~F.col("is_missing_occupied") & ~F.col("is_negative_any"))
    known = known.dropna(subset=[*group, C.LOCATION])
    over = (F.sum(C.OCCUPIED) - F.sum(C.ACTUAL)).alias("over")
    sums = known.groupBy(*group, C.LOCATION).agg(over).where("over <> 0").withColumn("is_full", F.col("over") > 0)
    line = Window.partitionBy(*group, "is_full").orderBy(F.desc(F.abs("over")), C.LOCATION)
    ends = sums.withColumn("end", F.sum(F.abs("over")).over(line.rowsBetween(Window.unboundedPreceding, 0)))
    both = Window.partitionBy(*group).orderBy("end", "is_full", C.LOCATION)
    # From the far end of the lines, so that one pass finds the next end of either line for every stretch.
    from_end = Window.partitionBy(*group).orderBy(F.desc("end"), F.desc("is_full"), F.desc(C.LOCATION))
    rest = from_end.rowsBetween(Window.unboundedPreceding, 0)
    at = lambda full: F.last(F.when(F.col("is_full") == full, F.col(C.LOCATION)), ignorenulls=True).over(rest)
    stretch = F.col("end") - F.lag("end", 1, 0.0).over(both)
    moved = ends.select(*group, at(True).alias("from_location"), at(False).alias("to_location"), stretch.alias("people"))
    return moved.where(F.col("from_location").isNotNull() & (F.col("people") >= NOBODY))


def watchlist_robustness(scores: DataFrame, listed: int = 15) -> DataFrame:
    """How each location ranks by pressure under every weighting of the four parts in steps of a tenth."""
    tenths = lambda taken: F.explode(F.sequence(F.lit(0), 10 - taken))
    parts = ("mean_util_n", "p95_util_n", "volatility_n", "caploss_n")
    rows = scores.where("pressure_index is not null").select(C.LOCATION, *parts)
    rows = rows.withColumn("w0", tenths(F.lit(0))).withColumn("w1", tenths(F.col("w0"))).withColumn("w2", tenths(F.col("w0") + F.col("w1")))
    rows = rows.withColumn("w3", 10 - F.col("w0") - F.col("w1") - F.col("w2"))
    index = sum((F.col(f"w{i}") / 10 * F.col(part) for i, part in enumerate(parts)), F.lit(0.0))
    weights = [f"w{i}" for i in range(4)]
    order = Window.partitionBy(*weights).orderBy(F.round(index, C.RANK_DECIMALS).desc(), C.LOCATION)
    ranked = rows.select(C.LOCATION, *weights, F.row_number().over(order).cast("bigint").alias("rank"))
    ours = F.lit(True)
    for name, weight in zip(weights, C.PRESSURE_WEIGHTS):
        ours &= F.col(name) == round(10 * weight)
    return ranked.groupBy(C.LOCATION).agg(
        F.max(F.when(ours, F.col("rank"))).alias("reference_rank"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.avg((F.col("rank") <= listed).cast("double")).alias("watchlist_share"),
    )
