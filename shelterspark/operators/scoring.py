"""Long-run location profiles, the composite pressure index and risk classes.

Everything here reads the location-day mart, which is small (one row per
location and day) and already partitioned by location after its rolling
window, so the per-location summary needs no further shuffle.  Whole-table
statistics (minima, maxima, the gap threshold) are one-row aggregates joined
back to every location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import exact_quantile, flag

SUMMARY_COLUMNS = (
    C.LOCATION,
    "days",
    "mean_util",
    "p95_util",
    "mean_full_rate_7d",
    "max_volatility_28d",
    "mean_capacity_loss",
    "resilience_gap",
)

# Summary measure -> normalized column used by the pressure index, in weight order.
NORMALIZED = (
    ("mean_util", "mean_util_n"),
    ("p95_util", "p95_util_n"),
    ("max_volatility_28d", "volatility_n"),
    ("mean_capacity_loss", "caploss_n"),
)

SCORE_COLUMNS = SUMMARY_COLUMNS + tuple(n for _, n in NORMALIZED) + ("pressure_index",)
RISK_COLUMNS = SCORE_COLUMNS + ("risk_type",)

# Accuracy of the approximate percentile sketch (relative rank error 1/accuracy).
APPROX_ACCURACY = 10000


def summary_measures(p95: Column) -> dict[str, Column]:
    """The aggregates of a location's days that make up its summary; ``p95`` is the one for its peak."""
    return {
        "days": F.count(F.lit(1)),
        "mean_util": F.avg("utilization"),
        "p95_util": p95,
        "mean_full_rate_7d": F.avg("full_rate_7d"),
        "max_volatility_28d": F.max("volatility_28d_std"),
        "mean_capacity_loss": F.avg("capacity_loss_rate"),
    }


def _summarize(location_day: DataFrame, p95: Column) -> DataFrame:
    return (
        location_day.groupBy(C.LOCATION)
        .agg(*(column.alias(name) for name, column in summary_measures(p95).items()))
        .withColumn("resilience_gap", F.col("p95_util") - F.col("mean_util"))
        .select(*SUMMARY_COLUMNS)
    )


def location_summary(location_day: DataFrame) -> DataFrame:
    """Per location: days reported, mean and exact 95th-percentile utilization,
    mean near-full rate, peak volatility, mean capacity loss and resilience gap."""
    return _summarize(location_day, F.percentile(F.col("utilization"), C.PEAK_QUANTILE))


def approx_location_summary(location_day: DataFrame) -> DataFrame:
    """:func:`location_summary` with a sketch-based 95th percentile for very long histories."""
    p95 = F.percentile_approx(F.col("utilization"), C.PEAK_QUANTILE, APPROX_ACCURACY)
    return _summarize(location_day, p95.cast("double"))


def minmax_normalize(summary: DataFrame, eps: float = C.NORMALIZE_EPS, within: tuple[str, ...] = ()) -> DataFrame:
    """Add (x - min) / (max - min + eps) for each pressure-index input.

    Minima and maxima over all locations come from one single-row aggregate
    that is broadcast to every row; a NULL input stays NULL.  Where ``within`` names
    columns, each of their groups has its own.
    """
    stats = summary.groupBy(*within).agg(
        *[F.min(src).alias(f"_min_{src}") for src, _ in NORMALIZED],
        *[F.max(src).alias(f"_max_{src}") for src, _ in NORMALIZED],
    )
    joined = summary.join(stats, list(within)) if within else summary.crossJoin(F.broadcast(stats))
    normalized = {
        dst: (F.col(src) - F.col(f"_min_{src}"))
        / (F.col(f"_max_{src}") - F.col(f"_min_{src}") + F.lit(eps))
        for src, dst in NORMALIZED
    }
    return joined.withColumns(normalized).select(*summary.columns, *normalized)


def pressure_index_scores(
    summary: DataFrame, weights: tuple[float, float, float, float] = C.PRESSURE_WEIGHTS, within: tuple[str, ...] = ()
) -> DataFrame:
    """Normalized inputs and their weighted sum, NULL when any input is NULL."""
    scored = minmax_normalize(summary, within=within)
    index = None
    for (_, dst), w in zip(NORMALIZED, weights, strict=True):
        term = F.lit(w) * F.col(dst)
        index = term if index is None else index + term
    return scored.withColumn("pressure_index", index).select(*within, *SCORE_COLUMNS)


def gap_threshold(summary: DataFrame, q: float = C.GAP_QUANTILE) -> DataFrame:
    """One row: the exact ``q`` quantile of the locations' resilience gaps."""
    return exact_quantile(summary, "resilience_gap", q, alias="gap_threshold")


def approx_gap_threshold(summary: DataFrame, q: float = C.GAP_QUANTILE) -> DataFrame:
    """One row: a mergeable-sketch estimate of the ``q`` quantile of the gaps."""
    return summary.agg(
        F.percentile_approx("resilience_gap", q, APPROX_ACCURACY)
        .cast("double")
        .alias("gap_threshold")
    )


def classify_risk(
    scores: DataFrame,
    threshold: DataFrame,
    mean_threshold: float = C.NEAR_FULL,
) -> DataFrame:
    """Add ``risk_type`` from the mean utilization and the resilience gap.

    Chronic High Pressure when the mean reaches ``mean_threshold``; Peak
    Fragile when it does not but the gap reaches the one-row ``threshold``;
    otherwise Stable.  A comparison with NULL is false.
    """
    mean, gap = F.col("mean_util"), F.col("resilience_gap")
    chronic = flag(mean >= mean_threshold)
    fragile = flag((mean < mean_threshold) & (gap >= F.col("gap_threshold")))
    risk = (
        F.when(chronic, F.lit(C.CHRONIC))
        .when(fragile, F.lit(C.PEAK_FRAGILE))
        .otherwise(F.lit(C.STABLE))
    )
    return (
        scores.crossJoin(F.broadcast(threshold.select("gap_threshold")))
        .withColumn("risk_type", risk)
        .select(*scores.columns, "risk_type")
    )


def risk_classes(location_day: DataFrame) -> DataFrame:
    """Pressure index scores plus each location's risk class."""
    summary = location_summary(location_day)
    return classify_risk(pressure_index_scores(summary), gap_threshold(summary))


def risk_counts(classes: DataFrame) -> DataFrame:
    """Locations per risk class, most frequent first (ties by class name)."""
    return (
        classes.groupBy("risk_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("risk_type"))
    )
