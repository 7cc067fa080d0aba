"""Reports over the marts: profiles, summaries, rankings, samples and the final table.

Rankings use one rule: the metric rounded to 12 decimals, descending, NULLs
last, ties by postal code.  Spark plans ``orderBy(...).limit(k)`` as a
``TakeOrderedAndProject``: each partition keeps its own top ``k`` and only
those reach the final merge, so no full sort of the input happens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import rank_key
from shelterspark.operators.scenarios import IMPACT_COLUMNS
from shelterspark.operators.scoring import APPROX_ACCURACY, RISK_COLUMNS, SCORE_COLUMNS


def ranking(metric: str) -> list[Column]:
    """Sort order of every ranking: rounded metric descending, NULLs last, then location."""
    return [rank_key(metric).desc_nulls_last(), F.col(C.LOCATION).asc()]


def top(df: DataFrame, metric: str, k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ranking order of ``metric``."""
    return df.orderBy(*ranking(metric)).limit(k)


def _per_location(location_day: DataFrame, metric: str, agg) -> DataFrame:
    return location_day.groupBy(C.LOCATION).agg(agg(metric).alias(metric))


def top_peak_pressure(location_day: DataFrame, k: int = 10) -> DataFrame:
    """Locations with the highest maximum of their rolling 28-row 95th percentile."""
    return top(_per_location(location_day, "p95_utilization_28d", F.max), "p95_utilization_28d", k)


def top_full_rate(location_day: DataFrame, k: int = 10) -> DataFrame:
    """Locations with the highest mean rolling 7-row near-full rate."""
    return top(_per_location(location_day, "full_rate_7d", F.avg), "full_rate_7d", k)


def top_volatility(location_day: DataFrame, k: int = 10) -> DataFrame:
    """Locations with the highest maximum rolling 28-row standard deviation."""
    return top(_per_location(location_day, "volatility_28d_std", F.max), "volatility_28d_std", k)


def top_mean_utilization(summary: DataFrame, k: int = 10) -> DataFrame:
    """Summary rows with the highest long-run mean utilization."""
    return top(summary, "mean_util", k).drop("resilience_gap")


def top_resilience_gap(summary: DataFrame, k: int = 10) -> DataFrame:
    """Summary rows whose peak exceeds their mean by the most."""
    return top(summary, "resilience_gap", k)


def top_pressure_index(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest pressure indices, re-sorted ascending for a bar chart."""
    chosen = top(scores, "pressure_index", k)
    return chosen.orderBy(
        rank_key("pressure_index").asc_nulls_last(), F.col(C.LOCATION).desc()
    ).select(*SCORE_COLUMNS)


def risk_watchlist(classes: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest pressure indices with mean, peak, gap, index and class."""
    return top(classes, "pressure_index", k).select(
        C.LOCATION, "mean_util", "p95_util", "resilience_gap", "pressure_index", "risk_type"
    )


def danger_zones(impact: DataFrame, k: int = 10) -> DataFrame:
    """Locations whose over-capacity share rises most under raised demand."""
    return top(impact, "delta_overcap", k).select(
        C.LOCATION, "pct_overcap_base", "pct_overcap_plus5", "delta_overcap"
    )


def top_near_full_increase(impact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest rises in near-full share, re-sorted ascending for a chart."""
    chosen = top(impact, "delta_near_full", k)
    return chosen.orderBy(
        rank_key("delta_near_full").asc_nulls_last(), F.col(C.LOCATION).desc()
    ).select(*IMPACT_COLUMNS)


def location_series(location_day: DataFrame, location: str = "Z0W 0W0") -> DataFrame:
    """One location's daily utilization in date order (the code must match exactly)."""
    return (
        location_day.where(F.col(C.LOCATION) == F.lit(location))
        .select(C.LOCATION, C.DATE, "utilization")
        .orderBy(C.DATE)
    )


def sample_location_series(location_day: DataFrame, k: int = 3) -> DataFrame:
    """Daily utilization of the ``k`` smallest postal codes, by code then date.

    The codes are found with a top-k over distinct codes; the semi-join side
    therefore holds at most ``k`` rows and is broadcast.
    """
    codes = (
        location_day.where(F.col(C.LOCATION).isNotNull())
        .select(C.LOCATION)
        .distinct()
        .orderBy(C.LOCATION)
        .limit(k)
    )
    return (
        location_day.join(F.broadcast(codes), C.LOCATION, "left_semi")
        .select(C.LOCATION, C.DATE, "utilization")
        .orderBy(C.LOCATION, C.DATE)
    )


def sample_loss_vs_utilization(location_day: DataFrame, n: int = 20000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most ``n`` location-days with loss rate and utilization.

    Candidates are ordered by the MD5 of ``seed:code:date`` and the first
    ``n`` kept, so the sample has an exact size and does not depend on row
    order or partitioning.
    """
    candidates = location_day.where(
        F.col("capacity_loss_rate").isNotNull() & F.col("utilization").isNotNull()
    )
    token = F.md5(
        F.concat_ws(":", F.lit(str(seed)), F.col(C.LOCATION), F.date_format(C.DATE, "yyyy-MM-dd"))
    )
    return (
        candidates.orderBy(token, F.col(C.LOCATION), F.col(C.DATE))
        .limit(n)
        .select(C.LOCATION, C.DATE, "capacity_loss_rate", "utilization")
    )


def scenario_preview(scenario: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` scenario rows in mart order: location, then date."""
    return scenario.orderBy(C.LOCATION, C.DATE).limit(n)


def _profile(location_day: DataFrame, distinct: Column) -> DataFrame:
    return location_day.agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct.cast("bigint").alias("n_locations"),
        F.min(C.DATE).alias("first_date"),
        F.max(C.DATE).alias("last_date"),
    )


def mart_profile(location_day: DataFrame) -> DataFrame:
    """Row count, exact number of distinct locations, first and last date."""
    return _profile(location_day, F.count_distinct(C.LOCATION))


def approx_mart_profile(location_day: DataFrame, rsd: float = 0.005) -> DataFrame:
    """:func:`mart_profile` with a HyperLogLog++ estimate of the distinct locations."""
    return _profile(location_day, F.approx_count_distinct(C.LOCATION, rsd))


def _day_summary(daily: DataFrame, key: str, p95: Column) -> DataFrame:
    return (
        daily.groupBy(key)
        .agg(
            F.avg("utilization").alias("avg_util"),
            p95.alias("p95_util"),
            F.min("utilization").alias("min_util"),
            F.max("utilization").alias("max_util"),
            F.avg("capacity_loss_rate").alias("avg_capacity_loss"),
        )
        .orderBy(F.col("avg_util").desc_nulls_last(), F.col(key).asc())
    )


def system_summary(system_day: DataFrame) -> DataFrame:
    """Per location type: mean, exact 95th percentile, extremes of utilization, mean loss."""
    return _day_summary(system_day, "location_type", F.percentile("utilization", C.PEAK_QUANTILE))


def approx_system_summary(system_day: DataFrame) -> DataFrame:
    """:func:`system_summary` with a sketch-based 95th percentile."""
    p95 = F.percentile_approx("utilization", C.PEAK_QUANTILE, APPROX_ACCURACY).cast("double")
    return _day_summary(system_day, "location_type", p95)


def sector_summary(sector_day: DataFrame) -> DataFrame:
    """Per client sector: mean, exact 95th percentile, extremes of utilization, mean loss."""
    return _day_summary(sector_day, C.SECTOR, F.percentile("utilization", C.PEAK_QUANTILE))


def utilization_pivot(system_day: DataFrame) -> DataFrame:
    """One row per date with one utilization column per location type.

    A pure reshape: a second row for one date and type raises an error.
    """
    columns = []
    for t in C.LOCATION_TYPES:
        is_t = F.col("location_type") == F.lit(t)
        value = F.max(F.when(is_t, F.col("utilization")))
        dupes = F.count_if(is_t)
        columns.append(
            F.when(dupes > 1, F.raise_error(F.lit(f"two system-day rows for one date and {t}")))
            .otherwise(value)
            .cast("double")
            .alias(t)
        )
    return system_day.groupBy(C.DATE).agg(*columns).orderBy(C.DATE)


def quality_pass(location_day: DataFrame, system_day: DataFrame) -> DataFrame:
    """The figures by which a refresh is looked over, as one long table.

    ``section`` names the report; ``item`` is what a figure is about, ``day`` its date if it has one.
    """

    def figures(df: DataFrame, section: str, item: Column, day: Column, value: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.alias("item"), day.cast("date").alias("day"), F.col(value).cast("double").alias("value"))

    no_day, profile = F.lit(None), mart_profile(location_day)
    parts = [figures(profile, "profile", F.lit(c), no_day, c) for c in ("n_rows", "n_locations")]
    ends = profile.select("first_date", "last_date", F.lit(None).alias("value"))
    parts += [figures(ends, "profile", F.lit(c), F.col(c), "value") for c in ("first_date", "last_date")]
    parts += [
        figures(top_peak_pressure(location_day), "top_peak_pressure", F.col(C.LOCATION), no_day, "p95_utilization_28d"),
        figures(top_full_rate(location_day), "top_full_rate", F.col(C.LOCATION), no_day, "full_rate_7d"),
        figures(sample_location_series(location_day), "sample_series", F.col(C.LOCATION), F.col(C.DATE), "utilization"),
        figures(system_day, "daily_utilization", F.col("location_type"), F.col(C.DATE), "utilization"),
    ]
    return reduce(DataFrame.unionByName, parts)


def final_report(classes: DataFrame, impact: DataFrame) -> DataFrame:
    """Every location's scores and risk class with its raised-demand deltas, by pressure.

    A one-to-one left join on location; both sides come out of aggregates
    grouped by location, so they are joined without a further shuffle.
    """
    deltas = impact.select(C.LOCATION, "delta_near_full", "delta_overcap")
    return (
        classes.join(deltas, C.LOCATION, "left")
        .select(*RISK_COLUMNS, "delta_near_full", "delta_overcap")
        .orderBy(*ranking("pressure_index"))
    )


def risk_class_sensitivity(report: DataFrame) -> DataFrame:
    """Locations per risk class and their mean rises in near-full and over-capacity shares."""
    return (
        report.groupBy("risk_type")
        .agg(
            F.count(F.lit(1)).alias("n_locations"),
            F.avg("delta_near_full").alias("mean_delta_near_full"),
            F.avg("delta_overcap").alias("mean_delta_overcap"),
        )
        .orderBy(F.col("mean_delta_overcap").desc_nulls_last(), F.col("risk_type").asc())
    )
