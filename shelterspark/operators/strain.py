"""Where and why locations run full: episodes, missing capacity, lost capacity and split sites."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import clip, safe_div


def near_full_episodes(location_day: DataFrame) -> DataFrame:
    """Unbroken near-full stretches of each location; missing dates do not break one."""
    days = Window.partitionBy(C.LOCATION).orderBy(C.DATE)
    breaks = F.count_if(~F.col("full_flag_95")).over(days.rowsBetween(Window.unboundedPreceding, 0))
    marked = location_day.select(
        C.LOCATION, C.DATE, "utilization", "full_flag_95", breaks.alias("breaks"), F.lead(F.lit(True)).over(days).isNull().alias("is_last")
    )
    return marked.where("full_flag_95").groupBy(C.LOCATION, "breaks").agg(
        F.min(C.DATE).alias("start_date"),
        F.max(C.DATE).alias("end_date"),
        F.count("*").alias("n_days"),
        F.max("utilization").alias("max_utilization"),
        F.bool_or("is_last").alias("ongoing"),
    ).drop("breaks")


def extra_capacity_needed(location_day: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Capacity each location lacks to stay within the near-full threshold on 95% of its days.

    The factors reach the mart as one row holding them all.
    """
    listed = F.collect_list(F.struct("scenario", F.col("factor").cast("double").alias("factor")))
    days = location_day.select(C.LOCATION, "occupied_sum", "actual_sum", "utilization").crossJoin(scenarios.agg(listed.alias("listed")))
    each = days.select(C.LOCATION, "occupied_sum", "actual_sum", "utilization", F.inline("listed"))
    shortfall = F.when(
        F.col("utilization").isNotNull(), F.col("occupied_sum") * F.col("factor") / C.NEAR_FULL - F.col("actual_sum")
    )
    needed = F.percentile(shortfall, C.PEAK_QUANTILE)
    return each.groupBy(C.LOCATION, "scenario", "factor").agg(
        F.count(shortfall).alias("n_days"), F.when(needed < 0, 0.0).otherwise(needed).alias("extra_capacity")
    )


def capacity_loss_effect(location_day: DataFrame, classes: DataFrame) -> DataFrame:
    """Correlation and slope of utilization on the capacity-loss rate, per risk class."""
    x, y = F.col("capacity_loss_rate"), F.col("utilization")
    days = location_day.select(C.LOCATION, x, y).where(x.isNotNull() & y.isNotNull())
    varies = lambda c: F.min(c) < F.max(c)
    # Unlike ``corr``, this does not fail where a class has no variation.
    correlation = safe_div(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return days.join(classes.select(C.LOCATION, "risk_type"), C.LOCATION).groupBy("risk_type").agg(
        F.count("*").alias("n_location_days"),
        F.when(varies(x) & varies(y), clip(correlation, -1.0, 1.0)).alias("correlation"),
        F.when(varies(x), F.regr_slope(y, x)).alias("slope"),
    )


def site_spelling_audit(location_day: DataFrame) -> DataFrame:
    """Sites with several spellings of their postal code, and their utilization split and joined."""
    # Letters without a counterpart, the white space, are deleted.
    site = F.translate(C.LOCATION, string.ascii_lowercase + C.WHITESPACE_CHARS, string.ascii_uppercase)
    days = location_day.select(site.alias("site_code"), C.LOCATION, C.DATE, "occupied_sum", "actual_sum", "utilization")
    spellings = days.groupBy("site_code", C.LOCATION).agg(F.count("*").alias("n"), F.avg("utilization").alias("mean_util"))
    main = F.min(F.struct(-F.col("n"), C.LOCATION, "mean_util"))
    split = spellings.groupBy("site_code").agg(F.count("*").alias("n_spellings"), main.alias("main")).where("n_spellings > 1")
    joined = days.groupBy("site_code", C.DATE).agg(
        F.count("*").alias("n"), safe_div(F.sum("occupied_sum"), F.sum("actual_sum")).alias("utilization")
    )
    sites = joined.groupBy("site_code").agg(F.count_if(F.col("n") > 1).alias("n_split_days"), F.avg("utilization").alias("mean_util_site"))
    return split.join(sites, "site_code").select(
        "site_code",
        "n_spellings",
        F.col(f"main.{C.LOCATION}").alias("main_spelling"),
        "n_split_days",
        F.col("main.mean_util").alias("mean_util_main"),
        "mean_util_site",
    )
