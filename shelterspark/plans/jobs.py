"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds ``occupancy_rows`` (extracted worksheet rows),
``workbook_files`` (the delivery log) and ``demand_scenarios`` as Parquet.
Every function here returns a lazy DataFrame built from those tables; the
jobs that maintain stored layers write under a fresh folder inside the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions.quantiles import exact_quantile
from shelterspark.operators import backtest, cleaning, forecast, history, marts, relief, reports, scenarios, scoring, strain
from shelterspark.plans.ingest import BronzeStore, ingest_workbooks, read_bronze
from shelterspark.plans.pipeline import (
    Layers,
    location_day_job,
    refresh_all_layers,
    silver_job,
    system_day_job,
    withdraw_loads,
    write_reports,
)
from shelterspark.plans.upsert import Stores, compact, read_mart, read_silver, upsert
from shelterspark.sources.layers import (
    ensure_checkpoint_dir,
    export_csv,
    new_work_folder,
    overwrite_layer,
    read_csv_export,
    read_layer,
)
from shelterspark.sources.workbooks import read_table, read_workbook_rows, stamp_lineage

ROWS = "occupancy_rows"
DELIVERIES = "workbook_files"
SCENARIOS = "demand_scenarios"
# A period whose deliveries turned out to be faulty.
FAULTY_SINCE, FAULTY_UNTIL = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (7, 8))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, ROWS), read_table(spark, folder, DELIVERIES)


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as ingest would write it: first-sheet rows with lineage."""
    return stamp_lineage(*_inputs(spark, folder))


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet rows of every delivered workbook, text untouched."""
    return read_workbook_rows(*_inputs(spark, folder))


def standardized(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize_returns(bronze_rows(spark, folder))


def duplicates_marked(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.mark_duplicates(standardized(spark, folder))


def survivors(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_latest(standardized(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.add_quality_measures(survivors(spark, folder))


def silver_quality(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quality_report(silver(spark, folder), standardized(spark, folder))


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.correction_audit(standardized(spark, folder))


def loads(spark: SparkSession, folder: str) -> DataFrame:
    bronze = bronze_rows(spark, folder)
    kept = cleaning.dedup_latest(cleaning.standardize_returns(bronze))
    return cleaning.load_summary(read_table(spark, folder, DELIVERIES), bronze, kept)


def location_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.location_day_totals(silver(spark, folder))


def location_day(spark: SparkSession, folder: str) -> DataFrame:
    return marts.build_location_day(silver(spark, folder))


def mad(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rolling_mad(silver(spark, folder))


def system_day(spark: SparkSession, folder: str) -> DataFrame:
    return marts.build_system_day(silver(spark, folder))


def sector_day(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sector_day_totals(silver(spark, folder))


def pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.utilization_pivot(system_day(spark, folder))


def system_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.system_summary(system_day(spark, folder))


def approx_system_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_system_summary(system_day(spark, folder))


def sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sector_summary(sector_day(spark, folder))


def profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_profile(location_day(spark, folder))


def approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_mart_profile(location_day(spark, folder))


def peak_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_peak_pressure(location_day(spark, folder))


def full_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_full_rate(location_day(spark, folder))


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_volatility(location_day(spark, folder))


def hub_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_series(location_day(spark, folder))


def sample_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_location_series(location_day(spark, folder))


def loss_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_loss_vs_utilization(location_day(spark, folder))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.location_summary(location_day(spark, folder))


def approx_summary(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.approx_location_summary(location_day(spark, folder))


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.pressure_index_scores(summary(spark, folder))


def gap(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.gap_threshold(summary(spark, folder))


def approx_gap(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.approx_gap_threshold(summary(spark, folder))


def classes(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_classes(stored_location_day(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_counts(classes(spark, folder))


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_watchlist(classes(spark, folder))


def highest_mean(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_mean_utilization(summary(spark, folder))


def widest_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_resilience_gap(summary(spark, folder))


def highest_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pressure_index(scores(spark, folder))


def scenario(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.demand_scenario(location_day(spark, folder))


def impact(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_impact(scenario(spark, folder))


def per_location_impact(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.location_impact(scenario(spark, folder))


def danger(spark: SparkSession, folder: str) -> DataFrame:
    return reports.danger_zones(per_location_impact(spark, folder))


def near_full_rise(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_near_full_increase(per_location_impact(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scenario_preview(scenario(spark, folder))


def scenario_grid(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.demand_scenario_grid(
        location_day(spark, folder), read_table(spark, folder, SCENARIOS)
    )


def location_grid(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.location_scenario_grid(
        location_day(spark, folder), read_table(spark, folder, SCENARIOS)
    )


def report(spark: SparkSession, folder: str) -> DataFrame:
    mart = stored_location_day(spark, folder)
    return reports.final_report(
        scoring.risk_classes(mart), scenarios.location_impact(scenarios.demand_scenario(mart))
    )


def sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_class_sensitivity(report(spark, folder))


def versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.silver_history(standardized(spark, folder))


def overwritten(spark: SparkSession, folder: str) -> DataFrame:
    return history.overwritten_programmes(standardized(spark, folder))


def published_figures(spark: SparkSession, folder: str) -> DataFrame:
    return history.published_figures_by_month(versions(spark, folder), read_table(spark, folder, DELIVERIES))


def episodes(spark: SparkSession, folder: str) -> DataFrame:
    return strain.near_full_episodes(location_day_totals(spark, folder))


def extra_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return strain.extra_capacity_needed(location_day_totals(spark, folder), read_table(spark, folder, SCENARIOS))


def loss_effect(spark: SparkSession, folder: str) -> DataFrame:
    mart = stored_location_day(spark, folder)
    return strain.capacity_loss_effect(mart, scoring.risk_classes(mart))


def spellings(spark: SparkSession, folder: str) -> DataFrame:
    return strain.site_spelling_audit(location_day_totals(spark, folder))


def new_beds(spark: SparkSession, folder: str) -> DataFrame:
    return relief.place_new_beds(stored_location_day(spark, folder))


def placed_overflow(spark: SparkSession, folder: str) -> DataFrame:
    return relief.overflow_placement(silver(spark, folder))


def robust_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return relief.watchlist_robustness(scoring.pressure_index_scores(scoring.location_summary(stored_location_day(spark, folder))))


def index_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.pressure_index_backtest(stored_location_day(spark, folder), _fresh(spark, "rankings", None))


def gapless_system_day(spark: SparkSession, folder: str) -> DataFrame:
    return marts.system_day_without_gaps(standardized(spark, folder))


# Jobs that maintain stored layers.  Unless given a root, each writes under a fresh folder of its
# own inside the session's shared folder (``spark.checkpoint.dir``) and
# returns the stored result.


def _fresh(spark: SparkSession, name: str, root: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return new_work_folder(spark, name, root)


def ingested_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append every delivery to a new bronze layer and return the layer."""
    bronze = _fresh(spark, "bronze", root)
    ingest_workbooks(spark, *_inputs(spark, folder), bronze)
    return read_bronze(spark, BronzeStore(bronze))


def all_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh bronze, silver and both marts under a new root; rows per layer."""
    return refresh_all_layers(spark, *_inputs(spark, folder), _fresh(spark, "layers", root))


def stored_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the silver table under ``root``, log its quality figures and return it."""
    return silver_job(spark, stamp_lineage(*_inputs(spark, folder), whole=True), Layers(root or _fresh(spark, "layers", None)))


def stored_location_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the location-day mart under ``root`` and return it.

    Reports that use the mart several times start from it, so the rows are read
    and deduplicated once.
    """
    return location_day_job(spark, silver(spark, folder), Layers(root or _fresh(spark, "layers", None)))


def stored_system_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the system-day mart under ``root`` and return it."""
    return system_day_job(spark, silver(spark, folder), Layers(root or _fresh(spark, "layers", None)))


def exported_location_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the location-day mart as CSV and read the export back, typed."""
    target = f"{root.rstrip('/')}/location_day_csv" if root else _fresh(spark, "location_day_csv", None)
    mart = location_day(spark, folder)
    return read_csv_export(spark, export_csv(mart, target), mart.schema)


def median_received_at(deliveries: DataFrame):
    """The median landing time of the deliveries (a single value)."""
    landed = deliveries.select(F.unix_micros(F.col("received_at").cast("timestamp")).alias("landed"))
    return exact_quantile(landed, "landed", 0.5).select(F.timestamp_micros(F.col("landed").cast("bigint"))).first()[0]


def _fold_deliveries(spark: SparkSession, folder: str, stores: Stores, cutoff, marts_to_keep: tuple[str, ...]) -> None:
    """Fill the stores from deliveries before ``cutoff``, then fold in the later ones in landing order.

    Later deliveries land in one folder per month, and each fold takes the next of these.  The
    newest-report rule is a total order, so this leaves the same tables as one fold per delivery.
    """
    rows, deliveries = _inputs(spark, folder)
    if cutoff is None:
        cutoff = median_received_at(deliveries)
    landed = F.col(C.INGESTION_TIME)
    month = F.when(landed >= F.lit(cutoff), F.year(landed) * 100 + F.month(landed))
    standard = cleaning.standardize_returns(stamp_lineage(rows, deliveries, whole=True)).withColumn("_month", month)
    landing = f"{stores.root.rstrip('/')}/_landing"
    overwrite_layer(standard, landing, ("_month",))
    staged = read_layer(spark, landing, standard.schema)
    months = [row[0] for row in staged.select("_month").distinct().orderBy("_month").collect()]
    for month in months or [None]:
        upsert(spark, staged.where(F.col("_month").eqNullSafe(F.lit(month))).drop("_month"), stores, marts_to_keep)


def merged_silver(spark: SparkSession, folder: str, cutoff=None, root: str | None = None) -> DataFrame:
    """Silver built from deliveries before ``cutoff``, with the later ones folded in as they landed."""
    stores = Stores(_fresh(spark, "silver_upsert", root))
    _fold_deliveries(spark, folder, stores, cutoff, ())
    compact(spark, stores)
    return read_silver(spark, stores)


def incremental_location_day(spark: SparkSession, folder: str, cutoff=None, root: str | None = None) -> DataFrame:
    """Location-day mart kept current as deliveries land, rewriting affected locations only."""
    stores = Stores(_fresh(spark, "location_day_incremental", root))
    _fold_deliveries(spark, folder, stores, cutoff, ("location_day",))
    return read_mart(spark, stores, "location_day")


def location_day_after_withdrawal(
    spark: SparkSession, folder: str, since: datetime = FAULTY_SINCE, until: datetime = FAULTY_UNTIL, root: str | None = None
) -> DataFrame:
    """Refresh all layers, withdraw the deliveries of a faulty period and return the location-day mart without them."""
    layers = Layers(root or _fresh(spark, "layers", None))
    refresh_all_layers(spark, *_inputs(spark, folder), layers.root)
    withdraw_loads(spark, layers, since, until)
    return read_layer(spark, layers.location_day)


def near_full_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of being near full for each location-day from July 2025 on, learnt from earlier days."""
    return forecast.forecast_near_full(stored_location_day(spark, folder))


def quality_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Figures to look over after a refresh: mart profile, two top lists, sample series and daily utilization."""
    layers = Layers(_fresh(spark, "layers", None))
    returns = silver_job(spark, stamp_lineage(*_inputs(spark, folder), whole=True), layers)
    return reports.quality_pass(location_day_job(spark, returns, layers), system_day_job(spark, returns, layers))


def whole_analysis(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh all layers, store every report on them under ``reports`` and return the final one."""
    layers = Layers(root or _fresh(spark, "analysis", None))
    refresh_all_layers(spark, *_inputs(spark, folder), layers.root)
    return write_reports(spark, layers)
