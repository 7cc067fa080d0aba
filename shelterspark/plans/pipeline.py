"""Layer refresh jobs: bronze, silver and both daily marts, in order.

``refresh_all_layers`` appends new deliveries to bronze, rebuilds silver from
all of bronze, writes it once, and builds both marts from the written silver.
A failing step raises at once, so later layers keep their previous contents
and are never rebuilt from a stale or partial input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.operators import reports, scenarios, scoring
from shelterspark.operators.cleaning import QUALITY_FLAGS, build_silver
from shelterspark.operators.marts import build_location_day, build_system_day
from shelterspark.plans.ingest import BronzeStore, committed_loads, ingest_workbooks, record_withdrawal, valid_bronze
from shelterspark.sources.layers import overwrite_layer, read_layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layers:
    """Folders of the four layers under one root."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self._at("bronze")

    @property
    def silver(self) -> str:
        return self._at("silver")

    @property
    def location_day(self) -> str:
        return self._at("location_day")

    @property
    def system_day(self) -> str:
        return self._at("system_day")

    @property
    def reports(self) -> str:
        return self._at("reports")


def silver_job(spark: SparkSession, bronze: DataFrame, layers: Layers) -> DataFrame:
    """Replace the silver table, log its quality figures and return the table."""
    write_silver(bronze, layers)
    return read_layer(spark, layers.silver)


def write_silver(bronze: DataFrame, layers: Layers) -> int:
    """Replace the silver table and return its number of rows; quality figures are taken on the way."""
    shares = {name: F.avg(F.col(name).cast("double")) for name in QUALITY_FLAGS}
    figures = overwrite_layer(build_silver(bronze), layers.silver, **shares)
    log.info("silver: %s", figures)
    return figures["n_rows"]


def location_day_job(spark: SparkSession, silver: DataFrame, layers: Layers) -> DataFrame:
    """Replace the location-day mart and return it."""
    overwrite_layer(build_location_day(silver), layers.location_day)
    return read_layer(spark, layers.location_day)


def system_day_job(spark: SparkSession, silver: DataFrame, layers: Layers) -> DataFrame:
    """Replace the system-day mart and return it."""
    overwrite_layer(build_system_day(silver), layers.system_day)
    return read_layer(spark, layers.system_day)


def refresh_all_layers(
    spark: SparkSession, rows: DataFrame, deliveries: DataFrame, root: str
) -> DataFrame:
    """Append bronze, then replace silver and both marts; one row per layer with its size.

    No layer is read again to be counted: bronze knows its size from the commit log, and the
    others count their rows while they are written.
    """
    layers = Layers(root)
    ingest_workbooks(spark, rows, deliveries, layers.bronze)
    store = BronzeStore(layers.bronze)
    n_bronze = committed_loads(spark, store).agg(F.sum("rows_appended")).first()[0] or 0
    return spark.createDataFrame([("bronze", n_bronze), *_rebuild(spark, layers)], "layer string, n_rows bigint")


def _rebuild(spark: SparkSession, layers: Layers) -> list[tuple[str, int]]:
    """Replace silver and both marts from the bronze loads that count; the rows of each."""
    n_silver = write_silver(valid_bronze(spark, BronzeStore(layers.bronze)), layers)
    silver = read_layer(spark, layers.silver)
    return [
        ("silver", n_silver),
        ("location_day", overwrite_layer(build_location_day(silver), layers.location_day)["n_rows"]),
        ("system_day", overwrite_layer(build_system_day(silver), layers.system_day)["n_rows"]),
    ]


def withdraw_loads(spark: SparkSession, layers: Layers, since: datetime, until: datetime) -> None:
    """Take the deliveries that landed from ``since`` up to, not including, ``until`` out of silver and the marts.

    The returns that they had replaced count again.  Bronze keeps all rows, and later refreshes leave
    the withdrawn deliveries out.  The layers are rebuilt even if an earlier call recorded the
    withdrawal, as that call may have been stopped before it rebuilt them.
    """
    ingested = record_withdrawal(spark, BronzeStore(layers.bronze), since, until)
    log.info("withdrawal from %s to %s: %s", since, until, "recorded" if ingested else "nothing new")
    _rebuild(spark, layers)


def write_reports(spark: SparkSession, layers: Layers) -> DataFrame:
    """Replace the reports on the stored marts and return the final location report."""
    mart, system_day = read_layer(spark, layers.location_day), read_layer(spark, layers.system_day)
    stored = lambda name: f"{layers.reports}/{name}"
    overwrite_layer(scoring.risk_classes(mart), stored("risk_classes"))
    scenario = scenarios.demand_scenario(mart)
    overwrite_layer(scenarios.location_impact(scenario), stored("location_impact"))
    classes, impact = read_layer(spark, stored("risk_classes")), read_layer(spark, stored("location_impact"))
    found = {
        "system_summary": reports.system_summary(system_day),
        "location_summary": classes.select(*scoring.SUMMARY_COLUMNS),
        "scenario_impact": scenarios.scenario_impact(scenario),
        "top_mean_utilization": reports.top_mean_utilization(classes),
        "top_pressure_index": reports.top_pressure_index(classes),
        "risk_counts": scoring.risk_counts(classes),
        "danger_zones": reports.danger_zones(impact),
        "final_report": reports.final_report(classes, impact),
    }
    for name, report in found.items():
        overwrite_layer(report, stored(name))
    return read_layer(spark, stored("final_report"))
