"""Cleaning laws: one survivor per business key, order independence, load counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.operators import cleaning
from shelterspark.plans import jobs

KEY = [
    "OCCUPANCY_DATE",
    "LOCATION_POSTAL_CODE",
    "SECTOR",
    "OVERNIGHT_SERVICE_TYPE",
    "PROGRAM_MODEL",
    "PROGRAM_AREA",
    "CAPACITY_TYPE",
]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_one_survivor_per_key(spark, folder):
    kept = jobs.survivors(spark, folder)
    keys = kept.select(*KEY).distinct().count()
    assert kept.count() == keys


def test_every_key_survives(spark, folder):
    standardized = jobs.standardized(spark, folder)
    kept = jobs.survivors(spark, folder)
    assert standardized.select(*KEY).distinct().count() == kept.count()


def test_dedup_is_idempotent(spark, folder):
    kept = jobs.survivors(spark, folder)
    again = cleaning.dedup_latest(kept)
    assert again.count() == kept.count()
    assert again.exceptAll(kept.select(*again.columns)).count() == 0


def test_dedup_ignores_input_order(spark, folder):
    standardized = jobs.standardized(spark, folder)
    shuffled = standardized.repartition(7).orderBy(F.rand(seed=3))
    a = cleaning.dedup_latest(standardized)
    b = cleaning.dedup_latest(shuffled).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_counts_add_up(spark, folder):
    loads = jobs.loads(spark, folder)
    deliveries = spark.read.parquet(f"{folder}/workbook_files.parquet")
    assert loads.count() == deliveries.count()
    row = loads.agg(
        F.sum("rows_kept").alias("kept"),
        F.sum(F.col("rows_loaded") - F.col("rows_kept") - F.col("rows_superseded")).alias("gap"),
        F.sum(F.col("rows_kept").isNull().cast("int")).alias("nulls"),
    ).first()
    assert row["kept"] == jobs.silver(spark, folder).count()
    assert row["gap"] == 0 and row["nulls"] == 0
    assert loads.agg(F.sum("rows_loaded")).first()[0] == jobs.bronze_rows(spark, folder).count()


def _shuffles_months_together(result, capsys):
    result.explain()
    plan = capsys.readouterr().out
    return "hashpartitioning(_month" in plan and f"hashpartitioning({C.DATE}" not in plan


def test_deduplication_shuffles_months_together(spark, small, large_tables, capsys):
    assert _shuffles_months_together(jobs.survivors(spark, small), capsys)


def test_correction_audit_shuffles_months_together(spark, small, large_tables, capsys):
    assert _shuffles_months_together(jobs.corrections(spark, small), capsys)


def test_history_shuffles_months_together(spark, small, large_tables, capsys):
    assert _shuffles_months_together(jobs.versions(spark, small), capsys)


def test_overwritten_programmes_shuffle_months_together(spark, small, large_tables, capsys):
    assert _shuffles_months_together(jobs.overwritten(spark, small), capsys)


def test_survivors_of_a_programme_stay_side_by_side(spark, small):
    kept = jobs.survivors(spark, small).select(F.spark_partition_id(), F.trunc(C.DATE, "MM"), *C.KEY_DIMENSIONS).collect()
    runs = 1 + sum(a != b for a, b in zip(kept, kept[1:]))
    assert runs == len(set(kept)) < len(kept)
