"""Stored layers: folding deliveries in, restarting an ingest, and narrow worksheets."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.operators import cleaning
from shelterspark.plans import jobs
from shelterspark.sources import layers
from shelterspark.sources.layers import new_work_folder


def returns(spark, load, rows):
    """Bronze rows of one made-up delivery: date, postal code and occupied count of each."""
    values = [
        (day, code, "Men", "Shelter", "Emergency", "Base", "Bed Based", "100", occupied, "0", f"2024-01-0{load} 00:00:00", f"l{load}", "f", i)
        for i, (day, code, occupied) in enumerate(rows)
    ]
    names = [*C.BUSINESS_KEY, C.ACTUAL, C.OCCUPIED, C.UNAVAILABLE, *C.LINEAGE_COLUMNS]
    return spark.createDataFrame(values, ", ".join(f"{n} {'long' if n == C.SOURCE_ROW else 'string'}" for n in names))


def test_returns_are_laid_out_in_folders_by_the_shuffle_that_deduplicates_them(spark, capsys):
    codes = [None, "Z1A 1A1", "Z1B 1B1", "Z1C 1C1"]
    rows = [(f"2024-{m:02d}-{d:02d}", code, str(d)) for m in (1, 2, 3) for d in range(1, 29) for code in codes] + [("soon", codes[1], "1")]
    both = returns(spark, 1, rows).unionByName(returns(spark, 2, rows[::3]))
    standard = cleaning.standardize_returns(both).withColumn("month", F.month(C.DATE))
    found = cleaning.dedup_into_folders(standard, "month")
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(found, cleaning.dedup_latest(standard))
    months = [row.month for row in found.select("month").collect()]
    assert months == sorted(months, key=lambda m: m or 0) and len(months) == len(rows)


def test_replacing_a_layer_deletes_nothing(spark):
    path = new_work_folder(spark, "layer")
    folder = path.removeprefix("file:")
    with pytest.raises(FileNotFoundError):
        layers.read_layer(spark, path)
    assert layers.overwrite_layer(spark.range(5), path) == {"n_rows": 5}
    earlier = layers.read_layer(spark, path)
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("kept by someone else")
    assert layers.overwrite_layer(spark.range(3), path, top=F.max("id")) == {"n_rows": 3, "top": 2}
    failing = spark.range(9).select(F.raise_error(F.lit("stopped halfway")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        layers.overwrite_layer(failing, path)
    assert (layers.read_layer(spark, path).count(), earlier.count()) == (3, 5)
    assert layers.replaced_versions(spark, path) == [f"{path}/batch=0"]
    layers.overwrite_layer(spark.range(4), path)
    assert layers.read_layer(spark, path).count() == 4
    exports = [layers.export_csv(spark.range(n), path) for n in (1, 2)]
    assert [layers.read_csv_export(spark, e, earlier.schema).count() for e in exports] == [1, 2]
    assert os.path.exists(f"{folder}/notes.txt")


def test_optional_worksheet_columns_may_be_absent(spark):
    bronze = returns(spark, 1, [("2024-01-01", "Z1A 1A1", "20")])
    (row,) = cleaning.build_silver(bronze).collect()
    assert (row[C.OCCUPIED], row[C.RATE], row.NOTES, row.is_rate_mismatch) == (20.0, None, None, False)
    with pytest.raises(ValueError, match=C.SECTOR):
        cleaning.build_silver(bronze.drop(C.SECTOR))


def assert_same_rows(found, expected):
    """Equal rows as often, with floats compared by their first twelve digits."""
    round_up = lambda df: sorted(
        [tuple(f"{v:.12g}" if isinstance(v, float) else v for v in r) for r in df.select(*expected.columns).collect()], key=str
    )
    assert found.dtypes == expected.dtypes and round_up(found) == round_up(expected)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "stored, rebuilt",
    [
        (jobs.stored_silver, jobs.silver),
        (jobs.stored_location_day, jobs.location_day),
        (jobs.stored_system_day, jobs.system_day),
        (jobs.exported_location_day, jobs.location_day),
    ],
)
def test_a_second_run_replaces_the_first(spark, small, odd, stored, rebuilt):
    root = new_work_folder(spark, "layers")
    stored(spark, odd, root)
    assert_same_rows(stored(spark, small, root), rebuilt(spark, small))
    assert len(os.listdir(root.removeprefix("file:"))) == 1


@pytest.mark.parametrize(
    "folded, rebuilt",
    [(jobs.ingested_bronze, jobs.bronze_rows), (jobs.merged_silver, jobs.silver), (jobs.incremental_location_day, jobs.location_day)],
)
def test_deliveries_folded_in_equal_a_rebuild(spark, folder, folded, rebuilt):
    assert_same_rows(folded(spark, folder), rebuilt(spark, folder))


def test_all_layers_are_counted(spark, folder):
    counts = {r.layer: r.n_rows for r in jobs.all_layers(spark, folder).collect()}
    jobs_of = {"bronze": jobs.bronze_rows, "silver": jobs.silver, "location_day": jobs.location_day, "system_day": jobs.system_day}
    assert counts == {name: job(spark, folder).count() for name, job in jobs_of.items()}


def test_reports_read_the_returns_once(spark, small):
    for job in (jobs.classes, jobs.report, jobs.loss_effect):
        assert not any("occupancy_rows" in path for path in job(spark, small).inputFiles())
