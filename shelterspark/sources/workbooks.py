"""Worksheet rows of delivered workbooks and their load lineage.

Workbooks arrive already extracted to one row per worksheet row
(``occupancy_rows``) next to a delivery log (``workbook_files``).  A delivery
is one load: it has its own ``load_id`` and landing time, even when the same
workbook is delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import worksheet_columns
from shelterspark.functions.cells import pack, unpack

DATA_SHEET = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _first_sheet_rows(rows: DataFrame, deliveries: DataFrame, *carried: str, whole: bool = False) -> DataFrame:
    data = rows.where(F.col("sheet_index") == DATA_SHEET).select("file_id", C.SOURCE_ROW, *worksheet_columns(rows))
    files = deliveries.select(
        "file_id",
        C.SOURCE_FILE,
        F.col("received_at").cast("timestamp").alias(C.INGESTION_TIME),
        F.col("load_id").cast("string").alias(C.LOAD_ID),
        *carried,
    )
    # The log grows with the rows, so it is not broadcast.  A delivery's rows are
    # alike and shuffle compactly together; a hash join needn't sort them.
    files = files.hint("shuffle_hash")
    joined = unpack(pack(data, C.WORKSHEET_COLUMNS).join(files, "file_id"), C.WORKSHEET_COLUMNS) if whole else data.join(files, "file_id")
    return joined.select(
        "file_id",
        *C.WORKSHEET_COLUMNS,
        C.INGESTION_TIME,
        C.LOAD_ID,
        C.SOURCE_FILE,
        F.col(C.SOURCE_ROW).cast("bigint").alias(C.SOURCE_ROW),
        *carried,
    )


def read_workbook_rows(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """First-sheet worksheet rows with their workbook name and row number.

    Rows of the ``Notes`` sheet are not returns and are left out, as are rows
    whose delivery is unknown.  Text is passed through untouched; exact repeats
    and re-delivered workbooks are kept, once per delivery.
    """
    return _first_sheet_rows(rows, deliveries).select(
        "file_id", C.SOURCE_FILE, C.SOURCE_ROW, *C.WORKSHEET_COLUMNS
    )


def stamp_lineage(rows: DataFrame, deliveries: DataFrame, *carried: str, whole: bool = False) -> DataFrame:
    """Worksheet rows plus the ``ingestion_time`` and ``load_id`` of their delivery.

    Every row of one delivery carries the delivery's landing time (UTC) and
    its load id, so two deliveries of one workbook stay distinguishable.
    ``carried`` names further columns of the deliveries to keep.

    Jobs that store all cells ask for ``whole`` rows, which shuffle half as much.  Others
    leave it out, so that Spark drops the cells and rows that they don't use beforehand.
    """
    return _first_sheet_rows(rows, deliveries, *carried, whole=whole).select(*C.BRONZE_COLUMNS, *carried)
