"""Bronze to silver: typing, survivor selection, quality flags and audits.

A daily return is identified by its business key (the occupancy date and six
dimensions).  Several reports of one key arrive over time: revisions,
re-delivered workbooks and rows extracted twice.  The newest report wins, so
silver holds exactly one whole row per key.

Reports of one key are brought together by :func:`with_months_together`.  A
programme's returns of one month mostly come from one workbook and repeat its
texts, so keeping them side by side makes the shuffle several times smaller
than one that scatters them by date.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.functions import (
    clip,
    flag,
    null_if_missing,
    parse_date,
    parse_number,
    parse_timestamp,
    safe_div,
    strip_text,
    worksheet_columns,
)

# Worksheet columns that are stripped of outer whitespace before typing.
_STRIPPED = (C.DATE,) + C.KEY_DIMENSIONS + C.MEASURES

SILVER_FLAGS = (
    "is_duplicate",
    "is_missing_capacity",
    "is_missing_occupied",
    "is_missing_unavailable",
    "is_negative_any",
    "is_over_capacity",
)

SILVER_COLUMNS = C.STANDARD_COLUMNS + SILVER_FLAGS + (
    "utilization_raw",
    "utilization_capped",
    "is_rate_mismatch",
    "total_capacity",
    "capacity_loss_rate",
    "full_flag",
)

# Parts in which the reports of one key are ranked before their winners meet.
KEY_SPLITS = 1024

# Flags whose share is reported by the quality report.
QUALITY_FLAGS = (
    "is_duplicate",
    "is_missing_capacity",
    "is_negative_any",
    "is_over_capacity",
    "is_rate_mismatch",
)


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """Fail with the names of the ``required`` columns that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def survivor_order() -> list[Column]:
    """Sort order that puts the winning report of a key first.

    Latest ``ingestion_time`` first with unknown times last; ties go to the
    smaller ``load_id``, then ``source_file``, then ``source_row``.
    """
    return [
        F.col(C.INGESTION_TIME).desc_nulls_last(),
        F.col(C.LOAD_ID).asc(),
        F.col(C.SOURCE_FILE).asc(),
        F.col(C.SOURCE_ROW).asc(),
    ]


def survivor_rank_key() -> Column:
    """A struct that sorts ascending exactly like :func:`survivor_order`.

    Used with ``min``/``max`` aggregates, which combine partially on the map
    side, where a window would have to see every report of a key in one task.
    """
    t = F.col(C.INGESTION_TIME)
    return F.struct(
        t.isNull().alias("no_time"),
        (-F.unix_micros(t)).alias("newest"),
        F.col(C.LOAD_ID).alias("load_id"),
        F.col(C.SOURCE_FILE).alias("source_file"),
        F.col(C.SOURCE_ROW).alias("source_row"),
    )


def with_months_together(standard: DataFrame) -> DataFrame:
    """``standard`` with its ``_month``, shuffled so that equal months and key dimensions share a partition.

    Grouping by ``_month`` and the business key then needs no further shuffle.
    """
    return standard.withColumn("_month", F.trunc(C.DATE, "MM")).repartition("_month", *C.KEY_DIMENSIONS)


def standardize_returns(bronze: DataFrame) -> DataFrame:
    """Typed, tidied bronze rows (one per input row).

    Optional worksheet columns may be absent and are then NULL.
    A value exactly equal to a missing-value marker becomes NULL.  The date,
    the six key dimensions and the four measures are then stripped of outer
    whitespace; the date is parsed as ISO (time of day dropped) and measures
    as finite decimal numbers.  A dimension left empty by stripping stays
    empty here: during survivor selection an empty key differs from NULL.
    """
    require_columns(bronze, C.LINEAGE_COLUMNS, "bronze")
    bronze = bronze.select(*worksheet_columns(bronze), *C.LINEAGE_COLUMNS)
    cleaned = {c: null_if_missing(F.col(c)) for c in C.WORKSHEET_COLUMNS}
    for c in _STRIPPED:
        cleaned[c] = strip_text(cleaned[c])
    lineage = [
        parse_timestamp(C.INGESTION_TIME).alias(C.INGESTION_TIME),
        F.col(C.LOAD_ID).cast("string").alias(C.LOAD_ID),
        F.col(C.SOURCE_FILE).cast("string").alias(C.SOURCE_FILE),
        F.col(C.SOURCE_ROW).cast("bigint").alias(C.SOURCE_ROW),
    ]
    # Tidy text first, in its own projection: the parsers read each cell
    # more than once and should not repeat the stripping.
    tidy = bronze.select(*[cleaned[c].alias(c) for c in C.WORKSHEET_COLUMNS], *lineage)
    typed = {c: F.col(c) for c in C.WORKSHEET_COLUMNS}
    typed[C.DATE] = parse_date(C.DATE)
    for c in C.MEASURES:
        typed[c] = parse_number(c)
    return tidy.select(
        *[typed[c].alias(c) for c in C.BUSINESS_KEY + C.MEASURES + C.TEXT_COLUMNS],
        *C.LINEAGE_COLUMNS,
    )


def mark_duplicates(standard: DataFrame) -> DataFrame:
    """Key, lineage and ``is_duplicate`` for every standardized return.

    ``is_duplicate`` is false for exactly one row per business key (NULL keys
    match each other), the newest report, and true for the others.

    Returns with unreadable dates share few keys, so a key's reports are first
    ranked in up to ``KEY_SPLITS`` parts.  Only the winners of the parts then
    meet, while the losers stay spread.
    """
    part = F.pmod(F.xxhash64(*C.LINEAGE_COLUMNS), F.lit(KEY_SPLITS)) + 1
    ranked = standard.select(*C.BUSINESS_KEY, *C.LINEAGE_COLUMNS, part.alias("_part"))
    rank = lambda: F.row_number().over(Window.partitionBy(*C.BUSINESS_KEY, "_part").orderBy(*survivor_order()))
    ranked = ranked.withColumn("_lost", rank() > 1)
    ranked = ranked.withColumn("_part", F.when(F.col("_lost"), F.col("_part")).otherwise(0))
    return ranked.select(*C.BUSINESS_KEY, *C.LINEAGE_COLUMNS, (F.col("_lost") | (rank() > 1)).alias("is_duplicate"))


def _newest_reports(standard: DataFrame, *group: str) -> DataFrame:
    # The date comes last, so that the sort behind this leaves a programme's similar returns side by side.
    rank = F.row_number().over(Window.partitionBy(*group, *C.KEY_DIMENSIONS, C.DATE).orderBy(*survivor_order()))
    return standard.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedup_latest(standard: DataFrame) -> DataFrame:
    """The whole newest row per business key; later corrections replace earlier ones."""
    return _newest_reports(with_months_together(standard), "_month").drop("_month")


def dedup_into_folders(standard: DataFrame, *folders: str) -> DataFrame:
    """:func:`dedup_latest` for rows that are then written to ``folders``, columns that follow from the business key.

    The rows come sorted by folder, a range of them in each task.  Writing them needs no further
    shuffle and leaves few files, and a large folder is spread over several tasks.
    """
    return _newest_reports(standard.repartitionByRange(*folders, *C.KEY_DIMENSIONS, C.DATE), *folders)


def add_quality_measures(survivors: DataFrame) -> DataFrame:
    """Silver columns from survivor rows: NULL dimensions, flags and measures.

    A comparison with a NULL is false, so no flag is ever NULL.
    """
    a, o, u, r = (F.col(c) for c in C.MEASURES)
    util = safe_div(o, a)
    total = a + u
    dims = {c: null_if_missing(F.col(c)) for c in C.KEY_DIMENSIONS}
    base = survivors.withColumns(dims)
    return base.select(
        *C.STANDARD_COLUMNS,
        F.lit(False).alias("is_duplicate"),
        flag(a.isNull() | (a == 0)).alias("is_missing_capacity"),
        o.isNull().alias("is_missing_occupied"),
        u.isNull().alias("is_missing_unavailable"),
        flag((a < 0) | (o < 0) | (u < 0)).alias("is_negative_any"),
        flag(o > a).alias("is_over_capacity"),
        util.alias("utilization_raw"),
        clip(util).alias("utilization_capped"),
        flag(F.abs(r - util) > C.RATE_TOLERANCE).alias("is_rate_mismatch"),
        total.alias("total_capacity"),
        safe_div(u, total).alias("capacity_loss_rate"),
        flag(util >= C.NEAR_FULL).alias("full_flag"),
    )


def build_silver(*bronze: DataFrame) -> DataFrame:
    """Silver: standardized bronze, newest row per business key, with flags.

    Deliveries whose worksheets differ in layout are given as one table per layout.
    """
    standard = reduce(DataFrame.unionByName, map(standardize_returns, bronze))
    return add_quality_measures(dedup_latest(standard))


def quality_report(silver: DataFrame, standard: DataFrame) -> DataFrame:
    """Row count and the share of silver rows carrying each quality flag.

    ``duplicate_share_before_dedup`` is the share of the ``standard`` rows that
    did not survive into silver; silver's own duplicate share is 0.
    """
    shares = [F.avg(F.col(c).cast("double")).alias(c) for c in QUALITY_FLAGS]
    summary = silver.agg(F.count(F.lit(1)).alias("n_rows"), *shares)
    # Both sides are single-row aggregates.
    before = standard.agg(F.count(F.lit(1)).alias("n_before"))
    return summary.crossJoin(before).select(
        "n_rows", *QUALITY_FLAGS, safe_div(F.col("n_before") - F.col("n_rows"), "n_before").alias("duplicate_share_before_dedup")
    )


def correction_audit(standard: DataFrame) -> DataFrame:
    """Per business key reported more than once: first and final report, and whether they differ.

    The final report is the survivor; the first is the report ranked last in
    the same order.  Both are picked with ``min``/``max`` over one struct.
    """
    payload = F.struct(
        F.col(C.LOAD_ID).alias("load_id"),
        *[F.col(c).alias(c) for c in C.MEASURES],
    )
    ranked = F.struct(survivor_rank_key().alias("k"), payload.alias("p"))
    grouped = with_months_together(standard).groupBy("_month", *C.BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct(C.LOAD_ID).alias("n_loads"),
        F.min(ranked).alias("final"),
        F.max(ranked).alias("first"),
    )
    same = [F.col(f"first.p.{c}").eqNullSafe(F.col(f"final.p.{c}")) for c in C.MEASURES]
    unchanged = same[0]
    for s in same[1:]:
        unchanged = unchanged & s
    return grouped.where(F.col("n_reports") >= 2).select(
        *C.BUSINESS_KEY,
        "n_reports",
        "n_loads",
        F.col("first.p.load_id").alias("first_load_id"),
        F.col("final.p.load_id").alias("final_load_id"),
        F.col(f"first.p.{C.ACTUAL}").alias("first_actual"),
        F.col(f"final.p.{C.ACTUAL}").alias("final_actual"),
        F.col(f"first.p.{C.OCCUPIED}").alias("first_occupied"),
        F.col(f"final.p.{C.OCCUPIED}").alias("final_occupied"),
        (~unchanged).alias("changed"),
    )


def load_summary(deliveries: DataFrame, bronze: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per delivery: rows loaded into bronze, kept in silver and superseded.

    Deliveries without rows are listed with zero counts.
    """
    loaded = bronze.groupBy(C.LOAD_ID).agg(F.count(F.lit(1)).alias("rows_loaded"))
    kept = survivors.groupBy(C.LOAD_ID).agg(F.count(F.lit(1)).alias("rows_kept"))
    loads = deliveries.select(
        F.col("load_id").cast("string").alias(C.LOAD_ID),
        C.SOURCE_FILE,
        F.col("received_at").cast("timestamp").alias(C.INGESTION_TIME),
    )
    joined = loads.join(loaded, C.LOAD_ID, "left").join(kept, C.LOAD_ID, "left")
    rows_loaded = F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
    rows_kept = F.coalesce("rows_kept", F.lit(0)).cast("bigint")
    return joined.select(
        C.LOAD_ID,
        C.SOURCE_FILE,
        C.INGESTION_TIME,
        rows_loaded.alias("rows_loaded"),
        rows_kept.alias("rows_kept"),
        (rows_loaded - rows_kept).alias("rows_superseded"),
    )
