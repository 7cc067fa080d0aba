"""The place of each row in a sorted table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_places(rows: DataFrame, group: str, order: tuple[str, ...], path: str) -> DataFrame:
    """Adds each row's ``place`` within its ``group``, from 0, and the group's ``size``.

    ``order`` must tell all rows of a group apart.  The rows are sorted in ranges, however
    large a group is, and written to the new folder ``path``, so that all later reads see the
    same ranges.  Only the counts of the ranges are then summed up.
    """
    keys = (group, *order)
    # Consecutive within a partition, whose number stands above the lowest 33 bits.
    number = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", number)
    ranges.write.parquet(path)
    stored = rows.sparkSession.read.schema(ranges.schema).parquet(path).withColumn("part", F.shiftrightunsigned("number", 33))
    counts = stored.groupBy(group, "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(before, F.lit(0)) - F.col("first")
    counts = counts.select(group, "part", shift.alias("shift"), F.sum("n").over(whole).alias("size"))
    return stored.join(counts, [group, "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift")
