"""Column expressions on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelterspark import functions as X


def values(spark, expression, inputs, kind="string"):
    rows = spark.createDataFrame(list(enumerate(inputs)), f"i int, x {kind}").select("i", expression.alias("y")).collect()
    return [r.y for r in sorted(rows)] if rows else []


def test_dates(spark):
    texts = ["2024-02-29", "2024-03-01 00:00:00", "2024-03-01T00:00:00", "2024-13-01", "2023-02-29", "TBD", "", None, "01/02/2024"]
    day = dt.date(2024, 3, 1)
    assert values(spark, X.parse_date("x"), texts) == [dt.date(2024, 2, 29), day, day] + [None] * 6


def test_timestamps(spark):
    assert values(spark, X.parse_timestamp("x"), ["2024-03-01 04:05:06", "soon", None]) == [dt.datetime(2024, 3, 1, 4, 5, 6), None, None]


def test_numbers(spark):
    texts = ["12", "12.0", "-3", "+.5", "1e3", "1,200", "95%", "inf", "1e999", "ten", "", None]
    assert values(spark, X.parse_number("x"), texts) == [12.0, 12.0, -3.0, 0.5, 1000.0] + [None] * 7


def test_text(spark):
    assert values(spark, X.strip_text("x"), ["\t Men ", " a b ", " ", None]) == ["Men", "a b", "", None]
    assert values(spark, X.null_if_missing("x"), ["N/A", "", "nan", "n/A", " ", "Men", None]) == [None, None, None, "n/A", " ", "Men", None]


def test_ratios_and_limits(spark):
    assert values(spark, X.safe_div(F.lit(6.0), "x"), [2.0, 0.0, None], "double") == [3.0, None, None]
    assert values(spark, X.clip("x"), [-0.5, 0.5, 1.5, None], "double") == [0.0, 0.5, 1.0, None]
    assert values(spark, X.flag(F.col("x") > 1), [2.0, 1.0, None], "double") == [True, False, False]
