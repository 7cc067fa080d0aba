"""Scalar column functions: parsing, missing markers, safe ratios and flags.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterspark import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, markers: Iterable[str] = C.MISSING_MARKERS) -> Column:
    """NULL when the text equals one of ``markers`` exactly, else the text."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def strip_text(c: Column | str) -> Column:
    """Remove outer whitespace, including tabs and Unicode spaces.

    ``trim`` with an explicit character set strips any of those characters
    from both ends without a regular expression.  Case, inner spaces and
    NULL are kept.
    """
    return F.trim(_col(c).cast("string"), F.lit(C.WHITESPACE_CHARS))


def parse_date(c: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text, optionally with a time of day, to a date.

    Anything else, including impossible days such as ``2024-13-01`` or
    ``2024-02-30``, becomes NULL.
    """
    c = _col(c)
    return F.when(c.rlike(C.DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_number(c: Column | str) -> Column:
    """Finite decimal text to double; ``1,200``, ``95%``, ``inf`` and words are NULL."""
    c = _col(c)
    value = F.when(c.rlike(C.NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_timestamp(c: Column | str) -> Column:
    """Text to timestamp; bad input becomes NULL."""
    return F.try_to_timestamp(_col(c))


def safe_div(numer: Column | str, denom: Column | str) -> Column:
    """``numer / denom`` that is NULL for a zero or NULL denominator."""
    return F.try_divide(_col(numer), _col(denom))


def clip(c: Column | str, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clamp to ``[lower, upper]`` while keeping NULL as NULL."""
    c = _col(c)
    return F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)


def flag(condition: Column) -> Column:
    """A two-valued flag: a comparison involving NULL counts as false."""
    return F.coalesce(condition, F.lit(False))


def rank_key(c: Column | str, decimals: int = C.RANK_DECIMALS) -> Column:
    """Ranking value rounded so that float noise cannot split a tie."""
    return F.round(_col(c), decimals)


def worksheet_columns(df: DataFrame) -> list[Column]:
    """All worksheet columns of ``df`` as text, NULL for optional ones that it lacks.

    Fails with the names of the required columns that are missing.
    """
    missing = [c for c in C.REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return [(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in C.WORKSHEET_COLUMNS]
