"""Column expressions used by the operators (all JVM-side, no Python UDFs)."""

from shelterspark.functions.expressions import (
    clip,
    flag,
    null_if_missing,
    parse_date,
    parse_number,
    parse_timestamp,
    rank_key,
    safe_div,
    strip_text,
    worksheet_columns,
)

__all__ = [
    "clip",
    "flag",
    "null_if_missing",
    "parse_date",
    "parse_number",
    "parse_timestamp",
    "rank_key",
    "safe_div",
    "strip_text",
    "worksheet_columns",
]
