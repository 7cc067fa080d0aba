"""Many short text cells as one text, for whole rows on their way through a shuffle.

A shuffled row spends eight bytes on the place of every cell, which compress badly.
One text for all cells halves a worksheet row.  Unpacking gives the same cells back,
whatever they hold: missing and empty ones stay different.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED = "_cells"
_SEPARATOR, _MISSING = "\x1f", "\x1e"
# How cells that hold one of the two characters are written, in this order.
_ESCAPED = ((_MISSING, _MISSING + "0"), (_SEPARATOR, _MISSING + "1"))


def _holds_any(text: Column, parts: Sequence[str]) -> Column:
    return F.contains(text, F.lit(parts[0])) | F.contains(text, F.lit(parts[1]))


def pack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with its text ``columns`` in one column, ``PACKED``."""
    joined = lambda cells: F.concat_ws(_SEPARATOR, *(F.coalesce(cell, F.lit(_MISSING)) for cell in cells))
    cells = escaped = [F.col(c) for c in columns]
    for plain, code in _ESCAPED:
        escaped = [F.replace(cell, F.lit(plain), F.lit(code)) for cell in escaped]
    special = _holds_any(F.concat_ws("", *cells), (_MISSING, _SEPARATOR))
    return df.withColumn(PACKED, F.when(special, joined(escaped)).otherwise(joined(cells))).drop(*columns)


def unpack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the ``columns`` that :func:`pack` joined."""

    def restored(cell: Column) -> Column:
        for plain, code in reversed(_ESCAPED):
            cell = F.replace(cell, F.lit(code), F.lit(plain))
        return cell

    special = _holds_any(F.col(PACKED), [code for _, code in _ESCAPED])
    split = df.withColumns({"_special": special, PACKED: F.split(PACKED, _SEPARATOR, -1)})
    taken = {c: F.get(PACKED, F.lit(i)) for i, c in enumerate(columns)}
    cells = {c: F.when(cell != _MISSING, F.when(F.col("_special"), restored(cell)).otherwise(cell)) for c, cell in taken.items()}
    return split.withColumns(cells).drop(PACKED, "_special")
