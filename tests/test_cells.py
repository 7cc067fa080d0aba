"""Packed cells come back as they were."""

from __future__ import annotations

from shelterspark.functions.cells import PACKED, pack, unpack


def test_packed_cells_come_back_unchanged(spark):
    # Made-up cells, among them the characters that packing itself uses.
    cells = [None, "", " ", "a", "\x1f", "\x1e", "\x1e0", "\x1e1", "\x1e2", "\x1f\x1e2\x1f", "\x1e\x1f1", "\\", '"', "a,b\r\nc\n", "é€😀", "\0"]
    rows = [(i, a, b, c) for i, (a, b) in enumerate((a, b) for a in cells for b in cells) for c in (None, "", "x")]
    packed = pack(spark.createDataFrame(rows, "n int, a string, b string, c string"), "abc")
    assert packed.columns == ["n", PACKED]
    assert packed.select(PACKED).distinct().count() == len(rows)
    assert sorted(map(tuple, unpack(packed, "abc").select("n", "a", "b", "c").collect()), key=repr) == sorted(rows, key=repr)
