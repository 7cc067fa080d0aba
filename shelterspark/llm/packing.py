"""Packing documents into training sequences by first-fit decreasing.

Documents are cut into pieces of one sequence's length, which leaves one shorter
piece each.  Pieces are dealt into random groups of bounded size, and every
group is packed on its own: longest piece first, each into the first sequence
with room, which a tournament tree of the free room finds in logarithmic time.
"""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import arrow_function, stored, table
from shelterspark.llm.subwords import SubwordEncoder
from shelterspark.llm.token_counts import read_definition

CAPACITY = 1024
# Large groups waste less room; this many pieces take a task a few seconds.
GROUP_PIECES = 30_000
END = b"\0\0\0\0"
PIECE = "struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>"


def cut(text: str, definition: str, capacity: int = CAPACITY) -> Column:
    """The pieces of a text column, as an array of ``PIECE``.

    A document is its ids and a closing id 0, so NULL and empty texts are one
    piece of length 1.
    """

    def work(texts: pa.Array) -> pa.Array:
        encoder, ends, rows = SubwordEncoder(definition), [0], []
        for text in texts.to_pylist():
            ids = encoder.encode(text) + END
            for at in range(0, len(ids), 4 * capacity):
                part = ids[at : at + 4 * capacity]
                rows.append((at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            ends.append(len(rows))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
        pieces = pa.StructArray.from_arrays(columns, ["start", "length", "ids_crc32", "doc_tokens"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return arrow_function(work, f"array<{PIECE}>")(F.coalesce(F.col(text), F.lit("")))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of every length, none of which exceeds ``capacity``.

    Leaf ``i`` of the tree is the free room of bin ``i``, an inner node the most
    room below it.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def packed(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` should be stored, as it is read twice; its column ``length`` lies
    between 1 and ``capacity``.  Sequences are filled without gaps from offset 0
    and numbered apart between groups.  Rows that are equal in every column go to
    the same group and are packed as separate pieces.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in group.column_names])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        ids = (group["_group"][0].as_py() << 32) + np.array(bins, np.int64)
        group = group.drop_columns("_group")
        return group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def packed_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) and their places in sequences.

    Rows are numbered, so that copies of one row spread over all groups.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    pieces = rows.select("doc_id", "row", F.explode(cut("text", read_definition(tokenizer_path), capacity)).alias("piece"))
    return packed(stored(pieces.select("doc_id", "piece.*", "row"), "pieces"), capacity, group_pieces).drop("row")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document cut, and packed into sequences of at most 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(table(spark, tables, "documents"), path)
