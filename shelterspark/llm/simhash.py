"""Near-duplicates by SimHash, found by hashing balls that meet in the middle.

Every fingerprint is filed under all variants within half the allowed distance.
Two fingerprints within the whole distance then share a variant, so a
shuffle on variants brings every pair together, and nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import arrow_function, stored, table, utf8
from shelterspark.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Hashes whose bits are counted at once, which bounds the memory of long texts.
BLOCK = 1 << 14


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text: bits set in over half its shingle hashes."""
    words = data.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column; NULL counts as the empty text, whose fingerprint is 0."""

    def work(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(data, shingle_words) for data in texts.to_pylist()], pa.int64())

    return arrow_function(work, "long")(utf8(text))


def ball(bits: int) -> list[int]:
    """All signed 64-bit masks with at most ``bits`` bits set."""
    masks = (sum(1 << b for b in c) for k in range(bits + 1) for c in combinations(range(64), k))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits`` of each other.

    Fingerprints filed under one variant are all within ``max_bits`` of each
    other, so linking each to the smallest among them loses no connection and
    never lists a group's pairs.  A variant can hold no more distinct
    fingerprints than its ball has, so no group grows with the corpus.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that two half balls meet exactly")
    masks = F.array(*(F.lit(m) for m in ball(max_bits // 2)))
    filed = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    least = F.expr("min(fingerprint) over (partition by variant)")
    return (
        filed.select(F.col("fingerprint").alias("node"), least.alias("root"))
        .where("node > root")
        .distinct()
        .where(F.bit_count(F.col("node").bitwiseXOR(F.col("root"))) <= max_bits)
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach.  Texts
    without words have the fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as they occur.  A NULL ``doc_id`` never
    names a component, unless its component has no other.
    """
    rows = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = connected_components(near_links(distinct, max_bits))
    placed = distinct.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return rows.join(placed.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
