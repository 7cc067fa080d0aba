"""Removing passages that documents share, by difference-cover anchors.

Two equal stretches of words can start anywhere, so hashing short windows only
at every so many words would miss them.  The residues in ``COVER`` fix this:
whatever two positions are, going on by the same number of words below
``PERIOD`` brings both onto a covered position.  Any two equal windows of 20 words
therefore hold an equal anchor of 8 words at a covered position of each.

Documents lie in buckets of bounded size.  Anchors found in several buckets are
extended to full windows; of these only the hashes travel, and each
bucket learns which of its windows also start in an earlier document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import WordKeys, table, utf8

WINDOW = 20
# Each number below 13 is a difference of two of these residues modulo 13.
COVER, PERIOD = (0, 1, 3, 9), 13
ANCHOR = WINDOW - PERIOD + 1
BUCKET_BYTES = 4 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Bucket:
    """The words of some documents, one after another, as 64-bit keys.

    Documents are sorted by id, NULL last, so what comes first is earlier.
    """

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("doc_id", "ascending")])
        self.ids = documents["doc_id"].combine_chunks()
        self.words = [text.split() for text in documents["text"].to_pylist()]
        lengths = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        keys = WordKeys()
        self.keys = np.fromiter((keys[w] for words in self.words for w in words), np.uint64, int(lengths.sum()))

    def window_keys(self, size: int) -> np.ndarray:
        """The key of the ``size`` words from each position on, whatever document they lie in."""
        count = max(0, len(self.keys) - size + 1)
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = total * FACTOR + self.keys[i : i + count]
        return total

    def inside(self, count: int, size: int) -> np.ndarray:
        """Which of the first ``count`` positions have ``size`` words left in their document."""
        return self.ends[self.row[:count]] - np.arange(count) >= size

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Covered positions and the keys of their anchors."""
        keys = self.window_keys(ANCHOR)
        residue = (np.arange(len(keys)) - self.starts[self.row[: len(keys)]]) % PERIOD
        at = np.flatnonzero(np.isin(residue, COVER) & self.inside(len(keys), ANCHOR))
        return at, keys[at]

    def extended(self, anchors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Starts of the full windows around the anchors at positions ``anchors``."""
        before = np.zeros(len(self.keys) + 1, np.int64)
        before[anchors + 1] = 1
        before = np.cumsum(before)
        starts = np.arange(len(windows))
        return np.flatnonzero((before[starts + PERIOD] > before[starts]) & self.inside(len(windows), WINDOW))

    def repeated_here(self, windows: np.ndarray) -> np.ndarray:
        """Starts of windows that also start in an earlier document of the bucket, or earlier in their own."""
        at, keys = self.anchors()
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        starts = self.extended(at[counts[which] > 1], windows)
        if not len(starts):
            return starts
        row = self.row[starts]
        ids = self.ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, first, which = np.unique(windows[starts], return_index=True, return_inverse=True)
        earlier = ids[row[first[which]]] < ids[row]
        own = windows[starts] * FACTOR + row.astype(np.uint64)
        _, first, which = np.unique(own, return_index=True, return_inverse=True)
        return starts[earlier | (first[which] < np.arange(len(starts)))]


def _anchor_rows(key: tuple, documents: pa.Table) -> pa.Table:
    anchors = np.unique(Bucket(documents).anchors()[1]).view(np.int64)
    return pa.table({"bucket": pa.array(np.full(len(anchors), key[0].as_py())), "anchor": anchors})


def _window_rows(key: tuple, documents: pa.Table, shared: pa.Table) -> pa.Table:
    bucket = Bucket(documents)
    at, keys = bucket.anchors()
    windows = bucket.window_keys(WINDOW)
    starts = bucket.extended(at[np.isin(keys, shared["anchor"].to_numpy().view(np.uint64))], windows)
    found, first = np.unique(windows[starts], return_index=True)
    return pa.table({
        "bucket": pa.array(np.full(len(found), key[0].as_py())),
        "window": found.view(np.int64),
        "doc_id": bucket.ids.take(pa.array(bucket.row[starts[first]])),
    })


def _kept_rows(key: tuple, documents: pa.Table, earlier: pa.Table) -> pa.Table:
    bucket = Bucket(documents)
    windows = bucket.window_keys(WINDOW)
    known = np.isin(windows, earlier["window"].to_numpy().view(np.uint64)) & bucket.inside(len(windows), WINDOW)
    change = np.zeros(len(bucket.keys) + 1, np.int64)
    starts = np.union1d(np.flatnonzero(known), bucket.repeated_here(windows))
    change[starts] += 1
    change[starts + WINDOW] -= 1
    kept = np.cumsum(change)[:-1] == 0
    rows = []
    for words, start, end in zip(bucket.words, bucket.starts, bucket.ends):
        stay = kept[start:end]
        text = b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)])
        rows.append((len(words), int(len(words) - stay.sum()), text.decode()))
    n_words, n_removed, texts = zip(*rows) if rows else ((), (), ())
    return pa.table({
        "doc_id": bucket.ids,
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "kept_text": pa.array(texts, pa.string()),
    })


def without_repeated_passages(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word goes if it lies in a window of 20 words that also starts in a document
    with a smaller ``doc_id``, or earlier in its own.  ``kept_text`` joins the
    remaining words by single spaces.  NULL texts are empty.  A NULL ``doc_id``
    counts as larger than any other.  Rows that share a ``doc_id`` do not count
    against each other.  Windows are compared by 64-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).alias("bucket"), "doc_id", utf8("text").alias("text")
    )
    anchors = texts.groupBy("bucket").applyInArrow(_anchor_rows, "bucket long, anchor long")
    # A bucket names an anchor or window once, however many documents hold it.
    shared = anchors.withColumn("held_by", F.expr("count(*) over (partition by anchor)")).where("held_by > 1")
    windows = (
        texts.groupBy("bucket")
        .cogroup(shared.select("bucket", "anchor").groupBy("bucket"))
        .applyInArrow(_window_rows, "bucket long, window long, doc_id long")
    )
    first = F.expr("min(doc_id) over (partition by window)")
    earlier = windows.withColumn("first_doc", first).where("first_doc < doc_id or (doc_id is null and first_doc is not null)")
    return (
        texts.groupBy("bucket")
        .cogroup(earlier.select("bucket", "window").groupBy("bucket"))
        .applyInArrow(_kept_rows, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    kept = without_repeated_passages(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
