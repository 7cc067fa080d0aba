"""Quality rules: plain text measures and a hashed n-gram likelihood ratio.

Two multinomials over hashed words and word pairs are estimated, one from
documents that people trusted and one from the whole corpus.  A document's
score is the mean log-likelihood ratio of its n-grams, so it does not depend on
the length.  A fixed threshold then decides every document the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import WordKeys, arrow_function, table, utf8

FEATURES = 1 << 14
# The trusted multinomial is fitted on at most this many labelled documents.
TRUSTED_DOCUMENTS = 20_000
# Text like the trusted one scores about 0; texts with half their words junk score below this.
MIN_SCORE = -0.15
# The corpus counts for this many n-grams beside the trusted ones, so that few labels say little of what they lack.
SMOOTHING = 8 * FEATURES
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

PAIR = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(64 - FEATURES.bit_length() + 1)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, score double"
)


def word_keys(words: list[bytes], keys: WordKeys) -> np.ndarray:
    return np.fromiter(map(keys.__getitem__, words), np.uint64, len(words))


def features(keys: np.ndarray) -> np.ndarray:
    """The feature number of every word and every pair of neighbours."""
    pairs = keys[:-1] * PAIR + keys[1:]
    return (np.concatenate([keys, pairs]) * PAIR >> SHIFT).astype(np.int64)


def repeated_words(keys: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(keys) < 4:
        return 0
    windows = (keys[:-2] * PAIR + keys[1:-1]) * PAIR + keys[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(keys), bool)
    for i in range(3):
        covered[i : len(repeated) + i] |= repeated
    return int(covered.sum())


def feature_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """How often every feature occurs in ``docs`` and in its trusted documents.

    Each task adds up its own documents, so the shuffle holds at most
    ``FEATURES`` rows from a task, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, everything, good = WordKeys(), np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(features(word_keys(text.split(), keys)), minlength=FEATURES)
                everything += found
                if is_trusted:
                    good += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FEATURES)), pa.array(everything), pa.array(good)],
            ["feature", "everything", "trusted"],
        )

    flagged = docs.join(F.broadcast(trusted), "doc_id", "left").select(
        utf8("text").alias("text"), F.col("is_trusted").isNotNull().alias("is_trusted")
    )
    return (
        flagged.mapInArrow(count, "feature long, everything long, trusted long")
        .groupBy("feature")
        .agg(F.sum("everything").alias("everything"), F.sum("trusted").alias("trusted"))
    )


def likelihood_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each feature, trusted text against all text.

    ``labels`` rows with quality 1 name trusted documents; of these the
    ``TRUSTED_DOCUMENTS`` with the smallest hash are used.  The corpus counts
    cover every document.  Without any trusted document all ratios are zero.
    """
    trusted = (
        labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
        .select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRUSTED_DOCUMENTS)
        .withColumn("is_trusted", F.lit(True))
    )
    counts = feature_counts(docs.select("doc_id", "text"), trusted).toPandas()
    ratios = np.zeros(FEATURES)
    if counts.trusted.sum():
        share = (counts.everything + 1) / (counts.everything.sum() + FEATURES)
        ratios[counts.feature] = np.log((counts.trusted + SMOOTHING * share) / (counts.trusted.sum() + SMOOTHING) / share)
    return ratios


def least_score(ratios: np.ndarray) -> float:
    """The score that a text needs.

    Text that trusted documents never resemble scores the smallest ratio.  With few trusted
    documents this lies close to 0, and half of it is then the limit.
    """
    return max(MIN_SCORE, float(ratios.min()) / 2)


def measures(text: str, ratios: np.ndarray) -> Column:
    """The measures of a text column as one struct (see ``MEASURES``).

    NULL counts as the empty text, which has zero everywhere.
    """

    def measure(texts: pa.Array) -> pa.Array:
        keys, rows = WordKeys(), []
        for data in texts.to_pylist():
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.strip()]
            numbers = word_keys(words, keys)
            rows.append((
                len(words),
                len(b"".join(words).decode()),
                len(data) - len(data.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(numbers),
                float(ratios[features(numbers)].mean()) if words else 0.0,
            ))
        names = [part.split()[0] for part in MEASURES.split(",")]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return arrow_function(measure, f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")(utf8(text))


def with_verdict(docs: DataFrame, ratios: np.ndarray, into: str = "quality") -> DataFrame:
    """``docs`` with one more column, the struct ``into``, which replaces an input column of that name.

    It holds the measures, ``base_failed`` (too short or mostly repetition)
    and ``kept``, which also asks for a score of at least :func:`least_score`.  Every
    row is judged by its text alone, so repeated rows get equal verdicts.
    """
    m = F.col(into)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    return docs.withColumn(into, measures("text", ratios)).withColumn(
        into,
        m.withField("base_failed", failed).withField("kept", ~failed & (m.score >= least_score(ratios))),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    ratios = likelihood_ratios(docs, table(spark, tables, "labels"))
    return with_verdict(docs, ratios).select(
        "doc_id",
        *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")),
    )
