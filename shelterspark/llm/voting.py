"""Quality by vote: the labelled documents most like a text say whether it is good.

What people mark as bad is a matter of form more than of topic, so a text's terms are
the shapes of three characters in a row (capitals, small letters, digits and every
sign of its own) and words that repeat the one before.  Terms are weighed by how few
documents hold them, and the main directions of the labelled documents give every text a
short vector.  Each text is compared with all labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import arrow_function, table, utf8

# At most this many labelled documents vote, those with the smallest hash.
VOTERS = 4096
NEAREST = 15
# Shapes are hashed to this many terms; one more counts repeated words.
SHAPES = 1 << 12
DIRECTIONS = 32
# Texts compared with all voters at a time, and bytes of a text read at a time.
BLOCK, STEP = 256, 1 << 20
# Similarities this close count as equal, so that copies vote together.
TIE = 1e-5

SHAPE_OF = bytearray(range(256))
for first, last, letter in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0"), ("\x80", "\xff", "a")):
    SHAPE_OF[ord(first) : ord(last) + 1] = letter.encode() * (ord(last) - ord(first) + 1)
SHAPE_OF = bytes(SHAPE_OF)


def terms(text: bytes) -> np.ndarray:
    """How often each term occurs in a text."""
    found = np.zeros(SHAPES + 1, np.int64)
    shapes = np.frombuffer(b" " + text.translate(SHAPE_OF) + b" ", np.uint8)
    for at in range(0, len(shapes) - 2, STEP):
        part = shapes[at : at + STEP + 2].astype(np.uint32)
        code = (part[:-2] << np.uint32(16)) + (part[1:-1] << np.uint32(8)) + part[2:]
        found[:SHAPES] += np.bincount(code * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=SHAPES)
    words = text.split()
    found[SHAPES] = sum(map(eq, words, words[1:]))
    return found


HELD = "term:array<int>,n:array<int>"


def held_terms(texts: pa.Array) -> pa.Array:
    """The terms that each text holds, and how often."""
    counts = [terms(text) for text in texts.to_pylist()]
    held = [np.flatnonzero(c) for c in counts]
    lists = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array(held, lists), pa.array([c[h] for c, h in zip(counts, held)], lists)], ["term", "n"])


@dataclass(frozen=True)
class Voters:
    """Labelled vectors, and what turns a text's terms into such a vector."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(weighed(counts, self.rarity) @ self.directions)

    def votes(self, counts: np.ndarray) -> np.ndarray:
        """The mean label of the nearest voters of each row, weighted by similarity.

        All voters as near as the last of them vote too.  A text without terms is as
        near to one as to another.  Without any voter the answer is one half.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.vector(counts) @ self.vectors.T
        k = min(NEAREST, len(self.labels))
        limit = np.partition(near, -k, axis=1)[:, -k, None] - TIE
        weight = np.where(near >= limit, np.maximum(near, 0) + TIE, 0)
        return np.clip(weight @ self.labels / weight.sum(axis=1), 0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weighed(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return unit(np.log1p(counts, dtype=np.float32) * rarity)


def main_directions(rows: np.ndarray, wanted: int, rounds: int = 6) -> np.ndarray:
    """The directions in which ``rows`` differ most from zero, by repeated projection."""
    found = np.random.default_rng(5).normal(size=(rows.shape[1], wanted)).astype(np.float32)
    for _ in range(rounds):
        found, _ = np.linalg.qr(rows.T @ (rows @ found))
    return found


def rarities(docs: DataFrame) -> np.ndarray:
    """How few of all documents hold each term, as a weight."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents = np.zeros(SHAPES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                holding += terms(text) > 0
                documents += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(SHAPES + 2)), pa.array([*holding, documents])], ["term", "n"])

    counted = docs.select(utf8("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(SHAPES + 2)
    for row in counted.collect():
        found[row.term] = row.n
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame) -> Voters:
    """Learns from the rows of ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

    A document labelled more than once has the mean of its labels.  Term weights cover
    every document, whether labelled or not.
    """
    smallest = lambda rows: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(VOTERS)
    asked = labels.where("doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label is not null")
    labelled = smallest(docs.select("doc_id", "text").join(F.broadcast(smallest(asked)), "doc_id"))
    found = labelled.select("label", arrow_function(held_terms, f"struct<{HELD}>")(utf8("text")).alias("held")).select("label", "held.*").toArrow()
    rows, rarity = np.zeros((len(found), SHAPES + 1), np.float32), rarities(docs)
    for row, term, n in zip(rows, found["term"], found["n"]):
        row[term.values.to_numpy()] = n.values.to_numpy()
    for at in range(0, len(rows), BLOCK):
        rows[at : at + BLOCK] = weighed(rows[at : at + BLOCK], rarity)
    directions = main_directions(rows, DIRECTIONS)
    return Voters(rarity, directions, unit(rows @ directions), found["label"].to_numpy().astype(np.float32))


def score(text: str, voters: Voters) -> Column:
    """How likely a text column is good, from 0 to 1.  NULL counts as the empty text."""

    def vote(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for at in range(0, len(texts), BLOCK):
            found.append(voters.votes(np.stack([terms(t) for t in texts[at : at + BLOCK].to_pylist()])))
        return pa.array(np.concatenate(found), pa.float64())

    return arrow_function(vote, "double")(utf8(text))


def document_votes(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document; a third of them, by checksum of the id, is held out and has no vote."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, tables, "documents").select("doc_id", "text")
    voters = fit(docs, table(spark, tables, "labels").where(~held_out))
    rated = docs.select("doc_id", held_out.alias("held_out"), score("text", voters).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
