"""Language-model scores of documents, beside a plain word model.

The corpus is counted once: every word for the word model, and the subwords of its
distinct words for the vocabulary of the attention model.  That model then learns
from every subword of every training document, in as many tasks as a shuffle has,
whose weights are averaged.  Last, every document is scored whole.

The attention model spells words out.  As most running text repeats well-known
words, each known word keeps its share of the corpus less a discount, and the
spelling shares out what the discounts leave.  A spelled word counts with the chance
that it ends where it does, so all words and the end share one distribution.

Texts also repeat their own words.  After ``t`` words, a text's own counts stand for
``t / (t + COPIED)`` of the probability, and the model for the rest.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm import attention
from shelterspark.llm.common import arrow_function, stored, table, utf8
from shelterspark.llm.subwords import LETTERS, SubwordEncoder
from shelterspark.llm.token_counts import read_definition

LETTERS_ONLY = re.compile(f" [{LETTERS}]+").fullmatch
# Counts of this many words travel with the tasks; the others are joined.
FREQUENT = 1 << 17
TRAIN_BATCH, RATE = 16, 0.1
# How many words of a text weigh as much as the model.
COPIED = 1600
# Words that a task counts before it passes them on, which bounds its memory.
DISTINCT = 1 << 18
# Weights are averaged in parts of this many numbers, each over all trainers.
PART = 4096
SUBWORDS = 50_257
END_WORD, END_ID = b" ", np.array([SUBWORDS - 1], np.uint32).tobytes()
# How byte-level vocabularies write a space.
SPACE = "\u0120"
# Fills up the last window of a text.
PADDING = -1


class WordIds(dict):
    """The subword ids of words after a space, remembered for the words seen lately."""

    LIMIT = 1 << 19

    def __init__(self, definition: str):
        super().__init__()
        self.encoder = SubwordEncoder(definition)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        # A word of letters is one piece, which needs no splitting.
        text = " " + word.decode()
        plain = self.encoder.fast is not None and LETTERS_ONLY(text)
        ids = self[word] = array("I", self.encoder.fast.encode_ordinary(text)).tobytes() if plain else self.encoder.encode(text)
        return ids

    def text(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text with its end, and how many each word has."""
        parts = [*map(self.__getitem__, words), END_ID]
        return np.frombuffer(b"".join(parts), np.uint32).astype(np.int64), np.fromiter(map(len, parts), np.int64) // 4


class FrequentCounts(dict):
    """How often words occur in the corpus, 0 for all but the frequent ones."""

    LIMIT = 1 << 19

    def __init__(self, counts: dict[int, int]):
        super().__init__()
        self.counts = counts

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        n = self[word] = self.counts.get(word_key(word), 0)
        return n

    def text(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, [*words, END_WORD]), np.int64, len(words) + 1)


def word_key(word: bytes) -> int:
    key = xxhash.xxh64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def repeats(words: list[bytes]) -> np.ndarray:
    """How often each word stands earlier in its text; last the end, which never does."""
    times = defaultdict(count)
    return np.array([*(next(times[word]) for word in words), 0])


def word_openers(definition: str) -> np.ndarray:
    """Which subwords may open a word, those that begin with its one space, or are the end."""
    opens = np.zeros(SUBWORDS, bool)
    for subword, number in json.loads(definition)["model"]["vocab"].items():
        opens[number] = subword.rfind(SPACE) == 0
    opens[SUBWORDS - 1] = True
    return opens


def spelled(subwords: np.ndarray, opening: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The log-probability of each word, and last of the end, from those of their subwords.

    A word is complete only where another one opens.  So its subwords count together with
    that chance behind it, given that the place before it opened a word as well.
    """
    first = np.cumsum(lengths) - lengths
    words = np.add.reduceat(subwords, first) - opening[first]
    words[:-1] += opening[first[1:]]
    return words


def corpus_counts(training: DataFrame, definition: str) -> DataFrame:
    """How often each word key (``subword`` false) occurs in ``text``, and each subword id (true) in its distinct words.

    A task adds up ``DISTINCT`` words at a time, and counts the subwords of each of them once.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words = WordIds(definition), Counter()

        def rows(subword: bool, keys: list[int], n: list[int]) -> pa.RecordBatch:
            columns = [pa.array([subword] * len(keys), pa.bool_()), pa.array(keys, pa.int64()), pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["subword", "key", "n"])

        def added_up() -> Iterator[pa.RecordBatch]:
            yield rows(False, list(map(word_key, words)), list(words.values()))
            found, n = np.unique(ids.text([w for w in words if w != END_WORD])[0], return_counts=True)
            yield rows(True, found.tolist(), n.tolist())
            words.clear()

        for batch in batches:
            for data in batch.column(0).to_pylist():
                words.update(data.lower().split())
                words[END_WORD] += 1
                if len(words) >= DISTINCT:
                    yield from added_up()
        if words:
            yield from added_up()

    counts = training.select(utf8("text").alias("text")).mapInArrow(add_up, "subword boolean, key long, n long")
    return counts.groupBy("subword", "key").agg(F.sum("n").alias("n"))


def train(training: DataFrame, vocabulary: attention.Vocabulary, definition: str) -> list[np.ndarray]:
    """The attention model, fitted to every text from its first subword to its end.

    Texts are cut into consecutive windows, of which the last is filled up.
    """
    size = attention.CONTEXT

    def cut(texts: pa.Array) -> pa.Array:
        ids, rows = WordIds(definition), []
        for data in texts.to_pylist():
            found, _ = ids.text(data.lower().split())
            rows.append(np.full(-(-len(found) // size) * size, PADDING, np.int32))
            rows[-1][: len(found)] = found
        return pa.array(rows, pa.list_(pa.int32()))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng = attention.new_model(vocabulary), np.random.default_rng(13)
        speed, seen = [np.zeros(s, np.float32) for s in attention.SHAPES], 0
        for batch in batches:
            wanted = batch.column(0).flatten().to_numpy()
            # What stands before a text is the end of another, filled up or not, and the end also opens texts.
            before = np.roll(wanted, 1)
            before[before == PADDING] = SUBWORDS - 1
            wanted, before = wanted.reshape(-1, size), before.reshape(-1, size)
            order = rng.permutation(len(wanted))
            for at in range(0, len(order), TRAIN_BATCH):
                part = order[at : at + TRAIN_BATCH]
                attention.train_step(model, speed, vocabulary.unit[before[part]], vocabulary.cls[wanted[part]], wanted[part] != PADDING, RATE)
            seen += len(wanted)
        if seen:
            flat = np.concatenate([w.ravel() for w in model])
            parts = [flat[at : at + PART].tobytes() for at in range(0, len(flat), PART)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts))), pa.array([seen] * len(parts)), pa.array(parts)], ["part", "seen", "weights"]
            )

    def add(parts: pa.Table) -> pa.Table:
        seen = parts["seen"].to_numpy()
        mean = sum(n / seen.sum() * np.frombuffer(w.as_py(), np.float32) for n, w in zip(seen, parts["weights"]))
        return pa.table({"part": parts["part"][:1], "weights": pa.array([mean.astype(np.float32).tobytes()])})

    trainers = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = training.select(arrow_function(cut, "array<int>")(utf8("text")).alias("ids")).repartition(trainers)
    fitted = windows.mapInArrow(fit, "part long, seen long, weights binary").groupBy("part").applyInArrow(add, "part long, weights binary")
    parts = [row.weights for row in sorted(fitted.collect(), key=lambda row: row.part)]
    if not parts:
        return attention.new_model(vocabulary)
    sizes = [int(np.prod(shape)) for shape in attention.SHAPES]
    flat = np.split(np.frombuffer(b"".join(parts), np.float32), np.cumsum(sizes)[:-1])
    return [w.reshape(shape) for w, shape in zip(flat, attention.SHAPES)]


def scores(
    text: str, model: list, vocabulary: attention.Vocabulary, frequent: dict[int, int], tokens: int, discount: float, left: float, definition: str
) -> Column:
    """The score of a text column, its number of tokens, and what is known of its frequent words.

    Other words count as unseen here; ``rare`` lists them with the log-probability of each.
    ``left`` is the share of the corpus that discounts leave to spelling.
    """

    def work(texts: pa.Array) -> pa.Array:
        ids, known, rows = WordIds(definition), FrequentCounts(frequent), []
        for data in texts.to_pylist():
            words = data.lower().split()
            subwords, lengths = ids.text(words)
            found = np.log(left) + spelled(*attention.log_chances(model, vocabulary, subwords), lengths)
            with np.errstate(divide="ignore"):
                found = np.logaddexp(found, np.log(repeats(words) / COPIED))
            counts = known.text(words)
            hit = counts > 0
            rare = np.flatnonzero(~hit)
            words.append(END_WORD)
            rows.append((
                (found[~hit].sum() + np.logaddexp(found[hit], np.log((counts[hit] - discount) / max(1, tokens))).sum()
                 - np.log1p(np.arange(len(words)) / COPIED).sum()) / np.log(10),
                len(words),
                int(hit.sum()),
                np.log10(counts[hit] + 1).sum(),
                [word_key(words[i]) for i in rare],
                found[rare],
            ))
        names = ["score", "n_tokens", "n_frequent", "frequent_base", "rare", "rare_spelled"]
        kinds = [pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kind = "struct<score:double,n_tokens:long,n_frequent:long,frequent_base:double,rare:array<long>,rare_spelled:array<double>>"
    return arrow_function(work, kind)(utf8(text))


def scored(docs: DataFrame, held_out: Column, tokenizer_path: str) -> DataFrame:
    """Every row of ``docs`` with its scores under both models.

    Both learn from the rows where ``held_out`` is false.  Texts are lower-cased and end with one
    token of their own, so NULL and empty texts have one token.  Without
    training rows the word model gives every token the probability 1.  Repeated rows count as often as
    they occur.  ``tokenizer_path`` names a byte-level vocabulary of 50,257 subwords.
    """
    definition = read_definition(tokenizer_path)
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = rows.where(~F.col("held_out")).select("doc_id", "text")
    counts = stored(corpus_counts(training, definition), "corpus-counts")
    subwords, found = np.zeros(SUBWORDS), counts.where("subword").toPandas()
    subwords[found.key] = found.n
    vocabulary = attention.Vocabulary(subwords, word_openers(definition))
    words = counts.where("not subword").select("key", "n")
    total = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct"),
        F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"),
    ).first()
    # The usual estimate of how much a word's count overstates it.
    discount = (total.once + 1) / (total.once + 2 * total.twice + 2)
    left = discount * total.distinct / total.tokens if total.tokens else 1.0
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas()
    frequent = dict(zip(top.key.tolist(), top.n.tolist()))
    model = train(training, vocabulary, definition)

    score = scores("text", model, vocabulary, frequent, total.tokens, discount, left, definition)
    each = rows.select("doc_id", "held_out", score.alias("s"))
    each = stored(each.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "s.*"), "scores")
    rare = each.select("row", F.explode(F.arrays_zip("rare", "rare_spelled")).alias("w")).select("row", F.col("w.rare").alias("key"), "w.rare_spelled")
    # What a word's own share adds to the log-probability of spelling it.
    spelled, share = F.col("rare_spelled"), F.log((F.col("n") - discount) / max(1, total.tokens))
    gain = F.greatest(spelled, share) + F.log1p(F.exp(-F.abs(spelled - share))) - spelled
    rare = rare.join(words, "key").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"), F.sum(gain / np.log(10).item()).alias("rare_gain")
    )
    norm = float(np.log10(total.tokens + total.distinct + 1))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return each.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + zero("n_rare")).alias("n_known"),
        F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_base") + zero("rare_base") - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + zero("rare_gain")).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document; a seventh of them, by checksum of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return scored(table(spark, tables, "documents"), held_out, path)
