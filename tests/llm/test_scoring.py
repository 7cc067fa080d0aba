"""The attention model against sums over all continuations, and word scores against plain counts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterspark.llm import attention, scoring


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return attention.Vocabulary(np.random.default_rng(0).integers(0, 500, 5000).astype(float))


@pytest.fixture(scope="module")
def model(vocabulary):
    rng = np.random.default_rng(1)
    return [w + rng.normal(0, 0.5, w.shape).astype(np.float32) for w in attention.new_model(vocabulary)]


@pytest.mark.parametrize("length", [0, 1, 15, 16, 40])
def test_probabilities_of_all_next_ids_sum_to_one(model, vocabulary, length):
    ids = np.random.default_rng(length).integers(0, 5000, length + 2)
    total = 0.0
    for following in range(5000):
        ids[length] = following
        total += np.exp(attention.log_probabilities(model, vocabulary, ids)[length])
    assert total == pytest.approx(1, abs=1e-4)


def test_all_next_words_and_the_end_share_one_distribution():
    opens = np.array([True, True, False, False, True])
    vocabulary = attention.Vocabulary(np.array([400.0, 300.0, 60.0, 40.0, 100.0]), opens)
    model = attention.new_model(vocabulary)
    model[5][5:] = -50  # classes without subwords
    for before in ([], [0], [1, 2, 3], [0, 1, 1]):
        total, words = 0.0, [[]]
        for length in range(6):
            for word in words:
                ids = np.array([*before, *word, 4])
                lengths = np.array([len(part) for part in (before, word, [4]) if part])
                total += np.exp(scoring.spelled(*attention.log_chances(model, vocabulary, ids), lengths)[int(bool(before))])
            words = [[*word, i] for word in words for i in (range(5) if word else (0, 1)) if word == [] or i in (2, 3)]
        assert total == pytest.approx(1, abs=0.01)


def test_ids_are_scored_once_with_their_own_past(model, vocabulary):
    ids = np.random.default_rng(3).integers(0, 5000, 70)
    query, key, value, direct, out, bias, distance = [w.astype(np.float64) for w in model]
    units = vocabulary.unit[np.concatenate([ids[-1:], ids[:-1]])]
    expected = []
    for i, wanted in enumerate(ids):
        start = max(0, i // 16 * 16 - 16)
        past = np.arange(start, i + 1)
        weights = attention.softmax(key[units[past]] @ query[units[i]] / 4 + distance[i - past])
        logits = (weights @ value[units[past]] + direct[units[i]]) @ out + bias
        expected.append(np.log(attention.softmax(logits)[vocabulary.cls[wanted]]) + vocabulary.within[wanted])
    assert attention.log_probabilities(model, vocabulary, ids) == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_gradients_lower_the_loss(vocabulary):
    model = attention.new_model(vocabulary)
    speed = [np.zeros(s, np.float32) for s in attention.SHAPES]
    ids = np.tile(np.flatnonzero(vocabulary.unit < 11), 60)
    before = attention.log_probabilities(model, vocabulary, ids).sum()
    windows = np.lib.stride_tricks.sliding_window_view(ids, attention.CONTEXT + 1)[:64]
    for _ in range(60):
        attention.train_step(model, speed, vocabulary.unit[windows[:, :-1]], vocabulary.cls[windows[:, 1:]], np.ones((64, attention.CONTEXT), bool), 0.1)
    assert attention.log_probabilities(model, vocabulary, ids).sum() > 0.6 * before


def test_every_subword_of_long_and_short_texts_is_learnt(spark):
    definition, vocabulary = scoring.read_definition(path()), attention.Vocabulary(np.ones(scoring.SUBWORDS))
    long, short = b" ".join(b"%d" % i for i in range(1500)).split(), b"the heron watches the otter".split()
    docs = spark.createDataFrame([(i, b" ".join(words).decode()) for i, words in enumerate([long, short])], "doc_id long, text string")
    model, untaught = scoring.train(docs, vocabulary, definition), attention.new_model(vocabulary)
    ids = np.concatenate([scoring.WordIds(definition).text(words)[0] for words in (long, short)])
    assert (model[3] != untaught[3]).any(axis=1)[vocabulary.unit[ids]].all()


def test_words_that_recur_are_learnt_too(spark):
    docs = spark.createDataFrame([(i, "the heron watches the otter") for i in range(200)], "doc_id long, text string")
    definition, vocabulary = scoring.read_definition(path()), attention.Vocabulary(np.ones(scoring.SUBWORDS))
    ids = scoring.WordIds(definition).text(b"the heron watches the otter".split())[0]
    taught, untaught = (
        attention.log_probabilities(m, vocabulary, ids).sum()
        for m in (scoring.train(docs, vocabulary, definition), attention.new_model(vocabulary))
    )
    assert taught > untaught + 1


def test_word_scores_and_held_out_gain(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 40)
    rng = random.Random(2)
    nouns, verbs = ["heron", "otter", "badger", "magpie"], ["watches", "follows", "avoids"]
    prose = [(i, " ".join(f"The {rng.choice(nouns)} {rng.choice(verbs)} the {rng.choice(nouns)} ." for _ in range(40))) for i in range(100, 400)]
    docs = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(prose, "doc_id long, text string"))
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = scoring.scored(docs, held_out, path()).collect()
    rows = docs.collect()
    assert len(found) == len(rows)
    tokens = lambda text: [*(text or "").encode().lower().split(), b" "]
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 5 for t in tokens(r.text))
    norm = math.log10(counts.total() + len(counts) + 1)
    expected = sorted(
        (len(tokens(r.text)), sum(counts[t] > 0 for t in tokens(r.text)), round(sum(math.log10(counts[t] + 1) - norm for t in tokens(r.text)), 4))
        for r in rows
    )
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert {r.train_tokens for r in found} == {counts.total()}
    fresh = [r for r in found if r.held_out and r.doc_id >= 100]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh)


def test_repeated_words_are_copied_from_their_text(spark):
    texts = ["quokka", "quokka quokka", "quokka wombat", "wombat"]
    docs = spark.createDataFrame(list(enumerate([*texts, "the heron watches the otter"])), "doc_id long, text string")
    score = {r.doc_id: r.score for r in scoring.scored(docs, F.col("doc_id") < 4, path()).collect()}
    assert scoring.repeats(b"a b a a b".split()).tolist() == [0, 0, 1, 2, 1, 0]
    # A second occurrence has one part in COPIED + 1 at least; the end after it costs a little more.
    assert score[1] - score[0] > -math.log10(1.01 * scoring.COPIED)
    assert score[2] - score[3] < score[1] - score[0]


def test_no_documents(no_documents):
    assert scoring.scored(no_documents, F.lit(False), path()).count() == 0
