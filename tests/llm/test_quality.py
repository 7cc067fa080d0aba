"""Text measures against a plain count, and what the likelihood ratio prefers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from shelterspark.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_match_a_plain_count(odd_documents):
    rated = quality.with_verdict(odd_documents, np.zeros(quality.FEATURES)).select("text", "quality.*").collect()
    assert len(rated) == odd_documents.count()
    for row in rated:
        expected = plain_measures(row.text)
        assert tuple(row[1:6]) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert row.kept == (not row.base_failed)


@pytest.mark.parametrize("labelled", [20, 4])
def test_scores_prefer_text_like_the_trusted_one(spark, labelled):
    good = " ".join(f"good{i % 70} calm{i % 50}" for i in range(60))
    bad = " ".join(f"junk{i % 70} spam{i % 50}" for i in range(60))
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, i % 2, 0) for i in range(labelled)] + [(1, 1, 0), (None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int"
    )
    ratios = quality.likelihood_ratios(docs, labels)
    kept = {r.doc_id for r in quality.with_verdict(docs, ratios).where("quality.kept").collect()}
    assert kept == {i for i in range(40) if i % 2}


def test_no_documents_and_no_labels(no_documents):
    labels = no_documents.selectExpr("doc_id", "1 as quality", "0 as toxic")
    ratios = quality.likelihood_ratios(no_documents, labels)
    assert not ratios.any()
    assert quality.with_verdict(no_documents, ratios).count() == 0
