"""Targets against repeated sharing, and a mix that holds what it promises."""

from __future__ import annotations

import re

import pytest

from shelterspark.llm import mixing


def shared_out(sizes, epochs=3):
    """Targets by sharing what is left, again and again, as a reader would do it by hand."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sizes)}
    targets, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while free and left > 1e-9:
        total = sum(weights[s] for s in free)
        given, left = left, 0.0
        for s in sorted(free):
            targets[s] += given * weights[s] / total
            if targets[s] >= epochs * sizes[s]:
                left += targets[s] - epochs * sizes[s]
                targets[s] = float(epochs * sizes[s])
                free.discard(s)
    return targets


@pytest.mark.parametrize("sizes", [[100, 5, 70, 3, 900], [0, 10, 0], [7], [0], [1, 1, 1000, 1, 1, 1, 4000, 2]])
def test_targets(spark, sizes):
    named = {f"s{i}": n for i, n in enumerate(sizes)}
    rows = spark.createDataFrame([(k, n) for k, n in named.items()], "source_key string, source_size long")
    found = {r.source_key: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(shared_out(named))


def test_shares_fill_every_budget(odd_documents):
    rows = mixing.with_shares(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_source = {}
    for r in rows:
        assert r.mix["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.mix.taken <= 3 * r.mix["size"]
        by_source.setdefault(r.source, []).append(r.mix)
    names = sorted(by_source, key=lambda s: (s is None, s))
    sizes = {s: sum(m["size"] for m in by_source[s]) for s in names}
    for s, target in shared_out(sizes).items() if None not in sizes else []:
        assert by_source[s][0].target == pytest.approx(target)
    for s in names:
        assert {m.source_size for m in by_source[s]} == {sizes[s]}
        assert sum(m.taken for m in by_source[s]) == round(by_source[s][0].target)


def test_the_mix_repeats_and_cuts_texts(odd_documents):
    taken = {}
    for r in mixing.with_shares(odd_documents).collect():
        taken[r.source] = taken.get(r.source, 0) + r.mix.taken
    words, cut = {}, 0
    whole = {r.text for r in odd_documents.collect()}
    mix = mixing.mixed(odd_documents)
    assert mix.columns == odd_documents.columns
    for r in mix.collect():
        words[r.source] = words.get(r.source, 0) + len(r.text.encode().split())
        cut += r.text not in whole
        assert any(t and t.startswith(r.text) for t in whole)
    assert words == {s: n for s, n in taken.items() if n}
    assert cut <= len(taken)


def test_no_documents(no_documents):
    assert mixing.with_shares(no_documents).count() == 0
    assert mixing.mixed(no_documents).count() == 0
