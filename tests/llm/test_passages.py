"""Repeated passages against a search of all windows."""

from __future__ import annotations

import random

from shelterspark.llm import passages


def plain_removal(rows):
    """Kept words per row, by looking every window up in all rows."""
    places = {}
    split = [(r.doc_id, (r.text or "").encode().split()) for r in rows]
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    for n, (doc_id, words) in enumerate(split):
        for i in range(len(words) - 19):
            places.setdefault(tuple(words[i : i + 20]), []).append((order(doc_id), n, i))
    first_doc = {w: min(p)[0] for w, p in places.items()}
    first_here = {}
    for w, found in places.items():
        for _, n, i in found:
            first_here[w, n] = min(i, first_here.get((w, n), i))
    for n, (doc_id, words) in enumerate(split):
        gone = set()
        for i in range(len(words) - 19):
            w = tuple(words[i : i + 20])
            if first_doc[w] < order(doc_id) or first_here[w, n] < i:
                gone.update(range(i, i + 20))
        yield doc_id, len(words), len(gone), b" ".join(x for i, x in enumerate(words) if i not in gone).decode()


def check(docs, bucket_bytes):
    found = passages.without_repeated_passages(docs, bucket_bytes).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(plain_removal(docs.collect()), key=key)


def test_every_pair_of_positions_meets_on_the_cover():
    for i in range(passages.PERIOD):
        for j in range(passages.PERIOD):
            assert any((i + d) % 13 in passages.COVER and (j + d) % 13 in passages.COVER for d in range(passages.PERIOD))


def test_odd_documents(odd_documents):
    check(odd_documents, 1 << 20)
    check(odd_documents, 2_000)


def test_passages_at_any_offset(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(4000)}"
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    rows = []
    for doc_id in rng.sample(range(1000), 90):
        words = []
        for _ in range(rng.randrange(4)):
            words += [word() for _ in range(rng.randrange(30))] + rng.choice(shared)
        rows.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs, 1 << 20)
    check(docs, 3_000)


def test_no_documents(no_documents):
    assert passages.without_repeated_passages(no_documents).count() == 0
