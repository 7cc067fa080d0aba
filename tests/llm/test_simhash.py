"""Fingerprints bit by bit, and components against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from shelterspark.llm import simhash
from shelterspark.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_fingerprints(odd_documents):
    for row in simhash.near_duplicates(odd_documents.where("length(text) < 2000 or text is null")).join(
        odd_documents.select("doc_id", "text").distinct(), "doc_id"
    ).collect():
        assert row.fingerprint % (1 << 64) == plain_fingerprint(row.text)


def test_long_text_is_counted_in_blocks():
    text = " ".join(f"w{i % 9000}" for i in range(simhash.BLOCK * 2 + 50))
    assert simhash.simhash(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_components_match_all_pairs(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    close = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2
    roots = plain_components([(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if close(a.fingerprint, b.fingerprint)])
    for i, row in enumerate(rows):
        members = [rows[j].doc_id for j, r in roots.items() if r == roots[i] and rows[j].doc_id is not None]
        assert row.component_id == min(members)


def test_near_links_reach_whatever_all_pairs_reach(spark):
    rng = random.Random(5)
    numbers = {0, -1}
    for _ in range(15):
        chain = rng.getrandbits(64)
        for _ in range(12):
            numbers.add(chain - (1 << 64) if chain >> 63 else chain)
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                chain ^= 1 << bit
    links = simhash.near_links(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    near = [(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    expected = {n: r for n, r in plain_components(near).items() if n != r}
    assert found == expected


def test_components_of_long_chains_and_hubs(spark):
    links = [(i + 1, i) for i in range(200)] + [(i, 500) for i in range(501, 700)] + [(700, 699)]
    found = connected_components(spark.createDataFrame(links + links[:9], "node long, root long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in plain_components(links).items() if n != r}


def test_odd_distance_is_refused_and_empty_input_is_empty(no_documents):
    with pytest.raises(ValueError):
        simhash.near_duplicates(no_documents, max_bits=3)
    assert simhash.near_duplicates(no_documents).count() == 0
