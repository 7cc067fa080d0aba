"""The manifest against a tree built plainly in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shelterspark.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top of a tree, and for each leaf its siblings and its position among them, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i - i % 16 : i - i % 16 + 16]
            path.append((run[: i % 16], run[i % 16 + 1 :]))
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def plain_audit(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id, plain_leaf(r, r.text))):
        trees.setdefault(row.source, []).append(row)
    tops = {source: plain_tree([plain_leaf(r, r.text) for r in found]) for source, found in trees.items()}
    root, upper = plain_tree([top for top, _ in tops.values()])
    for (source, found), above in zip(trees.items(), upper):
        subroot, paths = tops[source]
        for row, path in zip(found, paths):
            back = plain_leaf(row, row.copy)
            for before, after in path + above:
                back = digest(*before, back, *after)
            proof = digest(*(d for before, after in path + above for d in before + after))
            yield row.doc_id, plain_leaf(row, row.text), subroot, root, proof, back, back == root


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, size string, digest string, tree string"


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1, 1], [16, 17, 1, 33], [300, 5], [1] * 40])
def test_trees_of_many_sizes(spark, sizes):
    rows = [
        (1000 * s + 7 * i, None if s == 0 else f"sé{s}", "en" if i % 3 else None, i, f"Text {i}", f"text {i}" if i % 4 == 0 else f"Text {i}", "x", "y", "z")
        for s, n in enumerate(sizes) for i in range(n)
    ]
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(4)
    found = manifest.audited(docs, "copy").collect()
    assert sorted(map(tuple, found)) == sorted(plain_audit(docs.collect()))
    assert [r.verified for r in found].count(False) == sum(i % 4 == 0 for n in sizes for i in range(n))


def test_odd_documents(odd_documents, no_documents):
    docs = odd_documents.selectExpr("*", "lower(text) as copy")
    found = manifest.audited(docs, "copy").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_audit(docs.collect())))
    assert manifest.audited(no_documents, "text").count() == 0
