"""Neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelterspark.llm import neighbours


def exact(ids, x, queries):
    for q in queries:
        scores = (x * x[ids == q][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        yield q, [(int(ids[i]), scores[i]) for i in order]


def test_recall_with_several_parts(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    x[rng.choice(6000, 900, replace=False)] = x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q, expected in exact(np.arange(6000), x, range(0, 6000, 50)):
        assert len(found[q]) == 20
        assert found[q] == sorted(found[q], key=lambda p: (-p[1], p[0]))
        hits += len({v for v, _ in found[q]} & {v for v, _ in expected})
    assert hits >= 0.9 * 20 * 120


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    good = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 1.0], [-1.0, 0.5]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)] + [(2, good[2], "x"), (None, good[0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string")
    found = neighbours.nearest(table, F.lit(True)).orderBy("query_id", "rank").collect()
    expected = [(q, n + 1, *pair) for q, pairs in exact(np.arange(5), np.array(good), range(5)) for n, pair in enumerate(pairs)]
    assert [tuple(r) for r in found] == expected
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_larger_tables_search_a_smaller_share():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 24))[rng.integers(0, 200, 6000)] + 0.5 * rng.normal(size=(6000, 24))
    searched = []
    for n, parts in ((1500, 16), (6000, 64)):
        router = neighbours.fit_router(x[:n], parts)
        order = router.order(x[:n])
        held = np.bincount(order[:, 0], minlength=parts)
        searched.append(held[order[:, : router.probes]].sum(axis=1).mean() / n)
    assert searched[1] < 0.8 * searched[0]


def test_small_parts_still_fill_all_places(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(5, 8))[rng.integers(0, 5, 150)] + 0.05 * rng.normal(size=(150, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(150), 20)
