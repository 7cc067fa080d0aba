"""Nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into balanced parts with few edges between
them, and a small classifier learns which part a vector belongs to.  It places
every vector in its most probable part, and sends each query to several.  Inside
those parts all vectors are compared exactly.

Larger tables get more parts, so a query searches a smaller share of them.  Parts
that lie close together share a shelf, and a query gets one list of candidates
from each shelf, however many of its parts it searches.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import arrow_function, table

NEAREST = 20
# The partitions are learned from at most this many vectors; all are indexed.
SAMPLE = 8192
# A part for every so many vectors, within bounds: the sample needs 32 vectors to learn a part.
ROWS_A_PART = 400
FEWEST_PARTS, MOST_PARTS = 16, SAMPLE // 32
# Their number is fixed, so that a query's partial results do not grow with the table.
SHELVES = 16
GRAPH_NEIGHBOURS = 16
# Queries go to as many parts as find this share of neighbours in the sample.
SAMPLE_RECALL = 0.94
# Rows and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000
# Pairs whose exact scores are taken at once.
BLOCK_PAIRS = 1 << 16


@dataclass
class Router:
    """A classifier with one hidden layer over the parts, and how many of them to probe."""

    weights: list[np.ndarray]
    probes: int = 1

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def order(self, x: np.ndarray) -> np.ndarray:
        """All parts, most probable first; ties go to the smaller number."""
        return np.argsort(-(self.hidden(x) @ self.weights[2] + self.weights[3]), axis=1, kind="stable")


def sample_graph(x: np.ndarray, neighbours: int) -> np.ndarray:
    """Each row's neighbours by inner product, without itself."""
    found = []
    for at in range(0, len(x), 128):
        scores = x[at : at + 128] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argsort(-scores, axis=1, kind="stable")[:, :neighbours])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """A part for every node, with few edges cut and no part over a tenth too large.

    Starts from slices along random directions; then nodes move to where most of
    their neighbours are, those with the largest gain first, while there is room.
    """
    rng = np.random.default_rng(7)
    label = np.zeros(len(x), np.int64)
    groups = [(np.arange(len(x)), parts)]
    while groups:
        members, count = groups.pop()
        if count == 1:
            continue
        line = x[members] @ (x[rng.choice(members)] - x[rng.choice(members)])
        members, left = members[np.argsort(line, kind="stable")], count // 2
        cut = len(members) * left // count
        label[members[cut:]] += left
        groups += [(members[:cut], left), (members[cut:], count - left)]
    nodes = np.repeat(np.arange(len(x)), graph.shape[1])
    room = math.ceil(1.1 * len(x) / parts) - np.bincount(label, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (nodes, label[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), label[nodes]), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), wish] - votes[np.arange(len(x)), label]
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if room[wish[node]] > 0:
                room[wish[node]] -= 1
                room[label[node]] += 1
                label[node] = wish[node]
    return label


def train_router(x: np.ndarray, target: np.ndarray, width: int = 128, epochs: int = 30) -> Router:
    """Fits the classifier to each vector's share of neighbours in every part, by Adam."""
    rng = np.random.default_rng(11)
    shapes = [(x.shape[1], width), (width,), (width, target.shape[1]), (target.shape[1],)]
    router = Router([rng.normal(0, 1 / math.sqrt(s[0]), s) if len(s) > 1 else np.zeros(s) for s in shapes])
    mean, square, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows, step = order[at : at + 128], step + 1
            hidden = router.hidden(x[rows])
            logits = hidden @ router.weights[2] + router.weights[3]
            share = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (share / share.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = error @ router.weights[2].T * (1 - hidden**2)
            for i, g in enumerate([x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.001 * (g * g - square[i])
                fair = mean[i] / (1 - 0.9**step), square[i] / (1 - 0.999**step)
                router.weights[i] -= 0.003 * fair[0] / (np.sqrt(fair[1]) + 1e-8)
    return router


def fit_router(x: np.ndarray, parts: int) -> Router:
    """Learns the parts from a sample of vectors, and how many a query has to probe."""
    parts = max(1, min(parts, len(x) // 32))
    if parts == 1:
        return Router([np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    scale = 1 / max(1e-12, float(np.abs(x).max()))
    x = x * scale
    graph = sample_graph(x, GRAPH_NEIGHBOURS)
    label = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.arange(len(x)), label), 1)
    np.add.at(target, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph.ravel()]), 1)
    router = train_router(x, target / target.sum(axis=1, keepdims=True))
    order = router.order(x)
    place = np.argsort(order, axis=1)  # how early each part is probed
    needed = np.sort(place[np.repeat(np.arange(len(x)), graph.shape[1]), order[graph.ravel(), 0]])
    router.probes = int(needed[int(SAMPLE_RECALL * (len(needed) - 1))]) + 1
    router.weights[0] = router.weights[0] * scale
    return router


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def usable(vector: str) -> Column:
    """Vectors that are not empty, hold only finite numbers and are not all zero."""
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _without_spare_copies(x: np.ndarray) -> np.ndarray:
    """Which rows to compare: of equal vectors the first ``NEAREST + 1``.

    Rows come in the order of their ids, and equal scores are ranked by id, so the others never
    reach a list, not even that of one of the first.
    """
    rows = np.ascontiguousarray(x).view(np.dtype((np.void, x.dtype.itemsize * x.shape[1]))).ravel()
    copy = np.unique(rows, return_inverse=True)[1]
    order = np.argsort(copy, kind="stable")
    first = np.searchsorted(copy[order], copy[order])
    return np.sort(order[np.arange(len(x)) - first <= NEAREST])


def _compare(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The nearest rows of one block for every query among the parts that it searches, exactly."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(queries) or not len(rows):
        return schema.empty_table()
    ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    x = matrix(rows["vector"].combine_chunks())[first]
    kept = _without_spare_copies(x)
    part = rows["part"].to_numpy()[first][kept]
    order = np.argsort(part, kind="stable")
    ids, x, part = ids[kept][order], x[kept][order], part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    spans = {part[at]: (at, end) for at, end in zip(starts, [*starts[1:], len(part)])}
    query_ids, q = queries["query_id"].to_numpy(), matrix(queries["vector"].combine_chunks())
    # Ties survive the first selection; their sums are then taken in one fixed order.
    slack = 1e-9 * np.linalg.norm(q, axis=1, keepdims=True) * np.linalg.norm(x, axis=1).max()
    parts = queries["parts"].combine_chunks()
    asked, asking = parts.flatten().to_numpy(), np.repeat(np.arange(len(q)), parts.value_lengths().to_numpy())
    found = []
    for at in range(0, len(q), 256):
        here = (asking >= at) & (asking < at + 256)
        near = []
        for number in np.intersect1d(asked[here], part):
            who, (start, end) = asking[here & (asked == number)], spans[number]
            rough = q[who] @ x[start:end].T
            # One more than asked for, as the query itself may be among them.
            k = min(NEAREST + 1, end - start)
            who_near, row = np.nonzero(rough >= np.partition(rough, -k, axis=1)[:, [-k]] - slack[who])
            near.append((who[who_near], row + start))
        if not near:
            continue
        who, row = (np.concatenate(side) for side in zip(*near))
        others = ids[row] != query_ids[who]
        who, row = who[others], row[others]
        pieces = [slice(i, i + BLOCK_PAIRS) for i in range(0, len(who), BLOCK_PAIRS)]
        exact = np.concatenate([np.zeros(0), *((x[row[piece]] * q[who[piece]]).sum(axis=1) for piece in pieces)])
        order = np.lexsort((ids[row], -exact, who))
        who, row, exact = who[order], row[order], exact[order]
        best = np.arange(len(who)) - np.searchsorted(who, who) < NEAREST
        found.append((query_ids[who[best]], ids[row[best]], exact[best]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema) if found else schema.empty_table()


def nearest(vectors: DataFrame, is_query: Column) -> DataFrame:
    """The 20 nearest vectors of every query: query_id, rank, vec_id and score.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among them.  Rows without an id, and vectors that are NULL, zero, not finite or of
    another length than most, take no part.  A repeated ``vec_id`` counts once.
    Equal scores are ranked by ``vec_id``.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable("vector"))
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas().vector
    length = Counter(map(len, sample)).most_common(1)[0][0] if len(sample) else 1
    rows = rows.where(F.size("vector") == length)
    x = np.array([v for v in sample if len(v) == length], np.float64).reshape(-1, length)
    router = fit_router(x, min(MOST_PARTS, max(FEWEST_PARTS, rows.count() // ROWS_A_PART)))
    parts = router.weights[3].size
    # Neighbouring numbers belong to parts that lie close together.
    shelf_of = np.arange(parts) * SHELVES // parts

    place = arrow_function(lambda data: pa.array(router.order(matrix(data))[:, 0]), "long")
    shelf = F.floor(F.col("part") * SHELVES / parts).cast("int")
    indexed = rows.select("vec_id", "vector", place("vector").alias("part")).withColumn("shelf", shelf)
    held = np.zeros(parts, np.int64)
    for row in indexed.groupBy("part").agg(F.count_distinct("vec_id").alias("n")).collect():
        held[row.part] = row.n

    def route(data: pa.Array) -> pa.Array:
        """For every shelf the parts to search: the most probable, and as many more as it takes to fill all places."""
        order = router.order(matrix(data))
        enough = (np.cumsum(held[order], axis=1) <= NEAREST).sum(axis=1) + 1
        chosen = [np.sort(found[:n]) for found, n in zip(order, np.maximum(enough, router.probes))]
        return pa.array([np.split(c, np.searchsorted(shelf_of[c], np.arange(1, SHELVES))) for c in chosen], pa.list_(pa.list_(pa.int64())))

    routed = rows.where("is_query").withColumn("shelves", arrow_function(route, "array<array<long>>")("vector"))
    asked = routed.select(F.col("vec_id").alias("query_id"), "vector", F.posexplode("shelves").alias("shelf", "parts")).where(F.size("parts") > 0)

    def blocks(side: DataFrame, size: int) -> Column:
        counts = {r.shelf: math.ceil(r["count"] / size) for r in side.groupBy("shelf").count().collect()}
        return F.coalesce(F.create_map(*(F.lit(v) for pair in counts.items() for v in pair))[F.col("shelf")] if counts else F.lit(1), F.lit(1))

    # A shelf of any size is compared in blocks, each row block with each query block.
    row_blocks, query_blocks = blocks(indexed, BLOCK_ROWS), blocks(asked, BLOCK_QUERIES)
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    indexed = indexed.withColumn("row_block", F.pmod(F.hash("vec_id"), row_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", F.pmod(F.hash("query_id"), query_blocks)).withColumn("row_block", every(row_blocks))
    keys = ("shelf", "row_block", "query_block")
    found = asked.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(_compare, "query_id long, vec_id long, score double")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
    return best.where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
