"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterspark.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least")
    return (
        moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
        .unionByName(least.select("node", F.col("least").alias("root")))
        .distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not itself the smallest of its component.

    ``links`` has the columns ``node`` and ``root`` with ``node > root``.  Each
    round halves the distance to the root, and its links are stored in the
    shared folder.  No node's links are gathered in one row, and joins on a
    node with very many links can be split.
    """
    links = stored(links.distinct(), "links")
    before = _signature(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links
