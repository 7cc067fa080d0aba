"""Merkle manifest: one digest stands for a dataset, and a short proof for each document.

Every document is a leaf.  The leaves of a source form a tree, and the tops of these
trees form another one, whose top is the root.  At every level a window hands each
node the digests around it by fixed offsets; the first node of a run hashes the run
into its parent.  Runs are spread over all tasks, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterspark.functions.places import with_places
from shelterspark.llm.common import stored
from shelterspark.sources.layers import new_work_folder

# Consecutive nodes that share a parent.
RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(text: str = "text") -> Column:
    """The digest of a document whose text stands in the column ``text``.

    Each field is written as its length in bytes, a colon and its value, and NULL as "-".
    """
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def folded(path: Column | str, digest: Column | str) -> Column:
    """The root that follows from a leaf's ``digest`` and the siblings on its ``path``."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s.before, below, s.after), 256))


def siblings(path: str) -> Column:
    """All siblings on a path in one text, from the leaf's run up, each run from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), "")


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, from 0, and the tree's ``size``."""
    return with_places(rows, "tree", order, new_work_folder(rows.sparkSession, "ranked"))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds each node's ``run`` and the digests ``before`` and ``after`` it there, joined."""
    window = "over (partition by tree, run order by place)"
    before = [f"if(slot >= {d}, lag(digest, {d}) {window}, null)" for d in range(RUN - 1, 0, -1)]
    after = [f"if(slot + {d} < length, lead(digest, {d}) {window}, null)" for d in range(1, RUN)]
    nodes = nodes.selectExpr("*", f"place div {RUN} as run", f"place % {RUN} as slot", f"least({RUN}, size - place + place % {RUN}) as length")
    return nodes.selectExpr("*", f"concat_ws('', {', '.join(before)}) as before", f"concat_ws('', {', '.join(after)}) as after")


def with_paths(nodes: DataFrame, largest: int, above_trees: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds to each node its ``path`` and what ``above_trees`` adds to the top of its tree.

    ``largest`` is the size of the largest tree.  A tree of one node is its own top, which
    rises unchanged while others still have several nodes.
    """
    if largest <= 1:
        return above_trees(nodes)
    runs = with_siblings(nodes)
    alone = F.col("size") == 1
    parents = runs.where("slot = 0").select(
        "tree",
        F.col("run").alias("place"),
        F.ceil(F.col("size") / RUN).alias("size"),
        F.when(alone, F.col("digest")).otherwise(F.sha2(F.concat("digest", "after"), 256)).alias("digest"),
    )
    parents = with_paths(stored(parents, "parents"), -(-largest // RUN), above_trees)
    parents = parents.withColumnsRenamed({"place": "run", "path": "upper"}).drop("size", "digest")
    step = F.when(alone, F.array().cast("array<struct<before:string,after:string>>")).otherwise(F.array(F.struct("before", "after")))
    return runs.join(parents, ["tree", "run"]).withColumn("path", F.concat(step, "upper")).drop("run", "slot", "length", "before", "after", "upper")


def _under_root(tops: DataFrame) -> DataFrame:
    """Adds to the top of each source's tree its ``path`` to the root, and both digests."""
    sources = ranked(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    paths = with_paths(sources, sources.count(), lambda top: top.withColumns({"path": no_path, "root": F.col("digest")}))
    return tops.join(paths.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path", "root"), "tree")


def manifest(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """``doc_id``, ``leaf``, ``received``, ``path``, ``subroot`` and ``root`` of every document.

    ``received_text`` names a column with the text as some copy of the data has it, and
    ``received`` is that copy's leaf.  Leaves are ordered by ``doc_id`` within a source,
    NULL first; documents that share an id follow in the order of their digests.
    NULL is a source of its own, the first.  No documents give an empty result.
    """
    same = F.col(received_text).eqNullSafe(F.col("text"))
    leaves = docs.select(
        F.struct(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name")).alias("tree"),
        "doc_id",
        leaf().alias("digest"),
        F.when(~same, leaf(received_text)).alias("changed"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = ranked(stored(leaves, "leaves"), "doc_id", "digest", "row")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    return with_paths(leaves, largest, _under_root).select(
        "doc_id", F.col("digest").alias("leaf"), F.coalesce("changed", "digest").alias("received"), "path", "subroot", "root"
    )


def audited(docs: DataFrame, received_text: str) -> DataFrame:
    """Whether each received text belongs to the dataset, shown by its proof alone."""
    found = manifest(docs, received_text)
    return found.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(siblings("path"), 256).alias("proof_sha256"),
        folded("path", "received").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
