"""Mixing sources to target weights, to the word.

Every document gets a hash as its random key.  A source's documents are
sorted by key, ranges of keys are summed up, and the running sum of words cuts
each source exactly at its budget.  A source whose budget exceeds its size is
taken several times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterspark.llm.common import WORD, table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Hash keys are spread evenly, so their leading bits cut each source into
# ranges of about equal size, each sorted on its own.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_key`` and ``source_size``.

    Sources in code point order weigh ``weights``, repeating.  All sizes together
    are shared by weight; a target stops at ``max_epochs`` times its source, and
    what is left over goes to the others by weight.  Sorted by how soon they
    stop, the sources that reach their stop come first, so one running sum
    finds the common level of the rest.
    """
    order = Window.orderBy("source_key")
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(order) - 1) % len(weights)]
    capped = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("stop", F.col("cap") / F.col("weight"))
    )
    soonest = Window.orderBy("stop", "source_key")
    before = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levelled = capped.withColumn("level", (total - before) / left)
    free = F.when(F.col("level") <= F.col("stop"), F.struct("stop", "source_key", "level"))
    level = F.min(free).over(Window.partitionBy())["level"]
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return levelled.select("source_key", "source_size", target.alias("target"))


def with_shares(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, into: str = "mix") -> DataFrame:
    """``docs`` with one more column, ``into`` (replacing one of that name): size, source_size, target and taken.

    Sizes are in words; ``taken`` counts the words that the mix takes from the
    row, repeats included.  NULL is a source of its own, sorted last.  Texts that
    are NULL or have no words take no part (``taken`` is 0).  Repeated rows are
    separate documents; which of them is cut does not change the result.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("key"),
    ).withColumn("key_range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    ranges = rows.groupBy("source_key", "key_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size"))
    ranges = ranges.join(source_targets(sizes, weights, max_epochs), "source_key").drop("range_size")

    sorted_keys = Window.partitionBy("source_key", "key_range").orderBy("key", "doc_id", "size")
    before = F.col("range_start") + F.sum("size").over(sorted_keys.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.col("source_size"))
    last = F.least(F.greatest(budget - epochs * F.col("source_size") - F.col("before"), F.lit(0)), F.col("size"))
    taken = F.when(F.col("size") > 0, epochs * F.col("size") + last).otherwise(0)
    return (
        rows.join(ranges, ["source_key", "key_range"])
        .withColumn("before", before)
        .select("document", F.struct("size", "source_size", "target", taken.alias("taken")).alias("_shares"))
        .select(*(F.col("document")[c].alias(c) for c in docs.columns if c != into), F.col("_shares").alias(into))
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: every row as often as it is taken, the last time perhaps in part.

    At most one document of a source is cut, after the word that fills the budget.
    ``n_chars`` follows the text.
    """
    m = F.col("_mix")
    shares = with_shares(docs, weights, max_epochs, "_mix").where(m.taken > 0)
    limits = F.concat(
        F.array_repeat(m["size"], (m.taken / m["size"]).cast("int")),
        F.when(m.taken % m["size"] > 0, F.array(m.taken % m["size"])).otherwise(F.array().cast("array<bigint>")),
    )
    copies = shares.withColumn("_words", F.explode(limits))
    # Splitting after each of the first words leaves the rest of the text last.
    rest = F.element_at(F.split("text", r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]+", F.col("_words").cast("int") + 1), -1)
    cut = F.expr("left(text, length(text) - length(_rest))")
    text = F.when(F.col("_words") < m["size"], F.rtrim(cut)).otherwise(F.col("text"))
    copies = copies.withColumn("_rest", F.when(F.col("_words") < m["size"], rest)).withColumn("text", text)
    if "n_chars" in docs.columns:
        copies = copies.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return copies.select(*docs.columns)


def document_shares(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, tables, "documents").select("doc_id", "source", "text")
    return with_shares(docs).select("doc_id", "mix.*")
