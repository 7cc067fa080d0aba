"""Token counts behind a cache of digests.

Counts are stored under the digest of the content and of the tokenizer.  A run
joins its texts to the stored counts, encodes each distinct missing text once,
appends the new counts and reads all counts from the cache.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import arrow_function, table
from shelterspark.llm.subwords import SubwordEncoder
from shelterspark.sources.layers import new_work_folder, path_exists

MAX_TOKENS = 512
COPY_PARTS = 64
CACHE = "content string, tokenizer string, n_tokens long"


def read_definition(path: str) -> str:
    """A tokenizer file's text; tasks get the text, so they need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def counted(text: str, definition: str) -> Column:
    def work(texts: pa.Array) -> pa.Array:
        encoder = SubwordEncoder(definition)
        return pa.array([len(encoder.encode(t)) // 4 for t in texts.to_pylist()], pa.int64())

    return arrow_function(work, "long")(text)


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    NULL counts as the empty text, which has no tokens.  The tokenizer sees every
    character, so the only thing normalised is NULL.  ``cache_path`` is a folder
    that may hold the counts of earlier runs; new ones are appended, and a
    count stored twice by runs at the same time does no harm.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    version = hashlib.sha256(definition.encode()).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.sha2("text", 256))

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.dropDuplicates(["content"]).select("content", "n_tokens")

    missing = texts.select("content", "text")
    if path_exists(spark, cache_path):
        missing = missing.join(cached(), "content", "left_anti")
    (
        missing.dropDuplicates(["content"])
        .select("content", F.lit(version).alias("tokenizer"), counted("text", definition).alias("n_tokens"))
        .write.mode("append").parquet(cache_path)
    )
    # A text with very many copies meets its count in several places, each with some of the copies.
    sizes = texts.select(
        "doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"), F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part")
    )
    counts = sizes.select("content", "part").distinct().join(cached(), "content")
    return sizes.join(counts, ["content", "part"]).select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds one context.

    The cache lies in the folder that the session names in
    ``shelterspark.token.cache``, or else is new with each run.
    """
    cache = spark.conf.get("shelterspark.token.cache", None) or new_work_folder(spark, "token-cache")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(table(spark, tables, "documents"), path, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
