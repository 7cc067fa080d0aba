"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all that the one before kept, and its result is stored as
Parquet in the shared folder before the next one reads it.  Every stage but the
last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm import mixing, packing, quality, secrets, simhash
from shelterspark.llm.common import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    ratios = quality.likelihood_ratios(docs, table(spark, tables, "labels"))
    return quality.with_verdict(docs, ratios, "_verdict").where("_verdict.kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates: that with the smallest id, or any if no row has one.

    Ids may be missing or repeated, so each row gets a key of its own, which is stored to stay the same.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = stored(docs.withColumn("_key", key), "keyed-documents")
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias("_row"))
    return keyed.withColumn("_row", F.col("_key.row")).join(firsts, "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces every secret in the texts; the documents stay."""
    text = secrets.redacted(F.col("text"), F.col("_secrets"))
    clean = secrets.with_secrets(docs, into="_secrets").withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes from each source the words that its weight gives it."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places every token of every document in a training sequence."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("secret scans", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
