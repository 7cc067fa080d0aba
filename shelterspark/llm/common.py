"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.sources.layers import new_work_folder

# Words are runs of anything but the space and the controls TAB to CR, which
# are also the bytes that ``bytes.split()`` splits at.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    What follows then starts from files that every executor can reach, so a
    lost executor never repeats the work behind them.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_function(work: Callable, returns: str) -> Callable[..., Column]:
    """An Arrow UDF that runs once per row even where several columns use it.

    Spark repeats deterministic functions when it pushes filters down; these
    read whole texts, so they are marked to stay where they are.
    """
    return F.arrow_udf(work, returns).asNondeterministic()


def utf8(text: str) -> Column:
    """A text column as UTF-8 bytes, with NULL as the empty text."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


class WordKeys(dict):
    """64-bit keys of words, remembered for the words seen lately.

    Two different words share a key with a chance of 2**-64.
    """

    LIMIT = 1 << 19

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        key = self[word] = xxhash.xxh64_intdigest(word)
        return key
