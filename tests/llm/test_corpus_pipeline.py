"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from shelterspark.llm.common import stored


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    heron, otter, bridge, hills = (
        f"the {a} went over the {b} before anyone in the {c} had seen it" for a, b, c in
        [("heron", "lake", "boat"), ("otter", "stones", "mill"), ("old cart", "bridge", "village"), ("wind", "dark hills", "north")]
    )
    rows = [(5, heron), (5, heron), (3, heron), (3, heron), (None, heron), (None, otter), (None, bridge), (None, bridge), (7, hills), (7, otter + " " + bridge)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    expected = [(3, heron), (None, otter), (None, bridge), (7, hills), (7, otter + " " + bridge)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_the_whole_pipeline_keeps_other_columns(spark, tmp_path):
    """Made-up documents with the columns that stages use for their own results, and with every kind of NULL."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("her", "ott", "bri", "hil", "wat", "sto") for b in ("on", "er", "dge", "ls", "ne", "ing", "ed")]
    prose = lambda: ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(12)) + "."
    rows = [(i, prose(), "en", f"s{i % 3}" if i % 4 else None, None, "q", "s", "m") for i in range(60)]
    rows += [(60 + i, rows[i][1], *rows[i][2:]) for i in range(5)]
    rows += [(70, rows[7][1] + " password = abcdefghijklmnop", "en", "s1", 5, "q", "s", "m"), (71, None, None, None, None, None, None, None), (72, "too short", "en", "s1", 9, "q", "s", "m")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality string, secrets string, mix string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept = docs.collect()
        assert docs.columns == [part.split()[0] for part in schema.split(", ")], name
        assert {(r.quality, r.secrets, r.mix) for r in kept} == {("q", "s", "m")}
        assert not {r.doc_id for r in kept} & {71, 72}
        if name != "quality rules":
            assert not {r.doc_id for r in kept} & set(range(60, 65))
        assert name in ("quality rules", "near-duplicates") or "abcdefghijklmnop" not in "".join(r.text for r in kept)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept}
    nothing = f"{tmp_path}/nothing"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{table}.parquet").limit(0).write.parquet(f"{nothing}/{table}.parquet")
    assert corpus_pipeline.run(spark, nothing).count() == 0
