"""The corpus pipeline on a small folder of tables made for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(3)
    text = lambda n=80: " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "su"], k=3)) for _ in range(n))
    rows = [(i, text(), "aa", i) for i in range(60)]
    rows += [(100, rows[7][1], "aa", 1), (101, rows[7][1] + " end", None, 1), (200, "1 2 3", "aa", 2), (201, None, None, None), (202, "same words here " * 90, "aa", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, found int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "found"]
        left.append({r.doc_id for r in docs.collect()})
    clean = set(range(60))
    assert left == [clean | {100, 101, 202}, clean | {100, 101}, clean]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == clean


def test_an_empty_folder_gives_no_batches(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
