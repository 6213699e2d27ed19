"""Language identification on invented languages with letters of their own preference."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from moneytrail.llm.language import PLACES, _in_turn, held_out, mark_ngrams, predict, train

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "ter", "mi"], "cc": ["été", "ou", "lo", "ain"]}


def _text(lang, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))


def _documents(spark, n=600):
    rng = random.Random(5)
    rows = [(i, _text(lang := rng.choice(["aa"] * 8 + ["bb", "cc"]), rng), lang, 0.5) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_texts_are_recognised(spark):
    docs = _documents(spark)
    model = train(docs, ~held_out(), most=200)
    found = docs.where(held_out()).select("lang", predict(F.col("text"), model).alias("found")).collect()
    assert len(found) > 100 and sum(r.lang == r.found.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found) and {r.found.lang for r in found} == {"aa", "bb", "cc"}


def test_odd_texts(spark):
    model = train(_documents(spark), F.lit(True), most=100)
    texts = [None, "", "  12 !?", "é", "ungter " * 300_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [r.found for r in rows.select("doc_id", predict(F.col("text"), model).alias("found")).orderBy("doc_id").collect()]
    assert [f.lang for f in found[:3]] == ["und"] * 3 and [f.score for f in found[:3]] == [0.0] * 3
    assert found[3].lang != "und" and found[4].lang == "bb"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert train(docs, F.lit(True)) is None and train(docs.limit(0), F.lit(True)) is None
    assert docs.select(predict(F.col("text"), None).alias("found")).where("found.lang = 'und'").count() == 2


def test_the_sample_holds_the_lowest_hashes_of_each_language(spark):
    rows = spark.range(9_000).select("id", F.when(F.col("id") % 10 > 0, "common").when(F.col("id") % 20 > 0, "rare").otherwise("rarer").alias("lang"))
    rows = rows.union(rows.where("id < 500")).union(spark.createDataFrame([(None, "nameless")] * 300, "id long, lang string"))
    hashed = rows.select("lang", F.xxhash64("id").alias("hash"), "id").collect()
    for most in (1, 50, 700):
        found = _in_turn(rows, most).collect()
        for lang in ("common", "rare", "rarer", "nameless"):
            wanted = [r.id for r in sorted((r for r in hashed if r.lang == lang), key=lambda r: r.hash)[:most]]
            assert [r.id for r in sorted((r for r in found if r.lang == lang), key=lambda r: r.turn)] == wanted


def test_long_texts_mark_the_same_places_in_pieces(monkeypatch):
    text = "".join(random.Random(1).choices("abcdé ", k=500))
    whole, pieces = np.zeros(PLACES, np.uint8), np.zeros(PLACES, np.uint8)
    mark_ngrams(text, whole)
    monkeypatch.setattr("moneytrail.llm.language._PIECE", 37)
    mark_ngrams(text, pieces)
    assert (whole == pieces).all() and whole.sum() > 50
