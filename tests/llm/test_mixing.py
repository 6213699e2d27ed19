"""Mixing sources to target weights."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from moneytrail.llm.mixing import mix, targets, word_count


def test_what_a_source_cannot_give_the_others_share():
    # 60 words are wanted by weights 3, 1, 2 and 3. "a" stops at 4 and null at 20, so 36 are left for 1 and 2.
    assert targets({"a": 2, None: 10, "b": 10, "c": 18}) == {"a": 4, None: 20, "b": 12, "c": 24}


@pytest.mark.parametrize("sizes", [{"a": 2, None: 10, "b": 18, "c": 10}, {"a": 0, "b": 5}, {"a": 7}, {None: 3, "": 1, "z": 90, "é": 4, "Z": 2}])
def test_targets_are_in_proportion_up_to_the_limit(sizes):
    found = targets(sizes)
    assert sum(found.values()) == Fraction(3, 2) * sum(sizes.values())
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2] * 2, strict=False))
    level = {found[s] / weight[s] for s in sizes if found[s] < 2 * sizes[s]}
    assert len(level) <= 1
    assert all(found[s] == 2 * sizes[s] and found[s] / weight[s] <= max(level, default=found[s]) for s in sizes if found[s] >= 2 * sizes[s])


@pytest.fixture(scope="module")
def rows(spark):
    many = spark.range(2_000).select(F.col("id").alias("doc"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("from"), (F.pmod(F.xxhash64("id"), F.lit(90))).alias("n"))
    odd = spark.createDataFrame([(7, "big", 5), (7, "big", 5), (None, "big", 3), (-1, "other", None), (-2, None, 5_000)], "doc long, from string, n long")
    return many.unionByName(odd).withColumns({"size": F.lit("clash"), "place": F.lit(1), "source": F.lit(0)})


def test_every_source_gives_its_target(rows):
    found = mix(rows, "doc", "from", F.col("n")).collect()
    taken, served, size = defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= r.size
        taken[r.target, r.source_size] += r.taken
        served[r.target, r.source_size] = r.target
        size[r.repeat] += r.size
    assert size[0] == rows.agg(F.sum("n")).first()[0] and max(size) == 1
    assert all(abs(taken[s] - served[s]) <= 1 for s in served)
    assert len([r for r in found if r.repeat == 0]) == rows.count()


def test_sources_stay_in_proportion_all_along(rows):
    found = [r for r in mix(rows.where("doc >= 0"), "doc", "from", F.col("n")).collect() if r.taken]
    assert [r.finish for r in found] == sorted(r.finish for r in found) and found[-1].finish <= 1.001
    half, total = defaultdict(int), defaultdict(int)
    for i, r in enumerate(found):
        total[r.target] += r.taken
        half[r.target] += r.taken if i < len(found) // 2 else 0
    shares = [half[t] / total[t] for t in total]
    assert len(shares) == 3 and max(shares) - min(shares) < 0.02


def test_reruns_and_other_partitions_agree(rows):
    once, again = (mix(r, "doc", "from", F.col("n")).collect() for r in (rows, rows.repartition(7)))
    assert once == again
    assert once != mix(rows, "doc", "from", F.col("n"), seed=1).collect()


def test_words_and_empty_tables(spark, rows):
    texts = spark.createDataFrame([(None,), ("",), (" a\x0bb c \n",)], "text string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [0, 0, 2]
    assert mix(rows.limit(0), "doc", "from", F.col("n")).count() == 0
