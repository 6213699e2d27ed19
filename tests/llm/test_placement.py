"""Shard placement and packing into batches."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moneytrail.llm.packing import best_boundaries, pack
from moneytrail.llm.sharding import lookup_table, place, write_shards


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.1 * len(before)


def test_order_of_shards_does_not_matter():
    names = ["a", "b", "c"]
    table, turned = lookup_table(names, 101), lookup_table(names[::-1], 101)
    assert [names[i] for i in table] == [names[::-1][i] for i in turned]


@pytest.mark.parametrize(("names", "size"), [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_unusable_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        lookup_table(names, size)


def test_every_row_is_placed_once(spark, scratch):
    rows = spark.createDataFrame([(1, "x", "old"), (1, "x", "old"), (None, None, None), (2, "", "y")], "id long, text string, shard string")
    placed = place(rows, "id", ["a", "b"], 101)
    found = placed.collect()
    assert len(found) == 4 and placed.columns == ["id", "text", "slot", "shard"]
    assert {r.shard for r in found} <= {"a", "b"} and len({r.slot for r in found if r.id == 1}) == 1
    write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 4
    assert place(rows.limit(0), "id", ["a"], 101).count() == 0


def _padding(lengths, limits):
    return sum(min(x for x in limits if x >= n) - n for n in lengths)


def test_boundaries_are_the_best_ones():
    lengths = [1, 1, 2, 5, 5, 5, 9, 12, 40, 41, 41, 90]
    cells = [(n, lengths.count(n), n * lengths.count(n)) for n in sorted(set(lengths))]
    for buckets in (1, 2, 3, 5, 20):
        limits = best_boundaries(cells, buckets)
        assert len(limits) <= buckets and limits[-1] == 90
        others = [n for n, _, _ in cells[:-1]]
        best = min(_padding(lengths, [*c, 90]) for k in range(min(buckets, len(cells))) for c in combinations(others, k))
        assert _padding(lengths, limits) == best
    assert best_boundaries([], 4) == []


def test_batches_hold_every_row_within_the_budget(spark):
    rows = spark.range(3_000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(500)) + 1).alias("n"), F.lit("x").alias("bucket"), F.lit(1).alias("length"))
    odd = spark.createDataFrame([(5, 7), (5, 7), (-1, None), (-2, 50_000)], "doc_id long, n long")
    found = pack(rows.unionByName(odd, allowMissingColumns=True), "doc_id", F.col("n"), buckets=6, budget=4_096, rows_per_split=100).collect()
    assert len(found) == 3_004 and {r.length for r in found if r.doc_id == -1} == {0}
    batches = defaultdict(list)
    for r in found:
        assert r.length <= r.padded_length
        batches[r.bucket, r.batch].append(r)
    short = Counter()
    for (bucket, _), batch in batches.items():
        room = max(1, 4_096 // batch[0].padded_length)
        assert sorted(r.position for r in batch) == list(range(len(batch))) and len(batch) <= room
        short[bucket] += len(batch) < room
    assert max(short.values()) <= 1


def test_an_empty_table_packs_to_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, n long"), "doc_id", F.col("n")).count() == 0
