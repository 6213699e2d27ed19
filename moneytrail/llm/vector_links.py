"""Near-duplicate vectors, found by counting collisions on one-dimensional projections.

Two vectors of high cosine lie close together on every projection, others only on some.
Vectors meet in blocks: those that fall into the same cell on each of a few projections.
Several such tables of blocks give every close pair enough chances to meet. In a block, each
vector opens a window around itself on many other projections and counts who falls in. Pairs
with enough collisions are verified by their cosine in double precision. The number of
tables and the count asked for follow from the recall wanted at the threshold itself; closer
pairs are found more surely.

A block reports counts and who is connected, never its pairs, and a crowded block is split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from moneytrail.llm.grouped import least_reachable, whole_groups
from moneytrail.llm.shingles import mix
from moneytrail.operators.components import components
from moneytrail.sources.workspace import new_run_folder

RECALL = 0.98
BLOCK_ROWS = 1_024
#: Vectors that a block holds on average, besides close ones.
MATES = 32
WINDOWS = 32
_CELL, _WINDOW = 5.0, 2.0


def _within(limit: float) -> float:
    """The share of a normal distribution within ``limit`` standard deviations."""
    return math.erf(limit / math.sqrt(2))


def _same_cell(width: float) -> float:
    """The chance that two points whose distance is standard normal share a cell of this width."""
    return _within(width) - 2 / (math.sqrt(2 * math.pi) * width) * (1 - math.exp(-(width**2) / 2))


@dataclass(frozen=True)
class Projections:
    """``cells`` has ``tables`` times ``per_table`` directions; ``windows`` those for counting."""

    tables: int
    per_table: int
    cells: np.ndarray
    offsets: np.ndarray
    width: float
    windows: np.ndarray
    reach: float
    least: int


def plan(rows: int, size: int, cosine: float, recall: float = RECALL) -> Projections:
    """Choose projections for ``rows`` vectors of ``size`` numbers."""
    spread = math.sqrt((2 - 2 * cosine) / size)  # of a pair at the threshold, on a random direction
    close, far = _same_cell(_CELL), _same_cell(_CELL * math.sqrt(1 - cosine))
    per_table = max(1, math.ceil(math.log(max(rows, 2) / MATES) / -math.log(far)))
    hit, least, missed = _within(_WINDOW), -1, 0.0
    while missed <= (1 - recall) / 10:
        least += 1
        missed += math.comb(WINDOWS, least) * hit**least * (1 - hit) ** (WINDOWS - least)
    tables = math.ceil(math.log((1 - recall) * 0.9) / math.log(1 - close**per_table))
    random = np.random.Generator(np.random.PCG64(11))
    directions = random.standard_normal((size, tables * per_table + WINDOWS))
    directions /= np.linalg.norm(directions, axis=0)
    cells, windows = np.split(directions, [tables * per_table], axis=1)
    width = _CELL * spread
    return Projections(tables, per_table, cells, random.uniform(0, width, cells.shape[1]), width, windows, _WINDOW * spread, least)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that squares neither overflow nor vanish
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells(vectors: DataFrame, p: Projections) -> DataFrame:
    """``id`` and ``cells``, the key of the vector's cell in each table."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(float))
            steps = np.floor((unit @ p.cells + p.offsets) / p.width).astype(np.int64).view(np.uint64).reshape(batch.num_rows, p.tables, p.per_table)
            keys = np.broadcast_to(np.arange(1, p.tables + 1, dtype=np.uint64), steps.shape[:2]).copy()
            for i in range(p.per_table):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, i])
            lists = pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), p.tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "cells"])

    return vectors.select("id", "vector").mapInArrow(placed, "id long, cells array<long>")


def _links(blocks: DataFrame, p: Projections, cosine: float) -> DataFrame:
    """``id``, ``links`` and ``least``: vectors linked in the block, and the smallest id reached there.

    A pair may meet in several tables. It counts in the first of them only.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids, copies, part, at = (table[c].to_numpy() for c in ("id", "copies", "part", "at"))
            cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            unit = _unit(table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float))
            places = unit @ p.windows
            found: list[tuple[np.ndarray, ...]] = []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                if high - low < 2:
                    continue
                near, hits = places[low:high], np.zeros((high - low, high - low), np.uint8)
                for line in near.T:
                    hits += np.abs(line[:, None] - line[None]) <= p.reach
                parts = part[low:high]  # with two parts, pairs within one are compared elsewhere
                pairs = hits >= p.least
                if (parts != parts[0]).any():
                    pairs &= parts[:, None] != parts[None]
                one, other = np.nonzero(np.triu(pairs, 1))
                if not len(one):
                    continue
                block, keys = unit[low:high], cells[low:high]
                table_number = at[low]
                similar = (block @ block.T)[one, other] >= cosine
                one, other = one[similar], other[similar]
                fresh = np.ones(len(one), bool)
                for earlier in range(table_number):
                    fresh &= keys[one, earlier] != keys[other, earlier]
                one, other = one[fresh], other[fresh]
                linked = np.zeros((high - low, high - low), bool)
                linked[one, other] = True
                weight = copies[low:high]
                links = np.bincount(one, weight[other], high - low) + np.bincount(other, weight[one], high - low)
                some = links > 0
                found.append((ids[low:high][some], links[some].astype(np.int64), least_reachable(ids[low:high], linked)[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["id", "links", "least"])

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(counted, "id long, links long, least long")


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, recall: float = RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A row per row of ``rows``: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors whose cosine is at least ``cosine``; no link is below it.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the vector that has
    it. Vectors that are null or zero, or hold a null or a number that isn't finite, have no links.
    Shorter vectors count as padded with zeros. Ids are whole numbers that differ; a row without
    one has no links and a null component. Other columns are ignored.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, "vector-links")
    kind = "float" if isinstance(rows.schema[vector_col].dataType.elementType, FloatType) else "double"
    numbers = F.col(f"`{vector_col}`").cast(f"array<{kind}>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    read = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), numbers.alias("vector")).withColumn("usable", usable)
    size = read.where("usable").agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast(kind), F.lit(size) - F.size("vector")))
    read.withColumn("vector", F.when(F.col("usable"), padded)).write.parquet(f"{folder}/read")
    read = spark.read.parquet(f"{folder}/read")

    same = read.where("usable").groupBy("vector").agg(F.min("id").alias("same_as"), F.count("*").alias("copies"))
    same.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct").withColumnRenamed("same_as", "id")
    p = plan(distinct.count(), size, cosine, recall)
    _cells(distinct, p).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    met = cells.select("id", F.posexplode("cells").alias("at", "cell"))
    crowds = met.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    # a crowded cell is cut into parts, and each pair of parts is a block
    parts = F.ceil(F.col("n") / block_rows)
    dealt = met.join(crowds, "cell").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    blocks = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = F.xxhash64("cell", F.least("part", "with"), F.greatest("part", "with"))
    full = blocks.select("id", "at", key.alias("block"), "part").join(distinct.join(cells, "id"), "id")
    _links(full, p, cosine).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    roots = components(links.select(F.col("id").alias("a"), F.col("least").alias("b"))).select(F.col("node").alias("same_as"), "root")
    counts = links.groupBy(F.col("id").alias("same_as")).agg(F.sum("links").alias("links"))
    summary = spark.read.parquet(f"{folder}/distinct").join(counts, "same_as", "left").join(roots, "same_as", "left")
    found = read.join(summary, "vector", "left")
    component = F.when(F.col("usable"), F.coalesce("root", "same_as")).otherwise(F.col("id"))
    others = F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return found.select(F.col("id").alias(id_col), others.cast("long").alias("n_links"), component.alias("component_id")).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
