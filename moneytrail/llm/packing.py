"""Batches of documents of similar length, with the least padding.

A histogram of all lengths is small however large the corpus: lengths fall into cells
about 1.6 % wide. Dynamic programming over its cells finds the bucket boundaries that
minimise total padding. Inside each bucket, documents fill batches whose padded size stays
within a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.sources.workspace import new_run_folder

BUCKETS = 16
BUDGET = 65_536
ROWS_PER_SPLIT = 1_000


def best_boundaries(cells: Sequence[tuple[int, int, int]], buckets: int) -> list[int]:
    """Upper length of each bucket, ascending, for the least total padding.

    ``cells`` holds (longest length, rows, sum of lengths) in ascending order. A bucket is a
    run of cells padded to its longest length. At most ``buckets`` boundaries return, fewer
    when there are fewer cells.
    """
    if not cells:
        return []
    top, rows, total = (np.array(x, dtype=np.float64) for x in zip(*cells, strict=True))
    n = len(top)
    rows_before = np.concatenate([[0.0], np.cumsum(rows)])
    total_before = np.concatenate([[0.0], np.cumsum(total)])
    # padding[i, j]: cost of one bucket over cells i..j
    padding = top[None, :] * (rows_before[None, 1:] - rows_before[:-1, None]) - (total_before[None, 1:] - total_before[:-1, None])
    padding[np.tril_indices(n, -1)] = np.inf
    cost, starts = padding[0], [np.zeros(n, dtype=int)]
    for _ in range(1, min(buckets, n)):
        options = np.concatenate([[0.0], cost[:-1]])[:, None] + padding
        starts.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    found, end = [], n - 1
    for start in reversed(starts):
        if end >= 0:
            found.append(int(top[end]))
            end = start[end] - 1
    return sorted(found)


def _cell(length: Column) -> Column:
    """Lengths up to 127 are their own cells; above, 64 to 128 cells cover each doubling."""
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - 7, F.lit(0))).cast("long")
    return F.ceil(length / step).cast("long") * step


def pack(
    docs: DataFrame,
    id_col: str,
    length: Column,
    buckets: int = BUCKETS,
    budget: int = BUDGET,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``length``, ``bucket``, ``padded_length``,
    ``batch`` (number within the bucket) and ``position`` (within the batch).

    A null length counts as 0. A document longer than the budget makes a batch of its own;
    nothing is cut or dropped. Rows of a bucket are numbered in splits of about
    ``rows_per_split`` rows, whose offsets join them into one sequence, so only a bucket's
    last batch is short and no task sees a whole bucket.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("length")).write.parquet(folder)
    lengths = spark.read.parquet(folder)

    cells = lengths.groupBy(_cell(F.col("length")).alias("cell")).agg(F.max("length"), F.count("*"), F.sum("length")).orderBy("cell").collect()
    limits = best_boundaries([tuple(row)[1:] for row in cells], buckets) or [0]
    in_bucket = [0] * len(limits)
    for row in cells:
        in_bucket[np.searchsorted(limits, row[1])] += row[2]

    def of_bucket(values: Sequence[int]) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("bucket") + 1)

    bucket = sum((F.when(F.col("length") > limit, 1).otherwise(0) for limit in limits[:-1]), F.lit(0))
    order = F.xxhash64("id")
    dealt = lengths.withColumn("bucket", bucket).withColumn("split", F.pmod(order, of_bucket([-(-n // rows_per_split) or 1 for n in in_bucket])))
    sizes = dealt.groupBy("bucket", "split").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("bucket").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("bucket", "split", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("bucket", "split").orderBy(order, "id", "length")) - 1 + F.col("before")
    per_batch = of_bucket([max(1, budget // max(limit, 1)) for limit in limits])
    numbered = dealt.join(offsets, ["bucket", "split"]).withColumn("number", number).withColumn("per_batch", per_batch)
    return numbered.select(
        F.col("id").alias(id_col),
        "length",
        "bucket",
        of_bucket(limits).alias("padded_length"),
        F.floor(F.col("number") / F.col("per_batch")).alias("batch"),
        (F.col("number") % F.col("per_batch")).cast("int").alias("position"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the batches; lengths are UTF-8 bytes, the tokens of a byte-level model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, "doc_id", F.octet_length("text"))
