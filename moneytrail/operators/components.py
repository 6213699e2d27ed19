"""Connected components of a graph that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.sources.workspace import new_run_folder


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node they share a neighbour with.

    ``edges`` has ``node`` > ``root``. With ``larger``, each node's larger neighbours move to the
    smallest in its neighbourhood; otherwise each node and its smaller ones do.
    """
    if larger:
        both = edges.select(F.col("node").alias("at"), F.col("root").alias("next")).unionByName(edges.select(F.col("root").alias("at"), F.col("node").alias("next")))
        least = both.groupBy("at").agg(F.least(F.min("next"), F.first("at")).alias("least"))
        moved = both.where("next > at").join(least, "at").select(F.col("next").alias("node"), F.col("least").alias("root"))
    else:
        least = edges.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
        smaller = edges.select(F.col("node").alias("at"), F.col("root").alias("next")).join(least, "at")
        moved = smaller.select(F.col("next").alias("node"), F.col("least").alias("root")).unionByName(least.select(F.col("at").alias("node"), F.col("least").alias("root")))
    return moved.where("node > root").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node that isn't its own root.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; order, loops, repeats and
    nulls don't matter.
    Larger and smaller neighbours are hung on the smallest node in turn until nothing
    changes, which takes about the logarithm of the longest path. Every step is written to
    the shared folder, so a lost executor costs one step at most.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "components")
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    seen, step = None, 0
    while True:
        now.write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if not state[0] or state == seen:
            return now
        seen, step = state, step + 1
        now = _stars(_stars(now, larger=True), larger=False)
