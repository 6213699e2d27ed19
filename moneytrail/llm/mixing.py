"""Mixes the documents of several sources to target weights, in training order.

Sources are served like queues that share a line: a shuffled document finishes at the words its
source has been served by then, divided by the source's target. Sorted by that virtual time,
every stretch of the mix holds the sources in their weights. All sources reach their targets at
time 1, and the targets add up to the budget, so the mix ends there; the document that is being
served then is cut. A source whose target exceeds its size is served again from its start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.sources.workspace import new_run_folder

WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the sources.
SHARE = 1.5
#: How often a document may be served.
REPEATS = 2
#: Each source's shuffled documents lie in 2 ** SPLIT_BITS splits, so that no task sees a whole source.
SPLIT_BITS = 12


def targets(sizes: Mapping[str | None, int], weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> dict[str | None, Fraction]:
    """Words that each source gives to the mix.

    Sources, by code point with null last, take the ``weights`` in turn. They share
    ``share`` times all words by weight, but give no more than ``repeats`` times their size;
    what one can't give, the others share.
    """
    names = sorted(name for name in sizes if name is not None) + [None] * (None in sizes)
    waiting = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, found = Fraction(share) * sum(sizes.values()), {}
    while waiting:
        per_weight = left / sum(waiting.values())
        full = [name for name, weight in waiting.items() if per_weight * weight > repeats * sizes[name]]
        if not full:
            return found | {name: per_weight * weight for name, weight in waiting.items()}
        found |= {name: Fraction(repeats * sizes[name]) for name in full}
        left = Fraction(share) * sum(sizes.values()) - sum(found.values())
        waiting = {name: weight for name, weight in waiting.items() if name not in found}
    return found


def mix(
    docs: DataFrame,
    id_col: str,
    source_col: str,
    size: Column,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The mix in training order: ``id_col``, ``size``, ``source_size``, ``target``, ``repeat``, ``finish`` and ``taken``.

    One row for each time that a source's turn may come to a document, so every row of ``docs``
    has one at least. ``taken`` counts the words that the mix takes from it: all, those before
    the cut, or none. A null size counts as 0, and null is a source like others. The order
    depends on ids and ``seed`` alone; other columns are ignored. The driver gets one number
    per source.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mix")
    shuffled = F.xxhash64(F.lit(seed), "id")
    read = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    read.select("*", shuffled.alias("place"), F.shiftrightunsigned(shuffled, 64 - SPLIT_BITS).alias("split")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")

    splits = rows.groupBy("source", "split").agg(F.sum("size").alias("size"))
    sizes = {r["source"]: r["size"] for r in splits.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = [(name, sizes[name], float(target)) for name, target in targets(sizes, weights, share, repeats).items()]
    sources = spark.createDataFrame(wanted, "name string, source_size long, target double")

    def before(*keys: str, order: Sequence[str]) -> Column:
        return F.coalesce(F.sum("size").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = splits.withColumn("offset", before("source", order=["split"])).join(sources, F.col("source").eqNullSafe(F.col("name")))
    offsets = offsets.select(F.col("source").alias("name"), F.col("split").alias("of_split"), "offset", "source_size", "target")
    placed = rows.withColumn("start", before("source", "split", order=["place", "id", "size"]))
    placed = placed.join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("split") == F.col("of_split")))

    rounds = F.greatest(F.ceil(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))), F.lit(1)).cast("int")
    turns = placed.withColumn("repeat", F.explode(F.sequence(F.lit(0), rounds - 1)))
    start = F.col("repeat") * F.col("source_size") + F.col("offset") + F.col("start")
    taken = F.greatest(F.least(F.col("size"), F.round("target").cast("long") - start), F.lit(0))
    finish = F.when(F.col("target") > 0, (start + taken) / F.col("target")).otherwise(0.0)
    served = turns.select(F.col("id").alias(id_col), "size", "source_size", "target", "repeat", finish.alias("finish"), taken.alias("taken"), "place")
    return served.orderBy("finish", "place", id_col).drop("place")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document; the mix itself is written to the shared folder."""
    written = new_run_folder(spark, "mixed")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix(docs, "doc_id", "source", word_count(F.col("text"))).write.parquet(written)
    return spark.read.parquet(written).groupBy("doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
