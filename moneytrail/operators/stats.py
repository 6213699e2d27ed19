"""Group reducers written as native aggregates: Gini concentration and entropy.

Both avoid collecting a group's values: Gini ranks *distinct values* (with how many
members share each), entropy counts categories, so a group holding millions of rows
contributes only as many rows as it has distinct values or categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def grouped_gini(df: DataFrame, keys: Sequence[str], value: str, name: str = "gini") -> DataFrame:
    """Gini coefficient of ``value`` per group of ``keys``.

    With x ascending and ranks i = 1..n: ``2 * sum(i * x) / (n * sum(x)) - (n + 1) / n``;
    0 when the values sum to 0. Equal values occupy consecutive ranks, so each block
    of equal values adds ``x * (m * before + m * (m + 1) / 2)``; tie order is irrelevant.
    """
    keys = list(keys)
    blocks = df.groupBy(*keys, c(value).alias("_x")).agg(F.count("*").alias("_m"))
    return gini_from_blocks(blocks, keys, name)


def gini_from_blocks(blocks: DataFrame, keys: Sequence[str], name: str = "gini") -> DataFrame:
    """Gini per group from blocks ``(keys, _x value, _m members[, _recent])``.

    Returns the keys, the Gini, ``members`` and, when the blocks carry ``_recent``,
    ``recent_members``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_m").over(w), F.lit(0))
    extra = ["_recent"] if "_recent" in blocks.columns else []
    ranked = blocks.select(
        *keys, "_x", "_m", *extra, (c("_m") * before + c("_m") * (c("_m") + 1) / 2).alias("_ranks")
    )
    per_group = ranked.groupBy(*keys).agg(
        F.sum(c("_x") * c("_ranks")).alias("_weighted"),
        F.sum(c("_x") * c("_m")).alias("_total"),
        F.sum("_m").alias("_n"),
        *([F.sum("_recent").alias("recent_members")] if extra else []),
    )
    n = c("_n").cast("double")
    gini = F.when(c("_total") > 0, 2.0 * c("_weighted") / (n * c("_total")) - (n + 1.0) / n).otherwise(F.lit(0.0))
    return per_group.select(
        *keys, gini.alias(name), c("_n").alias("members"), *(["recent_members"] if extra else [])
    )


def grouped_entropy(
    df: DataFrame, keys: Sequence[str], category: str, eps: float = 1e-10, name: str = "entropy"
) -> DataFrame:
    """``-sum p * log2(p + eps)`` over the observed categories of each group."""
    keys = list(keys)
    counts = df.groupBy(*keys, category).agg(F.count("*").alias("_n"))
    return weighted_entropy(counts, keys, "_n", eps, name)


def weighted_entropy(
    counts: DataFrame, keys: Sequence[str], weight: str, eps: float = 1e-10, name: str = "entropy"
) -> DataFrame:
    """Entropy per group from rows that already carry a category's count in ``weight``."""
    keys = list(keys)
    p = c(weight) / F.sum(weight).over(Window.partitionBy(*keys))
    terms = counts.select(*keys, (-p * F.log2(p + F.lit(eps))).alias("_h"))
    return terms.groupBy(*keys).agg(F.sum("_h").alias(name))
