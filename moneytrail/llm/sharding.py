"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The shards
take turns claiming the next free slot they prefer until the table is full, so each gets an
almost equal number of slots and few slots change hands when a shard joins or leaves. The
table's size is a parameter, never a function of the data, so broadcasting it is always safe.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that owns it.

    The size must be prime, since only then does every skip visit all slots, and at least
    the number of shards. The result depends on the shards' names, not on their order in the
    argument's ties: names must differ.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need one name each, all different")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    preferred, skips = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        preferred.append(int.from_bytes(digest[:8], "big") % size)
        skips.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1)
    turn_order = sorted(range(len(shards)), key=lambda i: shards[i])
    owner = [-1] * size
    free = size
    while True:
        for shard in turn_order:
            while owner[preferred[shard]] >= 0:
                preferred[shard] = (preferred[shard] + skips[shard]) % size
            owner[preferred[shard]] = shard
            free -= 1
            if not free:
                return owner


def place(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` (int) and ``shard`` (string), chosen by the hash of ``key``.

    Equal keys share a shard; all null keys share one too. Every row is kept, repeated ones
    included. Columns already called ``slot`` or ``shard`` are replaced.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
        "slot int, shard string",
    )
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    placed = rows.select(*[F.col(f"`{c}`") for c in kept], slot.alias("slot"))
    joined = placed.join(F.broadcast(table), "slot")
    return joined.select(*[F.col(f"`{c}`") for c in kept], "slot", "shard")


def write_shards(placed: DataFrame, path: str, writers_per_shard: int = 8) -> None:
    """Write one folder per shard. Each shard is written by several tasks, so a shard that
    holds a very common key isn't written by one task alone."""
    writer = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in placed.columns]), F.lit(writers_per_shard))
    placed.repartition("shard", writer).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 64) -> DataFrame:
    """Every document with the shard that holds it, placed by its id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return place(docs, "doc_id", [f"shard-{i:05d}" for i in range(n_shards)])
