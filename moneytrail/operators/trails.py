"""Money passed on within a day: who receives it in the end, and through how many accounts.

Transfers follow one another when the recipient of one sends the next at a later time of the
same day. Paths are never listed, since their number explodes at busy accounts. Each round of
the loops below takes all trails one transfer further with one aggregate and one join, and
keeps one number per account and day. There are as many rounds as the longest chain has
transfers; every round is written to the shared folder, so a lost executor costs one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.labels import alerted_accounts
from moneytrail.operators.legs import with_numbers
from moneytrail.sources.workspace import new_run_folder

c = F.col


def _moves(txn: DataFrame) -> DataFrame:
    """Distinct transfers by account pair and second."""
    return txn.select("from_acct", "to_acct", "txn_date", "txn_timestamp").distinct()


def alerted_money_trail(txn: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts that money out of an alerted account reaches within the day, directly or not.

    One row per account and day: ``hops``, the transfers of the shortest trail, and
    ``first_arrival``, the earliest second at which any trail gets there. An alerted account
    has a row only on days when such money reaches it.
    """
    return with_numbers(txn, _trail, alerts)


def _trail(txn: DataFrame, alerts: DataFrame) -> DataFrame:
    spark = txn.sparkSession
    folder = new_run_folder(spark, "money-trail")
    moves = _moves(txn).where("to_acct is not null")
    sent = moves.join(alerted_accounts(alerts).withColumnRenamed("acct", "from_acct"), "from_acct", "left_semi")
    hops = 1
    while True:
        reached = sent.groupBy(c("to_acct").alias("acct"), "txn_date").agg(F.min("txn_timestamp").alias("arrival"))
        if hops > 1:  # only earlier arrivals than before can open new trails
            best = spark.read.parquet(folder).groupBy("acct", "txn_date").agg(F.min("arrival").alias("best"))
            reached = reached.join(best, ["acct", "txn_date"], "left").where("best is null or arrival < best").drop("best")
        reached.write.parquet(f"{folder}/hops={hops}")
        latest = spark.read.parquet(f"{folder}/hops={hops}")
        if latest.isEmpty():
            break
        sent = moves.join(latest.withColumnRenamed("acct", "from_acct"), ["from_acct", "txn_date"]).where("txn_timestamp > arrival")
        hops += 1
    trails = spark.read.parquet(folder)
    return trails.groupBy("acct", "txn_date").agg(F.min("hops").alias("hops"), F.min("arrival").alias("first_arrival"))


def _with_depth(moves: DataFrame, sender: str, recipient: str, clock: str, depth: str) -> DataFrame:
    """``moves`` with the length of the longest chain that ends with each.

    A transfer ends a chain of n + 1 when its sender has received one that ends a chain of n
    before. Those that don't are finished, so rounds soon get small.
    """
    spark = moves.sparkSession
    folder = new_run_folder(spark, "chains")
    left, length = moves, 1
    while True:
        first = left.where(c(recipient).isNotNull()).groupBy(c(recipient).alias(sender), "txn_date").agg(F.min(clock).alias("reached"))
        goes_on = F.coalesce(c(clock) > c("reached"), F.lit(False))
        left.join(first, [sender, "txn_date"], "left").withColumn("goes_on", goes_on).drop("reached").write.parquet(f"{folder}/{depth}={length}")
        left = spark.read.parquet(f"{folder}/{depth}={length}").where("goes_on").drop("goes_on")
        if left.isEmpty():
            return spark.read.parquet(folder).where("not goes_on").drop("goes_on")
        length += 1


def layering_depth(txn: DataFrame) -> DataFrame:
    """Per account and day, the longest chains of transfers that end, start or pass there.

    ``upstream`` counts the transfers of the longest chain ending with a receipt of the account,
    ``downstream`` those of the longest starting with one of its sends, and ``longest_chain``
    those of the longest that holds any of its transfers.
    """
    return with_numbers(txn, _depths)


def _depths(txn: DataFrame) -> DataFrame:
    ended = _with_depth(_moves(txn), "from_acct", "to_acct", "txn_timestamp", "ending")
    # Seen backwards, from recipient to sender and from late to early, starts are ends.
    both = _with_depth(ended.withColumn("backwards", -c("txn_timestamp")), "to_acct", "from_acct", "backwards", "starting")
    length = c("ending") + c("starting") - 1
    none = F.lit(0)

    def side(acct: str, upstream, downstream):
        return F.struct(c(acct).alias("acct"), c("txn_date"), upstream.alias("up"), downstream.alias("down"), length.alias("length"))

    sides = both.select(F.inline(F.array(side("to_acct", c("ending"), none), side("from_acct", none, c("starting")))))
    found = sides.where("acct is not null").groupBy("acct", "txn_date")
    return found.agg(F.max("up").alias("upstream"), F.max("down").alias("downstream"), F.max("length").alias("longest_chain"))
