"""Spreads the risk of alerted accounts over the network of transfers.

Every account passes most of its exposure on to its partners, in proportion to the transfers it
shares with them, and alerted accounts get new exposure. The balance of this is a linear system
with one unknown per account. Each round below sends every account's value over all links once,
and combines the result with the last two rounds by Chebyshev's weights, which takes about a
third of the rounds of plain repetition. Links are dealt by partner before the first round and
stay where they are; those of a busy account are split over many tasks. Values are written to
the shared folder after every round, so a lost executor costs one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from moneytrail.operators.labels import label_accounts
from moneytrail.operators.legs import account_universe, with_numbers
from moneytrail.sources.workspace import new_run_folder

c = F.col

#: Share of an account's exposure that it passes on.
PASSED_ON = 0.85
#: The rounds end when one would change no account's value by a larger share than this.
TOLERANCE = 1e-4
#: Links of one account that a task handles at most.
LINKS_PER_PART = 50_000
#: Busy accounts are broadcast up to this number, about 10 MB.
MOST_BROADCAST = 100_000


def transfer_links(txn: DataFrame) -> DataFrame:
    """``acct``, ``peer`` and ``n``, the transfers between two different accounts, from both sides."""

    def link(acct: str, peer: str):
        return F.struct(c(acct).alias("acct"), c(peer).alias("peer"))

    links = txn.where("from_acct <> to_acct").select(F.inline(F.array(link("from_acct", "to_acct"), link("to_acct", "from_acct"))))
    return links.groupBy("acct", "peer").agg(F.count("*").alias("n"))


def alert_exposure(txn: DataFrame, alerts: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Per account of ``txn``: ``exposure`` and ``is_alert``.

    ``exposure(a) = (1 - passed_on) * s(a) + passed_on * sum of exposure(b) * w(a, b) / W(b)``, where
    ``s`` shares 1 among alerted accounts, ``w`` counts the transfers between two accounts and ``W``
    all of an account's transfers with others. It is 0 where no chain of transfers leads to an
    alerted account. Self-loops, null ids, amounts and repeated alerts don't matter.
    """
    # Ids are long, and every round would shuffle and write them.
    return with_numbers(txn, lambda numbered, listed: _exposure(numbered, listed, passed_on, tolerance), alerts)


def _exposure(txn: DataFrame, alerts: DataFrame, passed_on: float, tolerance: float) -> DataFrame:
    spark = txn.sparkSession
    folder = new_run_folder(spark, "exposure")
    label_accounts(account_universe(txn), alerts).write.parquet(f"{folder}/accounts")
    accounts = spark.read.parquet(f"{folder}/accounts")
    alerted = accounts.agg(F.sum("is_alert")).first()[0] or 0
    new = (1 - passed_on) / max(alerted, 1)

    transfer_links(txn).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    own = links.groupBy("acct").agg(F.sum("n").alias("transfers"), F.ceil(F.count("*") / LINKS_PER_PART).cast("int").alias("parts"))
    # Values are exposure per transfer of the account: averages of its partners', so they vary little.
    given = F.when(c("is_alert") == 1, new / c("transfers")).otherwise(0.0)
    start = own.join(accounts, "acct").select("acct", "transfers", "parts", given.alias("given"), F.lit(0.0).alias("value"), F.lit(0.0).alias("before"))
    start.write.parquet(f"{folder}/0")

    busy = spark.read.parquet(f"{folder}/0").where("parts > 1").select(c("acct").alias("peer"), "parts")
    if busy.count() <= MOST_BROADCAST:  # their links needn't meet in one task then
        busy = F.broadcast(busy)
    part = F.pmod(F.hash("acct"), F.coalesce("parts", F.lit(1)))
    dealt = links.join(busy, "peer", "left").select("acct", "peer", "n", part.alias("part"))
    dealt = dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "peer", "part").persist()
    step, change, pull = 0, float(alerted > 0), 1.0
    while change > tolerance:
        now = spark.read.parquet(f"{folder}/{step}")
        sent = now.where("value <> 0").select(c("acct").alias("peer"), "value", F.explode(F.sequence(F.lit(0), c("parts") - 1)).alias("part"))
        arrived = dealt.join(sent, ["peer", "part"]).groupBy("acct").agg(F.sum(c("n") * c("value")).alias("arrived"))
        balance = c("given") + passed_on * F.coalesce("arrived", F.lit(0.0)) / c("transfers")
        off = F.when(balance == c("value"), 0.0).when(c("value") == 0, 1.0).otherwise(F.abs(balance / c("value") - 1))
        value = pull * (balance - c("before")) + c("before")
        moved = now.join(arrived, "acct", "left").select("acct", "transfers", "parts", "given", value.alias("value"), c("value").alias("before"), off.alias("off"))
        seen = Observation()
        step += 1
        moved.observe(seen, F.max("off").alias("off")).drop("off").write.parquet(f"{folder}/{step}")
        change = seen.get["off"] or 0.0
        pull = 1 / (1 - passed_on**2 * (1 / 2 if step == 1 else pull / 4))
    dealt.unpersist()
    linked = spark.read.parquet(f"{folder}/{step}").select("acct", (c("value") * c("transfers")).alias("linked"))
    exposure = F.coalesce("linked", new * c("is_alert"))
    return accounts.join(linked, "acct", "left").select("acct", exposure.alias("exposure"), "is_alert")
