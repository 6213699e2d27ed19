"""The leg view of the ledger and the graph-shaped tables built on it.

Each transfer becomes two legs, one per side, so that "group by sender, group by
receiver, align the two" turns into one conditional aggregate keyed by ``acct``.
The expansion is a single ``inline`` over the scan: no union, no second read.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.stats import gini_from_blocks

LEG_COLUMNS = (
    "acct",
    "peer",
    "is_out",
    "txn_amt_twd",
    "txn_date",
    "txn_hour",
    "txn_timestamp",
    "currency_type",
)


def account_legs(txn: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sending and receiving leg of every prepared transfer; legs without an account dropped.

    ``extra`` names further prepared columns to carry on each leg.
    """
    carried = ("txn_amt_twd", "txn_date", "txn_hour", "txn_timestamp", "currency_type") + tuple(extra)

    def leg(acct: str, peer: str, is_out: bool):
        return F.struct(
            F.col(acct).alias("acct"),
            F.col(peer).alias("peer"),
            F.lit(is_out).alias("is_out"),
            *[F.col(c).alias(c) for c in carried],
        )

    legs = txn.select(F.inline(F.array(leg("from_acct", "to_acct", True), leg("to_acct", "from_acct", False))))
    return legs.filter(F.col("acct").isNotNull())


def _seeded_hash(name: Column, seed: Column) -> Column:
    """The seed goes first: hashed after the id, it would leave two ids with one hash together for good."""
    return F.xxhash64(seed, name)


#: Legs from which on an account is busy, and how many accounts are at most.
BUSY_LEGS = 2_000
MOST_BUSY = 1_000
#: Tasks among which the peers of a busy account are dealt.
BUSY_SHARES = 256


def account_numbers(txn: DataFrame, number: Callable[[Column, Column], Column] = _seeded_hash) -> Callable[[str], Column]:
    """Numbers of :func:`numbers_and_busy`, for measures that treat all accounts alike."""
    return numbers_and_busy(txn, number)[0]


def numbers_and_busy(
    txn: DataFrame, number: Callable[[Column, Column], Column] = _seeded_hash, busy_legs: int = BUSY_LEGS
) -> tuple[Callable[[str], Column], list[int]]:
    """Turns an id column into 64-bit numbers that are distinct for all accounts of ``txn``.

    Ids are long, and most of what a shuffle of legs carries; numbers are a fraction of that.
    They are hashes, taken with the first seed for which no two accounts share one. Accounts
    are told apart by a second hash there, so the ids needn't be shuffled for it either.

    The second value lists the numbers of the busiest accounts. The legs of any other account are
    few enough for one task.
    """
    ids = txn.select(F.explode(F.array("from_acct", "to_acct")).alias("acct")).filter(F.col("acct").isNotNull())
    for seed in itertools.count():
        other = _seeded_hash(F.col("acct"), F.lit(-1))
        shared = ids.groupBy(number(F.col("acct"), F.lit(seed)).alias("number")).agg(
            (F.min(other) != F.max(other)).alias("is_shared"), F.count("*").alias("legs")
        )
        first = shared.filter(F.col("is_shared") | (F.col("legs") > busy_legs)).orderBy(F.desc("is_shared"), F.desc("legs")).limit(MOST_BUSY).collect()
        if not any(r["is_shared"] for r in first):
            return lambda name: F.when(F.col(name).isNotNull(), number(F.col(name), F.lit(seed))), [r["number"] for r in first]


def stretch(day: str, busy: Sequence[int] | None) -> Column:
    """Part of an account that one task can hold: a day of a ``busy`` account, all days (0) of any other.

    Where nobody knows which accounts are busy, all are parted into days.
    """
    return F.col(day) if busy is None else F.when(F.col("acct").isin(list(busy)), F.col(day)).otherwise(0)


def with_numbers(
    txn: DataFrame, measure: Callable[..., DataFrame], alerts: DataFrame | None = None, tell_busy: bool = False
) -> DataFrame:
    """What ``measure`` makes of transfers between :func:`account_numbers`, its ``acct`` turned back into ids.

    ``alerts`` are passed to ``measure`` too, with the numbers of their accounts, and with ``tell_busy``
    the numbers of the busiest accounts as ``busy``.
    """
    sides = txn.select("from_acct", "to_acct")
    # Alerted accounts that the ledger lacks mustn't share a number with one of its own.
    number, busy = numbers_and_busy(sides if alerts is None else sides.union(alerts.select("acct", "acct")))
    listed = [] if alerts is None else [alerts.withColumn("acct", number("acct"))]
    found = measure(txn.withColumns({side: number(side) for side in ("from_acct", "to_acct")}), *listed, **({"busy": busy} if tell_busy else {}))
    each = sides.select(F.explode(F.array("from_acct", "to_acct")).alias("id")).filter(F.col("id").isNotNull())
    ids = each.groupBy(number("id").alias("acct")).agg(F.min("id").alias("id"))
    return found.join(ids, "acct").select(*[F.col("id").alias("acct") if x == "acct" else F.col(x) for x in found.columns])


def account_universe(txn: DataFrame) -> DataFrame:
    """Distinct non-null ids among senders and receivers."""
    ids = txn.select(F.explode(F.array("from_acct", "to_acct")).alias("acct"))
    return ids.filter(F.col("acct").isNotNull()).distinct()


def day_sides(legs: DataFrame) -> DataFrame:
    """Per account and day: rows sent and received (legs of that day)."""
    return legs.groupBy("acct", "txn_date").agg(
        F.count_if(F.col("is_out")).alias("sent_rows"),
        F.count_if(~F.col("is_out")).alias("received_rows"),
    )


def pass_through_days(legs: DataFrame) -> DataFrame:
    """Account-days with at least one send and one receipt, in any order."""
    sides = day_sides(legs)
    return sides.filter((F.col("sent_rows") > 0) & (F.col("received_rows") > 0))


def pass_through_counts(legs: DataFrame) -> DataFrame:
    """Per account: number of pass-through days (null when there are none)."""
    return day_sides(legs).groupBy("acct").agg(
        F.sum(F.when((F.col("sent_rows") > 0) & (F.col("received_rows") > 0), 1))
        .cast("long")
        .alias("pass_through_day_count")
    )


def edge_counts(txn: DataFrame) -> DataFrame:
    """Transfer count and TWD total per directed pair of non-null accounts."""
    return (
        txn.filter(F.col("from_acct").isNotNull() & F.col("to_acct").isNotNull())
        .groupBy("from_acct", "to_acct")
        .agg(F.count("*").alias("txn_count"), F.sum("txn_amt_twd").alias("total_twd"))
    )


def peer_links(legs: DataFrame, recent_from_day: int | None = None, *dealt_by: str) -> DataFrame:
    """Per account, side and non-null peer: legs exchanged and whether any was recent.

    ``recent_from_day`` marks links with a leg on a day strictly after it. ``dealt_by`` names columns
    that are the same for all legs of a link, by which the legs lie already.
    """
    aggs = [F.count("*").alias("n")]
    if recent_from_day is not None:
        aggs.append((F.max("txn_date") > F.lit(int(recent_from_day))).alias("recent"))
    return legs.filter(F.col("peer").isNotNull()).groupBy("acct", *dealt_by, "is_out", "peer").agg(*aggs)


def peer_features(legs: DataFrame, recent_from_day: int) -> DataFrame:
    """Degrees, recent distinct peers and Gini concentration per account.

    ``in_degree``/``out_degree`` count distinct non-null peers; a self-loop counts the
    account itself on both sides. Accounts with no non-null peer on a side get null.
    Everything comes from one pass over the (acct, side, peer) table: peers are folded
    into blocks of equal leg counts, which carry the peer and recent-peer counts too.

    Where legs say whether their account is ``busy``, the others' lie together from the start, so
    that only blocks are shuffled after them.
    """
    if "busy" in legs.columns:
        share = F.when(F.col("busy"), F.pmod(F.hash("peer"), F.lit(BUSY_SHARES))).otherwise(0)
        legs = legs.select("acct", "is_out", "peer", "txn_date", share.alias("share")).filter(F.col("peer").isNotNull()).repartition("acct", "share")
        links = peer_links(legs, recent_from_day, "share")
    else:
        links = peer_links(legs, recent_from_day)
    blocks = links.groupBy("acct", "is_out", F.col("n").alias("_x")).agg(
        F.count("*").alias("_m"), F.count_if(F.col("recent")).alias("_recent")
    )
    per_side = gini_from_blocks(blocks, ["acct", "is_out"])
    out = F.col("is_out")
    return per_side.groupBy("acct").agg(
        F.sum(F.when(~out, F.col("members"))).cast("long").alias("in_degree"),
        F.sum(F.when(out, F.col("members"))).cast("long").alias("out_degree"),
        F.sum(F.when(out, F.col("recent_members"))).cast("long").alias("unique_recipients_last_7d"),
        F.sum(F.when(~out, F.col("recent_members"))).cast("long").alias("unique_senders_last_7d"),
        F.max(F.when(out, F.col("gini"))).alias("recipient_concentration_gini"),
        F.max(F.when(~out, F.col("gini"))).alias("sender_concentration_gini"),
    )
