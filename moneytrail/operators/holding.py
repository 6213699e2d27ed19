"""How long accounts hold the money they receive, and how much of it they send on.

Received money waits in its account, and sends use up what came first. No receipt is matched
with a send for that. On a line of all money an account ever received, sends use up a growing
stretch from the start, so running totals say how much is used at any second, and whatever was
received a day before lies before a known point of the line.

Windows cover all days of an ordinary account. Those of a busy one cover a day each, and a second, much
smaller one its days, so it is spread over many tasks. Money is counted in whole millionths: sums stay exact, and an
account that has sent everything on is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import SECONDS_PER_DAY
from moneytrail.operators.legs import stretch, with_numbers
from moneytrail.sources.workspace import new_run_folder

c = F.col

#: No real transfer is as large; anything above, like infinity, is an error of the ledger.
LARGEST_TWD = 1e17
LEAST_TWD = 0.01


def _flows(txn: DataFrame, busy: Sequence[int] | None) -> DataFrame:
    """Per account and second: money received, sent, and received exactly a day before."""
    amount = F.when(c("txn_amt_twd").between(0, LARGEST_TWD), c("txn_amt_twd")).otherwise(0.0).cast("decimal(24, 6)")
    none = F.lit(0).cast("decimal(24, 6)")

    def flow(acct: str, received: Column, sent: Column, aged: Column, days: int = 0) -> Column:
        day, second = c("txn_date") + days, c("txn_timestamp") + days * SECONDS_PER_DAY
        return F.struct(c(acct).alias("acct"), day.alias("txn_date"), second.alias("second"), received.alias("received"), sent.alias("sent"), aged.alias("aged"))

    flows = F.array(flow("from_acct", none, amount, none), flow("to_acct", amount, none, none), flow("to_acct", none, none, amount, days=1))
    each = txn.select(F.inline(flows)).where("acct is not null and txn_date is not null").withColumn("stretch", stretch("txn_date", busy))
    # Dealt as the windows over an account's stretches need them, so they are shuffled once. The join of
    # stretches would filter one of its sides only, and the ledger be read for each.
    each = each.where("stretch is not null").repartition("acct", "stretch")
    return each.groupBy("acct", "stretch", "txn_date", "second").agg(*[F.sum(x).alias(x) for x in ("received", "sent", "aged")])


def _on_the_line(txn: DataFrame, busy: Sequence[int] | None) -> DataFrame:
    """Places on the account's line of received money, for each account and second.

    What is ``received`` lies from ``received_from`` on, sends of the second use up the line from
    ``used_before`` to ``used``, money received a day ago or earlier ends at ``aged``, and
    all sends together get to ``all_used``.
    """
    zero = F.lit(0).cast("decimal(38, 6)")
    inside = Window.partitionBy("acct", "stretch").orderBy("txn_date", "second")
    until_now, earlier = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(Window.unboundedPreceding, -1)
    running = _flows(txn, busy).withColumns(
        {
            "received_before": F.coalesce(F.sum("received").over(earlier), zero),
            "sent_so_far": F.sum("sent").over(until_now),
            "aged_so_far": F.sum("aged").over(until_now),
        }
    )
    # How far sends have run ahead of receipts; at its highest, that much was never there to send.
    seconds = running.withColumn("ahead", c("sent_so_far") - c("received_before")).withColumns({"most_ahead": F.max("ahead").over(until_now), "most_ahead_before": F.max("ahead").over(earlier)})

    totals = [F.sum(x).alias(f"day_{x}") for x in ("received", "sent", "aged")]
    days = running.groupBy("acct", "stretch").agg(*totals, F.max(c("sent_so_far") - c("received_before")).alias("day_ahead"))
    account = Window.partitionBy("acct").orderBy("stretch")
    past, always = account.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("acct")
    days = days.withColumns(
        {
            "past_received": F.coalesce(F.sum("day_received").over(past), zero),
            "past_sent": F.coalesce(F.sum("day_sent").over(past), zero),
            "past_aged": F.coalesce(F.sum("day_aged").over(past), zero),
            "all_sent": F.sum("day_sent").over(always),
        }
    ).withColumn("day_ahead", c("past_sent") - c("past_received") + c("day_ahead"))
    days = days.withColumns({"past_unfunded": F.greatest(F.max("day_ahead").over(past), zero), "all_used": c("all_sent") - F.greatest(F.max("day_ahead").over(always), zero)})
    days = days.drop("day_received", "day_sent", "day_aged", "day_ahead", "all_sent")

    def unfunded(most_ahead: str) -> Column:
        return F.greatest(c("past_unfunded"), c("past_sent") - c("past_received") + c(most_ahead))

    rows = seconds.join(days, ["acct", "stretch"])
    used = c("past_sent") + c("sent_so_far") - unfunded("most_ahead")
    used_before = c("past_sent") + c("sent_so_far") - c("sent") - unfunded("most_ahead_before")
    received_from = c("past_received") + c("received_before")
    aged = c("past_aged") + c("aged_so_far")
    return rows.select("acct", "txn_date", "second", "received", received_from.alias("received_from"), used_before.alias("used_before"), used.alias("used"), aged.alias("aged"), "all_used")


def funds_holding_time(txn: DataFrame) -> DataFrame:
    """Per account of the prepared transfers: money received, forwarded, forwarded within 24 hours,
    and the hours that forwarded money was held, averaged by amount.

    A send uses money received at earlier seconds; what it takes beyond that isn't forwarded.
    Amounts that are null, negative or not finite move nothing. The average is null where
    nothing was forwarded.
    """
    return with_numbers(txn, _holding_time, tell_busy=True)


def _holding_time(txn: DataFrame, busy: Sequence[int] | None = None) -> DataFrame:
    none = F.lit(0).cast("decimal(38, 6)")
    moved = _on_the_line(txn, busy).select(
        "acct",
        "second",
        "received",
        (c("used") - c("used_before")).alias("forwarded"),
        F.greatest(c("used") - F.greatest("used_before", "aged"), none).alias("soon"),
        F.greatest(F.least(c("received"), c("all_used") - c("received_from")), none).alias("passed_on"),
    )
    waited = F.sum(c("second") * (c("forwarded") - c("passed_on")).cast("double"))
    totals = moved.groupBy("acct").agg(*[F.sum(x).cast("double").alias(x) for x in ("received", "forwarded", "soon")], waited.alias("waited"))

    def twd(name: str) -> Column:
        return F.when(c(name) >= LEAST_TWD, c(name)).otherwise(0.0)

    return totals.select(
        "acct",
        twd("received").alias("received_twd"),
        twd("forwarded").alias("forwarded_twd"),
        twd("soon").alias("forwarded_24h_twd"),
        F.when(c("forwarded") >= LEAST_TWD, c("waited") / c("forwarded") / 3600).alias("avg_holding_hours"),
    )


def returned_funds(txn: DataFrame) -> DataFrame:
    """Money that came straight back to the account that had sent it.

    One row for each ``acct`` and ``peer`` where any did: ``sent_twd`` to the peer,
    ``returned_twd`` of it, ``returned_24h_twd`` within 24 hours, and ``avg_return_hours`` by
    amount. What an account gives a peer is kept as a purse of its own and leaves it in the order
    it came, by the rules of :func:`funds_holding_time`. What a peer sends beyond that is its own
    money, which may in turn come back to the peer. Self-transfers and unknown accounts have no purse.
    """

    def purse(owner: str, holder: str) -> Column:
        return F.struct(c(owner).alias("owner"), c(holder).alias("holder"))

    # Most accounts never get anything back, so only pairs with transfers both ways are followed.
    pair = {"one": F.least("from_acct", "to_acct"), "other": F.greatest("from_acct", "to_acct")}
    between = txn.where("from_acct <> to_acct").withColumns(pair)
    both_ways = between.groupBy(*pair).agg(F.bool_or(c("from_acct") < c("to_acct")).alias("there"), F.bool_or(c("from_acct") > c("to_acct")).alias("back")).where("there and back")
    purses = between.join(both_ways, list(pair), "left_semi").withColumns({"to_acct": purse("from_acct", "to_acct"), "from_acct": purse("to_acct", "from_acct")})
    return _holding_time(purses).where("forwarded_twd > 0").select(
        c("acct.owner").alias("acct"),
        c("acct.holder").alias("peer"),
        c("received_twd").alias("sent_twd"),
        c("forwarded_twd").alias("returned_twd"),
        c("forwarded_24h_twd").alias("returned_24h_twd"),
        c("avg_holding_hours").alias("avg_return_hours"),
    )


def _overlay(receipts: DataFrame, sends: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches of the line that one receipt and one send share: ``keys``, ``receipt``, ``send``, ``start`` and ``end``.

    Both sides hold ``start``, ``end`` and ``at``, and cover the same stretch of each key's line
    without gaps. A stretch begins wherever either side has a new row.
    """
    row = F.struct("start", "end", "at")
    nothing = F.lit(None).cast("struct<start: decimal(38, 6), end: decimal(38, 6), at: long>")
    borders = receipts.select(*keys, "start", row.alias("receipt"), nothing.alias("send")).unionByName(sends.select(*keys, "start", nothing.alias("receipt"), row.alias("send")))
    so_far = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    shared = borders.select(*keys, "start", *[F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("receipt", "send")])
    return shared.where("receipt is not null and send is not null").withColumn("end", F.least("receipt.end", "send.end")).where("end > start")


def matched_funds(txn: DataFrame) -> DataFrame:
    """Which received money each send passed on: ``acct``, ``receive_time``, ``send_time``, ``amount_twd``, ``held_hours``.

    One row for each receiving and sending second that share money, by the rules of
    :func:`funds_holding_time`. There are never more rows than seconds with a receipt or a send,
    where pairing every receipt with every later send grows with the square of an account's
    transfers. Whole days are matched first and their seconds then, so no task sees all of an account.
    """
    return with_numbers(txn, _matched, tell_busy=True)


def _matched(txn: DataFrame, busy: Sequence[int]) -> DataFrame:
    spark = txn.sparkSession
    folder = new_run_folder(spark, "funds")
    _on_the_line(txn, busy).write.parquet(folder)
    line = spark.read.parquet(folder)

    def side(start: str, end: Column) -> DataFrame:
        wide = {"start": c(start), "end": F.least(end, c("all_used"))}
        return line.select("acct", "txn_date", c("second").alias("at"), *[value.cast("decimal(38, 6)").alias(name) for name, value in wide.items()]).where("end > start")

    receipts, sends = side("received_from", c("received_from") + c("received")), side("used_before", c("used"))

    def days(rows: DataFrame) -> DataFrame:
        return rows.groupBy("acct", c("txn_date").cast("long").alias("at")).agg(F.min("start").alias("start"), F.max("end").alias("end"))

    pairs = _overlay(days(receipts), days(sends), ["acct"]).select("acct", c("receipt.at").alias("receive_day"), c("send.at").alias("send_day"), c("start").alias("first"), c("end").alias("last"))

    def within(rows: DataFrame, day: str) -> DataFrame:
        """Rows of each pair of days, cut to the stretch that the two days share."""
        joined = rows.join(pairs.withColumn("txn_date", c(day).cast("int")), ["acct", "txn_date"]).where("start < last and end > first")
        return joined.select("acct", "receive_day", "send_day", "at", F.greatest("start", "first").alias("start"), F.least("end", "last").alias("end"))

    found = _overlay(within(receipts, "receive_day"), within(sends, "send_day"), ["acct", "receive_day", "send_day"])
    received, sent = c("receipt.at"), c("send.at")
    per_second = found.groupBy("acct", received.alias("receive_time"), sent.alias("send_time")).agg(F.sum(c("end") - c("start")).cast("double").alias("amount_twd"))
    return per_second.withColumn("held_hours", (c("send_time") - c("receive_time")) / 3600)
