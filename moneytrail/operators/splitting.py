"""Large sums moved in small transfers, each below the amount from which a bank has to report it.

What counts is the total that an account sends, or receives, within any 24 hours. These touch two
days at most, so the totals of days rule out most accounts before single transfers are looked at.
A transfer counts from its second until a day later, when it is taken off again. What a day
starts with is the whole day before, so each day of an account is added up by itself.

The days that remain, and the peaks, are written before transfers are joined with them. Spark then
knows their size, and where they are few it doesn't shuffle the other transfers at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import SECONDS_PER_DAY
from moneytrail.operators.legs import account_legs
from moneytrail.sources.workspace import new_run_folder

c = F.col

#: Cash of this worth in TWD has to be reported in Taiwan.
REPORTED_TWD = 500_000
SIDE = ["acct", "is_out"]


def split_payments(txn: DataFrame, limit: float = REPORTED_TWD) -> DataFrame:
    """Accounts that sent (``is_out``) or received ``limit`` or more within 24 hours in transfers below it.

    ``days`` counts the days on which such a transfer brought the last 24 hours to the limit. The
    other columns describe the 24 hours with the highest total, the first of equal ones:
    ``peak_twd``, its ``peak_transfers`` and their ``peak_peers``, and ``peak_time``, the second of
    the last one. Many transfers with few peers point to a split payment, as many peers do to a shop.
    Transfers from an account to itself and those without a positive amount aren't counted; an
    unknown peer is no peer. A transfer exactly 24 hours before another isn't counted with it.
    """
    spark, folder = txn.sparkSession, new_run_folder(txn.sparkSession, "split-payments")
    # Decimals leave nothing behind when an amount is taken off again.
    twd = c("txn_amt_twd").cast("decimal(24, 6)").alias("twd")
    below = account_legs(txn).where((c("txn_amt_twd") > 0) & (c("txn_amt_twd") < limit) & ~c("peer").eqNullSafe(c("acct")))
    small = below.select(*SIDE, "peer", "txn_date", c("txn_timestamp").alias("second"), twd)

    day_before = Window.partitionBy(*SIDE).orderBy("txn_date").rangeBetween(-1, -1)
    days = small.groupBy(*SIDE, "txn_date").agg(F.sum("twd").alias("day_twd"), F.count("*").alias("day_transfers"))
    days = days.select(*SIDE, "txn_date", "day_twd", *[F.coalesce(F.sum(f"day_{name}").over(day_before), F.lit(0)).alias(f"past_{name}") for name in ("twd", "transfers")])
    days.where(c("past_twd") + c("day_twd") >= limit).drop("day_twd").write.parquet(f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")

    def change(later: int, sign: int) -> Column:
        day, second = c("txn_date") + later, c("second") + later * SECONDS_PER_DAY
        return F.struct(day.alias("txn_date"), second.alias("second"), (sign * c("twd")).alias("twd"), F.lit(sign).alias("transfers"))

    changes = small.select(*SIDE, F.inline(F.array(change(0, 1), change(1, -1)))).join(days, [*SIDE, "txn_date"])
    past = ["past_twd", "past_transfers"]
    seconds = changes.groupBy(*SIDE, "txn_date", "second", *past).agg(F.sum("twd").alias("twd"), F.sum("transfers").alias("transfers"), F.max("transfers").alias("newest"))
    until_now = Window.partitionBy(*SIDE, "txn_date").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    last_day = {name: c(f"past_{name}") + F.sum(name).over(until_now) for name in ("twd", "transfers")}
    reached = seconds.withColumns(last_day).where((c("newest") > 0) & (c("twd") >= limit))
    highest = reached.groupBy(*SIDE, "txn_date").agg(F.max(F.struct("twd", (-c("second")).alias("before"), "transfers")).alias("peak"))
    peaks = highest.groupBy(*SIDE).agg(F.count("*").alias("days"), F.max("peak").alias("peak"))
    peaks.select(*SIDE, "days", c("peak.transfers").alias("peak_transfers"), c("peak.twd").cast("double").alias("peak_twd"), (-c("peak.before")).alias("peak_time")).write.parquet(f"{folder}/peaks")
    peaks = spark.read.parquet(f"{folder}/peaks")

    last = F.floor(c("peak_time") / SECONDS_PER_DAY).cast("int")
    both_days = peaks.withColumn("txn_date", F.explode(F.array(last - 1, last)))
    inside = small.join(both_days, [*SIDE, "txn_date"]).where((c("second") <= c("peak_time")) & (c("second") > c("peak_time") - SECONDS_PER_DAY))
    found = inside.groupBy(*peaks.columns, "peer").agg(F.lit(1)).groupBy(*peaks.columns).agg(F.count("peer").alias("peak_peers"))
    return found.select(*SIDE, "days", "peak_transfers", "peak_peers", "peak_twd", "peak_time")
