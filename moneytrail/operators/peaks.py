"""The busiest 24 hours of every account, wherever in the day they begin.

A transfer counts from its second until a day later, when it is taken off again. A running sum of
what comes and what goes is then the total of the last 24 hours. For a busy account it runs within each day, on top
of what the day before left, so the account is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import SECONDS_PER_DAY
from moneytrail.operators.legs import account_legs, stretch, with_numbers

c = F.col


def activity_peaks(txn: DataFrame) -> DataFrame:
    """Per account of the prepared transfers the most it received and sent within any 24 hours.

    ``peak_received_24h`` and ``peak_sent_24h`` count transfers, ``peak_received_24h_twd`` and
    ``peak_sent_24h_twd`` add up their amounts, unknown ones as 0. The four peaks may lie in different
    hours. A transfer exactly 24 hours before another is no longer counted with it.
    """
    return with_numbers(txn, _peaks, tell_busy=True)


def _peaks(txn: DataFrame, busy: Sequence[int]) -> DataFrame:
    # Decimals leave nothing behind when an amount is taken off again.
    amount = F.coalesce("txn_amt_twd", F.lit(0.0)).cast("decimal(24, 6)")
    measures = {"received_24h": (~c("is_out")).cast("long"), "sent_24h": c("is_out").cast("long"), "received_24h_twd": F.when(~c("is_out"), amount).otherwise(0), "sent_24h_twd": F.when(c("is_out"), amount).otherwise(0)}

    def change(days: int, sign: int) -> Column:
        values = [(sign * value).alias(name) for name, value in measures.items()]
        return F.struct((c("txn_date") + days).alias("day"), (c("txn_timestamp") + days * SECONDS_PER_DAY).alias("second"), *values)

    changes = account_legs(txn).select("acct", F.inline(F.array(change(0, 1), change(1, -1)))).withColumn("stretch", stretch("day", busy))
    seconds = changes.repartition("acct", "stretch").groupBy("acct", "stretch", "day", "second").agg(*[F.sum(name).alias(name) for name in measures])
    inside = Window.partitionBy("acct", "stretch").orderBy("day", "second").rowsBetween(Window.unboundedPreceding, 0)
    running = seconds.select("acct", "stretch", *[F.sum(name).over(inside).alias(name) for name in measures], *[c(name).alias(f"net_{name}") for name in measures])
    days = running.groupBy("acct", "stretch").agg(*[F.max(name).alias(name) for name in measures], *[F.sum(f"net_{name}").alias(f"net_{name}") for name in measures])
    before = Window.partitionBy("acct").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.select("acct", *[(c(name) + F.coalesce(F.sum(f"net_{name}").over(before), F.lit(0))).alias(name) for name in measures])
    return peaks.groupBy("acct").agg(*[F.max(name).cast("double" if name.endswith("twd") else "long").alias(f"peak_{name}") for name in measures])
