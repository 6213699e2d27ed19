"""Accounts that wake up after a long silence, as bought or taken-over accounts do.

Everything is decided on account-days, so a busy account costs no more than the ledger has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.legs import account_legs

c = F.col

QUIET_DAYS = 30
WATCHED_DAYS = 7


def reactivated_accounts(txn: DataFrame, alerts: DataFrame, quiet_days: int = QUIET_DAYS, watched_days: int = WATCHED_DAYS) -> DataFrame:
    """One row per account and day on which it moves money again after ``quiet_days`` days or more without any.

    ``txn`` holds prepared transfers. ``quiet_days`` of the result counts the silent days. The
    other measures cover the ``watched_days`` days from that day on: transfers ``received`` and
    ``sent``, their TWD amounts with unknown ones as 0, and ``new_peers``, the other accounts it
    had never dealt with before. ``next_alert_date`` is its first alert from that day on, null
    without one. An account's first day in the ledger ends no silence.
    """
    legs = account_legs(txn)
    amount, received, sent = F.coalesce("txn_amt_twd", F.lit(0.0)), ~c("is_out"), c("is_out")
    days = legs.groupBy("acct", "txn_date").agg(
        F.count_if(received).alias("received"),
        F.count_if(sent).alias("sent"),
        F.sum(F.when(received, amount).otherwise(0.0)).alias("received_twd"),
        F.sum(F.when(sent, amount).otherwise(0.0)).alias("sent_twd"),
    )
    first_met = legs.where("peer <> acct").groupBy("acct", "peer").agg(F.min("txn_date").alias("txn_date"))
    days = days.join(first_met.groupBy("acct", "txn_date").agg(F.count("*").alias("new_peers")), ["acct", "txn_date"], "left")

    by_day = Window.partitionBy("acct").orderBy("txn_date")

    def watched(name: str) -> Column:
        return F.coalesce(F.sum(name).over(by_day.rangeBetween(0, watched_days - 1)), F.lit(0)).alias(name)

    silence = (c("txn_date") - F.lag("txn_date").over(by_day) - 1).alias("quiet_days")
    woken = days.select("acct", "txn_date", silence, *[watched(name) for name in ("received", "sent", "received_twd", "sent_twd", "new_peers")])
    listed = alerts.groupBy("acct").agg(F.collect_set(c("event_date").cast("int")).alias("alert_dates"))
    next_alert = F.array_min(F.filter("alert_dates", lambda day: day >= c("txn_date")))
    return woken.where(c("quiet_days") >= quiet_days).join(listed, "acct", "left").withColumn("next_alert_date", next_alert).drop("alert_dates")
