"""Labels from the alert list.

Alert ids are matched exactly as delivered (no trimming or case folding). The alert
set is reduced to distinct keys before any join, so repeated alerts can neither
duplicate feature rows nor skew the join; the join strategy (shuffle or a
size-checked broadcast) is left to adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.components import components
from moneytrail.operators.legs import account_universe


def alerted_accounts(alerts: DataFrame) -> DataFrame:
    """Distinct non-null alerted account ids."""
    return alerts.select("acct").filter(F.col("acct").isNotNull()).distinct()


def label_accounts(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Append ``is_alert`` = 1 for accounts present in ``alerts``, else 0."""
    marks = alerted_accounts(alerts).withColumn("_alerted", F.lit(1))
    return (
        features.join(marks, "acct", "left")
        .withColumn("is_alert", F.coalesce(F.col("_alerted"), F.lit(0)).cast("int"))
        .drop("_alerted")
    )


@dataclass(frozen=True)
class LabelChoice:
    """Alerts chosen to label a profile at cutoff T, and how they were chosen."""

    alerts: DataFrame
    mode: str


def alerts_in_horizon(alerts: DataFrame, t: int, horizon: int = 31) -> DataFrame:
    """Alerts raised in ``(T, T + horizon]``."""
    day = F.col("event_date")
    return alerts.filter((day > F.lit(int(t))) & (day <= F.lit(int(t) + horizon)))


def select_label_alerts(alerts: DataFrame, t: int, horizon: int = 31) -> LabelChoice:
    """Alerts of ``(T, T + horizon]`` when any alert follows T; otherwise every alert.

    The "any alert after T" test is one scalar aggregate.
    """
    later = alerts.filter(F.col("event_date") > F.lit(int(t))).limit(1).count() > 0
    if later:
        return LabelChoice(alerts_in_horizon(alerts, t, horizon), "future")
    return LabelChoice(alerts, "all")


def label_alert_selection(alerts: DataFrame, t: int, horizon: int = 31) -> DataFrame:
    """One row per account of the chosen alerts, with its alert rows and the label mode."""
    choice = select_label_alerts(alerts, t, horizon)
    return (
        choice.alerts.filter(F.col("acct").isNotNull())
        .groupBy("acct")
        .agg(F.count("*").alias("alert_rows"))
        .withColumn("label_mode", F.lit(choice.mode))
    )


def label_account_days(panel: DataFrame, alerts: DataFrame) -> DataFrame:
    """Append ``is_alert`` = 1 to account-days carrying an alert on that exact day."""
    marks = (
        alerts.filter(F.col("acct").isNotNull() & F.col("event_date").isNotNull())
        .select("acct", F.col("event_date").cast("int").alias("txn_date"))
        .distinct()
        .withColumn("_alerted", F.lit(1))
    )
    return (
        panel.join(marks, ["acct", "txn_date"], "left")
        .withColumn("is_alert", F.coalesce(F.col("_alerted"), F.lit(0)).cast("int"))
        .drop("_alerted")
    )


def linked_account_groups(raw: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts that transfers flagged as self-transfers link, directly or through others.

    One row per account of the ledger: its group's smallest id, the group's accounts and how
    many of them were ever alerted, and whether this one was.
    """
    own = raw.filter("is_self_txn = 'Y' and from_acct is not null and to_acct is not null")
    roots = components(own.select(F.col("from_acct").alias("a"), F.col("to_acct").alias("b")))
    members = label_accounts(account_universe(raw), alerts).join(roots.withColumnRenamed("node", "acct"), "acct", "left")
    members = members.select("acct", F.coalesce("root", "acct").alias("group_id"), "is_alert")
    groups = members.groupBy("group_id").agg(F.count("*").alias("group_accounts"), F.sum("is_alert").alias("alerted_accounts"))
    return members.join(groups, "group_id").select("acct", "group_id", "group_accounts", "alerted_accounts", "is_alert")
