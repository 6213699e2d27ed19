"""Dataset reports: input profile, data-quality checks, label balance and currency usage.

Each report is a single global aggregate (partial aggregation on every partition, one
tiny final merge), so none of them moves rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, FeatureConfig

c = F.col

TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def valid_time(col: Column) -> Column:
    """``HH:MM:SS`` with hour 00-23 and minute and second 00-59."""
    return F.coalesce(col.rlike(TIME_PATTERN), F.lit(False))


def valid_channel(col: Column) -> Column:
    """``UNK`` or the text of an integer of any length."""
    return F.coalesce(col == "UNK", F.lit(False)) | F.coalesce(col.rlike(INTEGER_TEXT), F.lit(False))


def input_profile(
    raw: DataFrame, alerts: DataFrame, t: int, labelled_accounts: DataFrame, label_mode: str
) -> DataFrame:
    """One row: sizes, day ranges and distinct counts of the inputs."""
    ledger = raw.agg(
        F.count("*").alias("transfer_rows"),
        F.min("txn_date").cast("int").alias("first_txn_date"),
        F.max("txn_date").cast("int").alias("last_txn_date"),
        F.count_distinct("currency_type").alias("currencies"),
        F.count_if(c("txn_date") <= F.lit(int(t))).alias("rows_up_to_t"),
    )
    ids = raw.select(F.explode(F.array("from_acct", "to_acct")).alias("acct")).filter(c("acct").isNotNull())
    accounts = ids.agg(F.count_distinct("acct").alias("accounts"))
    alert_part = alerts.agg(
        F.count("*").alias("alert_rows"),
        F.min("event_date").cast("int").alias("first_event_date"),
        F.max("event_date").cast("int").alias("last_event_date"),
        F.count_distinct("acct").alias("alerted_accounts"),
    )
    labelled = labelled_accounts.agg(F.count("*").alias("labelled_accounts"))
    # All four parts are single-row aggregates; joining them on a constant key is free.
    one = F.lit(1)
    parts = [p.withColumn("_k", one) for p in (ledger, alert_part, accounts, labelled)]
    row = parts[0]
    for p in parts[1:]:
        row = row.join(p, "_k")
    return row.select(
        "transfer_rows",
        "first_txn_date",
        "last_txn_date",
        "alert_rows",
        "first_event_date",
        "last_event_date",
        "alerted_accounts",
        "accounts",
        "currencies",
        "rows_up_to_t",
        "labelled_accounts",
        F.lit(label_mode).alias("label_mode"),
    )


QUALITY_CHECKS = (
    "null_to_acct",
    "self_loop",
    "null_self_flag",
    "unknown_self_flag",
    "null_currency",
    "unrated_currency",
    "bad_time",
    "bad_channel",
    "zero_amount",
    "negative_amount",
    "repeated_row",
)


def quality_conditions(config: FeatureConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Row-level predicate of each data-quality check (except repeats)."""
    rated = list(config.rates)
    return {
        "null_to_acct": c("to_acct").isNull(),
        "self_loop": F.coalesce(c("from_acct") == c("to_acct"), F.lit(False)),
        "null_self_flag": c("is_self_txn").isNull(),
        "unknown_self_flag": F.coalesce(~c("is_self_txn").isin("Y", "N", "UNK"), F.lit(False)),
        "null_currency": c("currency_type").isNull(),
        "unrated_currency": F.coalesce(~c("currency_type").isin(*rated), F.lit(False)),
        "bad_time": ~valid_time(c("txn_time")),
        "bad_channel": ~valid_channel(c("channel_type")),
        "zero_amount": F.coalesce(c("txn_amt") == 0, F.lit(False)),
        "negative_amount": F.coalesce(c("txn_amt") < 0, F.lit(False)),
    }


def transfer_quality_report(raw: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing each check, every check listed, with the total row count."""
    conds = quality_conditions(config)
    counts = raw.agg(
        F.count("*").alias("total_rows"), *[F.count_if(cond).alias(name) for name, cond in conds.items()]
    )
    # Exact repeats: rows beyond the first of each group equal in every column (nulls equal).
    repeats = raw.groupBy(*raw.columns).count().agg(
        F.coalesce(F.sum(c("count") - 1), F.lit(0)).cast("long").alias("repeated_row")
    )
    one = F.lit(1)
    wide = counts.withColumn("_k", one).join(repeats.withColumn("_k", one), "_k")
    entries = [F.struct(F.lit(name).alias("check"), c(name).cast("long").alias("failing_rows")) for name in QUALITY_CHECKS]
    return wide.select(F.inline(F.array(*entries)), c("total_rows").cast("long").alias("total_rows"))


def label_summary_rows(tables: Sequence[tuple[str, DataFrame, int]]) -> DataFrame:
    """One row per labelled table: rows, feature count, positives and alert rate."""
    parts = []
    for name, df, features in tables:
        parts.append(
            df.agg(F.count("*").alias("rows"), F.coalesce(F.sum("is_alert"), F.lit(0)).cast("long").alias("positives"))
            .select(
                F.lit(name).alias("output"),
                "rows",
                F.lit(int(features)).alias("feature_count"),
                "positives",
                F.try_divide(c("positives").cast("double"), c("rows")).alias("alert_rate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def currency_usage(history: DataFrame) -> DataFrame:
    """Per currency, the sum over all history rows of its running total count.

    Sums running totals, so it weights early transfers by how long an account stays
    active; it is a usage score, not a transfer count. Largest first.
    """
    used = history.select(F.explode(F.map_filter("total_currency_so_far", lambda _, n: n > 0)).alias("currency_type", "n"))
    return (
        used.groupBy("currency_type")
        .agg(F.sum("n").alias("usage"))
        .select("currency_type", F.concat(F.lit("total_currency_"), c("currency_type"), F.lit("_so_far")).alias("column_name"), "usage")
        .orderBy(c("usage").desc(), c("currency_type").asc())
    )
