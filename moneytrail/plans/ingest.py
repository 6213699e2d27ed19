"""Ingest jobs: read deliveries by column name, quarantine bad rows, write clean tables.

Values are validated without raising: text that does not parse is caught by
``try_cast`` and regular expressions, so one malformed row goes to quarantine
instead of failing the load. Good and quarantined rows together are exactly the
input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, FeatureConfig
from moneytrail.operators.prepare import prepare_transfers
from moneytrail.operators.reports import valid_channel, valid_time
from moneytrail.sources.ledger import (
    ALERT_COLUMNS,
    REQUIRED_TRANSFER_COLUMNS,
    TRANSFER_COLUMNS,
    MissingColumnError,
    load_any,
    write_table,
)

c = F.col


def _raw_by_name(df: DataFrame, columns: dict[str, str], required) -> DataFrame:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(f"input lacks required column(s): {', '.join(missing)}")
    return df.select(*[c(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in columns.items()])


def _failed_checks(checks: dict[str, Column]) -> Column:
    """Comma-separated names of the failed checks; null when the row is good."""
    names = F.concat_ws(",", *[F.when(bad, F.lit(name)) for name, bad in checks.items()])
    return F.when(names != "", names)


def transfer_checks(raw: DataFrame) -> dict[str, Column]:
    """Reasons a ledger row cannot be used."""
    amount = c("txn_amt").try_cast("double")
    return {
        "missing_from_acct": c("from_acct").isNull() | (c("from_acct").cast("string") == ""),
        "missing_txn_date": c("txn_date").try_cast("int").isNull(),
        "bad_txn_amt": amount.isNull() | (amount < 0) | F.isnan(amount) | (F.abs(amount) == float("inf")),
        "bad_txn_time": ~valid_time(c("txn_time").cast("string")),
        "bad_channel_type": ~valid_channel(c("channel_type").cast("string")),
    }


def split_transfers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows typed as the ledger, bad rows unchanged plus ``failed_check``)."""
    flagged = raw.withColumn("failed_check", _failed_checks(transfer_checks(raw)))
    good = flagged.filter(c("failed_check").isNull()).select(
        *[c(n).cast(t).alias(n) for n, t in TRANSFER_COLUMNS.items()]
    )
    bad = flagged.filter(c("failed_check").isNotNull())
    return good, bad


def ingest_transfers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    fmt: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the prepared ledger of the good rows and quarantine the rest; return the
    prepared ledger as written. A channel code beyond 32 bits is kept as null."""
    raw = _raw_by_name(load_any(spark, input_path, fmt), TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS)
    good, bad = split_transfers(raw)
    write_table(bad, quarantine_path)
    write_table(prepare_transfers(good, config), output_path)
    return spark.read.parquet(output_path)


def split_alerts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct good alerts, bad rows unchanged plus ``failed_check``)."""
    checks = {
        "missing_acct": c("acct").isNull() | (c("acct").cast("string") == ""),
        "missing_event_date": c("event_date").try_cast("int").isNull(),
    }
    flagged = raw.withColumn("failed_check", _failed_checks(checks))
    good = (
        flagged.filter(c("failed_check").isNull())
        .select(c("acct").cast("string").alias("acct"), c("event_date").cast("int").alias("event_date"))
        .distinct()
    )
    return good, flagged.filter(c("failed_check").isNotNull())


def ingest_alerts(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, fmt: str | None = None
) -> DataFrame:
    """Write the distinct usable alerts and quarantine the rest; return the alerts."""
    raw = _raw_by_name(load_any(spark, input_path, fmt), ALERT_COLUMNS, tuple(ALERT_COLUMNS))
    good, bad = split_alerts(raw)
    write_table(bad, quarantine_path)
    write_table(good, output_path)
    return spark.read.parquet(output_path)
