"""Screens arriving transfers against the alert list, so that payments can be held in time.

A transfer is judged by itself, so the stream keeps no state and drops nothing for lateness. The
alert list is read anew with every micro-batch. Source progress is in Spark's checkpoint and the
hits go to a file sink that lists its committed files there too, so a restart loses and repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moneytrail.operators.casework import screen_transfers
from moneytrail.operators.prepare import prepare_transfers
from moneytrail.streaming.ledger_stream import read_transfer_stream


def start_alert_screening_stream(
    spark: SparkSession,
    source_dir: str,
    alerts: DataFrame,
    state_root: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start writing the hits among the transfers landing in ``source_dir``; read them with :func:`screened_transfers`."""
    arriving = prepare_transfers(read_transfer_stream(spark, source_dir, files_per_batch))
    writer = screen_transfers(arriving, alerts).writeStream.format("parquet").option("path", f"{state_root}/hits").option("checkpointLocation", f"{state_root}/checkpoint")
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def screened_transfers(spark: SparkSession, state_root: str) -> DataFrame:
    """All hits of the micro-batches committed so far."""
    hits = "from_acct string, to_acct string, txn_timestamp long, txn_amt_twd double, from_alert_date int, to_alert_date int"
    return spark.read.schema(hits).parquet(f"{state_root}/hits")


def run_alert_screening_stream(spark: SparkSession, source_dir: str, alerts: DataFrame, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file that has landed, then return the hits."""
    start_alert_screening_stream(spark, source_dir, alerts, state_root, files_per_batch, available_now=True).awaitTermination()
    return screened_transfers(spark, state_root)
