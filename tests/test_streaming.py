"""The streaming jobs on a folder that receives files while the query runs."""

from __future__ import annotations

from moneytrail.operators.account import account_features
from moneytrail.operators.prepare import prepare_transfers, run_clock
from moneytrail.plans import from_folder
from moneytrail.plans.sql_statements import oracle_queries
from moneytrail.sources.ledger import REQUIRED_TRANSFER_COLUMNS, TRANSFER_COLUMNS, select_by_name
from moneytrail.streaming.alert_screening import run_alert_screening_stream
from tests.frames import assert_same_rows
from tests.test_sql_agreement import duck

SCHEMA = (
    "from_acct string, to_acct string, is_self_txn string, txn_amt double, txn_date int, "
    "txn_time string, currency_type string, channel_type string"
)

# Made-up deliveries; the second holds a late row for day 1 and a repeat of an earlier row.
FIRST = [
    ("A", "B", "N", 100.0, 2, "10:00:00", "TWD", "01"),
    ("B", "C", "N", 50.0, 2, "11:00:00", "USD", "02"),
]
SECOND = [
    ("C", "A", "Y", 7.0, 1, "09:00:00", "TWD", "UNK"),
    ("A", "B", "N", 100.0, 2, "10:00:00", "TWD", "01"),
    ("D", None, "N", 3.0, 3, "00:00:00", "KRW", "99"),
]


def land(spark, rows, folder):
    df = select_by_name(spark.createDataFrame(rows, SCHEMA), TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_screening_finds_each_hit_once_across_restarts(spark, odd, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    alerts = from_folder.alerts(spark, odd)
    for part in from_folder.transfers(spark, odd).randomSplit([0.6, 0.4], 1):
        part.coalesce(2).write.mode("append").parquet(landing)
        found = run_alert_screening_stream(spark, landing, alerts, state, files_per_batch=1)
    assert_same_rows(found.toPandas(), duck(odd, oracle_queries()["streaming_alert_screening"]))


def test_no_hits_leave_an_empty_table(spark, scratch):
    land(spark, FIRST, f"{scratch}/landing")
    nobody = spark.createDataFrame([], "acct string, event_date int")
    assert run_alert_screening_stream(spark, f"{scratch}/landing", nobody, f"{scratch}/state").count() == 0
