"""The path-to-path jobs: CSV round trips, quarantine, ordering, plan shape and the model."""

from __future__ import annotations

import glob

import pytest
from moneytrail.operators.prepare import PREPARED_COLUMNS, prepare_transfers
from moneytrail.plans import from_folder as Q
from moneytrail.plans import ingest
from moneytrail.sources.ledger import MissingColumnError


def test_ingest_quarantines_bad_rows(spark, scratch):
    # Made-up deliveries with deliberately broken rows.
    rows = [
        ("a", "b", "N", "10", "1", "01:00:00", "TWD", "01"),
        ("", "b", "N", "10", "1", "01:00:00", "TWD", "01"),
        ("a", None, "N", "-1", "1", "01:00:00", "TWD", "01"),
        ("a", "b", "N", "ten", "1", "01:00:00", "TWD", "01"),
        ("a", "b", "N", "10", "1", "24:00:00", "TWD", "01"),
        ("a", "b", "N", "10", "1", "1:00:00", "TWD", "01"),
        ("a", "b", "N", "10", "1", "01:00:00", "TWD", "x1"),
        ("a", "b", "Q", "10", None, "01:00:00", "usd", "UNK"),
        ("a", None, None, "10", "2", "23:59:59", None, "99"),
        ("a", "b", "N", "10", "2", "12:00:00", "TWD", "12345678901"),
    ]
    cols = "from_acct string, to_acct string, is_self_txn string, txn_amt string, txn_date string, txn_time string, currency_type string, channel_type string"
    spark.createDataFrame(rows, cols).write.mode("overwrite").option("header", True).csv(f"{scratch}/in.csv")
    good = ingest.ingest_transfers(spark, f"{scratch}/in.csv", f"{scratch}/ok", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert good.count() == 3 and bad.count() == 7
    assert good.filter("channel_type is null").count() == 1
    assert good.count() + bad.count() == len(rows)
    assert tuple(good.columns) == PREPARED_COLUMNS
    with pytest.raises(MissingColumnError):
        spark.createDataFrame([("a",)], "from_acct string").write.mode("overwrite").parquet(f"{scratch}/thin")
        ingest.ingest_transfers(spark, f"{scratch}/thin", f"{scratch}/o2", f"{scratch}/b2")


def test_ingest_alerts_keeps_ids_exactly(spark, scratch):
    rows = [("ab", 1), ("AB", 1), ("ab", 1), ("", 2), (None, 3), ("cd", None)]
    spark.createDataFrame(rows, "acct string, event_date int").write.mode("overwrite").parquet(f"{scratch}/al")
    good = ingest.ingest_alerts(spark, f"{scratch}/al", f"{scratch}/al_ok", f"{scratch}/al_bad")
    assert sorted(tuple(r) for r in good.collect()) == [("AB", 1), ("ab", 1)]
    assert spark.read.parquet(f"{scratch}/al_bad").count() == 3


def test_plans_stay_in_the_jvm(spark, sf001):
    for name in ("full_account_profile", "daily_account_history", "basic_account_features", "event_gaps"):
        plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        # Every window is partitioned: no single-partition exchange feeds a window.
        assert "SinglePartition" not in plan, name


def test_a_final_line_break_makes_a_row_bad(spark):
    # Made-up values that only look right.
    raw = spark.createDataFrame([("a", 1, 1.0, "12:00:00\n", "01"), ("a", 1, 1.0, "12:00:00", "01\n")], "from_acct string, txn_date int, txn_amt double, txn_time string, channel_type string")
    checks = ingest.transfer_checks(raw)
    assert [tuple(r) for r in raw.select(checks["bad_txn_time"], checks["bad_channel_type"]).collect()] == [(True, False), (False, True)]


def test_time_windows_are_split_by_day(spark, sf001):
    # A hub account must not meet all its legs in one task: per-second windows are
    # partitioned by (acct, txn_date); only the per-day table is windowed by account.
    import re

    df = Q.burst_features(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    specs = re.findall(r"windowspecdefinition\(([^)]*?)(?: ASC| DESC)", plan)
    assert specs
    for spec in specs:
        cols = [re.sub(r"#\d+L?", "", x).strip() for x in spec.split(",")]
        assert cols[0] == "acct"
        if "txn_timestamp" in cols:
            assert "txn_date" in cols[:-1], spec
