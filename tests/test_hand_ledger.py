"""A six-transfer ledger whose features are worked out by hand, plus edge cases.

All ledgers here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moneytrail.operators import account as A
from moneytrail.operators import labels as L
from moneytrail.operators import prepare as P
from moneytrail.sources.ledger import REQUIRED_TRANSFER_COLUMNS, TRANSFER_COLUMNS, select_by_name

RAW_SCHEMA = (
    "from_acct string, to_acct string, is_self_txn string, txn_amt double, txn_date int, "
    "txn_time string, currency_type string, channel_type string"
)

HAND_ROWS = [
    ("A", "B", "N", 1000.0, 1, "01:00:00", "TWD", "01"),
    ("B", "C", "N", 500.0, 1, "01:30:00", "TWD", "UNK"),
    ("B", "C", "UNK", 100.0, 1, "06:00:00", "USD", "02"),
    ("B", "A", "N", 5000.0, 5, "12:00:00", "JPY", "03"),
    ("A", "A", "Y", 2000.0, 40, "00:59:59", "TWD", "01"),
    ("E", "B", "N", 10.0, 40, "23:00:00", "XXX", "04"),
]
HAND_ALERTS = [("B", 5), ("C", 2), ("Z", 10)]

# Expected account features of the hand ledger (T = 40, D = 3,369,600).
EXPECTED = {
    "sent_count": {"A": 2, "B": 3, "C": 0, "E": 1},
    "received_count": {"A": 2, "B": 2, "C": 2, "E": 0},
    "total_sent_twd": {"A": 3000, "B": 4742, "C": 0, "E": 0},
    "total_received_twd": {"A": 3000, "B": 1000, "C": 3742, "E": 0},
    "in_out_ratio": {"A": 1, "B": 4.742, "C": 0, "E": 0},
    "in_degree": {"A": 2, "B": 2, "C": 1, "E": 0},
    "out_degree": {"A": 2, "B": 2, "C": 0, "E": 1},
    "pass_through_day_count": {"A": 1, "B": 1, "C": 0, "E": 0},
    "night_txn_count": {"A": 1, "B": 2, "C": 1, "E": 0},
    "weekend_txn_count": {"A": 3, "B": 2, "C": 0, "E": 1},
    "round_amount_count": {"A": 2, "B": 1, "C": 0, "E": 0},
    "min_time_between_sent": {"A": 3369599, "B": 16200, "C": 0, "E": 3369600},
    "burst_txn_count": {"A": 1, "B": 1, "C": 0, "E": 0},
    "fast_forward_count": {"A": 0, "B": 2, "C": 0, "E": 0},
    "avg_time_to_forward_hours": {"A": 0, "B": 2.75, "C": 0, "E": 0},
    "recipient_concentration_gini": {"A": 0, "B": 0.166667, "C": 0, "E": 0},
    "hour_entropy_sent": {"A": 1, "B": 1.584963, "C": 0, "E": 0},
    "receive_dominance": {"A": 0, "B": -0.2, "C": 0, "E": 0},
    "txn_per_day": {"A": 2, "B": 2.5, "C": 1, "E": 0.5},
    "is_alert": {"A": 0, "B": 1, "C": 1, "E": 0},
}


def ledger(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    return select_by_name(df, TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS)


def alerts_of(spark, rows):
    return spark.createDataFrame(rows, "acct string, event_date int")


@pytest.fixture(scope="module")
def hand(spark):
    return ledger(spark, HAND_ROWS), alerts_of(spark, HAND_ALERTS)


def features(spark, rows, groups, cutoff=None, currencies=()):
    raw = ledger(spark, rows)
    txn = P.prepare_transfers(raw)
    clock = P.run_clock(txn, cutoff)
    return {r["acct"]: r.asDict() for r in A.account_features(txn, groups, clock, list(currencies)).collect()}


def test_single_day_span_is_one_year(spark):
    rows = [("A", "B", "N", 1.0, 3, "10:00:00", "TWD", "01")]
    clock = P.run_clock(P.prepare_transfers(ledger(spark, rows)))
    assert clock.span_seconds == 31_536_000


@pytest.mark.parametrize("t", [7, 0])
def test_degenerate_cutoffs_give_zero_not_errors(spark, t):
    rows = [
        ("A", "B", "N", 1.0, 0, "10:00:00", "TWD", "01"),
        ("A", "B", "N", 1.0, t, "10:00:00", "TWD", "01"),
    ]
    got = features(spark, rows, ["basic_interactions"], cutoff=t, currencies=["TWD"])
    if t == 7:
        assert got["A"]["activity_spike_7d"] == 0
    else:
        assert got["A"]["currency_diversity_change"] == 0


def test_seven_day_window_edges(spark):
    rows = [
        ("A", "B", "N", 1.0, 3, "10:00:00", "TWD", "01"),  # T - 7: outside
        ("A", "B", "N", 1.0, 4, "10:00:00", "TWD", "01"),  # T - 6: inside
        ("A", "B", "N", 1.0, 10, "10:00:00", "TWD", "01"),
    ]
    got = features(spark, rows, ["recency_7d"])
    assert got["A"]["sent_count_last_7d"] == 2


def test_night_hours_boundaries(spark):
    times = ["00:59:59", "01:00:00", "05:59:59", "06:00:00"]
    rows = [("A", f"P{i}", "N", 1.0, 1, t, "TWD", "01") for i, t in enumerate(times)]
    flags = P.transaction_flags(ledger(spark, rows)).orderBy("txn_time").collect()
    assert [r["is_night_txn"] for r in flags] == [False, True, True, False]


def test_round_amounts_in_double_arithmetic(spark):
    rows = [
        ("A", "B", "N", 0.0, 1, "10:00:00", "TWD", "01"),
        ("A", "B", "N", 5000.0, 1, "10:00:00", "JPY", "01"),
        ("A", "B", "N", 100000.0, 1, "10:00:00", "HKD", "01"),
        ("A", "B", "N", 1000.0, 1, "10:00:00", "KRW", "01"),
    ]
    flags = [(r["txn_amt_twd"], r["is_round_amount"]) for r in P.transaction_flags(ledger(spark, rows)).collect()]
    got = {("null" if a is None else round(a, 3)): f for a, f in flags}
    # 100,000 HKD is 415000.00000000006 in doubles: not round. No rate: not round.
    assert got == {0.0: True, 1000.0: True, 415000.0: False, "null": False}


def test_label_selection_window(spark):
    alerts = alerts_of(spark, [("A", 40), ("B", 41), ("C", 71), ("D", 72)])
    kept = {r["acct"]: r for r in L.label_alert_selection(alerts, 40).collect()}
    assert set(kept) == {"B", "C"}
    assert {r["label_mode"] for r in kept.values()} == {"future"}


def test_labels_all_zero_when_later_alerts_fall_beyond_horizon(spark):
    alerts = alerts_of(spark, [("A", 39), ("A", 72)])
    assert L.label_alert_selection(alerts, 40).count() == 0


def test_burst_boundary(spark):
    rows = [
        ("A", "B", "N", 1.0, 1, "10:00:00", "TWD", "01"),
        ("A", "B", "N", 1.0, 1, "10:59:59", "TWD", "01"),  # gap 3599: burst
        ("A", "B", "N", 1.0, 1, "11:59:59", "TWD", "01"),  # gap 3600: not
    ]
    assert features(spark, rows, ["burst_features"])["A"]["burst_txn_count"] == 1


def test_no_forwarding_within_one_second_or_across_midnight(spark):
    rows = [
        ("X", "A", "N", 1.0, 1, "10:00:00", "TWD", "01"),
        ("A", "Y", "N", 1.0, 1, "10:00:00", "TWD", "01"),
        ("X", "A", "N", 1.0, 1, "23:59:59", "TWD", "01"),
        ("A", "Y", "N", 1.0, 2, "00:00:01", "TWD", "01"),
    ]
    assert features(spark, rows, ["fast_forwarding"])["A"]["fast_forward_count"] == 0


def test_hub_day_forwarding_without_pairs(spark):
    # 2,000 receipts then 2,000 sends of one account on one day: four million pairs,
    # counted from prefix sums without materialising them.
    rec = spark.range(2000).select(
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("from_acct"),
        F.lit("H").alias("to_acct"),
        F.lit("N").alias("is_self_txn"),
        F.lit(1.0).alias("txn_amt"),
        F.lit(1).alias("txn_date"),
        F.lit("08:00:00").alias("txn_time"),
        F.lit("TWD").alias("currency_type"),
        F.lit("01").alias("channel_type"),
    )
    snd = rec.select(
        F.lit("H").alias("from_acct"),
        F.col("from_acct").alias("to_acct"),
        "is_self_txn", "txn_amt", "txn_date",
        F.lit("09:00:00").alias("txn_time"),
        "currency_type", "channel_type",
    )
    raw = select_by_name(rec.unionByName(snd), TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS)
    txn = P.prepare_transfers(raw)
    row = A.account_features(txn, ["fast_forwarding"], P.run_clock(txn)).filter("acct = 'H'").first()
    assert row["fast_forward_count"] == 4_000_000
    assert row["avg_time_to_forward_hours"] == pytest.approx(1.0)


def test_flagged_transfers(spark, hand):
    raw, _ = hand
    txn = P.prepare_transfers(raw)
    assert P.flagged_transfers(txn, "self").count() == 1
    assert P.flagged_transfers(txn, "round").count() == 3
    assert P.flagged_transfers(txn, "currency:TWD").count() == 3
    with pytest.raises(ValueError):
        P.flagged_transfers(txn, "other")
