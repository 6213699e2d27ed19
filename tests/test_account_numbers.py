"""Numbers that stand for accounts while features are computed."""

from __future__ import annotations

from pyspark.sql import functions as F

from moneytrail.operators import approx, holding, legs as G, peaks
from moneytrail.operators.legs import account_numbers, numbers_and_busy, peer_features
from moneytrail.operators.timing import day_edges, gap_profile, second_grain, within_day


def test_no_two_accounts_share_a_number(spark):
    txn = spark.createDataFrame([("a", "b"), ("b", "cc"), ("cc", None)], "from_acct string, to_acct string")

    def by_length_first(name, seed):
        return F.when(seed == 0, F.length(name).cast("long")).otherwise(F.xxhash64(name, seed))

    number = account_numbers(txn, by_length_first)
    found = {r[0]: r[1] for r in txn.select("to_acct", number("to_acct")).collect()}
    assert found[None] is None and found["b"] not in (None, 1, found["cc"])


def test_busy_accounts_are_listed(spark):
    txn = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", None)], "from_acct string, to_acct string")
    number, busy = numbers_and_busy(txn, busy_legs=2)
    assert busy == [txn.select(number("from_acct")).first()[0]]


def test_only_busy_accounts_are_parted_into_days(spark):
    day = 86_400
    rows = [(1, 2, True, 5, 5 * day + 9), (1, 2, False, 5, 5 * day + 3), (1, 3, False, 6, 6 * day), (1, 3, True, 6, 6 * day), (1, 2, True, 9, 9 * day + 1), (4, 1, False, 7, 7 * day)]
    legs = spark.createDataFrame(rows, "acct long, peer long, is_out boolean, txn_date int, txn_timestamp long").coalesce(1)
    ordinary, busy = (legs.withColumn("busy", F.lit(x)) for x in (False, True))
    parts = [day_edges(within_day(second_grain(x))).count() for x in (ordinary, busy)]
    assert parts == [2, 4]
    for measure in (lambda x: gap_profile(x, 77), lambda x: peer_features(x, 6)):
        expected = sorted(map(str, measure(legs).collect()))
        assert sorted(map(str, measure(ordinary).collect())) == sorted(map(str, measure(busy).collect())) == expected


def _few_transfers(spark):
    day = 86_400
    rows = [(1, 2, 5.0, 3, 3 * day + 80_000), (2, 1, 4.0, 4, 4 * day + 10), (2, 3, 9.0, 4, 4 * day + 90), (1, 2, 2.5, 5, 5 * day), (3, 2, 1.0, 8, 8 * day + 7), (2, 1, 3.0, 9, 9 * day + 7), (2, None, 1.0, 9, 9 * day + 8)]
    txn = spark.createDataFrame(rows, "from_acct long, to_acct long, txn_amt_twd double, txn_date int, txn_timestamp long")
    return txn.withColumns({"txn_hour": F.lit(0), "currency_type": F.lit("TWD")}).coalesce(1)


def _same_for_busy_accounts(measure):
    expected = sorted(map(str, measure([]).collect()))
    assert expected and sorted(map(str, measure([1, 2]).collect())) == expected


def test_held_money_is_the_same_for_busy_accounts(spark):
    txn = _few_transfers(spark)
    _same_for_busy_accounts(lambda busy: holding._holding_time(txn, busy))


def test_peaks_are_the_same_for_busy_accounts(spark):
    txn = _few_transfers(spark)
    _same_for_busy_accounts(lambda busy: peaks._peaks(txn, busy))


def test_approximate_medians_are_the_same_for_busy_accounts(spark):
    legs = G.account_legs(_few_transfers(spark))
    _same_for_busy_accounts(lambda busy: approx.approx_gap_median(legs.withColumn("busy", F.col("acct").isin(busy)), 77))
