"""Money trails on a small, dense ledger, where chains get long and meet again."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from moneytrail.operators.trails import alerted_money_trail, layering_depth
from moneytrail.plans.sql_statements import oracle_queries
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def ledger():
    """Made up: few accounts and times, so self-loops, ties, repeats and missing recipients occur."""
    rng = random.Random(3)
    rows = [(rng.choice("abcdefgh"), rng.choice([*"abcdefgh", None]), rng.randint(1, 2), rng.randint(0, 40)) for _ in range(90)]
    transfers = pd.DataFrame([(a, b, day, f"00:00:{s:02d}", day * 86400 + s) for a, b, day, s in rows + rows[:9]], columns=["from_acct", "to_acct", "txn_date", "txn_time", "txn_timestamp"])
    return transfers, pd.DataFrame({"acct": ["a", "a", None, "z"], "event_date": [1, 9, 1, 1]})


@pytest.mark.parametrize("name", ["alerted_money_trail", "layering_depth"])
def test_long_chains_match_sql(spark, ledger, name):
    transfers, alerts = ledger
    txn = spark.createDataFrame(transfers, "from_acct string, to_acct string, txn_date int, txn_time string, txn_timestamp long")
    found = alerted_money_trail(txn, spark.createDataFrame(alerts, "acct string, event_date int")) if name == "alerted_money_trail" else layering_depth(txn)
    expected = duckdb.sql(oracle_queries()[name]).df()
    assert expected.iloc[:, 2].max() > 1
    assert_same_rows(found.toPandas(), expected)


def test_nobody_alerted_leaves_no_trail(spark, ledger):
    txn = spark.createDataFrame(ledger[0], "from_acct string, to_acct string, txn_date int, txn_time string, txn_timestamp long")
    nobody = spark.createDataFrame([], "acct string, event_date int")
    assert alerted_money_trail(txn, nobody).count() == 0
    assert layering_depth(txn.limit(0)).count() == 0
