"""Sums split into small transfers, against adding up every 24 hours anew."""

from __future__ import annotations

import math
import random

import pytest

from moneytrail.operators.splitting import split_payments

SCHEMA = "from_acct string, to_acct string, txn_amt_twd double, txn_date int, txn_timestamp long, txn_hour int, currency_type string"
DAY = 86_400


def ledger(seed: int):
    """Made up: few accounts and seconds, so that ties, transfers 24 hours apart and repeated rows occur."""
    rng = random.Random(seed)
    rows = []
    for _ in range(150):
        day, second = rng.randint(1, 12), rng.choice([0, 1, 40_000, DAY - 1])
        rows.append((rng.choice("abcd"), rng.choice([*"abcd", None]), rng.choice([1.0, 2.5, 4.0, 9.5, 10.0, 50.0, 0.0, -3.0, None, math.nan]), day, day * DAY + second))
    return rows + rows[:5]


def prepared(spark, rows):
    return spark.createDataFrame([(*row, 0, "TWD") for row in rows], SCHEMA)


def plainly(rows, limit):
    found = {}
    for acct in "abcd":
        for is_out in (True, False):
            mine = [(t, amount, r if is_out else s) for s, r, amount, _, t in rows if (s if is_out else r) == acct and s != r and amount and 0 < amount < limit]
            windows = []
            for t in {t for t, *_ in mine}:
                inside = [x for x in mine if t - DAY < x[0] <= t]
                if (total := sum(x[1] for x in inside)) >= limit:
                    windows.append((-total, t, len(inside), len({x[2] for x in inside} - {None})))
            if windows:
                total, t, transfers, peers = min(windows)
                found[acct, is_out] = (len({w[1] // DAY for w in windows}), transfers, peers, -total, t)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_small_transfers_add_up(spark, seed):
    rows = ledger(seed)
    found = split_payments(prepared(spark, rows), limit=10).collect()
    wanted = plainly(rows, 10)
    assert len(found) == len(wanted) > 2
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == wanted


def test_a_day_apart_is_not_together(spark):
    rows = [("a", "b", 6.0, 1, DAY + 5), ("a", "c", 6.0, 2, 2 * DAY + 5), ("d", "b", 5.0, 1, DAY + 5), ("d", None, 5.0, 2, 2 * DAY + 4)]
    found = split_payments(prepared(spark, rows), limit=10).collect()
    assert {tuple(r) for r in found} == {("d", True, 1, 2, 1, 10.0, 2 * DAY + 4), ("b", False, 1, 2, 2, 11.0, DAY + 5)}


def test_an_empty_ledger_splits_nothing(spark):
    assert split_payments(prepared(spark, [])).count() == 0
