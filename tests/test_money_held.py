"""Holding times and alert exposure on a small, dense ledger, against plain calculations."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from moneytrail.operators import exposure
from moneytrail.operators.exposure import alert_exposure
from moneytrail.operators.holding import funds_holding_time, matched_funds, returned_funds

SCHEMA = "from_acct string, to_acct string, txn_amt_twd double, txn_date int, txn_timestamp long"


def ledger(seed: int, accounts: str = "abcdef"):
    """Made up: few accounts, seconds and amounts, so that ties, self-loops and exact balances occur."""
    rng = random.Random(seed)
    amounts = [0.1, 0.2, 0.3, 50.0, 1e12, 0.0, None, -5.0, math.inf, math.nan]
    rows = []
    for _ in range(120):
        day, second = rng.randint(1, 6), rng.choice([0, 1, 40_000, 86_399])
        rows.append((rng.choice(accounts), rng.choice([*accounts, None]), rng.choice(amounts[: rng.choice([4, 10])]), day, day * 86_400 + second))
    return rows + rows[:10]


def matches(rows, acct):
    """Tenths received, and those by receiving and sending second: first in, first out, one receipt at a time."""
    events = []
    for sender, recipient, amount, _, second in rows:
        tenths = round(amount * 10) if amount is not None and 0 <= amount < math.inf else 0
        events += [(second, side, tenths) for side, who in enumerate((sender, recipient)) if who == acct]
    waiting, received, found = deque(), 0, defaultdict(int)
    for second, is_receipt, amount in sorted(events):
        if is_receipt:
            received += amount
            waiting.append([second, amount])
        while not is_receipt and amount and waiting and waiting[0][0] < second:
            moved = min(amount, waiting[0][1])
            found[waiting[0][0], second] += moved
            amount, waiting[0][1] = amount - moved, waiting[0][1] - moved
            if not waiting[0][1]:
                waiting.popleft()
    return received, {times: moved for times, moved in found.items() if moved}


def held(rows, acct):
    received, found = matches(rows, acct)
    sent = sum(found.values())
    soon = sum(moved for (a, b), moved in found.items() if b - a < 86_400)
    return received / 10, sent / 10, soon / 10, sum(moved * (b - a) for (a, b), moved in found.items()) / sent / 3600 if sent else None


@pytest.mark.parametrize("seed", range(4))
def test_money_leaves_in_the_order_it_came(spark, seed):
    rows = ledger(seed)
    found = {r[0]: tuple(r)[1:] for r in funds_holding_time(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set("abcdef")
    for acct, values in found.items():
        for value, wanted in zip(values, held(rows, acct), strict=True):
            assert value == wanted or value == pytest.approx(wanted, rel=1e-9), acct


@pytest.mark.parametrize("seed", range(4))
def test_every_send_knows_where_its_money_came_from(spark, seed):
    rows = ledger(seed)
    found = matched_funds(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = {(acct, *times): moved / 10 for acct in "abcdef" for times, moved in matches(rows, acct)[1].items()}
    assert len(found) == len(wanted) > 50
    assert {tuple(r)[:3]: r.amount_twd for r in found} == pytest.approx(wanted, rel=1e-12)
    assert all(r.held_hours == (r.send_time - r.receive_time) / 3600 for r in found)


@pytest.mark.parametrize("seed", range(3))
def test_money_comes_back_from_those_who_got_it(spark, seed):
    rows = ledger(seed, "abc")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in returned_funds(spark.createDataFrame(rows, SCHEMA)).collect()}
    wanted = {}
    for acct, peer in itertools.permutations("abc", 2):
        between = [("purse", None, *row[2:]) if row[:2] == (peer, acct) else (None, "purse", *row[2:]) for row in rows if row[:2] in ((acct, peer), (peer, acct))]
        if (values := held(between, "purse"))[1]:
            wanted[acct, peer] = values
    assert set(found) == set(wanted) and len(wanted) > 3
    for pair, values in wanted.items():
        assert found[pair] == pytest.approx(values, rel=1e-9), pair


def test_an_empty_ledger_holds_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert funds_holding_time(nothing).count() == matched_funds(nothing).count() == returned_funds(nothing).count() == 0


def exact(rows, alerted):
    """The same balance solved as a dense linear system."""
    ids = sorted({a for row in rows for a in row[:2] if a})
    weight = np.zeros((len(ids), len(ids)))
    for a, b, *_ in rows:
        if a and b and a != b:
            weight[ids.index(a), ids.index(b)] += 1
            weight[ids.index(b), ids.index(a)] += 1
    source = np.array([a in alerted for a in ids], float)
    passed = 0.85 * weight / np.maximum(weight.sum(axis=0), 1)
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - passed, 0.15 * source / max(source.sum(), 1)), strict=True))


@pytest.mark.parametrize(("links_per_part", "most_broadcast"), [(50_000, 100_000), (1, 0)])
def test_exposure_is_the_balance(spark, monkeypatch, links_per_part, most_broadcast):
    monkeypatch.setattr(exposure, "LINKS_PER_PART", links_per_part)
    monkeypatch.setattr(exposure, "MOST_BROADCAST", most_broadcast)
    chain = [(f"c{i}", f"c{i + 1}", 1.0, 1, 86_400) for i in range(25)]
    apart = [("x", "y", 1.0, 1, 86_400), ("lone", "lone", 1.0, 1, 86_400)]
    rows = ledger(1) + chain + apart + [("a", "c0", 1.0, 1, 86_400)]
    alerts = [("b", 1), ("b", 2), ("lone", 1), ("elsewhere", 1), (None, 1)]
    found = alert_exposure(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(alerts, "acct string, event_date int")).collect()
    wanted = exact(rows, {"b", "lone"})
    assert {r.acct for r in found} == set(wanted)
    assert {r.acct for r in found if r.is_alert} == {"b", "lone"}
    for r in found:
        assert r.exposure == pytest.approx(wanted[r.acct], rel=1e-3, abs=0), r.acct


def test_nobody_alerted_exposes_nobody(spark):
    alerts = spark.createDataFrame([], "acct string, event_date int")
    assert {r.exposure for r in alert_exposure(spark.createDataFrame(ledger(2), SCHEMA), alerts).collect()} == {0.0}
    assert alert_exposure(spark.createDataFrame([], SCHEMA), alerts).count() == 0
