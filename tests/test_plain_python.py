"""Feature values against plain Python over an invented ledger with very many currencies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest

from moneytrail.operators.reports import currency_usage
from moneytrail.operators.timing import day_edges, within_day
from moneytrail.plans import from_folder as Q
from moneytrail.sources.ledger import TRANSFER_COLUMNS

CODES = [f"C{i:04d}" for i in range(1_500)]
RATES = {"TWD": 1.0, "USD": 32.42}
EPS = 1e-6


@pytest.fixture(scope="module")
def rows():
    """Made up: 3,000 transfers among 12 accounts over 40 days, each code used at least once."""
    rng = random.Random(8)
    accounts = ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k", None]
    found = []
    for i in range(3_000):
        code = CODES[i] if i < len(CODES) else rng.choice(["TWD", "TWD", "USD", None])
        time = f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:00"
        found.append((rng.choice(accounts[:-1]), "01", rng.choice(accounts), "01", rng.choice("YN"), float(rng.randrange(5_000)), rng.randint(1, 40), time, code, rng.choice(["01", "UNK"])))
    return found


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("many-codes"))
    names = ["from_acct", "from_acct_type", "to_acct", "to_acct_type", *list(TRANSFER_COLUMNS)[2:]]
    schema = "from_acct string, from_acct_type string, to_acct string, to_acct_type string, is_self_txn string, txn_amt double, txn_date int, txn_time string, currency_type string, channel_type string"
    assert set(names) >= set(TRANSFER_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/transfers.parquet")
    spark.createDataFrame([("a", 3), ("a", 3), ("b", 60)], "acct string, event_date int").write.parquet(f"{path}/alerts.parquet")
    return path


@pytest.fixture(scope="module")
def sides(rows):
    """(account, peer, sent?, amount in TWD, day, hour, code, self flag, channel) for both sides of each row."""
    found = []
    for sender, _, receiver, _, own, amount, day, time, code, channel in rows:
        twd = amount * RATES[code] if code in RATES else None
        rest = (twd, day, int(time[:2]), code, own == "Y", -1 if channel == "UNK" else int(channel))
        found += [(sender, receiver, True, *rest)] + ([(receiver, sender, False, *rest)] if receiver else [])
    return found


def _maps(row, *names):
    return [{k: v for k, v in row[name].items() if v} for name in names]


def test_legs_are_both_sides_of_each_transfer(spark, folder, sides):
    got = Counter((r.acct, r.peer, r.is_out, r.txn_amt_twd, r.txn_date, r.txn_hour, r.currency_type) for r in Q.account_legs(spark, folder).collect())
    assert got == Counter(s[:7] for s in sides)


def test_one_entry_per_currency(spark, folder, rows):
    codes = {*CODES, "TWD", "USD"}
    for r in Q.one_hot_currency(spark, folder).collect():
        assert r.currency_indicator.keys() == codes
        assert {k for k, v in r.currency_indicator.items() if v} == ({r.currency_type} - {None})


def test_account_profile_per_currency(spark, folder, sides):
    for r in Q.currency_profile(spark, folder).collect():
        own = [s for s in sides if s[0] == r.acct and s[6]]
        sent, received = (Counter(s[6] for s in own if s[2] == out) for out in (True, False))
        last7 = Counter(s[6] for s in own if s[4] > 33)
        assert len(r.sent_currency_total) == 1_502
        assert _maps(r, "sent_currency_total", "received_currency_total", "total_currency_total", "total_currency_last_7d") == [sent, received, sent + received, last7]
        total = sent + received
        assert (r.currency_diversity, r.currency_diversity_last_7d) == (len(total), len(last7))
        assert r.dominant_currency_ratio == pytest.approx(max(total.values()) / (sum(total.values()) + EPS))


def test_daily_activity(spark, folder, sides):
    by_day = defaultdict(list)
    for s in sides:
        by_day[s[0], s[4]].append(s)
    got = Q.daily_activity(spark, folder).collect()
    assert {(r.acct, r.txn_date) for r in got} == by_day.keys()
    for r in got:
        own, codes = by_day[r.acct, r.txn_date], []
        for out, side, peers in ((True, "sent", "recipients"), (False, "received", "senders")):
            part = [s for s in own if s[2] == out]
            amounts = [s[3] for s in part if s[3] is not None]
            want = [sum(amounts), mean(amounts) if amounts else 0, len(amounts), stdev(amounts) if len(amounts) > 1 else 0]
            assert [r[f"daily_{side}_{x}"] for x in ("sum", "mean", "count", "std")] == pytest.approx(want)
            assert r[f"daily_unique_{peers}"] == len({s[1] for s in part} - {None})
            codes.append(Counter(s[6] for s in part if s[6]))
        assert _maps(r, "daily_sent_currency", "daily_received_currency") == codes
        assert r.daily_currency_diversity == len(codes[0]) + len(codes[1])
        sends = [s for s in own if s[2]]
        assert r.daily_self_txn_ratio == pytest.approx(mean(s[7] for s in sends) if sends else 0)
        assert r.daily_channel_mean == pytest.approx(mean(s[8] for s in sends) if sends else 0)
        assert r.is_pass_through_day == int(r.daily_sent_count > 0 and r.daily_received_count > 0)


def test_running_currencies_and_their_usage(spark, folder, sides):
    got, usage = Q.cumulative_currency(spark, folder).collect(), Counter()
    assert len(got) == len({(s[0], s[4]) for s in sides})
    for r in got:
        past = [s for s in sides if s[0] == r.acct and s[4] <= r.txn_date and s[6]]
        sent, received = (Counter(s[6] for s in past if s[2] == out) for out in (True, False))
        total = sent + received
        usage += total
        assert _maps(r, "sent_currency_so_far", "received_currency_so_far", "total_currency_so_far") == [sent, received, total]
        assert r.currency_diversity_so_far == len(total)
        assert r.dominant_currency_ratio == pytest.approx(max(total.values(), default=0) / (sum(total.values()) + EPS))
    report = currency_usage(Q.daily_account_history(spark, folder)).collect()
    assert [(r.currency_type, r.usage) for r in report] == sorted(usage.items(), key=lambda x: (-x[1], x[0]))
    assert report[0].column_name == f"total_currency_{report[0].currency_type}_so_far"


def test_recent_and_relative_activity(spark, folder, sides):
    tables = [{r.acct: r for r in f(spark, folder).collect()} for f in (Q.recency_momentum, Q.sender_interactions, Q.flow_asymmetry)]
    for acct in {s[0] for s in sides}:
        momentum, senders, balance = (t[acct] for t in tables)
        sent, received = ([s for s in sides if s[0] == acct and s[2] == out] for out in (True, False))
        last = lambda part, days: [s for s in part if s[4] > 40 - days]
        peers = lambda part: len({s[1] for s in part} - {None})
        ratio = lambda a, b: a / (b + EPS)
        week, month = len(last(sent, 7)), len(last(sent, 30))
        assert momentum.activity_acceleration_30d_vs_7d == pytest.approx(ratio(week / 7, (month - week) / 23))
        assert momentum.network_expansion_7d == pytest.approx(ratio(peers(last(sent, 7)), peers(sent)))
        both_days = len({s[4] for s in sent} & {s[4] for s in received})
        assert senders.pass_through_per_sender == pytest.approx(ratio(both_days, peers(last(received, 7))))
        assert senders.received_per_sender == pytest.approx(ratio(len(received), peers(received)))
        twd = lambda part: sum(s[3] or 0 for s in part)
        in_7d, out_7d = ratio(len(last(received, 7)), len(received)), ratio(week, len(sent))
        assert tuple(balance)[1:] == pytest.approx(
            (ratio(len(received), len(sent)), ratio(len(received) - len(sent), len(sent) + len(received)), ratio(twd(received), twd(sent)), in_7d, out_7d, in_7d - out_7d)
        )


def test_label_summary_counts(spark, folder, sides):
    got = {r.output: r for r in Q.label_summary(spark, folder).collect()}
    accounts, days = {s[0] for s in sides}, {(s[0], s[4]) for s in sides}
    want = {"basic": (len(accounts), 9, 2), "daily": (len(days), 24 + 3 * 1_502, int(("a", 3) in days)), "full": (len(accounts), 78 + 4 * 1_502, 1)}
    assert {k: (r.rows, r.feature_count, r.positives) for k, r in got.items()} == want
    assert all(r.alert_rate == r.positives / r.rows for r in got.values())


def test_linked_groups(spark, tmp_path):
    rows = [("b", "a", "Y"), ("b", "c", "Y"), ("d", "d", "Y"), ("d", "a", "N"), ("e", None, "Y"), ("b", "a", "Y")]
    spark.createDataFrame(rows, "from_acct string, to_acct string, is_self_txn string").createOrReplaceTempView("made_up")
    full = spark.sql("select *, '01' from_acct_type, '01' to_acct_type, 1.0D txn_amt, 1 txn_date, '00:00:00' txn_time, 'TWD' currency_type, '01' channel_type from made_up")
    full.write.parquet(f"{tmp_path}/transfers.parquet")
    spark.createDataFrame([("c", 1), ("c", 2), ("b", 9), ("z", 1)], "acct string, event_date int").write.parquet(f"{tmp_path}/alerts.parquet")
    got = sorted(tuple(r) for r in Q.linked_account_groups(spark, str(tmp_path)).collect())
    assert got == [("a", "a", 3, 2, 0), ("b", "a", 3, 2, 1), ("c", "a", 3, 2, 1), ("d", "d", 1, 0, 0), ("e", "e", 1, 0, 0)]


def test_waits_of_a_very_busy_account(spark):
    many = 20_000_000
    day = 100 * 86_400
    grain = spark.createDataFrame([("hub", 100, day, 0, many), ("hub", 100, day + 43_200, many, 0)], "acct string, txn_date int, txn_timestamp long, n_out long, n_in long")
    row = day_edges(within_day(grain)).first()
    assert row.pairs == many**2 and row.wait_seconds / row.pairs == 43_200
