"""Queries without a SQL statement, checked against brute-force computations."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from moneytrail.plans import from_folder as Q
from moneytrail.plans.model import alert_risk_scores, holdout_scores, ranking_report


@pytest.fixture(scope="module")
def legs(spark, sf001):
    return Q.account_legs(spark, sf001).select("acct", "is_out", "txn_timestamp").toPandas()


def test_event_gaps_match_sorted_differences(spark, sf001, legs):
    got = Q.event_gaps(spark, sf001).toPandas()
    assert len(got) == len(legs)
    brute_any = {}
    for acct, g in legs.groupby("acct"):
        ts = np.sort(g["txn_timestamp"].to_numpy())
        brute_any[acct] = sorted(np.diff(ts).tolist())
    for acct, g in got.groupby("acct"):
        assert sorted(g["gap_any"].dropna().astype(int).tolist()) == brute_any[acct]
    brute_side = {}
    for (acct, side), g in legs.groupby(["acct", "is_out"]):
        brute_side[(acct, side)] = sorted(np.diff(np.sort(g["txn_timestamp"].to_numpy())).tolist())
    for (acct, side), g in got.groupby(["acct", "is_out"]):
        assert sorted(g["gap_same_side"].dropna().astype(int).tolist()) == brute_side[(acct, side)]


def test_forwarding_by_send_sums_to_pair_join(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{sf001}/transfers.parquet')")
    clock = "CAST(txn_date AS BIGINT) * 86400 + CAST(split_part(txn_time, ':', 1) AS INT) * 3600 + CAST(split_part(txn_time, ':', 2) AS INT) * 60 + CAST(split_part(txn_time, ':', 3) AS INT)"
    pairs = con.execute(
        f"""SELECT r.acct, count(*) AS n, sum(s.ts - r.ts) / 3600.0 AS h
            FROM (SELECT to_acct AS acct, txn_date AS d, {clock} AS ts FROM t WHERE to_acct IS NOT NULL) r
            JOIN (SELECT from_acct AS acct, txn_date AS d, {clock} AS ts FROM t) s
              ON r.acct = s.acct AND r.d = s.d AND s.ts > r.ts
            GROUP BY r.acct"""
    ).df().set_index("acct")
    got = Q.forwarding_by_send(spark, sf001).toPandas().groupby("acct").agg(n=("pair_count", "sum"), h=("total_wait_hours", "sum"))
    assert set(got.index) == set(pairs.index)
    joined = got.join(pairs, rsuffix="_b")
    assert (joined["n"] == joined["n_b"]).all()
    assert np.allclose(joined["h"], joined["h_b"], rtol=1e-9)
    profile = Q.fast_forwarding(spark, sf001).toPandas().set_index("acct")
    assert (profile.loc[got.index, "fast_forward_count"] == got["n"]).all()


def test_approx_counterparty_counts_within_bound(spark, odd):
    exact = Q.account_degrees(spark, odd).toPandas().set_index("acct")
    approx = Q.approx_counterparty_counts(spark, odd).toPandas().set_index("acct")
    assert set(exact.index) == set(approx.index)
    j = exact.join(approx)
    for e, a in (("in_degree", "approx_in_degree"), ("out_degree", "approx_out_degree")):
        bound = np.maximum(1, 0.05 * j[e])
        assert (np.abs(j[a] - j[e]) <= bound).all()
        assert ((j[e] == 0) <= (j[a] == 0)).all()


def test_approx_gap_median_within_rank_bound(spark, sf001, legs):
    got = Q.approx_gap_median(spark, sf001).toPandas().set_index("acct")["approx_median_gap"]
    span = Q.cutoff_bounds(spark, sf001).first()["span_seconds"]
    for acct, g in legs.groupby("acct"):
        gaps = np.sort(np.diff(np.sort(g["txn_timestamp"].to_numpy())))
        value = got[acct]
        if len(gaps) == 0:
            assert value == span
            continue
        n = len(gaps)
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = np.nonzero(gaps == value)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - target)) <= slack, (acct, value)


def test_label_accounts_ignore_case_variants(spark, odd):
    labels = Q.label_accounts(spark, odd).toPandas()
    alerts = pd.read_parquet(f"{odd}/alerts.parquet")
    exact = set(alerts["acct"])
    assert set(labels.loc[labels.is_alert == 1, "acct"]) == exact & set(labels["acct"])


def test_currency_profile_maps_match_counts(spark, odd):
    got = Q.currency_profile(spark, odd).toPandas().set_index("acct")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{odd}/transfers.parquet')")
    t = con.execute("SELECT max(txn_date) FROM t").fetchall()[0][0]
    codes = [r[0] for r in con.execute("SELECT DISTINCT currency_type FROM t WHERE currency_type IS NOT NULL ORDER BY 1").fetchall()]
    legs = con.execute(
        """SELECT from_acct AS acct, 1 AS o, currency_type AS c, txn_date AS d FROM t WHERE from_acct IS NOT NULL
           UNION ALL SELECT to_acct, 0, currency_type, txn_date FROM t WHERE to_acct IS NOT NULL"""
    ).df()
    for acct, g in legs.groupby("acct"):
        row = got.loc[acct]
        sent = dict(row["sent_currency_total"])
        recv = dict(row["received_currency_total"])
        last7 = dict(row["total_currency_last_7d"])
        assert sorted(sent) == codes
        for code in codes:
            assert sent[code] == ((g.o == 1) & (g.c == code)).sum()
            assert recv[code] == ((g.o == 0) & (g.c == code)).sum()
            assert last7[code] == ((g.c == code) & (g.d > t - 7)).sum()
        totals = [sent[k] + recv[k] for k in codes]
        assert row["currency_diversity"] == sum(1 for x in totals if x > 0)
        assert row["dominant_currency_ratio"] == pytest.approx(max(totals) / (sum(totals) + 1e-6), abs=1e-12)


@pytest.mark.parametrize("same_second, spread", [(500, 300), (10, 1000)])
def test_approx_gap_median_with_piled_up_seconds(spark, same_second, spread):
    # Made-up hub: many transfers in one second (scheduled) plus spread-out ones.
    from pyspark.sql import functions as F

    from moneytrail.operators import approx, legs as G, prepare as P
    from moneytrail.sources.ledger import REQUIRED_TRANSFER_COLUMNS, TRANSFER_COLUMNS, select_by_name

    piled = spark.range(same_second).select(F.lit(3).alias("d"), F.lit(0).alias("s"))
    spread_rows = spark.range(spread).select(
        (F.lit(3) + F.col("id") % 5).cast("int").alias("d"), ((F.col("id") * 7919) % 86400).cast("int").alias("s")
    )
    raw = piled.unionByName(spread_rows).select(
        F.lit("H").alias("from_acct"),
        F.concat(F.lit("P"), F.monotonically_increasing_id().cast("string")).alias("to_acct"),
        F.lit("N").alias("is_self_txn"),
        F.lit(1.0).alias("txn_amt"),
        F.col("d").alias("txn_date"),
        F.format_string("%02d:%02d:%02d", F.floor(F.col("s") / 3600).cast("int"), F.floor((F.col("s") % 3600) / 60).cast("int"), F.col("s") % 60).alias("txn_time"),
        F.lit("TWD").alias("currency_type"),
        F.lit("01").alias("channel_type"),
    )
    txn = P.prepare_transfers(select_by_name(raw, TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS))
    legs = G.account_legs(txn)
    value = approx.approx_gap_median(legs, 1).filter("acct = 'H'").first()["approx_median_gap"]
    ts = np.sort(np.array([r[0] for r in txn.select("txn_timestamp").collect()]))
    gaps = np.sort(np.diff(ts))
    n = len(gaps)
    target, slack = math.ceil(n / 2), max(1, math.ceil(0.01 * n))
    ranks = np.nonzero(gaps == value)[0] + 1
    assert len(ranks) and np.min(np.abs(ranks - target)) <= slack


def test_event_gaps_regenerate_large_seconds(spark):
    # Made-up ledger: 5,000 scheduled transfers in one second, more than one chunk.
    from pyspark.sql import functions as F

    from moneytrail.operators import legs as G, prepare as P, timing as TM
    from moneytrail.sources.ledger import REQUIRED_TRANSFER_COLUMNS, TRANSFER_COLUMNS, select_by_name

    raw = spark.range(5000).select(
        F.lit("H").alias("from_acct"),
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("to_acct"),
        F.lit("N").alias("is_self_txn"),
        F.lit(1.0).alias("txn_amt"),
        F.lit(2).alias("txn_date"),
        F.lit("00:00:00").alias("txn_time"),
        F.lit("TWD").alias("currency_type"),
        F.lit("01").alias("channel_type"),
    )
    legs = G.account_legs(P.prepare_transfers(select_by_name(raw, TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS)))
    hub = TM.event_gaps(legs).filter("acct = 'H'")
    counts = hub.agg(F.count("*"), F.count("gap_same_side"), F.sum("gap_any"), F.count("gap_any")).first()
    assert tuple(counts) == (5000, 4999, 0, 4999)


def test_backtest_profile_labels_only_future_alerts(spark, sf001):
    got = Q.full_account_profile_backtest(spark, sf001).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{sf001}/transfers.parquet')")
    con.execute(f"CREATE VIEW a AS SELECT * FROM read_parquet('{sf001}/alerts.parquet')")
    mid = con.execute("SELECT (min(txn_date) + max(txn_date)) // 2 FROM t").fetchall()[0][0]
    accounts = {r[0] for r in con.execute(
        f"SELECT from_acct FROM t WHERE txn_date <= {mid} AND from_acct IS NOT NULL "
        f"UNION SELECT to_acct FROM t WHERE txn_date <= {mid} AND to_acct IS NOT NULL").fetchall()}
    later = con.execute(f"SELECT count(*) FROM a WHERE event_date > {mid}").fetchall()[0][0]
    assert later > 0
    alerted = {r[0] for r in con.execute(
        f"SELECT DISTINCT acct FROM a WHERE event_date > {mid} AND event_date <= {mid} + 31").fetchall()}
    assert set(got["acct"]) == accounts
    assert set(got.loc[got.is_alert == 1, "acct"]) == accounts & alerted


@pytest.mark.parametrize("cutoff", [None, 75])
def test_model_trained_on_the_past_ranks_later_alerts(spark, data_root, cutoff):
    folder = str(data_root / "sf0.1")
    raw, alerts = Q.transfers(spark, folder), Q.alerts(spark, folder)
    scores = holdout_scores(raw, alerts, cutoff).toPandas()
    report = ranking_report(spark.createDataFrame(scores)).first()
    alerted, other = (scores.loc[scores.is_alert == x, "score"].to_numpy() for x in (1, 0))
    auc = ((alerted[:, None] > other).mean() + (alerted[:, None] == other).mean() / 2)
    assert len(alerted) >= 50 and report["auc"] == pytest.approx(auc) and auc >= 0.9


def test_scores_without_anything_to_learn(spark, odd):
    alerts = Q.alerts(spark, odd).limit(0)
    scores = holdout_scores(Q.transfers(spark, odd), alerts).collect()
    assert scores and {(r.score, r.is_alert) for r in scores} == {(0.0, 0)}
    listed = alert_risk_scores(Q.transfers(spark, odd), alerts, Q.accounts_to_score(spark, odd))
    assert {r.alert_probability for r in listed.collect()} == {0.0}
