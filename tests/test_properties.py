"""Laws the tables must satisfy, and the group reducers against direct formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moneytrail.operators.stats import grouped_entropy, grouped_gini
from moneytrail.plans import from_folder as Q
from tests.frames import assert_same_rows


def test_money_sent_equals_money_received(spark, odd):
    flows = Q.account_flow_totals(spark, odd).agg(F.sum("total_sent_twd"), F.sum("total_received_twd")).first()
    lost = Q.prepared_transfers(spark, odd).filter("to_acct IS NULL").agg(F.sum("txn_amt_twd")).first()[0] or 0.0
    assert flows[0] == pytest.approx(flows[1] + lost, rel=1e-12)


def test_last_running_totals_equal_account_totals(spark, odd):
    daily = Q.daily_account_history(spark, odd)
    last = daily.groupBy("acct").agg(F.max_by("total_sent_so_far", "txn_date").alias("last_sent"))
    basic = Q.basic_account_features(spark, odd).select("acct", "total_sent_twd")
    joined = last.join(basic, "acct").collect()
    assert len(joined) == basic.count()
    for r in joined:
        assert r["last_sent"] == pytest.approx(r["total_sent_twd"], rel=1e-9, abs=1e-6)


def test_gini_and_entropy_ranges(spark, odd):
    g = Q.counterparty_concentration(spark, odd).agg(
        F.min("recipient_concentration_gini"), F.max("recipient_concentration_gini"),
        F.min("sender_concentration_gini"), F.max("sender_concentration_gini"),
    ).first()
    assert g[0] >= 0 and g[1] < 1 and g[2] >= 0 and g[3] < 1
    h = Q.hour_entropy(spark, odd).agg(F.max("hour_entropy_sent"), F.max("hour_entropy_received")).first()
    assert max(h) <= math.log2(24) + 1e-9


def gini_direct(xs):
    x = np.sort(np.asarray(xs, dtype=float))
    n = len(x)
    if n == 0 or x.sum() == 0:
        return 0.0
    i = np.arange(1, n + 1)
    return 2 * (i * x).sum() / (n * x.sum()) - (n + 1) / n


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=12), min_size=1, max_size=5))
def test_grouped_gini_matches_formula(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    got = {r["g"]: r["gini"] for r in grouped_gini(spark.createDataFrame(rows, "g int, v long"), ["g"], "v").collect()}
    for g, vals in enumerate(groups):
        assert got[g] == pytest.approx(gini_direct(vals), abs=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=23), min_size=1, max_size=20), min_size=1, max_size=4))
def test_grouped_entropy_matches_formula(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    got = {r["g"]: r["entropy"] for r in grouped_entropy(spark.createDataFrame(rows, "g int, h int"), ["g"], "h").collect()}
    for g, vals in enumerate(groups):
        _, counts = np.unique(vals, return_counts=True)
        p = counts / counts.sum()
        assert got[g] == pytest.approx(float(-(p * np.log2(p + 1e-10)).sum()), abs=1e-12)


def test_feature_groups_agree_with_the_full_profile(spark, odd):
    # Standalone groups take lighter branches (pass-through days without the gap
    # profile); their values must equal the same columns of the full profile.
    full = Q.full_account_profile(spark, odd)
    for name in ("basic_interactions", "sender_interactions", "pass_through_count"):
        part = getattr(Q, name)(spark, odd)
        assert_same_rows(part.toPandas(), full.select(*part.columns).toPandas())
