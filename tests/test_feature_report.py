"""The feature report against a comparison of every pair of accounts."""

from __future__ import annotations

import numpy as np
import pytest

from moneytrail.plans import from_folder as Q
from moneytrail.plans.feature_report import rank_features

SCHEMA = "acct string, amount double, sends long, codes map<string,int>"


def _pairs(now, earlier, value):
    good, bad = ([r[value] for r in now if r[4] == flag] for flag in (0, 1))
    separation = np.mean([(b > g) + (b == g) / 2 for b in bad for g in good])
    one, other = np.array([r[value] for r in now]), np.array([r[value] for r in earlier])
    return separation, max(abs((one <= v).mean() - (other <= v).mean()) for v in {*one, *other})


def test_report_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = lambda n, shift: [(f"a{i}", float(rng.integers(-5, 40) + shift), int(rng.integers(0, 4)), {"TWD": 1}, int(i % 5 == 0)) for i in range(n)]
    now, earlier = rows(120, 3), rows(80, 0)
    found = rank_features(spark.createDataFrame(now, f"{SCHEMA}, is_alert int"), spark.createDataFrame([r[:4] for r in earlier], SCHEMA))
    got = {r.feature: (r.separation, r.drift) for r in found.collect()}
    assert got == {"amount": pytest.approx(_pairs(now, earlier, 1)), "sends": pytest.approx(_pairs(now, earlier, 2))}


def test_report_without_accounts_or_alerts(spark):
    now = spark.createDataFrame([("a", 1.0, 1, None, 0)], f"{SCHEMA}, is_alert int")
    found = rank_features(now, now.drop("is_alert").limit(0)).collect()
    assert sorted(map(tuple, found)) == [("amount", None, None), ("sends", None, None)]
    assert len(rank_features(now.limit(0), now.drop("is_alert").limit(0)).collect()) == 2


def test_every_profile_feature_is_reported(spark, sf001):
    found = Q.profile_feature_report(spark, sf001).toPandas()
    assert len(found) == found["feature"].nunique() == 78
    assert found["separation"].between(0, 1).all() and found["drift"].between(0, 1).all()
    assert found["separation"].max() > 0.8
