"""How often the headline queries read their tables; a mismatch of two branches reads them again."""

from __future__ import annotations

import pytest

from moneytrail.plans import from_folder as Q

#: Reads of the ledger, and of the alerts where a query labels its rows.
SCANS = {
    "weekend_activity": 1,
    "event_gaps": 1,
    "fast_forwarding": 2,
    "burst_features": 2,
    "directional_velocity": 2,
    "counterparty_concentration": 2,
    "hour_entropy": 2,
    "basic_account_features": 4,
    "daily_account_history": 2,
    "daily_activity": 1,
    "cumulative_network": 1,
    "cumulative_currency": 1,
    "full_account_profile": 5,
    "funds_holding_time": 2,
    "activity_peaks": 2,
    "approx_gap_median": 2,
}


@pytest.fixture
def fixed_plans(spark):
    """Without adaptive execution a plan shows its shared shuffles before it runs."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("name", SCANS)
def test_tables_are_read_no_more_than_needed(spark, data_root, fixed_plans, name):
    found = getattr(Q, name)(spark, str(data_root / "sf0.001"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == SCANS[name]
