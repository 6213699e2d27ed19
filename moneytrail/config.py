"""Tunable constants of the feature definitions.

Every value here is a parameter of the feature jobs; the defaults reproduce the
published feature definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Exchange rates to New Taiwan dollars, in the order they are usually listed.
DEFAULT_TWD_RATES: dict[str, float] = {
    "TWD": 1.0,
    "USD": 32.42,
    "JPY": 0.20,
    "AUD": 21.55,
    "CNY": 4.46,
    "EUR": 34.71,
    "SEK": 2.91,
    "GBP": 41.23,
    "HKD": 4.15,
    "THB": 0.94,
    "CAD": 23.51,
    "NZD": 20.15,
    "CHF": 35.60,
    "SGD": 24.08,
    "ZAR": 1.78,
    "MXN": 1.85,
}

SECONDS_PER_DAY = 86_400
# Gap fallback when the ledger spans a single day: one year in seconds.
ONE_YEAR_SECONDS = 31_536_000


@dataclass(frozen=True)
class FeatureConfig:
    """Constants shared by the account, daily and label operators."""

    rates: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_TWD_RATES))
    ratio_epsilon: float = 1e-6
    entropy_epsilon: float = 1e-10
    short_window_days: int = 7
    long_window_days: int = 30
    label_horizon_days: int = 31
    night_first_hour: int = 1
    night_last_hour: int = 5
    weekend_residues: tuple[int, ...] = (5, 6)
    burst_gap_seconds: int = 3_600
    round_unit: float = 1000.0
    short_rolling_rows: int = 3
    long_rolling_rows: int = 7
    # The acceleration feature compares the last week with the 23 days before it.
    acceleration_gap_days: int = 23


DEFAULT_CONFIG = FeatureConfig()
