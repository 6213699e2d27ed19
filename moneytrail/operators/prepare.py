"""Ledger preparation: typed, encoded transfers, per-transfer flags and the run clock.

``prepare_transfers`` is a narrow projection (no shuffle). The clock and the
currency vocabulary are the only values that reach the driver: one row, and one entry
per distinct code. Every row with a currency map holds all codes too, so the list is
never larger than a single output row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, ONE_YEAR_SECONDS, SECONDS_PER_DAY, FeatureConfig
from moneytrail.functions import scalars as S

PREPARED_COLUMNS = (
    "from_acct",
    "to_acct",
    "is_self_txn_enc",
    "txn_amt_twd",
    "txn_date",
    "txn_time_seconds",
    "txn_hour",
    "currency_type",
    "channel_type",
    "txn_timestamp",
)


def prepare_transfers(raw: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, extra: tuple[str, ...] = ()) -> DataFrame:
    """Encode the self flag and channel, convert to TWD and put day and time on one clock.

    One row per input row, repeats kept. Unknown or null currencies keep the row with a
    null ``txn_amt_twd``. ``extra`` names further columns to keep as they are.
    """
    seconds, hour = S.time_parts("txn_time")
    return raw.select(
        F.col("from_acct"),
        F.col("to_acct"),
        S.encode_self_flag("is_self_txn").alias("is_self_txn_enc"),
        S.convert_currency("txn_amt", "currency_type", config.rates).alias("txn_amt_twd"),
        F.col("txn_date").cast("int").alias("txn_date"),
        seconds.alias("txn_time_seconds"),
        hour.cast("int").alias("txn_hour"),
        F.col("currency_type"),
        S.encode_channel("channel_type").alias("channel_type"),
        S.event_clock("txn_date", seconds).alias("txn_timestamp"),
        *extra,
    )


def as_of(txn: DataFrame, cutoff: int | None) -> DataFrame:
    """Rows on or before the cutoff day (all rows when ``cutoff`` is None)."""
    return txn if cutoff is None else txn.filter(F.col("txn_date") <= F.lit(int(cutoff)))


def flagged_transfers(txn: DataFrame, flag: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prepared transfers that are self-flagged (``self``), round (``round``) or in one
    given currency (``currency:<code>``)."""
    if flag == "self":
        return txn.filter(F.col("is_self_txn_enc") == 1)
    if flag == "round":
        return txn.filter(S.is_round("txn_amt_twd", config.round_unit))
    if flag.startswith("currency:"):
        return txn.filter(F.col("currency_type") == F.lit(flag.split(":", 1)[1]))
    raise ValueError(f"unknown flag {flag!r}")


def transaction_flags(raw: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Night, round-amount, weekday and weekend flags of every transfer."""
    seconds, hour = S.time_parts("txn_time")
    amount = S.convert_currency("txn_amt", "currency_type", config.rates)
    day_of_week = S.weekday("txn_date")
    return raw.select(
        "from_acct",
        "to_acct",
        F.col("txn_date").cast("int").alias("txn_date"),
        "txn_time",
        amount.alias("txn_amt_twd"),
        hour.between(config.night_first_hour, config.night_last_hour).alias("is_night_txn"),
        S.is_round(amount, config.round_unit).alias("is_round_amount"),
        day_of_week.alias("day_of_week"),
        day_of_week.isin(*config.weekend_residues).alias("is_weekend"),
    )


def currency_vocabulary_frame(raw: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Distinct non-null codes with their 1-based position in code-point order."""
    codes = as_of(raw, cutoff).select("currency_type").dropna().distinct()
    # The vocabulary is a handful of codes: one partition is enough for the ranking.
    ranked = codes.coalesce(1).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("currency_type").asc()))
    )
    return ranked.select("currency_type", F.col("position").cast("int"))


def currency_vocabulary(raw: DataFrame, cutoff: int | None = None) -> list[str]:
    """Sorted distinct codes, the keys of every currency map."""
    codes = as_of(raw, cutoff).select("currency_type").dropna().distinct().collect()
    # Python's string order is code-point order, like Spark's binary string order.
    return sorted(r[0] for r in codes)


def one_hot_currency(raw: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Per-transfer map with a 0/1 entry for each listed code."""
    indicator = S.code_map(currencies, lambda code: F.col("currency_type").eqNullSafe(code).cast("int"), "int")
    return raw.select(
        "from_acct",
        "to_acct",
        F.col("txn_date").cast("int").alias("txn_date"),
        "txn_time",
        "currency_type",
        indicator.alias("currency_indicator"),
    )


@dataclass(frozen=True)
class RunClock:
    """Scalars of one run: the cutoff day, the first day and the gap fallback span."""

    t: int
    first_day: int | None
    span_seconds: int
    rows_up_to_t: int

    @property
    def t_minus_7(self) -> int:
        return self.t - 7

    @property
    def t_minus_30(self) -> int:
        return self.t - 30

    @property
    def t_plus_31(self) -> int:
        return self.t + 31


def run_clock(txn: DataFrame, cutoff: int | None = None) -> RunClock:
    """Cutoff T (default: last day), first day up to T and the span D in seconds.

    One aggregate job; pass ``cutoff`` to back-test at an earlier day.
    """
    if cutoff is None:
        row = txn.agg(
            F.max("txn_date").alias("t"), F.min("txn_date").alias("first"), F.count("*").alias("n")
        ).first()
        t = row["t"]
        if t is None:
            raise ValueError("the ledger has no rows")
        first, n = row["first"], row["n"]
    else:
        t = int(cutoff)
        row = as_of(txn, t).agg(F.min("txn_date").alias("first"), F.count("*").alias("n")).first()
        first, n = row["first"], row["n"]
    return _clock(t, first, n)


def _clock(t: int, first: int | None, rows: int) -> RunClock:
    span = (t - first) * SECONDS_PER_DAY if first is not None else 0
    return RunClock(int(t), first, int(span) if span != 0 else ONE_YEAR_SECONDS, int(rows))


def clock_and_currencies(txn: DataFrame, cutoff: int | None = None) -> tuple[RunClock, list[str]]:
    """:func:`run_clock` and the :func:`currency_vocabulary` up to its cutoff, from one pass."""
    found = as_of(txn, cutoff).groupBy("currency_type").agg(F.max("txn_date").alias("last"), F.min("txn_date").alias("first"), F.count("*").alias("n")).collect()
    last, first = ([day for r in found if (day := r[which]) is not None] for which in ("last", "first"))
    if cutoff is None and not last:
        raise ValueError("the ledger has no rows")
    clock = _clock(max(last) if cutoff is None else int(cutoff), min(first, default=None), sum(r["n"] for r in found))
    return clock, sorted(r["currency_type"] for r in found if r["currency_type"] is not None and r["last"] is not None)


def cutoff_bounds(txn: DataFrame, cutoff: int | None = None) -> DataFrame:
    """One-row frame of the run clock, computed on the executors."""
    if cutoff is None:
        t = F.max("txn_date")
        base = txn
    else:
        t = F.lit(int(cutoff))
        base = as_of(txn, cutoff)
    agg = base.agg(
        t.cast("int").alias("t"),
        F.min("txn_date").cast("int").alias("first_day"),
        F.count("*").alias("rows_up_to_t"),
    )
    span = (F.col("t") - F.col("first_day")).cast("long") * SECONDS_PER_DAY
    return agg.select(
        "t",
        (F.col("t") - 7).alias("t_minus_7"),
        (F.col("t") - 30).alias("t_minus_30"),
        (F.col("t") + 31).alias("t_plus_31"),
        "first_day",
        F.when(span == 0, F.lit(ONE_YEAR_SECONDS).cast("long")).otherwise(span).alias("span_seconds"),
        "rows_up_to_t",
    )
