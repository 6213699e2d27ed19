"""Per-account feature operators, as of a cutoff day T.

The account table is assembled from four branches over the legs, each reduced to
one row per account and joined on ``acct`` (so the joins are between account-grain
tables, never between raw rows):

* **direct** — one conditional aggregate over legs (counts, sums, moments, recency,
  night, weekend) of fixed width; map-side combined, so a hub account costs no more
  than any other key.
* **categorical** — legs reduced to (acct, side, hour, currency, recent) counts:
  per-currency counts and hour-of-day entropy without one column per category.
* **peer** — legs reduced to ``(acct, side, peer)`` first: degrees, recent distinct
  peers and Gini concentration.
* **timing** — the second-grain gap and forwarding profile of :mod:`.timing`.

Every measure stays null when no row contributes and is zeroed only by
:func:`finish`, so ratios of missing sides follow the published definitions.
Feature groups are plain column lists over the branch columns; Catalyst prunes
the aggregates and branches a query does not select.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, FeatureConfig
from moneytrail.functions import scalars as S
from moneytrail.operators.legs import account_legs, numbers_and_busy, pass_through_counts, peer_features, peer_links
from moneytrail.operators.prepare import RunClock, as_of
from moneytrail.operators.stats import weighted_entropy
from moneytrail.operators.timing import gap_profile

c = F.col


def direct_aggregates(legs: DataFrame, t: int, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One conditional aggregate of legs by account (legs already cut at T).

    Its width is fixed (no per-currency or per-hour columns), which keeps it inside
    whole-stage code generation whatever the number of currencies.
    """
    out = c("is_out")
    inn = ~c("is_out")
    amt = c("txn_amt_twd")
    day = c("txn_date")
    hour = c("txn_hour")
    w7 = day > F.lit(t - config.short_window_days)
    w30 = day > F.lit(t - config.long_window_days)
    self_send = out & (c("is_self_txn_enc") == 1)

    def n(p: Column) -> Column:
        return F.sum(F.when(p, F.lit(1))).cast("long")

    def total(p: Column) -> Column:
        return F.sum(F.when(p, S.z(amt)))

    aggs = [
        n(out).alias("sent_count"),
        n(inn).alias("received_count"),
        total(out).alias("total_sent_twd"),
        total(inn).alias("total_received_twd"),
        F.avg(F.when(out, amt)).alias("avg_sent"),
        F.stddev_samp(F.when(out, amt)).alias("std_sent"),
        F.max(F.when(out, amt)).alias("max_sent"),
        F.min(F.when(out, amt)).alias("min_sent"),
        F.avg(F.when(inn, amt)).alias("avg_received"),
        F.stddev_samp(F.when(inn, amt)).alias("std_received"),
        F.max(F.when(inn, amt)).alias("max_received"),
        F.min(F.when(inn, amt)).alias("min_received"),
        n(self_send).alias("self_txn_count"),
        total(self_send).alias("total_self_txn_amount"),
        F.avg(F.when(self_send, amt)).alias("avg_self_txn_amount"),
        F.count_if(hour.between(config.night_first_hour, config.night_last_hour)).alias("night_txn_count"),
        F.count_if(out & S.is_round(amt, config.round_unit)).alias("round_amount_count"),
        n(out & w7).alias("sent_count_last_7d"),
        n(inn & w7).alias("received_count_last_7d"),
        total(out & w7).alias("total_sent_twd_last_7d"),
        total(inn & w7).alias("total_received_twd_last_7d"),
        n(out & w30).alias("sent_count_last_30d"),
        n(inn & w30).alias("received_count_last_30d"),
        total(out & w30).alias("total_sent_twd_last_30d"),
        total(inn & w30).alias("total_received_twd_last_30d"),
        F.count_if(S.weekday(day).isin(*config.weekend_residues)).alias("weekend_txn_count"),
    ]
    if "name" in legs.columns:
        aggs.append(F.min("name").alias("name"))
    return legs.groupBy("acct").agg(*aggs)


def categorical_profile(
    legs: DataFrame, t: int, currencies: Sequence[str] | None, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per account: counts (sent, received, last 7 days) of each currency it used as a map,
    their summary over the listed codes (all if None), and each side's hour-of-day entropy.

    Legs are first reduced to (account, side, hour, currency, recent) counts, a bounded
    category space per account; everything after works on those few rows, so the
    account aggregate does not widen with the number of currencies.
    """
    recent = c("txn_date") > F.lit(t - config.short_window_days)
    cells = legs.groupBy(
        "acct", "is_out", "txn_hour", "currency_type", recent.alias("recent")
    ).agg(F.count("*").alias("n"))
    # An account has few cells, however many legs; brought together once, they aren't shuffled again.
    cells = cells.repartition("acct")

    hours = cells.groupBy("acct", "is_out", "txn_hour").agg(F.sum("n").alias("n"))
    by_side = weighted_entropy(hours, ["acct", "is_out"], "n", config.entropy_epsilon, "h")
    entropy = by_side.groupBy("acct").agg(
        F.sum(F.when(c("is_out"), c("h"))).alias("hour_entropy_sent_raw"),
        F.sum(F.when(~c("is_out"), c("h"))).alias("hour_entropy_received_raw"),
    )

    # No filter on the codes here: a filter on a grouping key would be pushed beneath
    # ``cells`` and force a second read of the ledger. Null and unlisted codes are passed
    # over inside the aggregates instead.
    listed = S.is_listed("currency_type", currencies)
    total = c("s") + c("r")
    codes = (
        cells.groupBy("acct", "currency_type")
        .agg(
            F.sum(F.when(c("is_out"), c("n")).otherwise(F.lit(0))).alias("s"),
            F.sum(F.when(~c("is_out"), c("n")).otherwise(F.lit(0))).alias("r"),
            F.sum(F.when(c("recent"), c("n")).otherwise(F.lit(0))).alias("l7"),
        )
        .groupBy("acct")
        .agg(
            F.map_from_entries(F.collect_list(F.when(listed, F.struct("currency_type", F.struct("s", "r", "l7"))))).alias("_codes"),
            F.count_if(listed & (total > 0)).alias("_codes_used"),
            F.count_if(listed & (c("l7") > 0)).alias("_codes_used_7d"),
            F.max(F.when(listed, total)).alias("_largest_code"),
            F.sum(F.when(listed, total)).alias("_all_codes"),
        )
    )
    return entropy.join(codes, "acct", "left")


def account_branches(
    txn: DataFrame,
    clock: RunClock,
    currencies: Sequence[str] | None,
    config: FeatureConfig = DEFAULT_CONFIG,
    peers: bool = True,
    timing: bool = True,
    categorical: bool = True,
    days: bool = False,
    forwarding: bool = False,
) -> DataFrame:
    """Direct branch joined with the requested categorical, peer and timing branches.

    Forwarding and pass-through days come with the timing branch; ``forwarding`` or ``days``
    alone adds them with less work, for tables that need no gaps.

    Branches are keyed by account numbers; only the direct one carries the ids.
    """
    txn = as_of(txn, clock.t)
    legs = account_legs(txn, extra=("is_self_txn_enc",))
    numbered = categorical or peers or timing or forwarding or days
    if numbered:
        number, busy = numbers_and_busy(txn)
        legs = legs.withColumns({"name": c("acct"), "acct": number("acct"), "peer": number("peer")})
        legs = legs.withColumn("busy", c("acct").isin(busy))
    base = direct_aggregates(legs, clock.t, config)
    if categorical:
        base = base.join(categorical_profile(legs, clock.t, currencies, config), "acct", "left")
    if peers:
        base = base.join(peer_features(legs, clock.t - config.short_window_days), "acct", "left")
    if timing or forwarding:
        base = base.join(gap_profile(legs, clock.span_seconds, config, gaps=timing), "acct", "left")
    elif days:
        base = base.join(pass_through_counts(legs), "acct", "left")
    return base.drop("acct").withColumnRenamed("name", "acct") if numbered else base


# ---------------------------------------------------------------------------
# Feature groups: each maps the branch columns to its output columns.
# ---------------------------------------------------------------------------

FeatureGroup = Callable[[RunClock, Sequence[str] | None, FeatureConfig], list[Column]]


def _r(a: Column | str, b: Column | str, config: FeatureConfig) -> Column:
    return S.ratio(a, b, config.ratio_epsilon)


def _total_txn() -> Column:
    return S.z(c("sent_count")) + S.z(c("received_count"))


def flow_totals(clock, currencies, config) -> list[Column]:
    return [
        c("sent_count"),
        c("received_count"),
        _total_txn().cast("long").alias("total_txn_count"),
        c("total_sent_twd"),
        c("total_received_twd"),
        _r("total_sent_twd", "total_received_twd", config).alias("in_out_ratio"),
    ]


def amount_stats(clock, currencies, config) -> list[Column]:
    names = ["avg_sent", "std_sent", "max_sent", "min_sent"]
    names += ["avg_received", "std_received", "max_received", "min_received"]
    return [c(x) for x in names]


def degrees(clock, currencies, config) -> list[Column]:
    return [c("in_degree"), c("out_degree")]


def self_transfers(clock, currencies, config) -> list[Column]:
    return [
        c("self_txn_count"),
        _r("self_txn_count", "sent_count", config).alias("self_txn_ratio"),
        c("total_self_txn_amount"),
        c("avg_self_txn_amount"),
    ]


def night(clock, currencies, config) -> list[Column]:
    return [c("night_txn_count"), _r("night_txn_count", _total_txn(), config).alias("night_txn_ratio")]


def velocity(clock, currencies, config) -> list[Column]:
    return [
        c("avg_gap_out").alias("avg_time_between_sent"),
        c("std_gap_out").alias("std_time_between_sent"),
        c("min_gap_out").alias("min_time_between_sent"),
        c("avg_gap_in").alias("avg_time_between_received"),
        c("std_gap_in").alias("std_time_between_received"),
        c("min_gap_in").alias("min_time_between_received"),
    ]


def pass_through(clock, currencies, config) -> list[Column]:
    return [c("pass_through_day_count")]


def round_amounts(clock, currencies, config) -> list[Column]:
    return [
        c("round_amount_count"),
        _r("round_amount_count", "sent_count", config).alias("round_amount_ratio"),
    ]


def recency_7d(clock, currencies, config) -> list[Column]:
    return [
        c("sent_count_last_7d"),
        c("received_count_last_7d"),
        c("total_sent_twd_last_7d"),
        c("total_received_twd_last_7d"),
        c("unique_recipients_last_7d"),
        c("unique_senders_last_7d"),
        _r("sent_count_last_7d", "sent_count", config).alias("recent_sent_count_ratio_7d"),
        _r("total_sent_twd_last_7d", "total_sent_twd", config).alias("recent_sent_value_ratio_7d"),
    ]


def recency_30d(clock, currencies, config) -> list[Column]:
    return [
        c("sent_count_last_30d"),
        c("received_count_last_30d"),
        c("total_sent_twd_last_30d"),
        c("total_received_twd_last_30d"),
        _r("sent_count_last_30d", "sent_count", config).alias("recent_sent_count_ratio_30d"),
        _r("total_sent_twd_last_30d", "total_sent_twd", config).alias("recent_sent_value_ratio_30d"),
    ]


def currency_profile(clock, currencies, config) -> list[Column]:
    if currencies is None:
        raise ValueError("currency maps need a list of codes")

    def counts(value: Callable[[Column], Column]) -> Column:
        return S.code_map(currencies, lambda code: value(F.try_element_at(c("_codes"), code)))

    return [
        counts(lambda x: x["s"]).alias("sent_currency_total"),
        counts(lambda x: x["r"]).alias("received_currency_total"),
        counts(lambda x: x["s"] + x["r"]).alias("total_currency_total"),
        S.z("_codes_used").alias("currency_diversity"),
        _r(S.z("_largest_code"), S.z("_all_codes"), config).alias("dominant_currency_ratio"),
        counts(lambda x: x["l7"]).alias("total_currency_last_7d"),
        S.z("_codes_used_7d").alias("currency_diversity_last_7d"),
    ]


def basic_interactions(clock, currencies, config) -> list[Column]:
    t = clock.t
    s7 = S.z(c("sent_count_last_7d"))
    earlier = (S.z(c("sent_count")) - s7).cast("double")
    pt = F.coalesce(c("pass_through_day_count"), F.lit(1))
    return [
        (_total_txn() / (pt + 1).cast("double")).alias("txn_per_day"),
        _r("sent_count", S.z(c("out_degree")), config).alias("txn_per_partner"),
        _r(s7, F.try_divide(earlier, F.lit(float(t - config.short_window_days))), config).alias(
            "activity_spike_7d"
        ),
        (
            S.z("_codes_used_7d")
            - F.try_divide(S.z("_codes_used") * config.short_window_days, F.lit(float(t)))
        ).alias("currency_diversity_change"),
    ]


def bursts(clock, currencies, config) -> list[Column]:
    return [
        c("avg_gap_any").alias("avg_time_between_all_txns"),
        c("std_gap_any").alias("std_time_between_all_txns"),
        c("median_gap_any").alias("median_time_between_all_txns"),
        c("burst_txn_count"),
        _r("burst_txn_count", _total_txn(), config).alias("burst_txn_ratio"),
    ]


def flow_asymmetry(clock, currencies, config) -> list[Column]:
    rr = _r("received_count_last_7d", "received_count", config)
    sr = _r("sent_count_last_7d", "sent_count", config)
    return [
        _r("received_count", "sent_count", config).alias("receive_send_ratio"),
        _r(c("received_count") - c("sent_count"), _total_txn(), config).alias("receive_dominance"),
        _r("total_received_twd", "total_sent_twd", config).alias("received_value_ratio"),
        rr.alias("recent_receive_ratio_7d"),
        sr.alias("recent_send_ratio_7d"),
        (rr - sr).alias("asymmetry_change_7d"),
    ]


def fast_forwarding(clock, currencies, config) -> list[Column]:
    return [
        _r("pass_through_day_count", _total_txn(), config).alias("pass_through_ratio"),
        c("fast_forward_count"),
        _r("fast_forward_count", "received_count", config).alias("fast_forward_ratio"),
        c("avg_time_to_forward_hours"),
    ]


def concentration(clock, currencies, config) -> list[Column]:
    return [c("recipient_concentration_gini"), c("sender_concentration_gini")]


def weekend(clock, currencies, config) -> list[Column]:
    return [
        c("weekend_txn_count"),
        _r("weekend_txn_count", _total_txn(), config).alias("weekend_txn_ratio"),
    ]


def hour_entropy(clock, currencies, config) -> list[Column]:
    sent = c("hour_entropy_sent_raw")
    recv = c("hour_entropy_received_raw")
    return [
        sent.alias("hour_entropy_sent"),
        recv.alias("hour_entropy_received"),
        ((S.z(sent) + S.z(recv)) / 2.0).alias("hour_entropy_avg"),
    ]


def recency_momentum(clock, currencies, config) -> list[Column]:
    s7 = S.z(c("sent_count_last_7d")).cast("double")
    s30 = S.z(c("sent_count_last_30d")).cast("double")
    return [
        _r(s7 / float(config.short_window_days), (s30 - s7) / float(config.acceleration_gap_days), config).alias(
            "activity_acceleration_30d_vs_7d"
        ),
        _r(S.z(c("unique_recipients_last_7d")), S.z(c("out_degree")), config).alias("network_expansion_7d"),
    ]


def sender_interactions(clock, currencies, config) -> list[Column]:
    return [
        _r("pass_through_day_count", S.z(c("unique_senders_last_7d")), config).alias("pass_through_per_sender"),
        _r("received_count", S.z(c("in_degree")), config).alias("received_per_sender"),
    ]


# Feature groups of the full account profile, in column order, with the branches each
# needs beyond the direct aggregate.
PROFILE_GROUPS: list[tuple[str, FeatureGroup, frozenset[str]]] = [
    ("account_flow_totals", flow_totals, frozenset()),
    ("account_amount_stats", amount_stats, frozenset()),
    ("account_degrees", degrees, frozenset({"peers"})),
    ("self_transfer_features", self_transfers, frozenset()),
    ("night_activity", night, frozenset()),
    ("directional_velocity", velocity, frozenset({"timing"})),
    ("pass_through_count", pass_through, frozenset({"days"})),
    ("round_amount_features", round_amounts, frozenset()),
    ("recency_7d", recency_7d, frozenset({"peers"})),
    ("recency_30d", recency_30d, frozenset()),
    ("currency_profile", currency_profile, frozenset({"categorical"})),
    ("basic_interactions", basic_interactions, frozenset({"peers", "days", "categorical"})),
    ("burst_features", bursts, frozenset({"timing"})),
    ("flow_asymmetry", flow_asymmetry, frozenset()),
    ("fast_forwarding", fast_forwarding, frozenset({"forwarding"})),
    ("counterparty_concentration", concentration, frozenset({"peers"})),
    ("weekend_activity", weekend, frozenset()),
    ("hour_entropy", hour_entropy, frozenset({"categorical"})),
    ("recency_momentum", recency_momentum, frozenset({"peers"})),
    ("sender_interactions", sender_interactions, frozenset({"peers", "days"})),
]
GROUPS = {name: (fn, needs) for name, fn, needs in PROFILE_GROUPS}


def finish(df: DataFrame, keep: Sequence[str] = ("acct", "txn_date")) -> DataFrame:
    """Zero every missing, NaN or infinite feature value (the last step of every table)."""
    return df.select(*S.cleaned([(f.name, f.dataType.simpleString()) for f in df.schema.fields], keep))


def account_features(
    txn: DataFrame,
    groups: Sequence[str],
    clock: RunClock,
    currencies: Sequence[str] | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Account table with the columns of the named feature groups, zero-filled.

    ``currencies`` restricts the codes that count; the currency maps need it."""
    chosen = [GROUPS[g] for g in groups]
    needs = frozenset().union(*[n for _, n in chosen])
    base = account_branches(
        txn,
        clock,
        currencies,
        config,
        peers="peers" in needs,
        timing="timing" in needs,
        categorical="categorical" in needs,
        days="days" in needs,
        forwarding="forwarding" in needs,
    )
    cols: list[Column] = [c("acct")]
    for fn, _ in chosen:
        cols += fn(clock, currencies, config)
    return finish(base.select(*cols))


def blended_average_amount(txn: DataFrame) -> DataFrame:
    """Unweighted mean of the mean sent and mean received amount; whole ledger."""
    legs = account_legs(txn)
    amt = c("txn_amt_twd")
    agg = legs.groupBy("acct").agg(
        F.avg(F.when(c("is_out"), amt)).alias("avg_sent"),
        F.avg(F.when(~c("is_out"), amt)).alias("avg_received"),
    )
    return finish(agg.select("acct", ((S.z(c("avg_sent")) + S.z(c("avg_received"))) / 2.0).alias("avg_txn_amount")))


def basic_account_table(txn: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The basic account table (no label), whole ledger, zero-filled.

    Three account-grain aggregates of the legs (amounts, peers, pass-through days)
    joined on ``acct``.
    """
    legs = account_legs(txn)
    out = c("is_out")
    amt = c("txn_amt_twd")
    direct = legs.groupBy("acct").agg(
        F.sum(F.when(out, 1)).cast("long").alias("sent_count"),
        F.sum(F.when(~out, 1)).cast("long").alias("received_count"),
        F.sum(F.when(out, S.z(amt))).alias("total_sent_twd"),
        F.sum(F.when(~out, S.z(amt))).alias("total_received_twd"),
        F.avg(F.when(out, amt)).alias("avg_sent"),
        F.avg(F.when(~out, amt)).alias("avg_received"),
    )
    links = peer_links(legs).groupBy("acct").agg(
        F.sum(F.when(~c("is_out"), 1)).cast("long").alias("in_degree"),
        F.sum(F.when(c("is_out"), 1)).cast("long").alias("out_degree"),
    )
    table = direct.join(pass_through_counts(legs), "acct", "left").join(links, "acct", "left")
    return finish(
        table.select(
            "acct",
            "pass_through_day_count",
            ((S.z(c("avg_sent")) + S.z(c("avg_received"))) / 2.0).alias("avg_txn_amount"),
            "total_sent_twd",
            "total_received_twd",
            _r("total_sent_twd", "total_received_twd", config).alias("in_out_ratio"),
            "in_degree",
            "out_degree",
            "sent_count",
            "received_count",
        )
    )
