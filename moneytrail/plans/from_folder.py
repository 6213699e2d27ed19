"""Named feature queries over a folder of parquet tables.

Each function takes a ``SparkSession`` and a folder holding ``transfers.parquet``,
``alerts.parquet`` and ``predict_accounts.parquet`` and returns a DataFrame with the
documented columns, computed over the whole tables with default parameters (cutoff T =
the last ledger day; currencies = every code observed up to T). They are thin: the work
lives in :mod:`moneytrail.operators` and :mod:`moneytrail.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail.config import DEFAULT_CONFIG
from moneytrail.operators import account as A
from moneytrail.operators import daily as D
from moneytrail.operators import labels as L
from moneytrail.operators import legs as G
from moneytrail.operators import prepare as P
from moneytrail.operators import timing as TM
from moneytrail.operators import trails as T
from moneytrail.plans import jobs
from moneytrail.sources.ledger import read_accounts, read_alerts, read_transfers, table_path


def transfers(spark: SparkSession, folder: str) -> DataFrame:
    return read_transfers(spark, table_path(folder, "transfers"))


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_alerts(spark, table_path(folder, "alerts"))


def accounts_to_score(spark: SparkSession, folder: str) -> DataFrame:
    return read_accounts(spark, table_path(folder, "predict_accounts"))


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return P.prepare_transfers(transfers(spark, folder))


def _account_group(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        txn = _prepared(spark, folder)
        clock, currencies = P.clock_and_currencies(txn) if name == "currency_profile" else (P.run_clock(txn), None)
        return A.account_features(txn, [name], clock, currencies)

    run.__name__ = name
    run.__doc__ = f"Per-account ``{name}`` features as of the last ledger day."
    return run


account_flow_totals = _account_group("account_flow_totals")
account_amount_stats = _account_group("account_amount_stats")
account_degrees = _account_group("account_degrees")
self_transfer_features = _account_group("self_transfer_features")
night_activity = _account_group("night_activity")
directional_velocity = _account_group("directional_velocity")
pass_through_count = _account_group("pass_through_count")
round_amount_features = _account_group("round_amount_features")
recency_7d = _account_group("recency_7d")
recency_30d = _account_group("recency_30d")
currency_profile = _account_group("currency_profile")
basic_interactions = _account_group("basic_interactions")
burst_features = _account_group("burst_features")
flow_asymmetry = _account_group("flow_asymmetry")
fast_forwarding = _account_group("fast_forwarding")
counterparty_concentration = _account_group("counterparty_concentration")
weekend_activity = _account_group("weekend_activity")
hour_entropy = _account_group("hour_entropy")
recency_momentum = _account_group("recency_momentum")
sender_interactions = _account_group("sender_interactions")


def blended_average_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account mean of the mean sent and mean received amount, whole ledger."""
    return A.blended_average_amount(_prepared(spark, folder))


def prepared_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with encoded flags, TWD amounts and the integer clock."""
    return _prepared(spark, folder)


def transaction_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Night, round-amount, weekday and weekend flags of every transfer."""
    return P.transaction_flags(transfers(spark, folder))


def currency_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Observed currency codes and their position in code-point order."""
    return P.currency_vocabulary_frame(transfers(spark, folder))


def one_hot_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per-transfer 0/1 map over the observed currency codes."""
    raw = transfers(spark, folder)
    return P.one_hot_currency(raw, P.currency_vocabulary(raw))


def cutoff_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """One-row run clock at the default cutoff."""
    return P.cutoff_bounds(transfers(spark, folder))


def account_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Sending and receiving leg of every transfer."""
    return G.account_legs(_prepared(spark, folder)).select(*G.LEG_COLUMNS)


def account_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every account id seen as sender or receiver."""
    return G.account_universe(transfers(spark, folder))


def pass_through_days(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days with both a send and a receipt."""
    return G.pass_through_days(G.account_legs(_prepared(spark, folder)))


def forwarding_by_send(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending second: same-day receipt-to-send pairs it closes and their wait."""
    return TM.forwarding_by_send(G.account_legs(_prepared(spark, folder)))


def edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and TWD total per directed account pair."""
    return G.edge_counts(_prepared(spark, folder))


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per leg, seconds since the account's previous leg on its side and on any side."""
    return TM.event_gaps(G.account_legs(_prepared(spark, folder)))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and active day: both sides' sums, counts, peers and currencies."""
    raw = transfers(spark, folder)
    return D.daily_activity(D.daily_panel(P.prepare_transfers(raw)), P.currency_vocabulary(raw))


def _history_view(columns: list[str]):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        hist = D.history(D.daily_panel(_prepared(spark, folder)))
        return hist.select("acct", "txn_date", *columns)

    return run


cumulative_flows = _history_view(
    ["total_sent_so_far", "total_received_so_far", "sent_count_so_far", "received_count_so_far"]
)
cumulative_pass_through = _history_view(
    ["pass_through_days_so_far", "days_active_so_far", "pass_through_ratio_so_far"]
)
cumulative_network = _history_view(["unique_recipients_so_far", "unique_senders_so_far", "network_degree_so_far"])
expanding_ratios = _history_view(["in_out_ratio_so_far", "avg_txn_amount_so_far"])
lag_features = _history_view(
    [
        "daily_sent_sum_lag1",
        "daily_received_sum_lag1",
        "daily_sent_count_lag1",
        "daily_received_count_lag1",
        "is_pass_through_day_lag1",
        "daily_currency_diversity_lag1",
    ]
)
rolling_features = _history_view(
    ["avg_sent_3d", "avg_received_3d", "avg_sent_7d", "avg_received_7d", "currency_diversity_7d"]
)


def cumulative_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and active day: running per-currency counts, diversity, dominance."""
    raw = transfers(spark, folder)
    hist = D.history(D.daily_panel(P.prepare_transfers(raw)), P.currency_vocabulary(raw))
    return hist.select("acct", "txn_date", *D.CURRENCY_MAPS, "currency_diversity_so_far", "dominant_currency_ratio")


def label_account_days(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days of the daily history marked by same-day alerts."""
    days = G.day_sides(G.account_legs(_prepared(spark, folder))).select("acct", "txn_date")
    return L.label_account_days(days, alerts(spark, folder))


def label_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts marked by any alert on them."""
    return L.label_accounts(G.account_universe(transfers(spark, folder)), alerts(spark, folder))


def label_alert_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that label the profile at the default cutoff, per account."""
    t = P.run_clock(_prepared(spark, folder)).t
    return L.label_alert_selection(alerts(spark, folder), t, DEFAULT_CONFIG.label_horizon_days)


def basic_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """The basic account table over the whole ledger."""
    return jobs.basic_account_features(transfers(spark, folder), alerts(spark, folder))


def daily_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """The day-by-day account history."""
    return jobs.daily_account_history(transfers(spark, folder), alerts(spark, folder))


def full_account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The full account profile as of the last ledger day."""
    return jobs.full_account_profile(transfers(spark, folder), alerts(spark, folder))


def approx_counterparty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account distinct counterparties estimated with HyperLogLog++ sketches."""
    from moneytrail.operators.approx import approx_counterparty_counts as run

    txn = _prepared(spark, folder)
    return run(G.account_legs(P.as_of(txn, P.run_clock(txn).t)))


def approx_gap_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account median gap between legs, estimated by rank."""
    from moneytrail.operators.approx import approx_gap_median as run

    txn = _prepared(spark, folder)
    clock = P.run_clock(txn)

    def median(numbered: DataFrame, busy: list[int]) -> DataFrame:
        legs = G.account_legs(numbered)
        return run(legs.withColumn("busy", legs["acct"].isin(busy)), clock.span_seconds)

    return G.with_numbers(P.as_of(txn, clock.t), median, tell_busy=True)


def transfer_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the raw ledger failing each data-quality check."""
    from moneytrail.operators.reports import transfer_quality_report as run

    return run(transfers(spark, folder))


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the inputs at the default cutoff."""
    from moneytrail.operators.reports import input_profile as run

    raw = transfers(spark, folder)
    al = alerts(spark, folder)
    t = P.run_clock(raw).t
    choice = L.select_label_alerts(al, t, DEFAULT_CONFIG.label_horizon_days)
    labelled = choice.alerts.filter("acct IS NOT NULL").select("acct").distinct()
    return run(raw, al, t, labelled, choice.mode)


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, feature count, positives and alert rate of the three feature tables."""
    from moneytrail.operators.reports import label_summary_rows

    raw = transfers(spark, folder)
    al = alerts(spark, folder)
    currencies = P.currency_vocabulary(raw)
    basic = jobs.basic_account_features(raw, al)
    daily = jobs.daily_account_history(raw, al, currencies)
    full = jobs.full_account_profile_run(raw, al)
    return label_summary_rows(
        [
            ("basic", basic, jobs.feature_count(basic, len(currencies))),
            ("daily", daily, jobs.feature_count(daily, len(currencies))),
            ("full", full.table, jobs.feature_count(full.table, len(full.currencies))),
        ]
    )


def currency_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency, the summed running totals of the daily history, largest first."""
    from moneytrail.operators.reports import currency_usage as run

    raw = transfers(spark, folder)
    return run(jobs.daily_account_history(raw, alerts(spark, folder)))


def ingest_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger with quarantine into a new run folder; the prepared good rows."""
    from moneytrail.plans.ingest import ingest_transfers as run
    from moneytrail.sources.workspace import new_run_folder

    out = new_run_folder(spark, "ingest_transfers")
    return run(spark, table_path(folder, "transfers"), f"{out}/prepared", f"{out}/quarantine")


def ingest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the alert list with quarantine into a new run folder; the distinct alerts."""
    from moneytrail.plans.ingest import ingest_alerts as run
    from moneytrail.sources.workspace import new_run_folder

    out = new_run_folder(spark, "ingest_alerts")
    return run(spark, table_path(folder, "alerts"), f"{out}/alerts", f"{out}/quarantine")


def alert_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Alert probability of every listed account from a model trained on the full profile."""
    from moneytrail.plans.model import alert_risk_scores

    return alert_risk_scores(transfers(spark, folder), alerts(spark, folder), accounts_to_score(spark, folder))


def alert_risk_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's score as of 31 days before the ledger's end, and whether an alert followed."""
    from moneytrail.plans.model import holdout_scores

    return holdout_scores(transfers(spark, folder), alerts(spark, folder))


def _midpoint_cutoff(raw: DataFrame) -> int:
    clock = P.run_clock(P.prepare_transfers(raw))
    return (clock.first_day + clock.t) // 2


def full_account_profile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The full profile as of the middle day of the ledger, labelled by the alerts of the
    31 days after it: a back-test where features and labels never overlap."""
    raw = transfers(spark, folder)
    return jobs.full_account_profile(raw, alerts(spark, folder), cutoff=_midpoint_cutoff(raw))


def alert_risk_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the risk model, trained on the past only, ranks the accounts alerted in the
    ledger's last 31 days."""
    from moneytrail.plans.model import forward_evaluation

    return forward_evaluation(transfers(spark, folder), alerts(spark, folder))


def full_profile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full profile job into a new run folder; the summary of what it wrote."""
    from moneytrail.sources.workspace import new_run_folder

    out = new_run_folder(spark, "full_profile")
    return jobs.run_profile_job(spark, table_path(folder, "transfers"), table_path(folder, "alerts"), out).summary


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that self-transfers link to one customer, with the group's alerted accounts."""
    return L.linked_account_groups(transfers(spark, folder), alerts(spark, folder))


def alerted_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts reached by money that left an alerted account the same day."""
    return T.alerted_money_trail(_prepared(spark, folder), alerts(spark, folder))


def layering_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How long the same-day forwarding chains through each account are."""
    return T.layering_depth(_prepared(spark, folder))


def profile_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well each profile feature ranks soon-alerted accounts, and how far it drifted."""
    from moneytrail.plans.feature_report import profile_feature_report as run

    return run(transfers(spark, folder), alerts(spark, folder))


def funds_holding_time(spark: SparkSession, folder: str) -> DataFrame:
    """How much of its received money each account sends on, and how long it holds it."""
    from moneytrail.operators.holding import funds_holding_time as run

    return run(_prepared(spark, folder))


def matched_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Which received money each send passed on, first in, first out."""
    from moneytrail.operators.holding import matched_funds as run

    return run(_prepared(spark, folder))


def returned_funds(spark: SparkSession, folder: str) -> DataFrame:
    """How much money came straight back to the account that had sent it, and how soon."""
    from moneytrail.operators.holding import returned_funds as run

    return run(_prepared(spark, folder))


def reactivated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that move money again after 30 silent days, and what they do in the week from then on."""
    from moneytrail.operators.dormancy import reactivated_accounts as run

    return run(_prepared(spark, folder), alerts(spark, folder))


def activity_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most that each account received and sent within any 24 hours."""
    from moneytrail.operators.peaks import activity_peaks as run

    return run(_prepared(spark, folder))


def split_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that moved a sum that has to be reported within 24 hours, in transfers too small to be."""
    from moneytrail.operators.splitting import split_payments as run

    return run(_prepared(spark, folder))


def alert_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly transfers tie each account to those alerted up to the last ledger day."""
    from moneytrail.operators.exposure import alert_exposure as run

    txn = _prepared(spark, folder)
    return run(txn, alerts(spark, folder).filter(f"event_date <= {P.run_clock(txn).t}"))


def alerted_account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statements of all alerted accounts into a new run folder; its rows."""
    from moneytrail.operators.casework import write_statements
    from moneytrail.sources.workspace import new_run_folder

    txn = P.prepare_transfers(transfers(spark, folder), extra=("txn_amt",))
    return write_statements(txn, alerts(spark, folder), new_run_folder(spark, "statements"))
