"""Alert risk model: learn from past alerts which accounts will be alerted next.

A model that scores accounts as of day T is trained on their profiles as of T - 31 and the
alerts of the 31 days since, so it never sees what it predicts. Training and scoring run on
the executors through Spark MLlib: a vector assembler over the profile's numeric features
(of the currency maps, the entries of currencies with a rate), then a class-weighted
logistic regression, since alerted accounts are rare.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, FeatureConfig
from moneytrail.operators.account import PROFILE_GROUPS, account_features
from moneytrail.operators.labels import alerts_in_horizon, label_accounts
from moneytrail.operators.prepare import prepare_transfers, run_clock
from moneytrail.sources.workspace import new_run_folder

c = F.col
NON_FEATURES = ("acct", "is_alert")


@dataclass
class RiskModel:
    model: PipelineModel
    feature_columns: list[str]
    training_rows: int
    positives: int


def model_frame(profile: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """``acct``, one double column per feature (maps flattened per currency) and ``label``."""
    cols = [c("acct")]
    for f in profile.schema.fields:
        if f.name in NON_FEATURES:
            continue
        if f.dataType.simpleString().startswith("map<"):
            cols += [
                F.coalesce(F.try_element_at(c(f.name), F.lit(code)), F.lit(0)).cast("double").alias(f"{f.name}__{i}")
                for i, code in enumerate(currencies)
            ]
        else:
            cols.append(c(f.name).cast("double").alias(f.name))
    if "is_alert" in profile.columns:
        cols.append(c("is_alert").cast("double").alias("label"))
    return profile.select(*cols)


def train_risk_model(data: DataFrame, max_iter: int = 100, reg_param: float = 0.01) -> RiskModel:
    """Fit the pipeline on a labelled model frame; positives are up-weighted to balance."""
    features = [x for x in data.columns if x not in ("acct", "label")]
    counts = data.agg(F.count("*").alias("n"), F.sum("label").alias("p")).first()
    n, p = int(counts["n"]), int(counts["p"] or 0)
    if p == 0 or p == n:
        raise ValueError("training needs both alerted and non-alerted accounts")
    weight = F.when(c("label") > 0, F.lit(n / (2.0 * p))).otherwise(F.lit(n / (2.0 * (n - p))))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            LogisticRegression(maxIter=max_iter, regParam=reg_param, weightCol="weight", standardization=True),
        ]
    )
    return RiskModel(pipeline.fit(data.withColumn("weight", weight)), features, n, p)


def score_accounts(model: RiskModel, data: DataFrame, accounts: DataFrame) -> DataFrame:
    """Alert probability and 0/1 prediction for each listed account."""
    listed = accounts.select("acct").distinct()
    joined = listed.join(data.drop("label").withColumn("has_transfers", F.lit(True)), "acct", "left")
    filled = joined.select(
        "acct",
        F.coalesce(c("has_transfers"), F.lit(False)).alias("has_transfers"),
        *[F.coalesce(c(x), F.lit(0.0)).alias(x) for x in model.feature_columns],
    )
    scored = model.model.transform(filled)
    return scored.select(
        "acct",
        vector_to_array("probability")[1].alias("alert_probability"),
        c("prediction").cast("int").alias("predicted_alert"),
        "has_transfers",
    )


def profile_frame(raw: DataFrame, alerts: DataFrame, t: int, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model frame as of day ``t``, labelled by the alerts of the days after it that make up
    the label window; written once to the shared folder, since training reads it often."""
    txn = prepare_transfers(raw, config)
    codes = sorted(config.rates)
    table = account_features(txn, [name for name, *_ in PROFILE_GROUPS], run_clock(txn, t), codes, config)
    labelled = label_accounts(table, alerts_in_horizon(alerts, t, config.label_horizon_days))
    folder = new_run_folder(raw.sparkSession, f"profile-{t}")
    model_frame(labelled, codes).write.parquet(folder)
    return raw.sparkSession.read.parquet(folder)


def past_model(raw: DataFrame, alerts: DataFrame, t: int, config: FeatureConfig = DEFAULT_CONFIG) -> RiskModel | None:
    """The model for scoring as of ``t``: profiles one label window earlier, alerts up to ``t``.

    None when that window alerted no account of the ledger, or all of them.
    """
    data = profile_frame(raw, alerts.filter(c("event_date") <= t), t - config.label_horizon_days, config)
    found = data.agg(F.count("*").alias("n"), F.sum("label").alias("p")).first()
    return train_risk_model(data) if found["p"] and found["p"] < found["n"] else None


def _last_day(raw: DataFrame) -> int:
    return run_clock(prepare_transfers(raw)).t


def alert_risk_scores(
    raw: DataFrame,
    alerts: DataFrame,
    accounts: DataFrame,
    cutoff: int | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score ``accounts`` as of ``cutoff`` (default: the last ledger day).

    Accounts without transfers get the score of an all-zero profile. Where there is nothing to
    learn from, every score is 0.
    """
    t = _last_day(raw) if cutoff is None else cutoff
    model = past_model(raw, alerts, t, config)
    data = profile_frame(raw, alerts, t, config)
    if model is None:
        known = data.select("acct", F.lit(True).alias("has_transfers"))
        scored = accounts.select("acct").distinct().join(known, "acct", "left")
        return scored.select("acct", F.lit(0.0).alias("alert_probability"), F.lit(0).alias("predicted_alert"), F.coalesce("has_transfers", F.lit(False)).alias("has_transfers"))
    return score_accounts(model, data, accounts)


def holdout_scores(raw: DataFrame, alerts: DataFrame, cutoff: int | None = None, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every account of the ledger as of ``cutoff`` and mark those alerted in the window after it.

    The default cutoff leaves the ledger's last label window out. Nothing dated after the
    cutoff changes a score.
    """
    t = _last_day(raw) - config.label_horizon_days if cutoff is None else cutoff
    past = raw.filter(c("txn_date") <= t)
    model, data = past_model(past, alerts, t, config), profile_frame(past, alerts, t, config)
    score = vector_to_array("probability")[1] if model else F.lit(0.0)
    scored = model.model.transform(data) if model else data
    return scored.select("acct", score.alias("score"), c("label").cast("int").alias("is_alert"))


def ranking_report(scores: DataFrame) -> DataFrame:
    """One row: accounts, alerted ones, and the area under the ROC curve (null without both kinds).

    Ties count half. Equal scores are counted together first, so the ranking runs over
    distinct scores only.
    """
    by_score = scores.groupBy("score").agg(F.sum("is_alert").alias("p"), F.sum(1 - c("is_alert")).alias("n"))
    # The accounts below a score are those of lower blocks, at most a thousand counts, and
    # those below it in its own block.
    by_score = by_score.withColumn("block", F.floor(c("score") * 1_000))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = by_score.groupBy("block").agg(F.sum("n").alias("n"))
    lower = blocks.select("block", before(Window.orderBy("block")).alias("below"))
    under = c("below") + before(Window.partitionBy("block").orderBy("score"))
    ranked = by_score.join(lower, "block").withColumn("under", under)
    total = ranked.agg(F.sum("p").alias("positives"), F.sum("n").alias("others"), F.sum(c("p") * (c("under") + c("n") / 2)).alias("wins"))
    return total.select((c("positives") + c("others")).alias("accounts"), "positives", F.try_divide(c("wins"), c("positives").cast("double") * c("others")).alias("auc"))


def forward_evaluation(raw: DataFrame, alerts: DataFrame, cutoff: int | None = None, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ranking report of :func:`holdout_scores`, with the cutoff and the alerted accounts trained on."""
    t = _last_day(raw) - config.label_horizon_days if cutoff is None else cutoff
    trained = label_accounts(
        prepare_transfers(raw).filter(c("txn_date") <= t - config.label_horizon_days).select(F.explode(F.array("from_acct", "to_acct")).alias("acct")).dropna().distinct(),
        alerts_in_horizon(alerts, t - config.label_horizon_days, config.label_horizon_days),
    ).agg(F.coalesce(F.sum("is_alert"), F.lit(0)).alias("train_positives"))
    one = F.lit(1)  # both sides are a single row
    report = ranking_report(holdout_scores(raw, alerts, t, config)).withColumn("one", one)
    return report.join(trained.withColumn("one", one), "one").select(F.lit(t).alias("cutoff"), "train_positives", "accounts", "positives", "auc")
