"""Which profile features tell soon-alerted accounts from others, and which drift.

Profiles are turned into counts per feature and value. These are written in value order,
spread over many files, so running totals need no task to hold a whole feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, FeatureConfig
from moneytrail.operators.account import PROFILE_GROUPS, account_features
from moneytrail.operators.labels import alerts_in_horizon, label_accounts
from moneytrail.operators.prepare import clock_and_currencies, prepare_transfers, run_clock
from moneytrail.sources.workspace import new_run_folder

c = F.col
#: Accounts counted for each value: alerted and others at the cutoff, and all of one window before.
COUNTS = ("alerted", "others", "earlier")


def _rounded(value: Column) -> Column:
    """Nine significant digits, so that the order of a sum doesn't part equal values."""
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(F.format_string("%.8e", value).cast("double"))


def _features(profile: DataFrame) -> list[str]:
    return [f.name for f in profile.schema.fields if f.name not in ("acct", "is_alert") and not f.dataType.simpleString().startswith("map<")]


def rank_features(now: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per feature of two profiles: ``feature``, ``separation`` and ``drift``.

    ``separation`` is the share of pairs of an alerted (``is_alert`` = 1 in ``now``) and another
    account in which the alerted one has the larger value, ties counting half; null without
    pairs. ``drift`` is the largest distance between the value distributions of the profiles;
    null if either is empty. Maps are no features.
    """
    spark, features = now.sparkSession, _features(now)

    def values(profile: DataFrame, counts: dict[str, Column]) -> DataFrame:
        each = F.array(*[F.struct(F.lit(f).alias("feature"), c(f).cast("double").alias("value")) for f in features])
        return profile.select(F.inline(each), *[counts.get(n, F.lit(0)).alias(n) for n in COUNTS])

    both = values(now, {"alerted": c("is_alert"), "others": 1 - c("is_alert")}).unionByName(values(earlier, {"earlier": F.lit(1)}))
    counted = both.groupBy("feature", _rounded(c("value")).alias("value")).agg(*[F.sum(n).alias(n) for n in COUNTS])
    folder = new_run_folder(spark, "feature-values")
    counted.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    counted = spark.read.parquet(folder)

    # Totals up to a value are those of earlier parts and of the values before it in its own.
    parts = counted.groupBy("feature", "part").agg(*[F.sum(n).alias(n) for n in COUNTS])
    of_feature, before = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = [x for n in COUNTS for x in (F.sum(n).over(of_feature).alias(f"all_{n}"), F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"before_{n}"))]
    up_to = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(parts.select("feature", "part", *sums), ["feature", "part"])
    ranked = ranked.withColumns({f"to_{n}": c(f"before_{n}") + F.sum(n).over(up_to) for n in COUNTS})

    wins = F.sum(c("alerted") * (c("to_others") - c("others") / 2))
    pairs = F.first("all_alerted").cast("double") * F.first("all_others")
    share_now = F.try_divide(c("to_alerted") + c("to_others"), c("all_alerted") + c("all_others"))
    apart = F.max(F.abs(share_now - F.try_divide("to_earlier", "all_earlier")))
    report = ranked.groupBy("feature").agg(F.try_divide(wins, pairs).alias("separation"), apart.alias("drift"))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(report, "feature", "left")


def profile_feature_report(raw: DataFrame, alerts: DataFrame, cutoff: int | None = None, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`rank_features` for the full profile as of ``cutoff`` and one label window earlier.

    The default cutoff leaves the ledger's last label window out, so that its alerts can tell.
    """
    txn = prepare_transfers(raw, config)
    t = run_clock(txn).t - config.label_horizon_days if cutoff is None else cutoff
    groups = [name for name, *_ in PROFILE_GROUPS]
    now, earlier = (account_features(txn, groups, *clock_and_currencies(txn, day), config) for day in (t, t - config.label_horizon_days))
    return rank_features(label_accounts(now, alerts_in_horizon(alerts, t, config.label_horizon_days)), earlier)
