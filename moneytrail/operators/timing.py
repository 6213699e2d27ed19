"""Time-ordered measures: gaps between legs, bursts, medians and same-day forwarding.

A window over all legs of an account would put a hub account, which can hold a
third of the ledger, on one task. Everything here instead starts from the
**second grain** ``(acct, txn_date, txn_timestamp)`` with the number of sends and
receipts at that second, and orders it with windows
partitioned by ``(acct, txn_date)``, which spreads a hub over its active days.
Gaps that cross midnight come from a second, much smaller window over the
account's active days. Where the legs say which accounts are ``busy``, only those are spread:
all days of any other account form one **stretch**, and little of it has to be shuffled again. Legs sharing a second contribute zero gaps, which are
carried as counts rather than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT_CONFIG, SECONDS_PER_DAY, FeatureConfig

TS = "txn_timestamp"


def second_grain(legs: DataFrame) -> DataFrame:
    """Sends and receipts per account and second (repeats counted).

    The legs are dealt by account and day, or by account and stretch if they say which accounts
    are busy, as the windows over the seconds need them.
    """
    dealt_by = ["txn_date"]
    if "busy" in legs.columns:
        legs = legs.withColumn("stretch", F.when(F.col("busy"), F.col("txn_date")).otherwise(0))
        dealt_by = ["stretch"]
    keys = list(dict.fromkeys(["acct", *dealt_by, "txn_date", TS]))
    return legs.select(*keys, "is_out").repartition("acct", *dealt_by).groupBy(*keys).agg(
        F.count_if(F.col("is_out")).alias("n_out"),
        F.count_if(~F.col("is_out")).alias("n_in"),
    )


def _stretch(rows: DataFrame) -> str:
    """The column that parts the seconds of an account: its stretches, or else its days."""
    return "stretch" if "stretch" in rows.columns else "txn_date"


def _last_before(c: Column, w) -> Column:
    return F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))


def within_day(grain: DataFrame) -> DataFrame:
    """Second grain plus the previous second of each kind in the same stretch of the account (or
    day, if it has none) and, within the day, the prefix sums of earlier receipts that drive
    forwarding pairs. One second of each day with sends and receipts is marked ``pass_through``."""
    keys = list(dict.fromkeys(["acct", _stretch(grain), "txn_date"]))
    w = Window.partitionBy(*keys[:2]).orderBy(*keys[2:], TS)
    before = Window.partitionBy(*keys).orderBy(TS).rowsBetween(Window.unboundedPreceding, -1)
    ts = F.col(TS)
    n_in = F.col("n_in")
    # Seconds since midnight keep the sums small; pairs times waits may pass 64 bits on a
    # busy account, so that product is a double.
    clock = ts - F.col("txn_date").cast("long") * SECONDS_PER_DAY
    earlier_receipts = F.coalesce(F.sum(n_in).over(before), F.lit(0))
    earlier_receipt_seconds = F.coalesce(F.sum(n_in * clock).over(before), F.lit(0))
    earlier_sends = F.coalesce(F.sum("n_out").over(before), F.lit(0))
    both = (earlier_sends + F.col("n_out") > 0) & (earlier_receipts + n_in > 0)
    return grain.select(
        *keys,
        TS,
        "n_out",
        "n_in",
        _last_before(ts, w).alias("prev_any"),
        _last_before(F.when(F.col("n_out") > 0, ts), w).alias("prev_out"),
        _last_before(F.when(n_in > 0, ts), w).alias("prev_in"),
        # Each send at this second pairs with every strictly earlier receipt of the day.
        (F.col("n_out") * earlier_receipts).alias("pairs"),
        (F.col("n_out") * (clock * earlier_receipts - earlier_receipt_seconds).cast("double")).alias("wait_seconds"),
        (both & ((earlier_sends == 0) | (earlier_receipts == 0))).alias("pass_through"),
    )


def day_edges(seconds: DataFrame) -> DataFrame:
    """Per account-day, or stretch: first and last second of each kind, forwarding sums, leg counts,
    same-second repeats, pass-through days, and the last seconds of the account's earlier ones."""
    part = _stretch(seconds)
    ts = F.col(TS)
    has_out = F.col("n_out") > 0
    has_in = F.col("n_in") > 0
    day = seconds.groupBy("acct", part).agg(
        F.min(ts).alias("first_any"),
        F.max(ts).alias("last_any"),
        F.min(F.when(has_out, ts)).alias("first_out"),
        F.max(F.when(has_out, ts)).alias("last_out"),
        F.min(F.when(has_in, ts)).alias("first_in"),
        F.max(F.when(has_in, ts)).alias("last_in"),
        F.sum("n_out").alias("legs_out"),
        F.sum("n_in").alias("legs_in"),
        F.count("*").alias("seconds_any"),
        F.count_if(has_out).alias("seconds_out"),
        F.count_if(has_in).alias("seconds_in"),
        F.sum("pairs").alias("pairs"),
        F.sum("wait_seconds").alias("wait_seconds"),
        F.count_if("pass_through").alias("pass_through"),
    )
    w = Window.partitionBy("acct").orderBy(part)
    return day.select(
        "*",
        _last_before(F.col("last_any"), w).alias("prev_day_any"),
        _last_before(F.col("last_out"), w).alias("prev_day_out"),
        _last_before(F.col("last_in"), w).alias("prev_day_in"),
    )


def gap_profile(legs: DataFrame, span_seconds: int, config: FeatureConfig = DEFAULT_CONFIG, gaps: bool = True) -> DataFrame:
    """Per account: gap statistics by side and overall, bursts, median gap, forwarding
    pairs and pass-through days; an account with a single leg on a side gets the span
    ``span_seconds`` as its mean and minimum gap.

    Gap means and sample deviations combine the positive gaps (one per distinct second)
    with the zero gaps of same-second legs by the exact pairwise merge of moments, so no
    per-leg row is materialised and nothing is summed as squares.

    Without ``gaps`` only the columns on forwarding and pass-through days are right; they need
    the days alone, so the seconds aren't read a second time.
    """
    sec = within_day(second_grain(legs))
    days = day_edges(sec)
    ts = F.col(TS)
    none_l = F.lit(None).cast("long")

    # Positive gaps inside a stretch, one per distinct second, and the zero gaps of the legs
    # sharing that second. Every consumer below references both counts, so the per-second
    # aggregate keeps one shape and Spark reuses its shuffle instead of reading the
    # ledger again for a column-pruned copy.
    n_out, n_in = F.col("n_out"), F.col("n_in")
    inside = sec.select(
        "acct",
        (ts - F.col("prev_any")).alias("g_any"),
        F.when(n_out > 0, ts - F.col("prev_out")).alias("g_out"),
        F.when(n_in > 0, ts - F.col("prev_in")).alias("g_in"),
        (n_out + n_in - 1).alias("z_any"),
        F.greatest(n_out - 1, F.lit(0)).alias("z_out"),
        F.greatest(n_in - 1, F.lit(0)).alias("z_in"),
        none_l.alias("legs_out"),
        none_l.alias("legs_in"),
        none_l.alias("pairs"),
        F.lit(None).cast("double").alias("wait_seconds"),
        none_l.alias("pass_through"),
        (ts - F.col("prev_any")).alias("m_value"),
        F.when(n_out + n_in > 0, F.lit(1)).cast("long").alias("m_freq"),
    )
    # Gaps between stretches and their sums; a second row for each carries its zero gaps
    # for the median.
    z_any = F.col("legs_out") + F.col("legs_in") - F.col("seconds_any")
    crossing = days.select(
        "acct",
        F.inline(
            F.array(
                F.struct(
                    (F.col("first_any") - F.col("prev_day_any")).alias("g_any"),
                    (F.col("first_out") - F.col("prev_day_out")).alias("g_out"),
                    (F.col("first_in") - F.col("prev_day_in")).alias("g_in"),
                    none_l.alias("z_any"),
                    none_l.alias("z_out"),
                    none_l.alias("z_in"),
                    F.col("legs_out").alias("legs_out"),
                    F.col("legs_in").alias("legs_in"),
                    F.col("pairs").alias("pairs"),
                    F.col("wait_seconds").alias("wait_seconds"),
                    F.col("pass_through").alias("pass_through"),
                    (F.col("first_any") - F.col("prev_day_any")).alias("m_value"),
                    F.lit(1).cast("long").alias("m_freq"),
                ),
                F.struct(
                    none_l.alias("g_any"),
                    none_l.alias("g_out"),
                    none_l.alias("g_in"),
                    none_l.alias("z_any"),
                    none_l.alias("z_out"),
                    none_l.alias("z_in"),
                    none_l.alias("legs_out"),
                    none_l.alias("legs_in"),
                    none_l.alias("pairs"),
                    F.lit(None).cast("double").alias("wait_seconds"),
                    none_l.alias("pass_through"),
                    F.lit(0).cast("long").alias("m_value"),
                    z_any.alias("m_freq"),
                ),
            )
        ),
    )
    rows = inside.unionByName(crossing) if gaps else crossing

    aggs = []
    for s in ("any", "out", "in"):
        g = F.col(f"g_{s}")
        aggs += [
            F.count(g).alias(f"nd_{s}"),
            F.sum(g).alias(f"sum_{s}"),
            F.var_samp(g).alias(f"var_{s}"),
            F.min(g).alias(f"min_{s}"),
            F.sum(f"z_{s}").alias(f"zeros_{s}"),
        ]
    burst = config.burst_gap_seconds
    aggs += [
        F.count_if(F.col("g_any") < burst).alias("bursts_positive"),
        F.sum("legs_out").alias("legs_out"),
        F.sum("legs_in").alias("legs_in"),
        F.sum("pairs").alias("fast_forward_count"),
        F.sum("wait_seconds").alias("wait_seconds"),
        F.sum("pass_through").alias("pt_days"),
    ]
    # The exact median needs an object-holding aggregate; kept apart so the moments
    # above stay in the code-generated hash aggregate.
    medians = rows.groupBy("acct").agg(
        F.percentile(F.col("m_value"), F.lit(0.5), F.col("m_freq")).alias("median_any")
    )
    per_acct = rows.groupBy("acct").agg(*aggs).join(medians, "acct", "left")

    span = F.lit(float(span_seconds))
    cols = [F.col("acct")]
    for s, legs_col in (("any", None), ("out", "legs_out"), ("in", "legs_in")):
        mean, std, mn = _merged_moments(s)
        legs_count = (
            F.col("legs_out") + F.col("legs_in") if legs_col is None else F.col(legs_col)
        )
        active = legs_count > 0
        cols += [
            F.when(active, F.coalesce(mean, span)).alias(f"avg_gap_{s}"),
            F.when(active, F.coalesce(std, F.lit(0.0))).alias(f"std_gap_{s}"),
            F.when(active, F.coalesce(mn, span)).alias(f"min_gap_{s}"),
        ]
    any_active = (F.col("legs_out") + F.col("legs_in")) > 0
    pairs = F.col("fast_forward_count")
    cols += [
        F.when(any_active, F.coalesce(F.col("median_any"), span)).alias("median_gap_any"),
        (F.col("bursts_positive") + F.col("zeros_any")).cast("long").alias("burst_txn_count"),
        pairs.cast("long").alias("fast_forward_count"),
        F.when(pairs > 0, F.col("wait_seconds") / pairs / 3600.0).alias("avg_time_to_forward_hours"),
        F.when(F.col("pt_days") > 0, F.col("pt_days")).cast("long").alias("pass_through_day_count"),
        F.col("legs_out").cast("long").alias("sent_legs"),
        F.col("legs_in").cast("long").alias("received_legs"),
    ]
    return per_acct.select(*cols)


def _merged_moments(s: str) -> tuple[Column, Column, Column]:
    """Mean, sample std and minimum of positive gaps merged with ``zeros`` zero gaps."""
    nd = F.col(f"nd_{s}").cast("double")
    zeros = F.coalesce(F.col(f"zeros_{s}"), F.lit(0)).cast("double")
    n = nd + zeros
    total = F.coalesce(F.col(f"sum_{s}"), F.lit(0)).cast("double")
    mean = F.when(n > 0, total / n)
    mean_pos = F.when(nd > 0, total / nd).otherwise(F.lit(0.0))
    m2_pos = F.coalesce(F.col(f"var_{s}") * (nd - 1.0), F.lit(0.0))
    m2 = m2_pos + F.when(n > 0, mean_pos * mean_pos * nd * zeros / n).otherwise(F.lit(0.0))
    std = F.when(n >= 2, F.sqrt(m2 / (n - 1.0)))
    mn = F.when(zeros > 0, F.lit(0.0)).otherwise(F.col(f"min_{s}").cast("double"))
    return mean, std, mn


LEG_CHUNK = 4096


def event_gaps(legs: DataFrame) -> DataFrame:
    """One row per leg: seconds since the account's previous leg on its side and on any side.

    Among legs of one second the first gets the gap to the previous second and the rest
    get 0; the previous second is looked up within the day and, for a day's first
    second, from the account's previous active day. Legs of one second are regenerated
    from their count in chunks of at most ``LEG_CHUNK``, so a second holding millions of
    scheduled transfers never becomes one huge array. Legs without a day are left out.
    """
    # The join below would filter one of its sides only, and the ledger be read for each.
    sec = within_day(second_grain(legs.filter(F.col("txn_date").isNotNull())))
    days = day_edges(sec).select("acct", "txn_date", "prev_day_any", "prev_day_out", "prev_day_in")
    joined = sec.join(days, ["acct", "txn_date"], "inner")
    ts = F.col(TS)
    prev_any = F.coalesce(F.col("prev_any"), F.col("prev_day_any"))
    sides = joined.select(
        "acct",
        TS,
        F.inline(
            F.array(
                F.struct(
                    F.lit(True).alias("is_out"),
                    F.col("n_out").alias("n"),
                    (ts - F.coalesce(F.col("prev_out"), F.col("prev_day_out"))).alias("first_same_side"),
                    # The first send of a second carries the any-side gap.
                    (ts - prev_any).alias("first_any"),
                ),
                F.struct(
                    F.lit(False).alias("is_out"),
                    F.col("n_in").alias("n"),
                    (ts - F.coalesce(F.col("prev_in"), F.col("prev_day_in"))).alias("first_same_side"),
                    # Receipts carry it only when the second has no send.
                    F.when(F.col("n_out") == 0, ts - prev_any).otherwise(F.lit(0)).alias("first_any"),
                ),
            )
        ),
    ).filter(F.col("n") > 0)
    chunks = sides.select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("n") - 1) / LEG_CHUNK).cast("int"))).alias("chunk")
    )
    start = F.col("chunk") * LEG_CHUNK + 1
    stop = F.least(F.col("n"), (F.col("chunk") + 1) * LEG_CHUNK).cast("int")
    each = chunks.select("acct", "is_out", TS, "first_same_side", "first_any", F.explode(F.sequence(start.cast("int"), stop)).alias("i"))
    first = F.col("i") == 1
    return each.select(
        "acct",
        "is_out",
        TS,
        F.when(first, F.col("first_same_side")).otherwise(F.lit(0)).cast("long").alias("gap_same_side"),
        F.when(first, F.col("first_any")).otherwise(F.lit(0)).cast("long").alias("gap_any"),
    )


def forwarding_by_send(legs: DataFrame) -> DataFrame:
    """Per account, day and sending second: receipts earlier that day and the pairs they
    form with the sends of that second, and the summed wait in hours.

    This is the linear-size form of the receipt-to-send pair table: summing
    ``pair_count`` per account gives the number of same-day forwarding pairs.
    """
    sec = within_day(second_grain(legs)).filter((F.col("n_out") > 0) & (F.col("pairs") > 0))
    return sec.select(
        "acct",
        "txn_date",
        F.col(TS).alias("send_time"),
        F.col("n_out").alias("sends"),
        (F.col("pairs") / F.col("n_out")).cast("long").alias("earlier_receipts"),
        F.col("pairs").alias("pair_count"),
        (F.col("wait_seconds") / 3600.0).alias("total_wait_hours"),
    )
