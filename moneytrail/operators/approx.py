"""Sketch-based estimates for accounts too large to count exactly in one task.

* Distinct counterparties use DataSketches HLL sketches (``hll_sketch_agg``): exact
  coupon lists for small accounts, a fixed-size sketch (2^14 buckets, about 0.8 %
  relative standard error) once an account is large, merged map-side so a hub's
  peers never meet in one place.
* The median gap uses Spark's Greenwald-Khanna quantile sketch (``percentile_approx``)
  with relative rank error 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.timing import TS, day_edges, second_grain, within_day

HLL_LG_K = 14
MEDIAN_ACCURACY = 10_000


def approx_counterparty_counts(legs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct senders to and recipients of each account."""
    out = F.col("is_out")
    sketches = legs.groupBy("acct").agg(
        F.hll_sketch_agg(F.when(~out, F.col("peer")), lg_k).alias("senders"),
        F.hll_sketch_agg(F.when(out, F.col("peer")), lg_k).alias("recipients"),
    )
    return sketches.select(
        "acct",
        F.round(F.hll_sketch_estimate("senders")).cast("long").alias("approx_in_degree"),
        F.round(F.hll_sketch_estimate("recipients")).cast("long").alias("approx_out_degree"),
    )


GRID_STEPS = 200


def approx_gap_median(legs: DataFrame, span_seconds: int, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Median gap between an account's consecutive legs, from a quantile sketch.

    The gaps are the positive gaps between distinct seconds (one row each) plus ``Z``
    zero gaps from legs sharing a second. Zeros are the smallest values, so they are
    never materialised: with ``n`` gaps and target rank ``k = ceil(n / 2)``, the median
    is 0 when ``k <= Z`` and otherwise the ``(k - Z)``-th positive gap, read from a
    fixed grid of 201 quantiles of the positive gaps' sketch. The grid step (0.5 %) and
    the sketch's rank error (1/accuracy) keep the rank within 1 % of ``n`` (at least 1).
    An account with a single leg gets the span. Legs may say which accounts are ``busy``, as in
    :mod:`.timing`; less is shuffled then.
    """
    sec = within_day(second_grain(legs))
    days = day_edges(sec)
    ts = F.col(TS)
    # Always true, but with both counts read here and by the edges, they share one shuffle of the legs.
    any_leg = F.col("n_out") + F.col("n_in") > 0
    inside = sec.select("acct", F.when(any_leg, ts - F.col("prev_any")).alias("gap"), F.lit(None).cast("long").alias("zeros"))
    crossing = days.select(
        "acct",
        (F.col("first_any") - F.col("prev_day_any")).alias("gap"),
        (F.col("legs_out") + F.col("legs_in") - F.col("seconds_any")).alias("zeros"),
    )
    grid = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    stats = inside.unionByName(crossing).groupBy("acct").agg(
        F.count("gap").alias("positives"),
        F.coalesce(F.sum("zeros"), F.lit(0)).alias("zeros"),
        F.percentile_approx("gap", grid, accuracy).alias("q"),
    )
    n = F.col("positives") + F.col("zeros")
    k = F.ceil(n / 2)
    share = (k - F.col("zeros")) / F.col("positives")
    index = F.round(share * GRID_STEPS).cast("int") + 1
    median = (
        F.when(n == 0, F.lit(float(span_seconds)))
        .when(k <= F.col("zeros"), F.lit(0.0))
        .otherwise(F.element_at("q", index).cast("double"))
    )
    return stats.select("acct", median.alias("approx_median_gap"))
