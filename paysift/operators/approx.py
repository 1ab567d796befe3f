"""Approximate aggregates that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
quantile summaries: both aggregate map-side into fixed-size sketches, so the
shuffle carries sketches rather than rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.timeutil import utc_day
from paysift.operators.common import with_totals

# HLL++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most rows / accuracy (0.01% here).
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_daily(payments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact payment count and an HLL estimate of distinct users."""
    return payments.groupBy(utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
    )


def approx_amount_quantiles(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact count and approximate median, 90th and 99th percentile."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return payments.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "merchant_category",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_users(payments: DataFrame, share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Users holding at least `share` of all payments (none below `floor_share`).

    Per-user counts come from one scan with map-side combining; the estimate
    returned is the count itself, so it is exact.  The cut is placed halfway
    between the floor and the target share, inside the tolerated band.
    """
    cut = (share + floor_share) / 2.0
    per_user = payments.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    total = payments.agg(F.count(F.lit(1)).alias("_all"))
    return (
        with_totals(per_user, total)
        .filter(F.col("_n") >= F.col("_all") * F.lit(cut))
        .select("user_id", F.col("_n").cast("double").alias("rows_estimate"))
    )
