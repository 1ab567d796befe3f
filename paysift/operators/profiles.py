"""Analytics over accepted and classified payments.

Per-user and per-group profiles are aggregations with map-side partial
aggregation, so a hot account costs one partial row per input partition, not
one task holding all of its rows.  Where rows must be seen in order (runs of
locations, bursts of alerts, arrival order) the bucketed operators of
`sequence` keep a hot account spread over many tasks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift import config as C
from paysift.functions.timeutil import MICROS_PER_HOUR, gap_seconds, utc_hour
from paysift.operators import rules, sequence
from paysift.operators.common import double_sum, with_totals


def _is(reason: str):
    return F.col("fraud_reason") == reason


def alerts_by_user(classified: DataFrame) -> DataFrame:
    """Per user with at least one alert: volume, alerts by kind, flagged money, alert time range."""
    alert_amount = F.when(F.col("is_fraud"), F.col("amount"))
    alert_ts = F.when(F.col("is_fraud"), F.col("event_ts"))
    return (
        classified.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.col("fraud_reason")).alias("alerts"),
            F.count(F.when(_is(C.HIGH_VALUE), 1)).alias("high_value_alerts"),
            F.count(F.when(_is(C.IMPOSSIBLE_TRAVEL), 1)).alias("travel_alerts"),
            F.sum(alert_amount).alias("fraud_amount"),
            F.min(alert_ts).alias("first_alert_ts"),
            F.max(alert_ts).alias("last_alert_ts"),
        )
        .filter(F.col("alerts") > 0)
    )


def top_users_by_volume(payments: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most payments (ties by user_id), with share and amount.

    The ranking is a top-k (limit) over the per-user aggregate, which Spark runs
    as a per-partition top-k followed by one small merge.
    """
    per_user = payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")
    )
    top = per_user.orderBy(F.desc("transactions"), F.asc("user_id")).limit(k)
    total = payments.agg(F.count(F.lit(1)).alias("_all"))
    ranked = with_totals(top, total).select(
        F.row_number().over(Window.orderBy(F.desc("transactions"), F.asc("user_id"))).cast("long").alias("rank"),
        "user_id",
        "transactions",
        (F.col("transactions") / F.col("_all")).alias("share"),
        "amount",
    )
    return ranked


def fraud_share_by_location(classified: DataFrame) -> DataFrame:
    """Payments and alerts per exact location text, with the flagged share."""
    return (
        classified.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.col("fraud_reason")).alias("alerts"),
            F.count(F.when(_is(C.HIGH_VALUE), 1)).alias("high_value_alerts"),
            F.count(F.when(_is(C.IMPOSSIBLE_TRAVEL), 1)).alias("travel_alerts"),
        )
        .withColumn("alert_share", F.col("alerts") / F.col("transactions"))
    )


def hourly_alert_rate(classified: DataFrame) -> DataFrame:
    """Per UTC event-time hour with payments: volume, alerts by reason, flagged money."""
    return classified.groupBy(utc_hour(F.col("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(_is(C.HIGH_VALUE), 1)).alias("high_value_alerts"),
        F.count(F.when(_is(C.IMPOSSIBLE_TRAVEL), 1)).alias("travel_alerts"),
        double_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    )


def user_activity_summary(payments: DataFrame) -> DataFrame:
    """One profile row per user: volume, time range, distinct countries and categories, amounts."""
    return payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("merchant_category").alias("categories"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def location_switches_by_user(
    with_prev: DataFrame,
    window_seconds: int = 600,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Per user: country changes between consecutive payments, fast ones, longest stay.

    A stay is a run of consecutive payments at one location text; each run is
    named by its first row, found as the latest run start at or before a row.
    """
    switched = F.col("prev_tx_id").isNotNull() & (F.col("location") != F.col("prev_location"))
    starts = F.col("prev_tx_id").isNull() | (F.col("location") != F.col("prev_location"))
    rows = with_prev.select(
        "tx_id",
        "user_id",
        "event_ts",
        switched.alias("_switch"),
        (switched & (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts") <= window_seconds * C.MICROS_PER_SECOND)).alias(
            "_fast"
        ),
        starts.alias("_start"),
    )
    split, bucket = rules.ordering_buckets(rows, bucket_seconds)
    runs = sequence.last_marked(
        split,
        key="user_id",
        order=rules.ORDER,
        mark=F.col("_start"),
        carry=("tx_id",),
        bucket=bucket,
        prefix="run_",
        include_current=True,
    )
    # One pass: what is counted per stay adds up per user.
    stays = runs.groupBy("user_id", "run_tx_id").agg(
        F.count(F.lit(1)).alias("_len"),
        F.count(F.when(F.col("_switch"), 1)).alias("_switches"),
        F.count(F.when(F.col("_fast"), 1)).alias("_fasts"),
    )
    return stays.groupBy("user_id").agg(
        F.sum("_len").alias("transactions"),
        F.sum("_switches").alias("switches"),
        F.sum("_fasts").alias("fast_switches"),
        F.max("_len").alias("longest_stay"),
    )


def fraud_by_category_location(classified: DataFrame) -> DataFrame:
    """Alerts and flagged money by (category, location), category subtotals, grand total.

    level 0: one row per pair with alerts; level 1: per category; level 2: one
    total row, present (with zeros) even when there are no alerts.
    """
    alerts = classified.filter(F.col("is_fraud"))
    rolled = alerts.rollup("merchant_category", "location").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("fraud_amount")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    leveled = rolled.select(level.alias("level"), "merchant_category", "location", "alerts", "fraud_amount")
    zero_total = classified.sparkSession.createDataFrame(
        [(2, None, None, 0, 0.0)],
        "level int, merchant_category string, location string, alerts long, fraud_amount double",
    )
    # The rolled-up table has one row per (category, location) pair: small.
    return (
        leveled.unionByName(zero_total)
        .groupBy("level", "merchant_category", "location")
        .agg(F.sum("alerts").cast("long").alias("alerts"), F.sum("fraud_amount").cast("double").alias("fraud_amount"))
        .select(F.col("level").cast("int"), "merchant_category", "location", "alerts", "fraud_amount")
    )


@pandas_udf(T.StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower-cased."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().lower())


def category_variants(payments: DataFrame) -> DataFrame:
    """Category and location texts that differ only by case, surrounding spaces or
    Unicode form.  Folding runs once per distinct raw text, not per payment."""
    raw = payments.select(
        F.explode(
            F.array(
                F.struct(F.lit("merchant_category").alias("field"), F.col("merchant_category").alias("text")),
                F.struct(F.lit("location").alias("field"), F.col("location").alias("text")),
            )
        ).alias("_f")
    ).select("_f.field", "_f.text")
    distinct_texts = raw.groupBy("field", "text").agg(F.count(F.lit(1)).alias("rows"))
    folded = distinct_texts.withColumn("folded", fold_text("text"))
    return (
        folded.groupBy("field", "folded")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("rows").cast("long").alias("rows"),
            F.min(F.struct((-F.col("rows")).alias("_neg"), F.col("text").alias("_t"))).alias("_top"),
        )
        .filter(F.col("variants") >= 2)
        .select("field", "folded", F.col("variants").cast("long"), "rows", F.col("_top._t").alias("top_variant"))
    )


LATENESS_BUCKETS = ("early", "on_time", "delayed", "late", "very_late")


def late_arrival_profile(payments_with_arrival: DataFrame) -> DataFrame:
    """How late payments reach the broker: five delay buckets, always all present."""
    delay_us = F.unix_micros("kafka_ts") - F.unix_micros("event_ts")
    bucket = (
        F.when(delay_us < 0, "early")
        .when(delay_us <= 60 * C.MICROS_PER_SECOND, "on_time")
        .when(delay_us <= 15 * 60 * C.MICROS_PER_SECOND, "delayed")
        .when(delay_us <= MICROS_PER_HOUR, "late")
        .otherwise("very_late")
    )
    stats = payments_with_arrival.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(delay_us).alias("_max_us")
    )
    total = payments_with_arrival.agg(F.count(F.lit(1)).alias("_all"))
    names = payments_with_arrival.sparkSession.createDataFrame(
        [(i, b) for i, b in enumerate(LATENESS_BUCKETS)], "_pos int, bucket string"
    )
    # stats has at most five rows and total exactly one.
    joined = with_totals(names.join(F.broadcast(stats), "bucket", "left"), total)
    return joined.orderBy("_pos").select(
        "bucket",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) / F.col("_all")).alias("share"),
        (F.col("_max_us") / F.lit(float(C.MICROS_PER_SECOND))).alias("max_delay_seconds"),
    )


def out_of_order_arrivals(
    payments_with_arrival: DataFrame, rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Payments that arrive after a later event of the same user.

    Arrival order is (kafka_ts, tx_id); a row is out of order when its event_ts
    is before the latest event_ts among the user's earlier arrivals.
    """
    rows, bucket = sequence.split_hot_keys(
        payments_with_arrival.select("tx_id", "user_id", "event_ts", "kafka_ts"),
        "user_id", F.unix_micros("kafka_ts"), rows_per_bucket,
    )
    with_max = sequence.running_max_before(
        rows,
        key="user_id",
        order=("kafka_ts", "tx_id"),
        value="event_ts",
        bucket=bucket,
        out_col="_latest_before",
    )
    return with_max.filter(F.col("event_ts") < F.col("_latest_before")).select(
        "tx_id",
        "user_id",
        "event_ts",
        "kafka_ts",
        gap_seconds(F.col("_latest_before"), F.col("event_ts")).alias("behind_seconds"),
    )


def travel_alert_explain(classified: DataFrame) -> DataFrame:
    """Each impossible-travel alert with the payment it was compared with.

    The predecessor's own verdict comes from a join on its record id (a
    uniformly distributed key).
    """
    travel = classified.filter(_is(C.IMPOSSIBLE_TRAVEL))
    verdicts = classified.select(F.col("tx_id").alias("prev_tx_id"), F.col("fraud_reason").alias("prev_fraud_reason"))
    return travel.join(verdicts, "prev_tx_id", "left").select(
        "tx_id",
        "user_id",
        "event_ts",
        "location",
        "amount",
        "prev_tx_id",
        "prev_event_ts",
        "prev_location",
        "prev_fraud_reason",
        gap_seconds(F.col("event_ts"), F.col("prev_event_ts")).alias("gap_seconds"),
    )


def travel_route_counts(explained: DataFrame) -> DataFrame:
    """Impossible-travel alerts per (from, to) pair of exact location texts."""
    return explained.groupBy(
        F.col("prev_location").alias("from_location"), F.col("location").alias("to_location")
    ).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").alias("amount"),
    )


def travel_bursts(classified: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Runs of consecutive impossible-travel alerts per user, with their anchor.

    A run's anchor is the row just before it, i.e. the latest row without a
    travel alert; every travel row is attached to that anchor, and a run is
    the set of travel rows sharing one anchor.
    """
    is_travel = F.coalesce(_is(C.IMPOSSIBLE_TRAVEL), F.lit(False))
    rows = classified.select("tx_id", "user_id", "event_ts", "location", is_travel.alias("_travel"))
    split, bucket = rules.ordering_buckets(rows, bucket_seconds)
    anchored = sequence.last_marked(
        split,
        key="user_id",
        order=rules.ORDER,
        mark=~F.col("_travel"),
        carry=("tx_id", "event_ts", "location"),
        bucket=bucket,
        prefix="anchor_",
    ).filter(F.col("_travel"))
    order_key = F.struct("event_ts", "tx_id")
    return anchored.groupBy("user_id", "anchor_tx_id").agg(
        F.min(order_key).alias("_first"),
        F.max(order_key).alias("_last"),
        F.first("anchor_event_ts").alias("start_ts"),
        F.count(F.lit(1)).alias("alerts"),
        F.collect_set("location").alias("_locs"),
        F.first("anchor_location").alias("_anchor_loc"),
    ).select(
        "user_id",
        F.col("_first.tx_id").alias("first_tx_id"),
        F.col("_last.tx_id").alias("last_tx_id"),
        "anchor_tx_id",
        "start_ts",
        F.col("_last.event_ts").alias("end_ts"),
        "alerts",
        F.size(F.array_union("_locs", F.array("_anchor_loc"))).cast("long").alias("locations"),
    )


def velocity(payments: DataFrame, window_seconds: int = 600, rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each payment with in_window = the same user's payments with event time in
    [event_ts - window, event_ts], both ends included (itself and ties counted).

    A payment counts from its event time until the window has passed it, so the
    count is a running sum of entries and exits in the user's order.  A hot
    account stays split over many tasks.
    """
    window_us = window_seconds * C.MICROS_PER_SECOND
    at = F.unix_micros("event_ts")
    moves = F.array(F.struct(at.alias("_us"), F.lit(1).alias("_move")), F.struct((at + F.lit(window_us + 1)).alias("_us"), F.lit(-1).alias("_move")))
    rows, bucket = sequence.split_hot_keys(payments.select("tx_id", "user_id", "event_ts", F.inline(moves)), "user_id", F.col("_us"), rows_per_bucket)
    counted = sequence.running_sum(rows, "user_id", "_us", "_move", bucket, "in_window").where("_move = 1")
    return counted.select("tx_id", "user_id", "event_ts", F.col("in_window").cast("long").alias("in_window"))


def velocity_alerts(payments: DataFrame, limit: int = 5, window_seconds: int = 600) -> DataFrame:
    """Users with more than `limit` payments inside some event-time window of
    window_seconds: how many rows exceed it, the largest count, and when it first happened."""
    counted = velocity(payments, window_seconds)
    over = counted.filter(F.col("in_window") > F.lit(limit))
    return over.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.max("in_window").alias("max_in_window"),
        F.min("event_ts").alias("first_alert_ts"),
    )
