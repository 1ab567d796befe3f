"""Screening rules: previous event per user, high value, impossible travel.

A payment's predecessor is the previous accepted payment of the same user_id
(exact text) in (event_ts, tx_id) order, whatever its own verdict.  The
verdict is IMPOSSIBLE_TRAVEL when the predecessor's location differs (exact
text) and the gap is 0 to window seconds, both ends included, to the
microsecond; else HIGH_VALUE when the unrounded amount is strictly above the
threshold; else none.  Everything is a Column expression over one lag, so the
whole classifier is one bucketed window with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.timeutil import bucket_index, gap_seconds
from paysift.operators import sequence

ORDER = ("event_ts", "tx_id")
PREV_CARRY = ("tx_id", "event_ts", "location")


def event_bucket(bucket_seconds: int = C.DEFAULT_BUCKET_SECONDS) -> Column:
    return bucket_index(F.col("event_ts"), bucket_seconds * C.MICROS_PER_SECOND)


def ordering_buckets(
    payments: DataFrame, bucket_seconds: int | None = None, rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET
) -> tuple[DataFrame, Column]:
    """(payments, bucket column) for per-user ordered work.

    By default only users with more than rows_per_bucket payments are split, into
    event-time slices of about that many rows; with bucket_seconds every user is
    cut into fixed event-time buckets instead.
    """
    if bucket_seconds is not None:
        return payments, event_bucket(bucket_seconds)
    return sequence.split_hot_keys(payments, "user_id", F.unix_micros("event_ts"), rows_per_bucket, "_user_bucket")


def with_previous_event(
    payments: DataFrame,
    bucket_seconds: int | None = None,
    dedupe: bool = False,
    rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Payments plus prev_tx_id, prev_event_ts, prev_location.

    With dedupe, input may hold copies of a record under one tx_id (redelivery);
    they are dropped inside the same shuffle that orders the user's rows.
    """
    rows, bucket = ordering_buckets(payments, bucket_seconds, rows_per_bucket)
    out = sequence.previous_row(
        rows,
        key="user_id",
        order=ORDER,
        carry=PREV_CARRY,
        bucket=bucket,
        dedupe_on="tx_id" if dedupe else None,
    )
    return out.select(*payments.columns, *[c for c in out.columns if c.startswith("prev_")])


def high_value(amount: Column, threshold: float) -> Column:
    """Strictly above the threshold, on the unrounded double."""
    return amount > F.lit(float(threshold))


def impossible_travel(window_micros: int) -> Column:
    """Predecessor exists, location differs exactly, and 0 <= gap <= window."""
    gap = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")
    return F.coalesce(
        F.col("prev_tx_id").isNotNull()
        & (F.col("location") != F.col("prev_location"))
        & gap.between(0, window_micros),
        F.lit(False),
    )


def fraud_reason(params: C.RuleParams = C.DEFAULT_RULES) -> Column:
    """Travel overrides high value; null when clean."""
    return F.when(impossible_travel(params.travel_window_micros), F.lit(C.IMPOSSIBLE_TRAVEL)).when(
        high_value(F.col("amount"), params.high_value_threshold), F.lit(C.HIGH_VALUE)
    )


def classify(with_prev: DataFrame, params: C.RuleParams = C.DEFAULT_RULES) -> DataFrame:
    """Add fraud_reason and is_fraud to payments that carry prev_* columns."""
    return with_prev.withColumn("fraud_reason", fraud_reason(params)).withColumn(
        "is_fraud", F.col("fraud_reason").isNotNull()
    )


def previous_event(with_prev: DataFrame) -> DataFrame:
    """The previous-event view: ids, times, locations and the gap in seconds."""
    return with_prev.select(
        "tx_id",
        "user_id",
        "event_ts",
        "location",
        "prev_tx_id",
        "prev_event_ts",
        "prev_location",
        gap_seconds(F.col("event_ts"), F.col("prev_event_ts")).alias("gap_seconds"),
    )


CLASSIFIED_COLUMNS = (
    "tx_id",
    "user_id",
    "timestamp",
    "event_ts",
    "merchant_category",
    "amount",
    "location",
    "fraud_reason",
    "is_fraud",
)


def fraud_alerts(classified: DataFrame) -> DataFrame:
    """The alert branch: classified payments with a fraud reason."""
    return classified.filter(F.col("is_fraud")).select(
        "tx_id", "user_id", "timestamp", "event_ts", "amount", "merchant_category", "location", "fraud_reason"
    )


def validated_transactions(classified: DataFrame) -> DataFrame:
    """The validated branch: the exact complement of fraud_alerts."""
    return classified.filter(~F.col("is_fraud")).select(
        "tx_id", "user_id", "timestamp", "event_ts", "amount", "merchant_category", "location"
    )


def user_sequence(
    payments: DataFrame,
    bucket_seconds: int | None = None,
    rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Number each user's payments 1..n in (event_ts, tx_id) order."""
    rows, bucket = ordering_buckets(payments.select("tx_id", "user_id", "event_ts"), bucket_seconds, rows_per_bucket)
    return sequence.position(
        rows, key="user_id", order=ORDER, bucket=bucket, seq="seq", total="user_rows"
    ).select("tx_id", "user_id", "event_ts", "seq", "user_rows")
