"""Ledger rows: typing, routing, re-verification and backfill merges.

Ledger rows carry the ledger's types: the event instant as `timestamp`, the
amount in cents as DECIMAL(14,2) (rounded half away from zero after the
verdict was taken on the unrounded double), an `id` and an insert time.
Ids of screened rows are the record ids (tx_id), so a replay writes the same
ids again and a rerun can replace its own output instead of adding copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions import payload as P
from paysift.functions.timeutil import run_instant
from paysift.operators import sequence

LEDGER_ROW_COLUMNS = ("id", "ledger", "user_id", "timestamp", "amount", "merchant_category", "location", "fraud_reason")


def ledger_name(fraud_reason: Column) -> Column:
    return F.when(fraud_reason.isNotNull(), F.lit(C.ALERT_LEDGER)).otherwise(F.lit(C.VALIDATED_LEDGER))


def ledger_typing(classified: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Classified payments in ledger types, with created_at = as_of (default: now)."""
    return classified.select(
        F.col("tx_id").alias("id"),
        "user_id",
        F.col("event_ts").alias("timestamp"),
        P.cents(F.col("amount")).alias("amount"),
        "merchant_category",
        "location",
        "fraud_reason",
        F.lit(run_instant(as_of)).cast("timestamp").alias("created_at"),
    )


def route(classified: DataFrame) -> DataFrame:
    """One ledger row per classified payment, tagged with the ledger it belongs to."""
    return classified.select(
        F.col("tx_id").alias("id"),
        ledger_name(F.col("fraud_reason")).alias("ledger"),
        "user_id",
        F.col("event_ts").alias("timestamp"),
        P.cents(F.col("amount")).alias("amount"),
        "merchant_category",
        "location",
        "fraud_reason",
    )


def ledger_reverify(
    validated: DataFrame,
    alerts: DataFrame,
    params: C.RuleParams = C.DEFAULT_RULES,
    rows_per_bucket: int = sequence.DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Ledger rows whose stored verdict differs from the rules re-run on the ledgers.

    Each user's rows of both ledgers are ordered by (timestamp, ledger, id) with
    fraud_alerts first; the threshold applies to the stored (rounded) amount.
    """
    cols = ("id", "user_id", "timestamp", "amount", "location")
    both = validated.select(
        F.lit(C.VALIDATED_LEDGER).alias("ledger"), F.lit(1).alias("_ledger_order"), *cols,
        F.lit(None).cast("string").alias("stored_reason"),
    ).unionByName(
        alerts.select(
            F.lit(C.ALERT_LEDGER).alias("ledger"), F.lit(0).alias("_ledger_order"), *cols,
            F.col("fraud_reason").alias("stored_reason"),
        )
    )
    split, bucket = sequence.split_hot_keys(both, "user_id", F.unix_micros("timestamp"), rows_per_bucket)
    with_prev = sequence.previous_row(
        split,
        key="user_id",
        order=("timestamp", "_ledger_order", "id"),
        carry=("id", "timestamp", "location"),
        bucket=bucket,
    )
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    travel = F.coalesce(
        F.col("prev_id").isNotNull()
        & (F.col("location") != F.col("prev_location"))
        & gap.between(0, params.travel_window_micros),
        F.lit(False),
    )
    derived = F.when(travel, F.lit(C.IMPOSSIBLE_TRAVEL)).when(
        F.col("amount") > F.lit(params.high_value_threshold).cast("decimal(14,2)"), F.lit(C.HIGH_VALUE)
    )
    return (
        with_prev.withColumn("derived_reason", derived)
        .filter(~F.col("stored_reason").eqNullSafe(F.col("derived_reason")))
        .select("ledger", "id", "user_id", "timestamp", "stored_reason", "derived_reason")
    )


def backfill_merge(existing: DataFrame, screened: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Replace the event-time window [start, end) of the ledgers with a re-screening.

    existing: current ledger rows (ledger, id, business columns, fraud_reason).
    screened: routed rows of the re-screening (same columns; ids are record ids).
    Rows of `existing` outside the window stay unchanged, duplicates included;
    inside it each ledger holds exactly the screened rows of the window.

    A new row's id is (largest id kept outside the window in its ledger) + 1 +
    record id: unique within the ledger and above every kept id.  Rerunning the
    merge on its own output keeps the same rows outside the window, hence the
    same offset and the same ids, so the merge is idempotent.
    """
    in_window = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    kept = existing.filter(~in_window).select(*LEDGER_ROW_COLUMNS)
    # One row per ledger name: a bounded broadcast.
    offsets = kept.groupBy("ledger").agg(F.max("id").alias("_max_id"))
    fresh = (
        screened.filter(in_window)
        .join(F.broadcast(offsets), "ledger", "left")
        .withColumn("id", F.coalesce(F.col("_max_id"), F.lit(0)) + F.lit(1) + F.col("id"))
        .select(*LEDGER_ROW_COLUMNS)
    )
    return kept.unionByName(fresh)
