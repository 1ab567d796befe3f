"""What the screening stream produces over the payment history.

These jobs evaluate the live stream's semantics in batch (see
paysift.operators.stream_model), with micro-batches as 5-minute arrival
slots and the parameters of the default rule set: which payments the stream
drops as late, where its verdicts differ from batch verdicts, what it holds
in state at the end, and the live aggregates it maintains.  The live job
itself is paysift.streaming.screening; its tests check it against these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.timeutil import gap_seconds
from paysift.operators import backtest, ledger, reports, rules, stream_model
from paysift.operators.common import exact_sum
from paysift.plans.screening import (
    accepted_from,
    parsed_payments_checkpoint,
    screened_records_checkpoint,
)
from paysift.sources import tables


def stream_rows(
    spark: SparkSession, tables_dir: str, params: C.RuleParams = C.DEFAULT_RULES,
    slot_minutes: int = stream_model.DEFAULT_SLOT_MINUTES, screened: DataFrame | None = None,
) -> DataFrame:
    """Accepted payments with slot, watermark, late flag and stream verdict."""
    if screened is None:
        screened = screened_records_checkpoint(spark, tables_dir)
    payments = accepted_from(screened, with_kafka_ts=True)
    return stream_model.stream_classify(payments, params, slot_minutes)


def stream_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows the screening stream writes: every non-late accepted payment once."""
    kept = stream_rows(spark, tables_dir).filter(~F.col("late"))
    return ledger.route(kept)


def stream_late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payments the stream drops because they arrive behind the watermark."""
    late = stream_rows(spark, tables_dir).filter(F.col("late"))
    return late.select(
        "tx_id", "user_id", "event_ts", "kafka_ts", "watermark",
        gap_seconds(F.col("watermark"), F.col("event_ts")).alias("behind_seconds"),
    )


def stream_batch_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose stream verdict differs from the batch verdict, or that the stream dropped."""
    # The batch verdict goes along with each payment, so the two need not be joined.
    payments = accepted_from(screened_records_checkpoint(spark, tables_dir), with_kafka_ts=True)
    batch = rules.classify(rules.with_previous_event(payments)).select(
        "tx_id", "user_id", "event_ts", "kafka_ts", "amount", "location", F.col("fraud_reason").alias("batch_reason")
    )
    streamed = stream_model.stream_classify(batch)
    return streamed.filter(F.col("late") | ~F.col("batch_reason").eqNullSafe(F.col("fraud_reason"))).select(
        "tx_id", "user_id", "event_ts", "kafka_ts", "batch_reason", F.col("fraud_reason").alias("stream_reason"), F.col("late").alias("dropped")
    )


def stream_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user state the stream still holds when the input is exhausted."""
    return stream_model.final_state(stream_rows(spark, tables_dir))


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch (arrival slot): records read, rejected, late, alerted, validated, watermark."""
    slot_minutes = stream_model.DEFAULT_SLOT_MINUTES
    screened = screened_records_checkpoint(spark, tables_dir)
    distinct = screened.select(
        "tx_id", stream_model.slot_index(F.col("kafka_ts"), slot_minutes).alias("slot"), "reject_reason"
    )
    per_slot_records = distinct.groupBy("slot").agg(
        F.count(F.lit(1)).alias("records"), F.count("reject_reason").alias("rejected")
    )
    rows = stream_rows(spark, tables_dir, screened=screened)
    per_slot_rows = rows.groupBy("slot").agg(
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.when(~F.col("late") & F.col("is_fraud"), 1)).alias("alerts"),
        F.count(F.when(~F.col("late") & ~F.col("is_fraud"), 1)).alias("validated"),
    )
    marks = stream_model.slot_watermarks(
        rows.select("slot", "event_ts"), all_slots=per_slot_records.select("slot"), slot_minutes=slot_minutes
    )
    return (
        per_slot_records.join(per_slot_rows, "slot", "left")
        .join(marks, "slot", "left")
        .select(
            stream_model.slot_start(F.col("slot"), slot_minutes).alias("slot_start"),
            "records",
            "rejected",
            F.coalesce("late", F.lit(0)).cast("long").alias("late"),
            F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
            F.coalesce("validated", F.lit(0)).cast("long").alias("validated"),
            stream_model.watermark_of(F.col("_latest_before"), C.DEFAULT_RULES.watermark_minutes).alias("watermark"),
        )
    )


def stream_fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final fraud attempts per category over the stream's alerts, ranked."""
    alerts = stream_rows(spark, tables_dir).filter(~F.col("late") & F.col("is_fraud"))
    return reports.fraud_by_category(alerts)


def stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final reconciliation totals of the stream's two ledgers."""
    routed = stream_screening(spark, tables_dir)
    is_alert = F.col("ledger") == C.ALERT_LEDGER
    sums = routed.agg(
        F.count(F.when(~is_alert, 1)).alias("validated_rows"),
        F.count(F.when(is_alert, 1)).alias("alert_rows"),
        exact_sum(F.when(~is_alert, F.col("amount"))).alias("validated_amount"),
        exact_sum(F.when(is_alert, F.col("amount"))).alias("fraud_amount"),
    )
    return sums.withColumn(
        "total_ingress_amount", (F.col("validated_amount") + F.col("fraud_amount")).cast("decimal(38,2)")
    )


def stream_alert_rate(spark: SparkSession, tables_dir: str, window_minutes: int = 10) -> DataFrame:
    """Alerts per 10-minute event-time window (UTC-aligned) and reason, over the stream's alerts."""
    alerts = stream_rows(spark, tables_dir).filter(~F.col("late") & F.col("is_fraud"))
    return alerts.groupBy(F.window("event_ts", f"{window_minutes} minutes").alias("w"), "fraud_reason").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("fraud_amount")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "fraud_reason", "alerts", "fraud_amount",
    )


def watermark_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each parameter set's allowed lateness: payments and users the stream would drop."""
    sets = backtest.load_rule_sets(tables.rule_sets(spark, tables_dir))
    payments = parsed_payments_checkpoint(spark, tables_dir, with_kafka_ts=True)
    return stream_model.late_rows_per_rule_set(payments, [(i, p.watermark_minutes) for i, _, p in sets])
