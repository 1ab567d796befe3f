"""Screening jobs over the broker table: ingestion views and per-user verdicts.

Every job takes a SparkSession and the directory holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import config as C
from paysift.operators import ingest, rules
from paysift.operators.common import each_once
from paysift.sinks import files, topic
from paysift.sources import tables


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records as payload text, broker metadata dropped."""
    return ingest.decode_payloads(tables.tx_messages(spark, tables_dir))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, typed payments with event time; one row per record id."""
    return ingest.parse_payloads(tables.tx_messages(spark, tables_dir))


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record ingestion does not accept, with its first reject reason, written to a quarantine table."""
    folder = f"{files.shared_dir(spark)}/quarantine-{files.new_run_id()}"
    rejected = ingest.rejected_payloads(tables.tx_messages(spark, tables_dir))
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level field names carried by JSON-object payloads, with their share."""
    return ingest.payload_field_census(tables.tx_messages(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical payload bytes delivered under several record ids (producer retries)."""
    return ingest.repeated_payloads(tables.tx_messages(spark, tables_dir))


def payments_with_previous(
    spark: SparkSession, tables_dir: str, bucket_seconds: int | None = None, screened: DataFrame | None = None
) -> DataFrame:
    """Accepted payments, one per record id, each with its user's previous payment.

    The parsed payments are checkpointed (written once to the session's shared
    checkpoint folder) because the bucketed window and its per-bucket summary
    both read them; without it the JSON parse would run twice.
    """
    if screened is None:
        screened = screened_records_checkpoint(spark, tables_dir)
    return rules.with_previous_event(accepted_from(screened), bucket_seconds)


def screened_records_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once, with its parsed fields and reject reason: parsed once and
    stored in the shared folder for reuse by several branches.

    The raw value is kept only for rejected records (a small share), since only the
    quarantine needs it.  Each branch reads just the columns it needs.  Storing also
    keeps Catalyst from inlining the parse into later filters on reject_reason.
    """
    ensure_checkpoint_dir(spark)
    screened = ingest.screen_records(tables.tx_messages(spark, tables_dir))
    slim = screened.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    folder = f"{files.shared_dir(spark)}/screened-{files.new_run_id()}"
    slim.write.parquet(folder)
    return each_once(spark.read.schema(slim.schema).parquet(folder), "tx_id")


def accepted_from(screened: DataFrame, with_kafka_ts: bool = False) -> DataFrame:
    """Accepted payments of the stored screened records."""
    cols = list(ingest.PAYMENT_COLUMNS) + (["kafka_ts"] if with_kafka_ts else [])
    return screened.filter(F.col("reject_reason").isNull()).select(*cols)


def rejected_from(screened: DataFrame) -> DataFrame:
    """Rejected records of the stored screened records."""
    return screened.filter(F.col("reject_reason").isNotNull()).select(*ingest.REJECT_COLUMNS)


def parsed_payments_checkpoint(spark: SparkSession, tables_dir: str, with_kafka_ts: bool = False) -> DataFrame:
    """Accepted payments, parsed once and checkpointed for reuse by several branches."""
    return accepted_from(screened_records_checkpoint(spark, tables_dir), with_kafka_ts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Checkpoints go to spark.checkpoint.dir; the warehouse folder is the fallback."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or files.shared_dir(spark) + "/paysift-checkpoints")


def classified_payments(
    spark: SparkSession,
    tables_dir: str,
    params: C.RuleParams = C.DEFAULT_RULES,
    bucket_seconds: int | None = None,
    screened: DataFrame | None = None,
) -> DataFrame:
    """Accepted payments with prev_* columns, fraud_reason and is_fraud."""
    return rules.classify(payments_with_previous(spark, tables_dir, bucket_seconds, screened), params)


def classify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted payment with its verdict under the default rules."""
    return classified_payments(spark, tables_dir).select(*rules.CLASSIFIED_COLUMNS)


def previous_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with the same user's immediately preceding payment."""
    return rules.previous_event(payments_with_previous(spark, tables_dir))


def user_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's payments numbered in event-time order."""
    return rules.user_sequence(parsed_payments_checkpoint(spark, tables_dir))


def high_value(spark: SparkSession, tables_dir: str, threshold: float = 5000.0) -> DataFrame:
    """Payments flagged when the amount is strictly above the threshold."""
    payments = parse_payloads(spark, tables_dir)
    return payments.select("tx_id", "amount", rules.high_value(F.col("amount"), threshold).alias("high_value"))


def impossible_travel(spark: SparkSession, tables_dir: str, window_seconds: int = 600) -> DataFrame:
    """Payments flagged when the country changed within the window after the previous one."""
    with_prev = payments_with_previous(spark, tables_dir)
    flag = rules.impossible_travel(window_seconds * C.MICROS_PER_SECOND)
    return with_prev.select("tx_id", flag.alias("impossible_travel"))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified payments that carry a fraud reason."""
    return rules.fraud_alerts(classified_payments(spark, tables_dir))


def validated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified payments without a fraud reason."""
    return rules.validated_transactions(classified_payments(spark, tables_dir))


def publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish accepted payments as keyed JSON messages, and read the topic back.

    The topic is a new folder; with a broker, paysift.sinks.topic.publish takes the same messages.
    """
    folder = f"{files.shared_dir(spark)}/topic-{files.new_run_id()}"
    topic.append_to_folder(topic.encode_messages(parse_payloads(spark, tables_dir)), folder)
    return topic.read_folder(spark, folder, "tx_id long, key binary, value binary")
