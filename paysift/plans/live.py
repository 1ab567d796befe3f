"""Live jobs over the payment topic.

The broker table is fed to each stream in order of arrival, some parts one after another, and the stream is
stopped and resumed from its checkpoint between them. What it returns does not depend on the number of parts.
Everything lies in a new folder of the shared directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import audit, ingest, scoring
from paysift.plans.screening import payments_with_previous
from paysift.sinks import files, topic
from paysift.sources import streams, tables
from paysift.streaming import landing, screening, slots

PARTS = 2


def _fed(spark: SparkSession, tables_dir: str, run: Callable[[DataFrame, str], object], parts: int) -> str:
    """Feed the topic to run(records, folder), which starts a query on what is there; returns the query's folder."""
    folder = f"{files.shared_dir(spark)}/live-{uuid.uuid4().hex}"
    records = tables.tx_messages(spark, tables_dir)
    arrival = F.unix_micros("kafka_ts")
    first, last = records.agg(F.min(arrival), F.max(arrival)).first()
    ends = [first + (last + 1 - first) * k // parts for k in range(parts + 1)] if first is not None else [0, 0]
    for start, end in zip(ends, ends[1:]):
        part = (F.col("kafka_ts") >= F.timestamp_micros(F.lit(start))) & (F.col("kafka_ts") < F.timestamp_micros(F.lit(end)))
        records.where(part).write.mode("append").parquet(f"{folder}/in")
        run(streams.parquet_records(spark, f"{folder}/in"), f"{folder}/out").awaitTermination()
    return f"{folder}/out"


def _screened(spark: SparkSession, tables_dir: str, parts: int, **options) -> str:
    """Run the screening stream over the whole topic; returns its folder."""
    folder = _fed(spark, tables_dir, lambda records, out: slots.start(records, out, available_now=True, **options), parts)
    slots.SlotScreening(spark, folder, **options).finish()
    return folder


def topic_landing(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Land the topic in a raw table, each record exactly once."""
    folder = _fed(spark, tables_dir, lambda records, out: landing.start_landing(records, out, available_now=True), parts)
    return landing.read_landing(spark, folder)


def stream_quarantine(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Quarantine the records that ingestion rejects as they arrive, each exactly once."""
    folder = _fed(spark, tables_dir, lambda records, out: landing.start_quarantine(records, out, available_now=True), parts)
    return landing.read_quarantine(spark, folder)


def stream_screening(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Both ledgers as the live screening stream writes them."""
    return slots.read_ledgers(spark, _screened(spark, tables_dir, parts))


def stream_screening_event_order(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Both ledgers when payments wait for earlier ones, so that their order of arrival changes no verdict."""
    return slots.read_ledgers(spark, _screened(spark, tables_dir, parts, event_order=True))


def running_totals(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Reconciliation totals from the figures that the live screening stream logs with each micro-batch."""
    return slots.running_totals(spark, _screened(spark, tables_dir, parts))


def fraud_by_category(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Alerts per merchant category from the figures that the live screening stream logs with each micro-batch."""
    return slots.fraud_by_category(spark, _screened(spark, tables_dir, parts))


def stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ledgers of a screening stream that is stopped and resumed more often: the same rows."""
    return stream_screening(spark, tables_dir, parts=2 * PARTS)


def publish_fraud_alerts(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Publish every alert of the live screening stream at once, and read the topic back."""
    alerts_topic = f"{files.shared_dir(spark)}/topic-{uuid.uuid4().hex}"
    _screened(spark, tables_dir, parts, publish=lambda alerts: topic.append_to_folder(topic.encode_alerts(alerts), alerts_topic))
    return topic.decode_alerts(topic.read_folder(spark, alerts_topic))


def ingress_audit(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Follow every record of the topic to what the live screening stream wrote, per partition.

    Records that are in none of its tables, or in several, are listed in the stream's folder.
    """
    records, folder = tables.tx_messages(spark, tables_dir), _screened(spark, tables_dir, parts)
    outcomes = slots.read_outcomes(spark, folder, *audit.TABLES)
    audit.unaccounted(records, outcomes).write.parquet(f"{folder}/unaccounted")
    return audit.ingress_audit(records, ingest.parse_payloads(records), outcomes)


def live_screening_default_trigger(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Both ledgers of the immediate screening stream, which alerts as soon as a micro-batch is complete."""
    def run(records: DataFrame, folder: str):
        query = screening.start_screening(records, folder, f"{folder}/checkpoint")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    return screening.read_ledgers(spark, _fed(spark, tables_dir, run, parts))


def fraud_score_stream(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Train the fraud score on the history, then score the live stream with it."""
    labelled = scoring.labelled_features(payments_with_previous(spark, tables_dir), tables.disputes(spark, tables_dir))
    model = scoring.train(labelled)
    folder = _fed(spark, tables_dir, lambda records, out: screening.start_scoring(records, model, out, available_now=True), parts)
    return screening.read_scores(spark, folder)
