"""Batch screening into the ledgers, and jobs that maintain the ledgers."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.timeutil import run_instant
from paysift.operators import ingest, ledger, reports, rules
from paysift.plans.screening import accepted_from, classified_payments, rejected_from, screened_records_checkpoint
from paysift.sinks import files
from paysift.sources import tables

log = logging.getLogger("paysift.ledgers")

QUARANTINE = "quarantine"


def screened_outcomes(
    records: DataFrame, params: C.RuleParams = C.DEFAULT_RULES, checkpoint: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(routed ledger rows, rejected records) of one screening of `records`.

    Both come from one parse and deduplication of the records, checkpointed to
    the session's checkpoint folder so the branches read it instead of parsing
    again.
    """
    distinct = ingest.screen_distinct_records(records)
    if checkpoint:
        distinct = distinct.checkpoint(eager=True)
    accepted = distinct.filter(F.col("reject_reason").isNull()).select(*ingest.PAYMENT_COLUMNS)
    rejected = distinct.filter(F.col("reject_reason").isNotNull()).select(*ingest.REJECT_COLUMNS)
    classified = rules.classify(rules.with_previous_event(accepted), params)
    return ledger.route(classified), rejected


def batch_screening(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    as_of: datetime | None = None,
    params: C.RuleParams = C.DEFAULT_RULES,
) -> DataFrame:
    """Screen every broker record and write quarantine and both ledgers in one job.

    Rows of the three tables are written by a single write partitioned by
    table name, so the input is read and parsed once.  Each execution of a run
    writes a new attempt folder under the run's folder; readers take the latest
    committed attempt (read_batch_screening), so rerunning the same run replaces
    its output instead of adding rows, and nothing is deleted.
    Returns the ledger rows read back (id, ledger, business columns, fraud_reason).
    """
    base = files.output_base(spark, out_dir)
    run_id = run_id or files.new_run_id()
    created = F.lit(run_instant(as_of)).cast("timestamp")
    screened = screened_records_checkpoint(spark, tables_dir)
    accepted = accepted_from(screened)
    routed = ledger.route(rules.classify(rules.with_previous_event(accepted), params))
    rejected = rejected_from(screened)
    ledger_rows = routed.select(
        *ledger.LEDGER_ROW_COLUMNS, created.alias("created_at"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), F.lit(None).cast("binary").alias("value"),
        F.lit(None).cast("string").alias("reject_reason"),
    )
    quarantine = rejected.select(
        F.col("tx_id").alias("id"), F.lit(QUARANTINE).alias("ledger"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("user_id", "string"), ("timestamp", "timestamp"), ("amount", "decimal(14,2)"),
            ("merchant_category", "string"), ("location", "string"), ("fraud_reason", "string"),
        )],
        F.lit(None).cast("timestamp").alias("created_at"), "kafka_ts", "value", "reject_reason",
    )
    counts = Observation("screening_counts")
    outcome = ledger_rows.unionByName(quarantine).observe(
        counts,
        F.count(F.when(F.col("ledger") == C.ALERT_LEDGER, 1)).alias(C.ALERT_LEDGER),
        F.count(F.when(F.col("ledger") == C.VALIDATED_LEDGER, 1)).alias(C.VALIDATED_LEDGER),
        F.count(F.when(F.col("ledger") == QUARANTINE, 1)).alias(QUARANTINE),
    )
    path = f"{files.run_path(base, 'batch_screening', run_id)}/attempt={files.new_run_id()}"
    outcome.write.mode("errorifexists").partitionBy("ledger").parquet(path)
    files.make_current(spark, base, {"batch_screening": path})
    log.info("batch screening %s wrote %s", run_id, counts.get)
    return read_batch_screening(spark, base, run_id)


def read_batch_screening(spark: SparkSession, base: str, run_id: str, table: str | None = None) -> DataFrame:
    """Ledger rows (or one table's rows) of the latest committed attempt of a run.

    Attempt folders become visible only when their write job commits, so the
    latest visible attempt is complete.
    """
    rows = spark.read.parquet(files.run_path(base, "batch_screening", run_id))
    latest = rows.agg(F.max("attempt").alias("attempt"))
    current = rows.join(F.broadcast(latest), "attempt", "left_semi")
    if table is not None:
        return current.filter(F.col("ledger") == table)
    return current.filter(F.col("ledger") != QUARANTINE).select(*ledger.LEDGER_ROW_COLUMNS)


def ledger_typing(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Classified payments in the ledgers' types, stamped with an insert time."""
    return ledger.ledger_typing(classified_payments(spark, tables_dir), as_of)


def ledger_reverify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows whose verdict differs from the rules re-run over the ledgers."""
    return ledger.ledger_reverify(tables.validated_ledger(spark, tables_dir), tables.alert_ledger(spark, tables_dir))


def existing_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ledger exports as ledger rows (ledger, id, business columns, fraud_reason)."""
    both = reports.tagged_ledgers(
        tables.validated_ledger(spark, tables_dir),
        tables.alert_ledger(spark, tables_dir),
        ("id", "user_id", "timestamp", "amount", "merchant_category", "location"),
    )
    return both.select(*ledger.LEDGER_ROW_COLUMNS)


def ledger_backfill_merge(
    spark: SparkSession,
    tables_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert a re-screened event-time window into the ledgers.

    The merged ledgers are written as one new version (a single write of both
    ledgers, partitioned by ledger); readers switch to it once it is complete,
    so the window is replaced in both ledgers at once.  By default the window
    spans the re-screened payments: earliest event time to just past the latest.

    With out_dir, what is merged into are the ledgers that the last backfill left
    there, so backfills of several windows add up; else, and the first time, the exports.
    """
    screened = screened_records_checkpoint(spark, tables_dir)
    accepted = accepted_from(screened)
    routed = ledger.route(rules.classify(rules.with_previous_event(accepted)))
    if start is None or end is None:
        bounds = accepted.agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")).first()
        start = start or bounds["lo"]
        end = end or (bounds["hi"] + timedelta(microseconds=1))
    base = files.output_base(spark, out_dir)
    merged_before = files.current_path(spark, base, "ledgers") if out_dir else None
    existing = spark.read.parquet(merged_before) if merged_before else existing_ledger_rows(spark, tables_dir)
    merged = ledger.backfill_merge(existing, routed, start, end)
    path = files.run_path(base, "ledgers", files.new_run_id())
    merged.write.mode("errorifexists").partitionBy("ledger").parquet(path)
    files.make_current(spark, base, {"ledgers": path})
    return spark.read.parquet(path).select(
        "ledger", "id", "user_id", "timestamp", "amount", "merchant_category", "location", "fraud_reason"
    )
