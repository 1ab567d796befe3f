"""The nightly screening run: each day's newly arrived payments, and what they change of earlier verdicts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import config as C
from paysift.operators import increments, ingest
from paysift.sinks import files
from paysift.sources import tables
from paysift.streaming.journal import Journal, read_completed

VERDICTS = (
    "run_day date, tx_id long, user_id string, event_ts timestamp, amount double, location string, "
    "old_reason string, fraud_reason string, restated boolean, event_day int"
)


def _day(instant: str) -> Column:
    return F.floor(F.unix_micros(instant) / F.lit(86_400 * C.MICROS_PER_SECOND)).cast("int")


def run_day(spark: SparkSession, payments: DataFrame, day: int, log: Journal, params: C.RuleParams = C.DEFAULT_RULES) -> None:
    """Screen the accepted payments that arrived on a day (counted from 1970) and add the run to the journal.

    The journal is partitioned by day of event, so that a run reads the days around its payments only.
    A day that is complete is left as it is.
    """
    if log.done(day):
        return
    near = {row.event_day + k for row in payments.select(_day("event_ts").alias("event_day")).distinct().collect() for k in (-1, 0, 1)}
    journal = read_completed(spark, log.folder, "verdicts", VERDICTS).where(F.col("event_day").isin(list(near)))
    # A payment's last entry is its present verdict.
    entry = F.struct("run_day", "user_id", "event_ts", "amount", "location", "fraud_reason")
    known = journal.groupBy("tx_id").agg(F.max_by(entry, "run_day").alias("entry")).select("tx_id", "entry.*")
    changed = increments.changed_verdicts(payments, known, params)
    attempt = files.new_run_id()
    path = f"{log.folder}/verdicts/attempt={attempt}"
    changed.withColumn("run_day", F.date_from_unix_date(F.lit(day))).withColumn("event_day", _day("event_ts")).write.partitionBy("event_day").parquet(path)
    figures = spark.read.schema(VERDICTS).parquet(path).groupBy(F.when(F.col("restated"), "restated").otherwise("first").alias("ledger")).agg(F.count("*").alias("rows"))
    log.commit(day, attempt, {}, figures)


def incremental_screening(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every day of arrival that is not complete yet, in order, and return the journal.

    With `out_dir` the journal is kept there and a later call resumes after its last day; by default a new
    one is begun.
    """
    log = Journal(spark, out_dir or f"{files.shared_dir(spark)}/nightly-{uuid.uuid4().hex}")
    arrived = f"{log.folder}/arrived/{files.new_run_id()}"
    records = tables.tx_messages(spark, tables_dir).where(_day("kafka_ts") > log.batch_id)
    accepted = ingest.parse_payloads(records, with_kafka_ts=True)
    accepted.select(*increments.PAYMENT, _day("kafka_ts").alias("day")).write.partitionBy("day").parquet(arrived)
    payments = spark.read.schema("tx_id long, user_id string, event_ts timestamp, amount double, location string, day int").parquet(arrived)
    for row in payments.select("day").distinct().orderBy("day").collect():
        run_day(spark, payments.where(F.col("day") == row.day), row.day, log)
    return read_completed(spark, log.folder, "verdicts", VERDICTS).drop("location", "event_day")
