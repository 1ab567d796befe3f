"""The live screening stream.

One streaming query reads broker records, parses and validates them with the
same expressions as batch ingestion, and classifies accepted payments per user
in event time:

* the watermark is the latest event time of earlier micro-batches less the
  allowed lateness; payments behind it are not classified but recorded as late,
  however late they are;
* within a micro-batch a user's payments are compared in order of (event_ts,
  tx_id), the first one with the user's carried payment; after it the carried
  payment is the last one in that order, even when older than before.  All
  users of a micro-batch are ordered in one pass by the operators of the batch
  jobs, which split hot accounts.  A carried payment is dropped once the
  watermark passes its event time plus the state TTL;
* a record that is delivered again, however late, is neither classified nor
  carried twice;
* the quarantine, alert and validated tables are written into the micro-batch's
  own folder, then a completion marker with its counts.  A retried batch
  writes a new folder, so retries add no duplicates, and readers only see
  batches whose marker exists.

What the stream keeps between micro-batches lies beside its checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions import payload as P
from paysift.operators import ingest, ledger, rules, scoring, sequence
from paysift.sinks import files
from paysift.streaming.intake import READ, take_in
from paysift.streaming.journal import Journal, read_completed

log = logging.getLogger("paysift.streaming")

QUARANTINE = "quarantine"
COMPLETED = "_completed"
OUTCOMES = "outcomes"
CATEGORY_COUNTS = "category_counts"
# Accepted rows the stream dropped as late, kept for reporting.
LATE = "late_drops"
# Columns of the per-batch outcome rows, as read back (table name in `ledger`).
OUTCOME_SCHEMA = (
    "id long, user_id string, timestamp timestamp, amount decimal(14,2), merchant_category string, "
    "location string, fraud_reason string, tx_id long, value binary, reject_reason string, "
    "kafka_ts timestamp, batch_id long, attempt string, ledger string"
)

SCORES = "tx_id long, user_id string, event_ts timestamp, amount double, fraud_reason string, score double"
_CARRIED = "tx_id long, user_id string, event_ts timestamp, location string"
_MINUTE_MS = 60_000


def _watermark_ms(latest_event_ms: int | None, params: C.RuleParams) -> int:
    return max(0, (latest_event_ms or 0) - params.watermark_minutes * _MINUTE_MS)


def _screen_batches(journal: Journal, params: C.RuleParams, write: Callable[[DataFrame, DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """The step of a stream for each micro-batch.

    `write` gets its payments, with prev_* columns, fraud_reason and late (then without a verdict); its
    rejected records; its number; and the name of this attempt at it.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if journal.done(batch_id) or batch.isEmpty():
            return
        attempt, before = files.new_run_id(), journal.facts.get("latest_event_ms")
        arrived = take_in(journal, attempt, batch)
        watermark = F.lit(_watermark_ms(before, params) * 1000)
        payments = arrived.where("reject_reason is null").select(*ingest.PAYMENT_COLUMNS, "kafka_ts", F.lit(True).alias("fresh"))
        late = F.unix_micros("event_ts") < watermark
        carried = journal.state("carried", _CARRIED).withColumn("fresh", F.lit(False))
        ordered = payments.where(~late).unionByName(carried, allowMissingColumns=True)
        order = ("fresh", "event_ts", "tx_id")
        # A carried payment comes first, wherever its event time lies; no other one is before the watermark.
        rows, bucket = sequence.split_hot_keys(ordered, "user_id", F.when(F.col("fresh"), F.unix_micros("event_ts")).otherwise(watermark))
        with_previous = sequence.previous_row(rows, key="user_id", order=order, carry=rules.PREV_CARRY, bucket=bucket).where("fresh")
        classified = rules.classify(with_previous, params).withColumn("late", F.lit(False))
        dropped = payments.where(late).withColumn("late", F.lit(True))
        write(classified.unionByName(dropped, allowMissingColumns=True), arrived.where("reject_reason is not null"), batch_id, attempt)

        latest = arrived.agg(F.max(F.unix_millis("event_ts"))).first()[0]
        latest = max((x for x in (before, latest) if x is not None), default=None)
        last = ordered.groupBy("user_id").agg(F.max(F.struct(*order, "location")).alias("last")).select("last.tx_id", "user_id", "last.event_ts", "last.location")
        kept = F.unix_millis("event_ts") >= F.lit(_watermark_ms(latest, params) - params.state_ttl_minutes * _MINUTE_MS)
        journal.write_state(attempt, "carried", last.where(kept))
        journal.commit(batch_id, attempt, {"latest_event_ms": latest}, journal.spark.createDataFrame([], "ledger string"))

    return step


def start_scoring(records: DataFrame, model, folder: str, params: C.RuleParams = C.DEFAULT_RULES, available_now: bool = False):
    """Score the live payment stream with a trained model next to the rule verdicts; returns the StreamingQuery.

    Scores, state and checkpoint lie in `folder`; read_scores reads the scores.
    """
    def write(payments: DataFrame, _rejected: DataFrame, _batch_id: int, attempt: str) -> None:
        scored = scoring.score(model, scoring.features(payments.where("not late"), params, keep=("fraud_reason",)))
        scored.select("tx_id", "user_id", "event_ts", "amount", "fraud_reason", "score").write.parquet(f"{journal.folder}/scores/attempt={attempt}")

    journal = Journal(records.sparkSession, folder)
    writer = records.select(*READ).writeStream.foreachBatch(_screen_batches(journal, params, write)).option("checkpointLocation", f"{journal.folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every on-time payment once, with its verdict and score, from completed micro-batches."""
    return read_completed(spark, folder, "scores", SCORES)


def _outcomes(payments: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per record: routed ledger rows (ledger = fraud_alerts / validated_transactions), payments dropped
    as late (ledger = late_drops) and rejects (ledger = quarantine, with value and reject_reason)."""
    routed = payments.select(
        F.col("tx_id").alias("id"),
        F.when(F.col("late"), F.lit(LATE)).otherwise(ledger.ledger_name(F.col("fraud_reason"))).alias("ledger"),
        "user_id",
        F.col("event_ts").alias("timestamp"),
        P.cents(F.col("amount")).alias("amount"),
        "merchant_category",
        "location",
        "fraud_reason",
        "tx_id",
        F.lit(None).cast("binary").alias("value"),
        F.lit(None).cast("string").alias("reject_reason"),
        "kafka_ts",
    )
    rejects = rejected.select(F.col("tx_id").alias("id"), F.lit(QUARANTINE).alias("ledger"), "tx_id", "value", "reject_reason", "kafka_ts")
    return routed.unionByName(rejects, allowMissingColumns=True)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Every attempt at a batch writes its own folder; the completion record
        # names the attempt, so a retried batch replaces an earlier attempt for
        # readers without deleting anything.
        attempt = files.new_run_id()
        counts = Observation(f"screening_batch_{batch_id}_{attempt}")
        is_alert = F.col("ledger") == C.ALERT_LEDGER
        is_valid = F.col("ledger") == C.VALIDATED_LEDGER
        observed = batch.observe(
            counts,
            F.count(F.when(F.col("ledger") == QUARANTINE, 1)).alias("rejected"),
            F.count(F.when(F.col("ledger") == LATE, 1)).alias("late"),
            F.count(F.when(is_alert, 1)).alias("alerts"),
            F.count(F.when(is_valid, 1)).alias("validated"),
            F.coalesce(F.sum(F.when(is_alert, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("fraud_amount"),
            F.coalesce(F.sum(F.when(is_valid, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("validated_amount"),
        )
        folder = f"batch_id={batch_id}/attempt={attempt}"
        # All of the batch's outcomes in one write, one folder per table.
        observed.write.mode("errorifexists").partitionBy("ledger").parquet(f"{out_dir}/{OUTCOMES}/{folder}")
        stats = counts.get
        log.info("batch %s attempt %s: %s", batch_id, attempt, stats)
        if stats["alerts"]:
            alerts = batch.sparkSession.read.parquet(f"{out_dir}/{OUTCOMES}/{folder}/ledger={C.ALERT_LEDGER}")
            (
                alerts.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("fraud_attempts"))
                .coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/{CATEGORY_COUNTS}/{folder}")
            )
        marker = batch.sparkSession.createDataFrame(
            [(batch_id, attempt, stats["rejected"], stats["late"], stats["alerts"], stats["validated"],
              Decimal(stats["fraud_amount"]), Decimal(stats["validated_amount"]))],
            COMPLETION_SCHEMA,
        )
        # Written last: a batch counts as complete only once both ledgers are written.
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/{COMPLETED}/{batch_id}-{attempt}")

    return write


def start_screening(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    params: C.RuleParams = C.DEFAULT_RULES,
    available_now: bool = False,
    query_name: str | None = None,
):
    """Start the screening query; returns the StreamingQuery.

    The default trigger runs micro-batches back to back, alerting as soon as
    each completes; available_now processes what is there and stops.
    """
    write = _write_batch(out_dir)
    step = _screen_batches(
        Journal(records.sparkSession, f"{checkpoint_dir}/screening"), params,
        lambda payments, rejected, batch_id, _attempt: write(_outcomes(payments, rejected), batch_id),
    )
    writer = records.select(*READ).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


COMPLETION_SCHEMA = (
    "batch_id long, attempt string, rejected long, late long, alerts long, validated long, "
    "fraud_amount decimal(38,2), validated_amount decimal(38,2)"
)


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def completed_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """One completion record per finished batch (the latest attempt when a batch was retried);
    empty before the first batch completes."""
    try:
        records = spark.read.schema(COMPLETION_SCHEMA).option("recursiveFileLookup", True).parquet(
            f"{out_dir}/{COMPLETED}"
        )
    except Exception as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], COMPLETION_SCHEMA)
    latest = records.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return records.join(latest, ["batch_id", "attempt"])


def _committed(spark: SparkSession, out_dir: str, table_dir: str, empty_schema: str) -> DataFrame:
    done = completed_batches(spark, out_dir).select("batch_id", "attempt")
    try:
        rows = spark.read.schema(empty_schema).parquet(f"{out_dir}/{table_dir}")
    except Exception as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], empty_schema)
    return rows.join(done, ["batch_id", "attempt"], "left_semi")


def read_outcomes(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of one table (a ledger, quarantine or late_drops) from completed batches."""
    return _committed(spark, out_dir, OUTCOMES, OUTCOME_SCHEMA).filter(F.col("ledger") == table)


def read_ledgers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of both ledgers written by completed micro-batches."""
    return (
        _committed(spark, out_dir, OUTCOMES, OUTCOME_SCHEMA)
        .filter(F.col("ledger").isin(C.ALERT_LEDGER, C.VALIDATED_LEDGER))
        .select(*ledger.LEDGER_ROW_COLUMNS)
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records of completed micro-batches, each once."""
    return read_outcomes(spark, out_dir, QUARANTINE).select(*ingest.REJECT_COLUMNS).dropDuplicates(["tx_id"])


def read_late_drops(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted records that came behind the watermark, each once.

    A record delivered again after the watermark passed it is in a ledger already and not listed.
    """
    late = read_outcomes(spark, out_dir, LATE).dropDuplicates(["tx_id"])
    screened = read_ledgers(spark, out_dir).select(F.col("id").alias("tx_id"))
    return late.join(screened, "tx_id", "left_anti").select(
        "tx_id", "user_id", F.col("timestamp").alias("event_ts"), "kafka_ts"
    )


def running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Live reconciliation totals of the stream's ledgers over completed batches."""
    done = completed_batches(spark, out_dir)
    sums = done.agg(
        F.coalesce(F.sum("validated"), F.lit(0)).cast("long").alias("validated_rows"),
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("alert_rows"),
        F.coalesce(F.sum("validated_amount"), F.lit(0)).cast("decimal(38,2)").alias("validated_amount"),
        F.coalesce(F.sum("fraud_amount"), F.lit(0)).cast("decimal(38,2)").alias("fraud_amount"),
    )
    return sums.withColumn(
        "total_ingress_amount", (F.col("validated_amount") + F.col("fraud_amount")).cast("decimal(38,2)")
    )


def fraud_by_category(spark: SparkSession, out_dir: str) -> DataFrame:
    """Live fraud attempts per category: per-batch counts summed over completed batches, ranked."""
    counts = _committed(
        spark, out_dir, CATEGORY_COUNTS, "merchant_category string, fraud_attempts long, batch_id long, attempt string"
    )
    totals = counts.groupBy("merchant_category").agg(F.sum("fraud_attempts").cast("long").alias("fraud_attempts"))
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_attempts"), F.asc("merchant_category")))
    return totals.select(rank.cast("long").alias("rank"), "merchant_category", "fraud_attempts")
