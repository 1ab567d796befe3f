"""Live screening by arrival slots: the same verdicts however the stream is cut into micro-batches.

Broker records belong to the 5-minute slot of their arrival time. A slot is closed once every partition
has delivered a record of a later slot; until then its payments wait. When slots close,

* W(k), the watermark of slot k, is the latest event time of accepted payments in earlier slots, less the
  allowed lateness; a payment of slot k before W(k) is late, recorded as such and not screened;
* every other payment is compared with the same user's previous one: in order of (slot, event time, id),
  where a user's last payment is carried on to later slots; or, with `event_order`, in order of (event
  time, id). Then a payment waits until the watermark has passed it, so that no earlier one can still come.

Waiting payments, carried payments, the ids of all records seen, and the latest event time are the
stream's state. Each micro-batch closes any number of slots in one pass: users are spread over tasks, and
hot ones are split, by the same operators that screen a whole history. A payment is parsed once. Alerts
can be published as they are written.

Everything the stream writes lies in one folder: outcomes, log, state and the source's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions import payload as P
from paysift.operators import ledger, rules, sequence
from paysift.operators.common import exact_sum
from paysift.operators.stream_model import DEFAULT_SLOT_MINUTES
from paysift.sinks import files
from paysift.streaming import offsets
from paysift.streaming.intake import READ, SCREENED, take_in
from paysift.streaming.journal import Journal, read_completed, read_log

QUARANTINE, LATE = "quarantine", "late_drops"
OUTCOMES = (
    "id long, ledger string, user_id string, timestamp timestamp, amount decimal(14,2), merchant_category string, location string, "
    "fraud_reason string, exact_amount double, kafka_ts timestamp, watermark timestamp, value binary, reject_reason string"
)
# `on_time`: the payment's slot is closed and it was not late; it waits for the watermark only.
_WAITING = "tx_id long, user_id string, event_ts timestamp, merchant_category string, amount double, location string, kafka_ts timestamp, slot long, on_time boolean"
_CARRIED = "tx_id long, user_id string, event_ts timestamp, location string"
_MINUTE = 60 * C.MICROS_PER_SECOND
_END = 2**62


def _micros_minus(micros: Column, minutes: int) -> Column:
    return F.timestamp_micros(micros - F.lit(minutes * _MINUTE))


class SlotScreening:
    """The steps of one screening stream that writes to `folder`.

    `publish` gets the alerts of each step (columns of OUTCOMES) before the step is logged, so none is lost;
    a step that is repeated publishes the same alerts again.
    """

    def __init__(self, spark: SparkSession, folder: str, params: C.RuleParams = C.DEFAULT_RULES,
                 slot_minutes: int = DEFAULT_SLOT_MINUTES, event_order: bool = False, publish: Callable[[DataFrame], None] | None = None) -> None:
        self.spark, self.params, self.event_order, self.publish = spark, params, event_order, publish
        self.slot_micros = slot_minutes * _MINUTE
        self.journal = Journal(spark, folder)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch, and screen what the slots that it closes hold."""
        if self.journal.done(batch_id) or batch.isEmpty():
            return
        attempt = files.new_run_id()
        arrived = take_in(self.journal, attempt, batch)
        partition = F.shiftright("tx_id", offsets.PARTITION_BITS)
        latest = arrived.groupBy(partition.cast("string").alias("partition")).agg(F.max(F.unix_micros("kafka_ts")).alias("latest"))
        arrivals = dict(self.journal.facts.get("arrivals", {}))
        for row in latest.collect():  # one row per partition of the topic
            arrivals[row.partition] = max(row.latest, arrivals.get(row.partition, row.latest))
        self._step(attempt, batch_id, arrived, arrivals, min(arrivals.values(), default=0) // self.slot_micros)

    def finish(self) -> None:
        """Close all slots and screen what still waits: for the end of a finite input."""
        attempt = files.new_run_id()
        self.journal.write_state(attempt, "seen", self.journal.state("seen", offsets.RANGES))
        arrivals = self.journal.facts.get("arrivals", {})
        self._step(attempt, self.journal.batch_id, self.spark.createDataFrame([], SCREENED), arrivals, _END)

    def _step(self, attempt: str, batch_id: int, arrived: DataFrame, arrivals: dict[str, int], open_slot: int) -> None:
        facts, params = self.journal.facts, self.params
        first_open, before = facts.get("open_slot", 0), facts.get("latest_event")
        # A partition that shows up for the first time can bring records of closed slots. They count as the first open one's.
        slot = F.greatest(F.floor(F.unix_micros("kafka_ts") / F.lit(self.slot_micros)), F.lit(first_open)).cast("long")
        payments = arrived.where("reject_reason is null").withColumn("slot", slot).withColumn("on_time", F.lit(False))
        waiting = self.journal.state("waiting", _WAITING).unionByName(payments.select(*(c.split()[0] for c in _WAITING.split(", "))))

        closing = waiting.where((F.col("slot") < open_slot) & ~F.col("on_time")).withColumn("event", F.unix_micros("event_ts"))
        per_slot = closing.groupBy("slot").agg(F.max("event").alias("latest"))
        earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)  # over slots, one row each
        marks = per_slot.select("slot", "latest", F.greatest(F.max("latest").over(earlier), F.lit(before).cast("long")).alias("earlier"))
        after = max((x for x in (before, per_slot.agg(F.max("latest")).first()[0]) if x is not None), default=None)
        judged = closing.join(F.broadcast(marks.drop("latest")), "slot", "left").withColumn("watermark", _micros_minus(F.col("earlier"), params.watermark_minutes))
        late = F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False))
        on_time = judged.where(~late).drop("event", "earlier", "watermark").withColumn("on_time", F.lit(True))

        ready, still = on_time, waiting.where((F.col("slot") >= open_slot) & ~F.col("on_time"))
        if self.event_order:
            on_time = on_time.unionByName(waiting.where("on_time"))
            passed = F.lit(open_slot == _END) | (F.unix_micros("event_ts") < F.lit((after or 0) - params.watermark_minutes * _MINUTE))
            ready, still = on_time.where(passed), still.unionByName(on_time.where(~passed))
        # Every user's carried payment comes before all that are ready now.
        carried = self.journal.state("carried", _CARRIED).withColumn("slot", F.lit(-1).cast("long"))
        ordered = ready.unionByName(carried, allowMissingColumns=True)
        order = ("event_ts", "tx_id") if self.event_order else ("slot", "event_ts", "tx_id")
        # The carried ones count as just before the first open slot, so that slices of a hot user's slots are no wider than its payments lie.
        position = F.unix_micros("event_ts") if self.event_order else F.greatest("slot", F.lit(first_open - 1))
        rows, bucket = sequence.split_hot_keys(ordered, "user_id", position)
        with_previous = sequence.previous_row(rows, key="user_id", order=order, carry=rules.PREV_CARRY, bucket=bucket)
        classified = rules.classify(with_previous.where("slot >= 0"), params)

        outcomes = self._ledger_rows(classified, ledger.ledger_name(F.col("fraud_reason"))).unionByName(
            self._ledger_rows(judged.where(late), F.lit(LATE)), allowMissingColumns=True
        ).unionByName(
            arrived.where("reject_reason is not null").select(F.col("tx_id").alias("id"), F.lit(QUARANTINE).alias("ledger"), "kafka_ts", "value", "reject_reason"),
            allowMissingColumns=True,
        )
        outcomes.write.partitionBy("ledger").parquet(f"{self.journal.folder}/outcomes/attempt={attempt}")
        self.journal.write_state(attempt, "waiting", still)
        last = ordered.groupBy("user_id").agg(F.max(F.struct(*order, "location")).alias("last")).select("last.tx_id", "user_id", "last.event_ts", "last.location")
        # Beyond its time to live a payment is too old to be anyone's impossible-travel predecessor.
        expired = F.unix_micros("event_ts") < F.lit((after or 0) - (params.watermark_minutes + params.state_ttl_minutes) * _MINUTE)
        self.journal.write_state(attempt, "carried", last.where(~expired))

        written = self.spark.read.schema(OUTCOMES).parquet(f"{self.journal.folder}/outcomes/attempt={attempt}")
        if self.publish:
            self.publish(written.where(F.col("ledger") == C.ALERT_LEDGER))
        figures = written.groupBy("ledger", "merchant_category").agg(F.count("*").alias("rows"), exact_sum(F.col("amount")).alias("amount"))
        next_slot = max(first_open, open_slot if open_slot != _END else 1 + (max(arrivals.values(), default=0) // self.slot_micros))
        self.journal.commit(batch_id, attempt, {"open_slot": next_slot, "latest_event": after, "arrivals": arrivals}, figures)

    @staticmethod
    def _ledger_rows(payments: DataFrame, name: Column) -> DataFrame:
        optional = [c for c in ("fraud_reason", "watermark") if c in payments.columns]
        return payments.select(
            F.col("tx_id").alias("id"), name.alias("ledger"), "user_id", F.col("event_ts").alias("timestamp"), P.cents(F.col("amount")).alias("amount"),
            "merchant_category", "location", F.col("amount").alias("exact_amount"), "kafka_ts", *optional,
        )


def start(records: DataFrame, folder: str, params: C.RuleParams = C.DEFAULT_RULES, slot_minutes: int = DEFAULT_SLOT_MINUTES,
          event_order: bool = False, publish: Callable[[DataFrame], None] | None = None, available_now: bool = False):
    """Start or resume the screening stream in `folder`; returns the streaming query."""
    steps = SlotScreening(records.sparkSession, folder, params, slot_minutes, event_order, publish)
    writer = records.select(*READ).writeStream.foreachBatch(steps.write_batch).option("checkpointLocation", f"{steps.journal.folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_outcomes(spark: SparkSession, folder: str, *ledgers: str) -> DataFrame:
    """What completed micro-batches wrote to these ledgers, the quarantine or the late payments."""
    return read_completed(spark, folder, "outcomes", OUTCOMES).where(F.col("ledger").isin(*ledgers))


def read_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of both ledgers."""
    return read_outcomes(spark, folder, C.ALERT_LEDGER, C.VALIDATED_LEDGER).select(*ledger.LEDGER_ROW_COLUMNS)


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and amounts of both ledgers, from the log of completed micro-batches alone."""
    alerts, validated = (F.col("ledger") == name for name in (C.ALERT_LEDGER, C.VALIDATED_LEDGER))
    sums = read_log(spark, folder).agg(
        F.coalesce(F.sum(F.when(validated, F.col("rows"))), F.lit(0)).cast("long").alias("validated_rows"),
        F.coalesce(F.sum(F.when(alerts, F.col("rows"))), F.lit(0)).cast("long").alias("alert_rows"),
        exact_sum(F.when(validated, F.col("amount"))).alias("validated_amount"),
        exact_sum(F.when(alerts, F.col("amount"))).alias("fraud_amount"),
    )
    return sums.withColumn("total_ingress_amount", (F.col("validated_amount") + F.col("fraud_amount")).cast("decimal(38,2)"))


def fraud_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per category, ranked, from the log of completed micro-batches alone."""
    alerts = read_log(spark, folder).where(F.col("ledger") == C.ALERT_LEDGER)
    counts = alerts.groupBy("merchant_category").agg(F.sum("rows").cast("long").alias("fraud_attempts"))
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_attempts"), "merchant_category"))
    return counts.select(rank.cast("long").alias("rank"), "merchant_category", "fraud_attempts")
