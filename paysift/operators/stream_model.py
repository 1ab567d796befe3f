"""What the screening stream does to a history of records, computed in batch.

The screening stream's outcome is a function of its input once micro-batches
are fixed: here micro-batch k holds the records whose arrival time (kafka_ts)
falls in the k-th slot of `slot_minutes` (UTC-aligned).  Then

* W(k), the watermark in force during batch k, is the latest event time of
  accepted rows in batches before k, minus the allowed lateness;
* an accepted row of batch k with event_ts < W(k) is late and dropped;
* a non-late row's predecessor is the previous non-late row of the same user
  in (batch, event_ts, tx_id) order: the stream sorts each user's rows within
  a batch and carries the last one over to the next batch, even when it is
  older than what it carried before;
* a user's state is dropped once the watermark passes its carried event
  time plus the state TTL.  With TTL >= travel window this never changes a
  verdict; it only decides which users are still held at the end.

Evaluating this in batch answers what-if and divergence questions over the
whole history without replaying thousands of micro-batches, and it is the
reference the live stream is tested against.  The per-slot watermark table
has one row per slot, so its size is bounded by the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.timeutil import MICROS_PER_MINUTE
from paysift.operators import rules, sequence

DEFAULT_SLOT_MINUTES = 5


def slot_index(arrival: Column, slot_minutes: int = DEFAULT_SLOT_MINUTES) -> Column:
    return F.floor(F.unix_micros(arrival) / F.lit(slot_minutes * MICROS_PER_MINUTE))


def slot_start(slot: Column, slot_minutes: int = DEFAULT_SLOT_MINUTES) -> Column:
    return F.timestamp_micros(slot * F.lit(slot_minutes * MICROS_PER_MINUTE))


def slot_watermarks(
    accepted: DataFrame, all_slots: DataFrame | None = None, slot_minutes: int = DEFAULT_SLOT_MINUTES
) -> DataFrame:
    """One row per slot: slot and `_latest_before`, the latest accepted event time in
    earlier slots (null when none).  W(k) is that minus the lateness.

    accepted: rows with event_ts and slot.  all_slots: optional table of slot
    numbers that also need a watermark (e.g. slots holding only rejects).
    """
    per_slot = accepted.groupBy("slot").agg(F.max("event_ts").alias("_slot_max"))
    slots = per_slot
    if all_slots is not None:
        slots = all_slots.select("slot").distinct().join(per_slot, "slot", "full")
    # One row per slot: the ordering window runs over time slots, not payments.
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select("slot", F.max("_slot_max").over(before).alias("_latest_before"))


def watermark_of(latest_before: Column, lateness_minutes: int) -> Column:
    return latest_before - F.make_dt_interval(mins=F.lit(lateness_minutes))


def with_lateness(
    payments_with_arrival: DataFrame,
    lateness_minutes: int,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Accepted payments with slot, watermark (W of their batch) and late flag."""
    rows = payments_with_arrival.withColumn("slot", slot_index(F.col("kafka_ts"), slot_minutes))
    marks = slot_watermarks(rows, slot_minutes=slot_minutes)
    joined = rows.join(F.broadcast(marks), "slot", "left").withColumn(
        "watermark", watermark_of(F.col("_latest_before"), lateness_minutes)
    )
    return joined.withColumn("late", F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False)))


def stream_classify(
    payments_with_arrival: DataFrame,
    params: C.RuleParams = C.DEFAULT_RULES,
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Every accepted payment with slot, watermark, late flag and, when not late,
    the stream's predecessor and verdict (fraud_reason, is_fraud)."""
    rows = with_lateness(payments_with_arrival, params.watermark_minutes, slot_minutes)
    split, bucket = sequence.split_hot_keys(rows, "user_id", F.col("slot"))
    with_prev = sequence.last_marked(
        split, key="user_id", order=("slot", "event_ts", "tx_id"), mark=~F.col("late"), carry=rules.PREV_CARRY, bucket=bucket, prefix="prev_"
    )
    classified = rules.classify(with_prev, params)
    outcome = ("prev_tx_id", "prev_event_ts", "prev_location", "fraud_reason", "is_fraud")
    return classified.select(*rows.columns, *(F.when(~F.col("late"), F.col(c)).alias(c) for c in outcome))


def final_state(stream_rows: DataFrame, params: C.RuleParams = C.DEFAULT_RULES) -> DataFrame:
    """Users still held after the last batch: their carried row, unless evicted.

    stream_rows: output of stream_classify.  The last watermark is the latest
    accepted event time of all batches minus the lateness; a user is evicted
    once it exceeds the carried event time plus the state TTL.
    """
    kept = stream_rows.filter(~F.col("late"))
    last = kept.groupBy("user_id").agg(
        F.max(F.struct("slot", "event_ts", "tx_id", "location")).alias("_last")
    )
    latest = stream_rows.agg(F.max("event_ts").alias("_latest"))
    final_mark = watermark_of(F.col("_latest"), params.watermark_minutes)
    held = last.join(F.broadcast(latest), how="inner").filter(
        final_mark <= F.col("_last.event_ts") + F.make_dt_interval(mins=F.lit(params.state_ttl_minutes))
    )
    return held.select(
        "user_id",
        F.col("_last.event_ts").alias("last_event_ts"),
        F.col("_last.location").alias("last_location"),
        F.col("_last.tx_id").alias("last_tx_id"),
    )


def late_rows_per_rule_set(
    payments_with_arrival: DataFrame,
    lateness: list[tuple[int, int]],
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """For each (rule_set_id, lateness minutes): rows and users dropped as late.

    Each row's distance behind the latest earlier event is computed once.  A
    user has a late row under lateness m exactly when the user's largest
    distance exceeds m, so distinct users need no distinct aggregate.
    """
    rows = payments_with_arrival.withColumn("slot", slot_index(F.col("kafka_ts"), slot_minutes))
    marks = slot_watermarks(rows, slot_minutes=slot_minutes)
    behind = rows.join(F.broadcast(marks), "slot", "left").select(
        "user_id", (F.unix_micros("_latest_before") - F.unix_micros("event_ts")).alias("_behind_us")
    )

    def late_under(minutes: int, col: str = "_behind_us") -> Column:
        return F.col(col) > F.lit(minutes * MICROS_PER_MINUTE)

    per_user = behind.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_behind_us").alias("_max_behind"),
        *[F.count(F.when(late_under(m), 1)).alias(f"_rows_{i}") for i, (_, m) in enumerate(lateness)],
    )
    totals = per_user.agg(
        F.sum("_n").alias("_all"),
        *[F.sum(f"_rows_{i}").alias(f"_rows_{i}") for i in range(len(lateness))],
        *[F.count(F.when(late_under(m, "_max_behind"), 1)).alias(f"_users_{i}") for i, (_, m) in enumerate(lateness)],
    )
    per_set = F.array(
        *[
            F.struct(
                F.lit(rule_set_id).cast("long").alias("rule_set_id"),
                F.lit(minutes).cast("int").alias("watermark_minutes"),
                F.coalesce(F.col(f"_rows_{i}"), F.lit(0)).cast("long").alias("late_rows"),
                F.col(f"_users_{i}").cast("long").alias("late_users"),
                (F.coalesce(F.col(f"_rows_{i}"), F.lit(0)) / F.col("_all")).alias("late_share"),
            )
            for i, (rule_set_id, minutes) in enumerate(lateness)
        ]
    )
    return totals.select(F.inline(per_set))
