"""Follow broker records to the tables of the screening stream, and find what is missing there or written twice.

Offsets are counted with bitmaps: of each partition every 32,768 offsets make one row of 4 KB, put together
before the shuffle. So exact distinct counts, gaps and losses cost no shuffle of the records themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions import payload as P
from paysift.operators.common import exact_sum

# Where a record can end: rejected, late, or in one of the ledgers.
TABLES = ("quarantine", "late_drops", C.ALERT_LEDGER, C.VALIDATED_LEDGER)
PARTITION_BITS = 44


def _partition(record_id: str) -> Column:
    return F.shiftright(record_id, PARTITION_BITS).alias("partition")


def _bitmaps(ids: DataFrame, *keys: str | Column) -> DataFrame:
    """Per key and range of record ids: how many rows there are, and which ids, as a bitmap."""
    return ids.groupBy(*keys, F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.count("*").alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits")
    )


def ingress_audit(records: DataFrame, accepted: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per topic and partition: records, copies and missing offsets; where the records ended; and their money.

    `accepted` are the payments of the records, parsed anew; `outcomes` (id, ledger, amount) what the
    stream wrote. What was accepted but is in no ledger is lost_amount.
    """
    offsets = records.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"), F.min(_partition("msg_id")).alias("partition")
    )
    counts = _bitmaps(records.withColumnRenamed("msg_id", "id"), "topic", "kafka_partition").groupBy("topic", "kafka_partition").agg(
        F.sum("rows").alias("rows"), F.sum(F.bitmap_count("bits")).alias("records")
    )
    ended = {name: F.count(F.when(F.col("ledger") == table, 1)).alias(name) for name, table in zip(("rejected", "late", "alerts", "validated"), TABLES, strict=True)}
    in_ledger = F.when(F.col("ledger").isin(C.ALERT_LEDGER, C.VALIDATED_LEDGER), F.col("amount"))
    written = outcomes.groupBy(_partition("id")).agg(*ended.values(), exact_sum(in_ledger).alias("ledger_amount"))
    money = accepted.groupBy(_partition("tx_id")).agg(exact_sum(P.cents(F.col("amount"))).alias("ingress_amount"))
    rows = offsets.join(counts, ["topic", "kafka_partition"]).join(written, "partition", "left").join(money, "partition", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    rows = rows.withColumn("ingress_amount", F.coalesce("ingress_amount", zero)).withColumn("ledger_amount", F.coalesce("ledger_amount", zero))
    return rows.select(
        "topic", "kafka_partition", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
        (F.col("high") - F.col("low") + 1 - F.col("records")).alias("missing_offsets"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ended),
        "ingress_amount", "ledger_amount", (F.col("ingress_amount") - F.col("ledger_amount")).cast("decimal(38,2)").alias("lost_amount"),
    )


def unaccounted(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records that ended in no table or in several: msg_id and tables, how often it was written.

    Only ranges of ids whose bitmaps differ, or that hold more rows than ids, are looked at one by one.
    """
    came = _bitmaps(records.select(F.col("msg_id").alias("id"))).select("bucket", F.col("bits").alias("came"))
    ended = _bitmaps(outcomes.select("id"))
    wrong = came.join(ended, "bucket", "full").where(~F.col("came").eqNullSafe(F.col("bits")) | (F.col("rows") > F.bitmap_count("bits"))).select("bucket")
    ids = records.select(F.col("msg_id").alias("id")).join(wrong, F.bitmap_bucket_number("id") == F.col("bucket"), "left_semi").distinct()
    rows = outcomes.select("id").join(wrong, F.bitmap_bucket_number("id") == F.col("bucket"), "left_semi").groupBy("id").agg(F.count("*").alias("tables"))
    return ids.join(rows, "id", "full").select(F.col("id").alias("msg_id"), F.coalesce("tables", F.lit(0)).alias("tables")).where("tables != 1")
