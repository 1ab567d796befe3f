"""Which broker records a job has seen, exactly and for ever, as merged ranges of record ids.

A record id packs partition and offset, so the records that a job has read of a partition are one range
of ids, or a few while parts of it are outstanding. The ranges stay small however long the job runs, need
no watermark, and tell a record that comes again years later from one that comes late for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids of one partition share their bits from here on.
PARTITION_BITS = 44
# Ids are looked at in blocks of so many bits, so that one partition's records are spread over tasks.
BLOCK_BITS = 16
RANGES = "first long, last long"


def ranges(records: DataFrame) -> DataFrame:
    """The record ids (msg_id) as ranges: first, last. Ranges of different blocks may touch."""
    ids = records.select("msg_id", F.shiftright("msg_id", BLOCK_BITS).alias("block")).distinct()
    run = F.col("msg_id") - F.row_number().over(Window.partitionBy("block").orderBy("msg_id"))
    return ids.withColumn("run", run).groupBy("block", "run").agg(F.min("msg_id").alias("first"), F.max("msg_id").alias("last")).select("first", "last")


def merged(some: DataFrame) -> DataFrame:
    """Ranges with all that touch or overlap made one."""
    ordered = Window.partitionBy(F.shiftright("first", PARTITION_BITS)).orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    parts = some.withColumn("new", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(ordered))
    return parts.groupBy(F.shiftright("first", PARTITION_BITS).alias("partition"), "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).select("first", "last")


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records whose id is in no range, each once.

    Only ranges that reach into what the records span are looked at. For new records there are none.
    """
    partition = F.shiftright("msg_id", PARTITION_BITS).alias("partition")
    spans = records.groupBy(partition).agg(F.min("msg_id").alias("low"), F.max("msg_id").alias("high"))
    reached = seen.join(spans, F.shiftright("first", PARTITION_BITS) == F.col("partition")).where("last >= low and first <= high")
    clipped = reached.select(F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
    blocks = clipped.select("first", "last", F.explode(F.sequence(F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS))).alias("block"))
    again = (F.shiftright("msg_id", BLOCK_BITS) == F.col("block")) & F.col("msg_id").between(F.col("first"), F.col("last"))
    return records.dropDuplicates(["msg_id"]).join(blocks, again, "left_anti")
