"""Streams that land broker records: the raw landing table and the quarantine.

Each micro-batch appends the records that were not seen before, whenever they arrive: a partition that
lags by days loses nothing, and a record that is delivered again any time later adds nothing. The table,
what was seen and the log of completed micro-batches lie in one folder, so they can't be mixed up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import ingest
from paysift.sinks import files
from paysift.streaming import offsets
from paysift.streaming.journal import Journal, read_completed

LANDED_SCHEMA = "msg_id long, topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, key binary, value binary"
QUARANTINE_SCHEMA = "tx_id long, kafka_ts timestamp, value binary, reject_reason string"


def start_table(records: DataFrame, folder: str, rows: Callable[[DataFrame], DataFrame], available_now: bool = False):
    """Append `rows` of all records not seen before to the table in `folder`; returns the streaming query."""
    journal = Journal(records.sparkSession, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        if journal.done(batch_id):
            return
        attempt, seen = files.new_run_id(), journal.state("seen", offsets.RANGES)
        table = f"{journal.folder}/table/attempt={attempt}"
        batch.persist()  # the source is read once
        rows(offsets.unseen(batch, seen)).write.parquet(table)
        journal.write_state(attempt, "seen", offsets.merged(seen.unionByName(offsets.ranges(batch))))
        batch.unpersist()
        count = batch.sparkSession.read.parquet(table).agg(F.lit("table").alias("ledger"), F.count("*").alias("rows"))
        journal.commit(batch_id, attempt, {}, count)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", f"{journal.folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_landing(records: DataFrame, folder: str, available_now: bool = False):
    """Land the topic: every record once, all seven columns untouched."""
    return start_table(records, folder, lambda fresh: fresh, available_now)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_completed(spark, folder, "table", LANDED_SCHEMA)


def start_quarantine(records: DataFrame, folder: str, available_now: bool = False):
    """Append every record that ingestion rejects, once and with its reason, as it arrives."""
    def rejected(fresh: DataFrame) -> DataFrame:
        return ingest.screen_records(fresh, barrier=True).filter(F.col("reject_reason").isNotNull()).select(*ingest.REJECT_COLUMNS)

    return start_table(records, folder, rejected, available_now)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return read_completed(spark, folder, "table", QUARANTINE_SCHEMA)
