"""The first step of a screening stream: the new records of a micro-batch, parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators import ingest
from paysift.streaming import offsets
from paysift.streaming.journal import Journal

#: What screening reads of a record. Streams select it first, since a micro-batch is always read with all its columns.
READ = ("msg_id", "kafka_ts", "value")
SCREENED = (
    "tx_id long, kafka_ts timestamp, value binary, user_id string, timestamp string, event_ts timestamp, merchant_category string, "
    "amount double, location string, reject_reason string"
)


def take_in(journal: Journal, attempt: str, batch: DataFrame) -> DataFrame:
    """Parse the records that were not seen before, each once, and note that they are seen.

    They are stored with the step's state, raw values of rejected records only, so all that follows reads them parsed.
    """
    seen = journal.state("seen", offsets.RANGES)
    screened = ingest.screen_records(offsets.unseen(batch, seen), barrier=True)
    journal.write_state(attempt, "arrived", screened.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))))
    arrived = journal.spark.read.schema(SCREENED).parquet(f"{journal.folder}/state/{attempt}/arrived")
    fresh = offsets.ranges(arrived.select(F.col("tx_id").alias("msg_id")))
    journal.write_state(attempt, "seen", offsets.merged(seen.unionByName(fresh)))
    return arrived
