"""Streaming sources of broker records.

Both readers return a streaming DataFrame with the broker record columns
(msg_id, topic, kafka_partition, kafka_offset, kafka_ts, key, value), so the
screening stream does not care whether records come from the topic itself or
from files that land it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.tables import TX_MESSAGE_SCHEMA


# Records per micro-batch.  The screening stream hands each user's rows of a
# micro-batch to one state-function call, so a bound on the micro-batch bounds
# what a hot account can put in one task.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 10_000_000


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of a Kafka topic (needs the Kafka connector on the classpath).

    msg_id packs partition and offset (partition << 44 | offset), which is unique
    per record and the same on every redelivery.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 44) + F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "key",
        "value",
    )


def parquet_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files, read as a stream in file order."""
    reader = spark.readStream.schema(TX_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
