"""Encoding payments and alerts as topic messages, and publishing them to Kafka or to a folder.

A folder stands in for a topic where no broker is at hand: messages are appended to it and read back in
any order. Like a topic it may hold a message twice when a writer was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.timeutil import iso_utc


def encode_messages(payments: DataFrame) -> DataFrame:
    """One message per payment: key = user_id as UTF-8, value = the JSON payload.

    The payload has exactly user_id, timestamp (event_ts in ISO-8601 UTC with
    six fraction digits), merchant_category, amount (a JSON number that reads
    back as the same double) and location; text is written unchanged.
    Parsing the value again gives back the same payment.
    """
    payload = F.struct(
        "user_id",
        iso_utc(F.col("event_ts")).alias("timestamp"),
        "merchant_category",
        "amount",
        "location",
    )
    return payments.select(
        "tx_id",
        F.encode("user_id", "UTF-8").alias("key"),
        F.encode(F.to_json(payload), "UTF-8").alias("value"),
    )


ALERT_SCHEMA = (
    "tx_id long, user_id string, timestamp string, amount double, merchant_category string, location string, fraud_reason string"
)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """One message per alert (id, user_id, timestamp, exact_amount and the texts), keyed by user.

    The value is a JSON object with the fields of ALERT_SCHEMA; the amount is the one that was screened,
    before rounding, and reads back as the same double.
    """
    payload = F.struct(
        F.col("id").alias("tx_id"), "user_id", iso_utc(F.col("timestamp")).alias("timestamp"),
        F.col("exact_amount").alias("amount"), "merchant_category", "location", "fraud_reason",
    )
    return alerts.select(F.encode("user_id", "UTF-8").alias("key"), F.encode(F.to_json(payload), "UTF-8").alias("value"))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Alert messages as rows with their key; one that was sent again counts once."""
    alert = messages.select("key", F.from_json(F.decode("value", "UTF-8"), ALERT_SCHEMA).alias("alert")).select("key", "alert.*")
    instant = F.to_timestamp("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("timestamp")
    return alert.dropDuplicates(["tx_id"]).select("tx_id", "key", "user_id", instant, "amount", "merchant_category", "location", "fraud_reason")


def append_to_folder(messages: DataFrame, folder: str) -> None:
    """Publish messages to a folder."""
    messages.write.mode("append").parquet(folder)


def read_folder(spark: SparkSession, folder: str, schema: str = "key binary, value binary") -> DataFrame:
    """All messages published to a folder."""
    return spark.read.schema(schema).parquet(folder)


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write keyed messages to a Kafka topic (needs the Kafka connector).

    Keying by user keeps each user's payments in one partition, in order.
    """
    writer = (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
