"""Batch readers for the service's tables.

Each table is one Parquet dataset under a tables directory.  Readers return
lazy DataFrames; Catalyst prunes the columns a job does not use and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TX_MESSAGES = "tx_messages"
VALIDATED_LEDGER = "validated_ledger"
ALERT_LEDGER = "alert_ledger"
DISPUTES = "disputes"
RULE_SETS = "rule_sets"

# Broker record layout of the payment topic.
TX_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

_LEDGER_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("location", T.StringType()),
]
VALIDATED_LEDGER_SCHEMA = T.StructType(_LEDGER_FIELDS + [T.StructField("created_at", T.TimestampType())])
ALERT_LEDGER_SCHEMA = T.StructType(
    _LEDGER_FIELDS
    + [T.StructField("fraud_reason", T.StringType()), T.StructField("created_at", T.TimestampType())]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tx_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TX_MESSAGES)


def validated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VALIDATED_LEDGER)


def alert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_LEDGER)


def disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DISPUTES)


def rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULE_SETS)
