"""Appending routed ledger rows to relational ledger tables over JDBC.

The tables assign `id` and `created_at` themselves, so only the business
columns are sent.  Delivery is at least once: a retried batch may append its
rows again, which the duplicate report finds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift import config as C

log = logging.getLogger("paysift.jdbc")

BUSINESS_COLUMNS = ("user_id", "timestamp", "amount", "merchant_category", "location")


def sendable(rows: DataFrame) -> DataFrame:
    """Routed rows that satisfy the ledger table constraints (others are not sent)."""
    ok = (
        F.col("user_id").isNotNull() & (F.char_length("user_id") <= C.MAX_USER_ID_CHARS)
        & F.col("timestamp").isNotNull() & F.col("amount").isNotNull()
        & (F.abs("amount") < F.lit(C.AMOUNT_LIMIT))
        & F.col("merchant_category").isNotNull() & (F.char_length("merchant_category") <= C.MAX_TEXT_CHARS)
        & F.col("location").isNotNull() & (F.char_length("location") <= C.MAX_TEXT_CHARS)
        & (F.col("fraud_reason").isNull() | (F.char_length("fraud_reason") <= C.MAX_REASON_CHARS))
    )
    return rows.filter(ok)


def append_batch(batch: DataFrame, url: str, properties: dict[str, str], num_partitions: int = 8) -> dict[str, int]:
    """Append one micro-batch of routed rows (with a `ledger` column) to the two
    ledger tables; a ledger with no rows in the batch gets no write.

    Returns the number of rows sent per table.
    """
    batch = sendable(batch).persist()
    try:
        counts = {r["ledger"]: r["n"] for r in batch.groupBy("ledger").agg(F.count(F.lit(1)).alias("n")).collect()}
        for table in (C.ALERT_LEDGER, C.VALIDATED_LEDGER):
            if not counts.get(table):
                log.info("no rows for %s in this batch", table)
                continue
            cols = BUSINESS_COLUMNS + (("fraud_reason",) if table == C.ALERT_LEDGER else ())
            rows = batch.filter(F.col("ledger") == table).select(*cols).coalesce(num_partitions)
            rows.write.mode("append").jdbc(url, table, properties=properties)
            log.info("appended %s rows to %s", counts[table], table)
        return {t: int(counts.get(t, 0)) for t in (C.ALERT_LEDGER, C.VALIDATED_LEDGER)}
    finally:
        batch.unpersist()


def read_ledger(spark, url: str, table: str, properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """Read a ledger table in parallel ranges of its serial id."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=properties,
    )


