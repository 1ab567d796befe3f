"""Back-tests with hand-made payments."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from paysift.functions import payload


def _with_prev(spark):
    """Three made-up payments of one user; none has a previous payment."""
    return spark.range(3).select(
        F.col("id").alias("tx_id"), F.lit("u").alias("user_id"), F.timestamp_seconds(F.col("id")).alias("event_ts"), (F.col("id") * 100.0).alias("amount"), F.lit("Chile").alias("location"),
        F.lit(None).cast("timestamp").alias("prev_event_ts"), F.lit(None).cast("string").alias("prev_location"), F.lit(None).cast("long").alias("prev_tx_id"),
    )


def test_timestamp_with_a_line_break_is_refused(spark):
    rows = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",), ("2026-03-02T10:00:00\n",)], "t string")
    found = [r[0] for r in rows.select(F.unix_seconds(payload.parse_event_time(F.col("t")))).collect()]
    assert found == [int(datetime(2026, 3, 2, 10, tzinfo=timezone.utc).timestamp()), None, None]
