"""Builders of small test inputs."""

import json
from datetime import datetime, timezone

from paysift.sources.tables import TX_MESSAGE_SCHEMA

DAY = "2026-05-10"


def ts(clock: str) -> datetime:
    """An instant on the test day, e.g. ts('10:00:00.000001')."""
    return datetime.fromisoformat(f"{DAY}T{clock}+00:00")


def record(msg_id, payload, kafka_ts=None, key=None):
    """One broker record; payload is a dict (encoded as JSON), str or bytes."""
    if isinstance(payload, dict):
        value = json.dumps(payload).encode("utf-8")
    elif isinstance(payload, str):
        value = payload.encode("utf-8")
    else:
        value = payload
    arrival = kafka_ts or datetime(2026, 5, 10, 12, 0, tzinfo=timezone.utc)
    return (msg_id, "payments", 0, msg_id, arrival, key, value)


def records_df(spark, rows):
    return spark.createDataFrame(rows, TX_MESSAGE_SCHEMA)


def payment(tx_id, user, clock, category, amount, location, arrival=None):
    """A payment record whose payload carries the given fields."""
    body = {
        "user_id": user,
        "timestamp": f"{DAY}T{clock}+00:00",
        "merchant_category": category,
        "amount": amount,
        "location": location,
    }
    return record(tx_id, body, kafka_ts=arrival)


def write_batch_files(spark, folder, batches):
    """Write each list of records as one Parquet file, with increasing modification
    times so that a file stream reads them in order, one per micro-batch."""
    import os

    os.makedirs(folder, exist_ok=True)
    paths = []
    for k, rows in enumerate(batches):
        path = os.path.join(folder, f"batch_{k:05d}.parquet")
        records_df(spark, rows).toPandas().to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
        paths.append(path)
    return paths
