"""Each job against its reference SQL, run by DuckDB over the same tables."""

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from paysift.plans import analytics, ledgers, reports, screening, streams
from paysift.plans.reference_sql import BY_JOB

TABLES = ("tx_messages", "validated_ledger", "alert_ledger", "disputes", "rule_sets")

JOBS = {
    **{n: getattr(screening, n) for n in (
        "parse_payloads", "rejected_payloads", "classify_transactions", "previous_event", "user_sequence",
        "high_value", "impossible_travel", "fraud_alerts", "validated_transactions", "repeated_payloads")},
    **{n: getattr(analytics, n) for n in (
        "screening_counts", "alerts_by_user", "top_users_by_volume", "fraud_share_by_location",
        "hourly_alert_rate", "user_activity_summary", "fraud_by_category_location", "late_arrival_profile",
        "out_of_order_arrivals", "travel_alert_explain", "travel_route_counts", "missed_fraud",
        "dispute_exposure_by_category", "dispute_rule_quality", "rule_backtest", "high_value_threshold_for_share")},
    **{n: getattr(reports, n) for n in (
        "validated_total", "fraud_total", "fraud_by_category", "category_csv", "ledger_counts",
        "daily_reconciliation", "ledger_duplicates", "validated_incremental_extract", "validated_snapshot")},
    **{n: getattr(streams, n) for n in (
        "stream_late_drops", "stream_final_state", "stream_fraud_by_category", "stream_alert_rate",
        "stream_batch_divergence", "watermark_what_if", "stream_screening", "stream_running_totals",
        "stream_batch_counts")},
    "batch_screening": ledgers.batch_screening,
    "ledger_reverify": ledgers.ledger_reverify,
    "dispute_repeat_cases": analytics.dispute_repeat_cases,
}


def normal(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return int(value.astimezone(timezone.utc).timestamp() * 1_000_000)
    if isinstance(value, (Decimal, float, int)) and not isinstance(value, bool):
        return round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return normal(value.item())
    return value


def rows_of(records, columns):
    return sorted((tuple(normal(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    got = JOBS[name](spark, sf001)
    columns = got.columns
    expected = duck.execute(BY_JOB[name]).fetchdf()
    assert list(expected.columns) == columns
    spark_rows = rows_of((r.asDict() for r in got.collect()), columns)
    duck_rows = rows_of(expected.to_dict("records"), columns)
    assert len(spark_rows) == len(duck_rows)
    assert spark_rows == duck_rows
