"""The stream model against a plain micro-batch-by-micro-batch replay in Python."""

from collections import defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from paysift.plans import screening, streams

SLOT_US = 5 * 60 * 1_000_000
LATENESS_US = 15 * 60 * 1_000_000
TTL_US = 20 * 60 * 1_000_000
WINDOW_US = 600 * 1_000_000


def micros(ts):
    """Epoch microseconds of a datetime; naive values are UTC (the session zone in tests)."""
    aware = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return round(aware.timestamp() * 1_000_000)


def replay(rows, lateness_us=LATENESS_US):
    """rows: dicts with tx_id, user_id, ev (us), arrival (us), location, amount."""
    batches = defaultdict(list)
    for r in rows:
        batches[r["arrival"] // SLOT_US].append(r)
    latest = None
    state = {}
    verdicts, late, marks = {}, set(), {}
    for k in sorted(batches):
        watermark = None if latest is None else latest - lateness_us
        marks[k] = watermark
        for r in batches[k]:
            if watermark is not None and r["ev"] < watermark:
                late.add(r["tx_id"])
        by_user = defaultdict(list)
        for r in batches[k]:
            if r["tx_id"] not in late:
                by_user[r["user_id"]].append(r)
        for user, rs in by_user.items():
            prev = state.get(user)
            for r in sorted(rs, key=lambda x: (x["ev"], x["tx_id"])):
                travel = prev is not None and r["location"] != prev["location"] and 0 <= r["ev"] - prev["ev"] <= WINDOW_US
                verdicts[r["tx_id"]] = "IMPOSSIBLE_TRAVEL" if travel else ("HIGH_VALUE" if r["amount"] > 5000 else None)
                prev = r
            state[user] = prev
        batch_max = max(r["ev"] for r in batches[k])
        latest = batch_max if latest is None else max(latest, batch_max)
        next_mark = latest - lateness_us
        state = {u: s for u, s in state.items() if not next_mark > s["ev"] + TTL_US}
    return verdicts, late, state, marks


@pytest.fixture(scope="module")
def payment_rows(spark, sf001):
    payments = screening.parsed_payments_checkpoint(spark, sf001, with_kafka_ts=True).collect()
    return [dict(tx_id=r.tx_id, user_id=r.user_id, ev=micros(r.event_ts), arrival=micros(r.kafka_ts),
                 location=r.location, amount=r.amount) for r in payments]


@pytest.fixture(scope="module")
def replayed(payment_rows):
    return replay(payment_rows)


def test_watermark_what_if_matches_replay(spark, sf001, payment_rows):
    got = {r.rule_set_id: (r.watermark_minutes, r.late_rows, r.late_users) for r in streams.watermark_what_if(spark, sf001).collect()}
    by_user = {r["tx_id"]: r["user_id"] for r in payment_rows}
    for rule_set_id, (minutes, late_rows, late_users) in got.items():
        _, late, _, _ = replay(payment_rows, minutes * 60 * 1_000_000)
        assert (late_rows, late_users) == (len(late), len({by_user[t] for t in late})), rule_set_id


def test_stream_screening_matches_replay(spark, sf001, replayed):
    verdicts, late, _, _ = replayed
    got = {r.id: r.fraud_reason for r in streams.stream_screening(spark, sf001).collect()}
    assert got == verdicts
    dropped = {r.tx_id for r in streams.stream_late_drops(spark, sf001).collect()}
    assert dropped == late


def test_final_state_matches_replay(spark, sf001, replayed):
    _, _, state, _ = replayed
    got = {r.user_id: r.last_tx_id for r in streams.stream_final_state(spark, sf001).collect()}
    assert got == {u: s["tx_id"] for u, s in state.items()}


def test_batch_watermarks_match_replay(spark, sf001, replayed):
    _, _, _, marks = replayed
    got = streams.stream_batch_counts(spark, sf001).filter(F.col("late") + F.col("alerts") + F.col("validated") > 0)
    for r in got.collect():
        k = micros(r.slot_start) // SLOT_US
        want = marks[k]
        assert (None if r.watermark is None else micros(r.watermark)) == want
