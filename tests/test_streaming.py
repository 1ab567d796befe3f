"""The screening stream: its batch model and the live Structured Streaming job."""

import os
import shutil
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import payment, write_batch_files
from paysift.operators import ingest, stream_model
from paysift.sources import streams
from paysift.streaming import screening

ARRIVAL0 = datetime(2026, 5, 10, 12, 0, tzinfo=timezone.utc)

# Payments made up for the test, by micro-batch:
# (micro-batch, tx_id, user, time, location, stream verdict, batch verdict); "late" = dropped.
REPLAY = [
    (0, 1, "U1001", "10:00:00", "Germany", None, None),
    (0, 2, "U1002", "10:05:00", "Japan", None, "IMPOSSIBLE_TRAVEL"),
    (1, 3, "U1001", "10:04:00", "India", "IMPOSSIBLE_TRAVEL", "IMPOSSIBLE_TRAVEL"),
    (1, 4, "U1002", "10:02:00", "Canada", None, None),
    (2, 5, "U1002", "10:06:00", "Japan", "IMPOSSIBLE_TRAVEL", None),
    (3, 6, "U1003", "11:00:00", "India", None, None),
    (4, 7, "U1003", "11:01:00", "India", None, None),
    (5, 8, "U1001", "10:10:00", "Japan", "late", "IMPOSSIBLE_TRAVEL"),
]


def replay_batches():
    batches = [[] for _ in range(6)]
    for k, tx, user, clock, loc, _, _ in REPLAY:
        # Batch k arrives in the k-th 5-minute slot after noon.
        batches[k].append(payment(tx, user, clock, "grocery", 10.00, loc, arrival=ARRIVAL0 + timedelta(minutes=5 * k)))
    return batches


def test_stream_model_matches_replay(spark):
    from helpers import records_df

    rows = records_df(spark, [r for b in replay_batches() for r in b])
    payments = ingest.parse_payloads(rows, with_kafka_ts=True)
    got = {r.tx_id: ("late" if r.late else r.fraud_reason) for r in stream_model.stream_classify(payments).collect()}
    assert got == {r[1]: r[5] for r in REPLAY}
    held = {r.user_id: r.last_tx_id for r in stream_model.final_state(stream_model.stream_classify(payments)).collect()}
    # Latest event 11:01 puts the last watermark at 10:46: U1001 (10:04) and U1002 (10:06) are evicted.
    assert held == {"U1003": 7}


def run_stream(spark, source_dir, out_dir, ckpt):
    query = screening.start_screening(
        streams.parquet_records(spark, source_dir, max_files_per_trigger=1), out_dir, ckpt, available_now=True
    )
    query.awaitTermination(300)
    return query


def stream_verdicts(spark, out_dir):
    return {r.id: r.fraud_reason for r in screening.read_ledgers(spark, out_dir).collect()}


def test_live_stream_replay_and_restart(spark):
    work = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    batches = replay_batches()
    expected = {r[1]: r[5] for r in REPLAY if r[5] != "late"}

    source = os.path.join(work, "in")
    write_batch_files(spark, source, batches)
    run_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    assert stream_verdicts(spark, os.path.join(work, "out")) == expected
    assert screening.completed_batches(spark, os.path.join(work, "out")).agg(F.sum("late")).first()[0] == 1

    # Stop after micro-batch 0, then resume from the checkpoint with the rest.
    source2 = os.path.join(work, "in2")
    paths = write_batch_files(spark, os.path.join(work, "staged"), batches)
    os.makedirs(source2)
    shutil.copy2(paths[0], source2)
    out2, ckpt2 = os.path.join(work, "out2"), os.path.join(work, "ckpt2")
    run_stream(spark, source2, out2, ckpt2)
    for p in paths[1:]:
        shutil.copy2(p, source2)
    run_stream(spark, source2, out2, ckpt2)
    assert stream_verdicts(spark, out2) == expected
    done = screening.completed_batches(spark, out2).agg(F.sum("alerts"), F.sum("validated")).first()
    assert (done[0], done[1]) == (2, 5)
    totals = screening.running_totals(spark, out2).first()
    assert (totals.alert_rows, totals.validated_rows, float(totals.total_ingress_amount)) == (2, 5, 70.0)
    assert [(r.merchant_category, r.fraud_attempts) for r in screening.fraud_by_category(spark, out2).collect()] == [("grocery", 2)]


def test_live_stream_drops_against_current_watermark(spark):
    # Without micro-batch 4 the watermark in force at the last batch is already
    # 11:00 - 15 min, so row 8 (10:10) is late.
    work = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    batches = [b for k, b in enumerate(replay_batches()) if k != 4]
    write_batch_files(spark, os.path.join(work, "in"), batches)
    run_stream(spark, os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    got = stream_verdicts(spark, os.path.join(work, "out"))
    assert 8 not in got and got[5] == "IMPOSSIBLE_TRAVEL"
    late = screening.read_late_drops(spark, os.path.join(work, "out")).collect()
    assert [r.tx_id for r in late] == [8]


def test_every_record_is_written_once(spark):
    # Payments made up for the test. Record 1 comes again while on time, and must not become the
    # predecessor of 4; records 5 and 6 are late by several watermarks; 2 and 5 come again when late.
    first, second = payment(1, "U1", "10:00:00", "x", 1.0, "Peru"), payment(2, "U1", "10:05:00", "x", 1.0, "India")
    late = payment(5, "U1", "09:00:00", "x", 1.0, "Peru")
    batches = [
        [first, second],
        [first],
        [payment(4, "U1", "10:06:00", "x", 1.0, "India")],
        [payment(3, "U2", "12:00:00", "x", 1.0, "Peru")],
        [payment(7, "U2", "12:01:00", "x", 1.0, "Peru")],
        [late, payment(6, "U3", "08:00:00", "x", 1.0, "Peru")],
        [late, second],
    ]
    work = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    write_batch_files(spark, os.path.join(work, "in"), batches)
    out = os.path.join(work, "out")
    run_stream(spark, os.path.join(work, "in"), out, os.path.join(work, "ckpt"))
    ledgers = sorted((r.id, r.fraud_reason) for r in screening.read_ledgers(spark, out).collect())
    assert ledgers == [(1, None), (2, "IMPOSSIBLE_TRAVEL"), (3, None), (4, None), (7, None)]
    assert sorted(r.tx_id for r in screening.read_late_drops(spark, out).collect()) == [5, 6]


def test_live_stream_quarantines_rejects(spark):
    from helpers import record

    work = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    # A malformed payload and a redelivered one, made up for the test.
    batch = [record(100, "{bad"), record(100, "{bad"), payment(101, "U1", "10:00:00", "x", 1.0, "Peru")]
    write_batch_files(spark, os.path.join(work, "in"), [batch])
    run_stream(spark, os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    q = screening.read_quarantine(spark, os.path.join(work, "out")).collect()
    assert [(r.tx_id, r.reject_reason) for r in q] == [(100, "malformed_json")]


def test_retried_batch_adds_no_duplicates(spark):
    from decimal import Decimal

    work = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    out = os.path.join(work, "out")
    when = datetime(2026, 5, 10, 10, tzinfo=timezone.utc)
    batch = spark.createDataFrame(
        [
            (1, "fraud_alerts", "U1", when, Decimal("6000.00"), "travel", "Peru", "HIGH_VALUE", 1, None, None, when),
            (2, "validated_transactions", "U1", when, Decimal("10.00"), "fuel", "Peru", None, 2, None, None, when),
        ],
        "id long, ledger string, user_id string, timestamp timestamp, amount decimal(14,2), "
        "merchant_category string, location string, fraud_reason string, tx_id long, value binary, "
        "reject_reason string, kafka_ts timestamp",
    )
    write = screening._write_batch(out)
    write(batch, 0)
    write(batch, 0)  # the same micro-batch, retried after a failure
    assert sorted(r.id for r in screening.read_ledgers(spark, out).collect()) == [1, 2]
    totals = screening.running_totals(spark, out).first()
    assert (totals.alert_rows, totals.validated_rows) == (1, 1)


def test_readers_before_any_batch(spark):
    out = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    assert screening.read_ledgers(spark, out).count() == 0
    assert screening.read_quarantine(spark, out).count() == 0
    totals = screening.running_totals(spark, out).first()
    assert (totals.alert_rows, totals.validated_rows, totals.total_ingress_amount) == (0, 0, 0)
    assert screening.fraud_by_category(spark, out).count() == 0


def test_copies_of_late_payments_count_once(spark):
    # Payments made up for the test: the last one is late, and delivered twice more.
    late = payment(2, "U2", "08:00:00", "x", 1.0, "Peru")
    work = tempfile.mkdtemp(prefix="paysift-stream-", dir="/tmp")
    write_batch_files(spark, os.path.join(work, "in"), [[payment(1, "U1", "12:00:00", "x", 1.0, "Peru")], [late], [late], [late]])
    out = os.path.join(work, "out")
    run_stream(spark, os.path.join(work, "in"), out, os.path.join(work, "ckpt"))
    assert [r.tx_id for r in screening.read_outcomes(spark, out, screening.LATE).collect()] == [2]
