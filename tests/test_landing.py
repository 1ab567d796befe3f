"""Landing streams: every record once, however late it comes and however often. All records are made up for the tests."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from helpers import records_df, write_batch_files

from paysift.sources import streams
from paysift.streaming import journal, landing, offsets

NOON = datetime(2026, 5, 10, 12, 0, tzinfo=timezone.utc)


def partition_record(partition, offset, arrival, payload="{bad"):
    return (partition << 44 | offset, "payments", partition, offset, arrival, b"U1", payload.encode())


def run(spark, work, start=landing.start_landing):
    start(streams.parquet_records(spark, f"{work}/in", max_files_per_trigger=1), f"{work}/out", available_now=True).awaitTermination(300)


@pytest.mark.parametrize("start, read", [(landing.start_landing, landing.read_landing), (landing.start_quarantine, landing.read_quarantine)])
def test_lagging_partitions_land_and_copies_do_not(spark, start, read):
    week_ago = NOON - timedelta(days=6)
    first, second = partition_record(0, 7, NOON), partition_record(0, 8, NOON)
    lagging = [partition_record(1, k, week_ago) for k in (0, 1)]
    batches = [[first, first], [second], lagging, [first, lagging[0], partition_record(0, 6, NOON)]]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = write_batch_files(spark, f"{work}/staged", batches)
    os.makedirs(f"{work}/in")
    for k, path in enumerate(paths):
        os.link(path, f"{work}/in/{os.path.basename(path)}")
        if k in (1, 3):  # restarts in between
            run(spark, work, start)
    got = sorted(row[0] for row in read(spark, f"{work}/out").collect())
    assert got == sorted({row[0] for batch in batches for row in batch})


def test_a_killed_step_leaves_no_trace(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batch_files(spark, f"{work}/in", [[partition_record(0, k, NOON)] for k in range(3)])
    commit, calls = journal.Journal.commit, []

    def failing(self, batch_id, *rest):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("killed before the step was logged")
        commit(self, batch_id, *rest)

    monkeypatch.setattr(journal.Journal, "commit", failing)
    with pytest.raises(Exception, match="killed"):
        run(spark, work)
    assert landing.read_landing(spark, f"{work}/out").count() == 1
    run(spark, work)
    assert sorted(row.kafka_offset for row in landing.read_landing(spark, f"{work}/out").collect()) == [0, 1, 2]
    assert calls == [0, 1, 1, 2]


def test_ranges_equal_a_set_of_ids(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_BITS", 3)
    draw = random.Random(4)
    seen, ids = spark.createDataFrame([], offsets.RANGES), set()
    for _ in range(4):
        batch = [partition_record(draw.randrange(2), draw.randrange(60), NOON) for _ in range(25)]
        records = records_df(spark, batch)
        fresh = [row.msg_id for row in offsets.unseen(records, seen).collect()]
        assert sorted(fresh) == sorted({row[0] for row in batch} - ids)
        ids |= {row[0] for row in batch}
        found = [tuple(row) for row in offsets.merged(seen.unionByName(offsets.ranges(records))).collect()]
        assert {k for first, last in found for k in range(first, last + 1)} == ids
        assert len(found) == sum(k - 1 not in ids for k in ids)
        seen = spark.createDataFrame(found, offsets.RANGES)


def test_logs_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(journal, "STEPS_PER_FILE", 3)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    figures = spark.createDataFrame([("fraud_alerts", "travel", 2)], "ledger string, merchant_category string, rows long")
    for k in range(5):
        log = journal.Journal(spark, folder) if k in (0, 2) else log
        assert (log.batch_id, log.facts) == (k - 1, {"k": k - 1} if k else {})
        log.write_state(f"a{k}", "seen", figures)
        log.commit(k, f"a{k}", {"k": k}, figures)
    rows = journal.read_log(spark, folder)
    assert sorted(row.step for row in rows.where("ledger is not null").collect()) == [0, 1, 2, 3, 4]
    assert len(rows.inputFiles()) == 2
    assert not os.path.exists(f"{folder}/state/a2") and os.path.exists(f"{folder}/state/a1") and os.path.exists(f"{folder}/state/a4")
