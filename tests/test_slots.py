"""Screening by arrival slots: verdicts follow the slots, not the cut into micro-batches, and survive a kill."""

import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from test_stream_replay import micros, replay

from paysift.plans import screening
from paysift.sources import streams
from paysift.streaming import journal, slots


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def payments(spark, tables_dir):
    rows = screening.parsed_payments_checkpoint(spark, tables_dir, with_kafka_ts=True).collect()
    return [dict(tx_id=r.tx_id, user_id=r.user_id, ev=micros(r.event_ts), arrival=micros(r.kafka_ts),
                 location=r.location, amount=r.amount, category=r.merchant_category) for r in rows]


def cut(tables_dir, shares):
    """The topic in order of arrival, cut after these shares of its records, wherever that is in a slot."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(tables_dir, "tx_messages.parquet")).sort_by("kafka_ts")
    ends = [0, *(int(share * len(table)) for share in shares), len(table)]
    os.makedirs(f"{folder}/in")
    for k, (start, end) in enumerate(zip(ends, ends[1:])):
        path = f"{folder}/in/{k}.parquet"
        pq.write_table(table.slice(start, end - start), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return folder


def run(spark, folder, event_order=False):
    records = streams.parquet_records(spark, f"{folder}/in", max_files_per_trigger=1)
    slots.start(records, f"{folder}/out", event_order=event_order, available_now=True).awaitTermination(600)


def outcome(spark, folder):
    ledgers = {r.id: r.fraud_reason for r in slots.read_ledgers(spark, folder).collect()}
    return ledgers, {r.id for r in slots.read_outcomes(spark, folder, slots.LATE).collect()}


@pytest.mark.parametrize("shares, killed", [((), False), ((0.31,), False), ((0.2, 0.21, 0.77), True)])
def test_any_cut_gives_the_replayed_verdicts(spark, tables_dir, payments, monkeypatch, shares, killed):
    folder = cut(tables_dir, shares)
    if killed:
        commit = journal.Journal.commit

        def failing(self, batch_id, *rest):
            if batch_id == 2:
                raise RuntimeError("killed before the step was logged")
            commit(self, batch_id, *rest)

        monkeypatch.setattr(journal.Journal, "commit", failing)
        with pytest.raises(Exception, match="killed"):
            run(spark, folder)
        monkeypatch.setattr(journal.Journal, "commit", commit)
    run(spark, folder)
    slots.SlotScreening(spark, f"{folder}/out").finish()
    verdicts, late, *_ = replay(payments)
    assert outcome(spark, f"{folder}/out") == (verdicts, late)

    rejected = {r.id for r in slots.read_outcomes(spark, f"{folder}/out", slots.QUARANTINE).collect()}
    assert rejected == {r.tx_id for r in screening.rejected_payloads(spark, tables_dir).select("tx_id").collect()}
    totals = slots.running_totals(spark, f"{folder}/out").first()
    alerts = {tx for tx, reason in verdicts.items() if reason}
    assert (totals.alert_rows, totals.validated_rows) == (len(alerts), len(verdicts) - len(alerts))
    written = slots.read_ledgers(spark, f"{folder}/out").collect()
    assert totals.total_ingress_amount == sum((r.amount for r in written), Decimal(0))
    by_category = {}
    for row in payments:
        if row["tx_id"] in alerts:
            by_category[row["category"]] = by_category.get(row["category"], 0) + 1
    ranked = sorted(by_category.items(), key=lambda item: (-item[1], item[0].encode()))
    got = sorted(slots.fraud_by_category(spark, f"{folder}/out").collect())
    assert got == [(k + 1, *item) for k, item in enumerate(ranked)]


def test_event_order_ignores_the_order_of_arrival(spark, tables_dir, payments):
    folder = cut(tables_dir, (0.43,))
    run(spark, folder, event_order=True)
    slots.SlotScreening(spark, f"{folder}/out", event_order=True).finish()
    in_slots, late, *_ = replay(payments)
    want, before = {}, {}
    for row in sorted((r for r in payments if r["tx_id"] not in late), key=lambda r: (r["ev"], r["tx_id"])):
        other = before.get(row["user_id"])
        travel = other is not None and other["location"] != row["location"] and row["ev"] - other["ev"] <= 600_000_000
        want[row["tx_id"]] = "IMPOSSIBLE_TRAVEL" if travel else "HIGH_VALUE" if row["amount"] > 5000 else None
        before[row["user_id"]] = row
    assert outcome(spark, f"{folder}/out") == (want, late)
    assert want.keys() == in_slots.keys()
