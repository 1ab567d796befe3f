"""Outputs that replace the last run's, and fraud injection by anchors."""

import os
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from paysift.operators import synthetic
from paysift.plans import ledgers, reports, screening
from paysift.sinks import files


def test_each_run_replaces_the_last(spark, data_root):
    tables_dir, base = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert files.current_path(spark, base, "totals") is None
    rows = {}
    for _ in range(2):
        reports.report_run(spark, tables_dir, base)
        paths = files.current_versions(spark, base)
        now = {name: spark.read.format("json" if name == "totals" else "parquet" if "snapshot" in name else "csv").load(path).count() for name, path in paths.items()}
        assert now["totals"] == 1 and rows in ({}, now)
        rows = now
    reports.totals_json(spark, tables_dir, base)
    after = files.current_versions(spark, base)
    assert after.keys() == paths.keys() and [name for name in after if after[name] != paths[name]] == ["totals"]


def test_backfills_of_two_windows_add_up(spark, data_root):
    tables_dir, base = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = screening.parse_payloads(spark, tables_dir).agg(F.min("event_ts")).first()[0]
    middle = first + timedelta(days=10)
    ledgers.ledger_backfill_merge(spark, tables_dir, first, middle, base)
    merged = ledgers.ledger_backfill_merge(spark, tables_dir, middle, first + timedelta(days=60), base)
    whole = ledgers.ledger_backfill_merge(spark, tables_dir)
    columns = [c for c in merged.columns if c != "id"]
    assert sorted(map(str, merged.select(columns).collect())) == sorted(map(str, whole.select(columns).collect()))


def test_mixed_injection_moves_rows_from_their_anchor(spark, data_root):
    payments = screening.parsed_payments_checkpoint(spark, os.path.join(data_root, "sf0.001"))
    before = sorted(payments.collect(), key=lambda r: (r.event_ts, r.tx_id))
    after = {row.tx_id: row for row in synthetic.inject_mix(payments, share=0.3).collect()}
    anchors, kinds = {}, {"IMPOSSIBLE_TRAVEL": 0, "HIGH_VALUE": 0}
    for row in before:
        now, anchor = after[row.tx_id], anchors.get(row.user_id)
        if now.injected is None:
            assert (now.event_ts, now.amount, now.location) == (row.event_ts, row.amount, row.location)
            anchors[row.user_id] = row
            continue
        kinds[now.injected] += anchor is not None
        if now.injected == "HIGH_VALUE":
            assert 5050 <= now.amount <= 15000 and (now.event_ts, now.location) == (row.event_ts, row.location)
        else:
            assert now.location != anchor.location and now.amount == row.amount
            assert now.event_ts in {max(row.event_ts, anchor.event_ts + timedelta(minutes=k)) for k in range(1, 11)}
    assert len(after) == len(before) and 0.4 < kinds["HIGH_VALUE"] / sum(kinds.values()) < 0.6
