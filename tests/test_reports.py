"""File reports, snapshots and ledger maintenance jobs."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from paysift.operators import ledger
from paysift.plans import ledgers, reports, screening
from paysift.sinks import files
from paysift.sources import tables

AS_OF = datetime(2026, 3, 31, 6, 0, tzinfo=timezone.utc)


def test_totals_json_and_csv_round_trip(spark, sf001, out_dir):
    expected = reports.reconciliation(spark, sf001, AS_OF).first()
    assert expected.generated_at_utc == "2026-03-31T06:00:00"
    assert reports.totals_json(spark, sf001, out_dir, AS_OF).first() == expected
    assert reports.reconciliation_csv(spark, sf001, out_dir, AS_OF).first() == expected
    run = reports.report_run(spark, sf001, out_dir, AS_OF).first()
    assert run == expected
    # Report runs keep earlier runs and add a new folder.
    assert len(os.listdir(os.path.join(out_dir, "totals"))) == 2


def test_category_csv_is_ranked_with_header(spark, sf001, out_dir):
    back = reports.category_csv(spark, sf001, out_dir).orderBy("line").collect()
    ranked = reports.fraud_by_category(spark, sf001).orderBy("rank").collect()
    assert [(r.line, r.merchant_category, r.fraud_attempts) for r in back] == [tuple(r) for r in ranked]
    (folder,) = os.listdir(os.path.join(out_dir, "fraud_by_merchant_category"))
    (csv,) = [f for f in os.listdir(os.path.join(out_dir, "fraud_by_merchant_category", folder)) if f.endswith(".csv")]
    with open(os.path.join(out_dir, "fraud_by_merchant_category", folder, csv), encoding="utf-8") as fh:
        assert fh.readline().strip() == "merchant_category,fraud_attempts"


def test_csv_keeps_awkward_text(spark, out_dir):
    # Category texts with commas, quotes, spaces and a line break, made up for the test.
    odd = ["a,b", 'say "hi"', " padded ", "two\nlines", "Dining"]
    df = spark.createDataFrame([(i + 1, t, 10 - i) for i, t in enumerate(odd)], "rank long, merchant_category string, fraud_attempts long")
    path = reports.write_category_report(df, out_dir, files.new_run_id())
    back = reports.read_category_report(spark, path).orderBy("line").collect()
    assert [r.merchant_category for r in back] == odd


def test_snapshot_round_trip_and_missing_location(spark, sf001, out_dir):
    snap = reports.validated_snapshot(spark, sf001, out_dir)
    source = tables.validated_ledger(spark, sf001).select(*reports.SNAPSHOT_SCHEMA.fieldNames())
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, source.collect()))
    missing = files.read_parquet(spark, os.path.join(out_dir, "does-not-exist"), reports.SNAPSHOT_SCHEMA)
    assert missing.count() == 0 and missing.columns == reports.SNAPSHOT_SCHEMA.fieldNames()


def test_incremental_extract_high_water(spark, sf001, out_dir):
    state = os.path.join(out_dir, "state")
    ids = sorted(r.id for r in tables.validated_ledger(spark, sf001).select("id").collect())
    first = reports.validated_incremental_extract(spark, sf001, last_id=ids[len(ids) // 2], state_dir=state)
    assert first.count() == len(ids) - len(ids) // 2 - 1
    assert reports.read_high_water(spark, state) == ids[-1]
    again = reports.validated_incremental_extract(spark, sf001, state_dir=state)
    assert again.count() == 0
    assert reports.read_high_water(spark, state) == ids[-1]


def test_daily_reconciliation_sums_to_totals(spark, sf001):
    daily = reports.daily_reconciliation(spark, sf001).agg(
        F.sum("validated_amount"), F.sum("fraud_amount"), F.sum("total_ingress_amount")
    ).first()
    total = reports.reconciliation(spark, sf001, AS_OF).first()
    assert (daily[0], daily[1], daily[2]) == (total.validated_amount, total.fraud_amount, total.total_ingress_amount)


def test_backfill_merge_is_idempotent(spark, sf001, out_dir):
    start = datetime(2026, 3, 10, tzinfo=timezone.utc)
    end = datetime(2026, 3, 20, tzinfo=timezone.utc)
    existing = ledgers.existing_ledger_rows(spark, sf001)
    routed, _ = ledgers.screened_outcomes(tables.tx_messages(spark, sf001), checkpoint=False)
    once = ledger.backfill_merge(existing, routed, start, end).cache()
    twice = ledger.backfill_merge(once, routed, start, end)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    inside = once.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    fresh = routed.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    assert inside.count() == fresh.count()
    outside = existing.filter((F.col("timestamp") < start) | (F.col("timestamp") >= end))
    assert once.count() == outside.count() + fresh.count()
    assert once.groupBy("ledger", "id").count().filter("count > 1").count() == 0


def test_batch_screening_rerun_replaces_its_output(spark, sf001, out_dir):
    first = ledgers.batch_screening(spark, sf001, out_dir, run_id="r1", as_of=AS_OF)
    n = first.count()
    again = ledgers.batch_screening(spark, sf001, out_dir, run_id="r1", as_of=AS_OF)
    assert again.count() == n
    assert n == screening.parse_payloads(spark, sf001).count()
    assert len(os.listdir(os.path.join(out_dir, "batch_screening", "run_id=r1"))) >= 2
    rejected = ledgers.read_batch_screening(spark, out_dir, "r1", table="quarantine")
    assert rejected.count() == screening.rejected_payloads(spark, sf001).count()
