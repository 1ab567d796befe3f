"""Rule boundaries of the screening classifier, and the reports built on them."""

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import payment, records_df
from paysift.operators import ingest, ledger, reports, rules

# Payments made up for the test: (tx_id, user, time, category, amount, location, expected verdict).
CASES = [
    (1, "U1001", "10:00:00", "grocery", 100.00, "Germany", None),  # no predecessor
    (2, "U1001", "10:10:00", "travel", 50.00, "Japan", "IMPOSSIBLE_TRAVEL"),  # exactly 600 s counts
    (3, "U1001", "10:20:00.000001", "fuel", 20.00, "India", None),  # one microsecond more does not
    (4, "U1002", "10:00:00", "electronics", 5000.00, "Canada", None),  # threshold is strict
    (5, "U1002", "10:01:00", "electronics", 5000.01, "Canada", "HIGH_VALUE"),
    (6, "U1002", "10:02:00", "travel", 9000.00, "India", "IMPOSSIBLE_TRAVEL"),  # travel overrides
    (7, "U1002", "10:03:00", "gaming", 10.00, "Canada", "IMPOSSIBLE_TRAVEL"),  # flagged row is a predecessor
    (8, "U1003", "10:00:00", "fashion", 30.00, "Germany", None),  # first of a tie
    (9, "U1003", "10:00:00", "fashion", 40.00, "Singapore", "IMPOSSIBLE_TRAVEL"),  # zero gap counts
    (10, "U1003", "10:05:00", "grocery", 60.00, "Singapore", None),  # only the previous row matters
    (11, "U1004", "10:00:00", "utilities", -25.00, "India", None),  # negative amounts pass
    (12, "U1004", "10:01:00", "utilities", 15.50, "india", "IMPOSSIBLE_TRAVEL"),  # case-sensitive
]


def classified(spark, bucket_seconds=3600):
    recs = records_df(spark, [payment(*c[:6]) for c in CASES])
    accepted = ingest.parse_payloads(recs)
    return rules.classify(rules.with_previous_event(accepted, bucket_seconds))


def test_rule_boundaries(spark):
    got = {r.tx_id: r.fraud_reason for r in classified(spark).collect()}
    assert got == {c[0]: c[6] for c in CASES}


def test_rule_boundaries_with_tiny_buckets(spark):
    # One-second buckets force every predecessor to be carried across buckets.
    got = {r.tx_id: r.fraud_reason for r in classified(spark, bucket_seconds=1).collect()}
    assert got == {c[0]: c[6] for c in CASES}


def test_branches_split_exactly(spark):
    cls = classified(spark)
    alerts = rules.fraud_alerts(cls)
    valid = rules.validated_transactions(cls)
    assert alerts.count() + valid.count() == cls.count()
    assert alerts.join(valid, "tx_id").count() == 0
    total = cls.agg(F.sum("amount")).first()[0]
    split = alerts.agg(F.sum("amount")).first()[0] + valid.agg(F.sum("amount")).first()[0]
    assert abs(total - split) < 1e-9


def test_reconciliation_and_categories(spark):
    routed = ledger.route(classified(spark))
    alerts = routed.filter(F.col("ledger") == "fraud_alerts")
    valid = routed.filter(F.col("ledger") == "validated_transactions")
    row = reports.reconciliation(valid, alerts).first()
    assert row.total_ingress_amount == Decimal("19300.51")
    assert row.validated_amount == Decimal("5185.00")
    assert row.fraud_amount == Decimal("14115.51")
    ranked = [(r.rank, r.merchant_category, r.fraud_attempts) for r in reports.fraud_by_category(alerts).orderBy("rank").collect()]
    assert ranked == [(1, "travel", 2), (2, "electronics", 1), (3, "fashion", 1), (4, "gaming", 1), (5, "utilities", 1)]


def test_empty_ledgers_give_one_zero_row(spark):
    empty = spark.createDataFrame([], "amount decimal(14,2), merchant_category string")
    empty_alerts = spark.createDataFrame([], "amount decimal(14,2), merchant_category string, fraud_reason string")
    row = reports.reconciliation(empty, empty_alerts).collect()
    assert len(row) == 1
    assert row[0].total_ingress_amount == 0 and row[0].validated_amount == 0 and row[0].fraud_amount == 0
    assert reports.fraud_by_category(empty_alerts).count() == 0


def test_classifier_plan_has_no_python(spark):
    plan = classified(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
