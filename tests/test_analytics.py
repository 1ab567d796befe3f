"""Jobs without reference SQL, against brute-force pandas versions on the odd tables."""

import bisect
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.operators import approx, ingest, profiles, rules, synthetic
from paysift.plans import analytics, screening
from paysift.sources import tables


@pytest.fixture(scope="module")
def classified_pdf(spark, odd_dir):
    cls = screening.classified_payments(spark, odd_dir)
    pdf = cls.select("tx_id", "user_id", "event_ts", "location", "merchant_category", "amount", "fraud_reason").toPandas()
    return pdf.sort_values(["user_id", "event_ts", "tx_id"]).reset_index(drop=True)


@pytest.mark.parametrize("bucket_seconds", [None, 60])
def test_location_switches(spark, odd_dir, classified_pdf, bucket_seconds):
    with_prev = screening.payments_with_previous(spark, odd_dir)
    got = profiles.location_switches_by_user(with_prev, bucket_seconds=bucket_seconds)
    got = got.toPandas().set_index("user_id").sort_index()
    rows = []
    for user, g in classified_pdf.groupby("user_id", sort=True):
        locs = list(g["location"])
        ts = list(g["event_ts"])
        switches = sum(1 for i in range(1, len(locs)) if locs[i] != locs[i - 1])
        fast = sum(1 for i in range(1, len(locs)) if locs[i] != locs[i - 1] and (ts[i] - ts[i - 1]).total_seconds() <= 600)
        longest, run = 1, 1
        for i in range(1, len(locs)):
            run = run + 1 if locs[i] == locs[i - 1] else 1
            longest = max(longest, run)
        rows.append((user, len(locs), switches, fast, longest))
    want = pd.DataFrame(rows, columns=["user_id", "transactions", "switches", "fast_switches", "longest_stay"]).set_index("user_id")
    pd.testing.assert_frame_equal(got.astype("int64"), want.astype("int64"))


@pytest.mark.parametrize("bucket_seconds", [None, 60])
def test_travel_bursts(spark, odd_dir, classified_pdf, bucket_seconds):
    classified = screening.classified_payments(spark, odd_dir)
    got = profiles.travel_bursts(classified, bucket_seconds=bucket_seconds)
    got = got.toPandas().sort_values("first_tx_id").reset_index(drop=True)
    rows = []
    for user, g in classified_pdf.groupby("user_id", sort=True):
        recs = g.to_dict("records")
        i = 0
        while i < len(recs):
            if recs[i]["fraud_reason"] == "IMPOSSIBLE_TRAVEL":
                j = i
                while j + 1 < len(recs) and recs[j + 1]["fraud_reason"] == "IMPOSSIBLE_TRAVEL":
                    j += 1
                anchor = recs[i - 1]
                run = recs[i:j + 1]
                rows.append((user, run[0]["tx_id"], run[-1]["tx_id"], anchor["tx_id"], len(run),
                             len({r["location"] for r in run} | {anchor["location"]})))
                i = j + 1
            else:
                i += 1
    want = pd.DataFrame(rows, columns=["user_id", "first_tx_id", "last_tx_id", "anchor_tx_id", "alerts", "locations"])
    want = want.sort_values("first_tx_id").reset_index(drop=True)
    cols = list(want.columns)
    pd.testing.assert_frame_equal(got[cols].astype({c: "int64" for c in cols[1:]}), want.astype({c: "int64" for c in cols[1:]}))


def test_category_variants(spark, odd_dir):
    payments = ingest.parse_payloads(tables.tx_messages(spark, odd_dir)).select("merchant_category", "location").toPandas()
    want = []
    for field in ("merchant_category", "location"):
        counts = payments[field].value_counts()
        groups = {}
        for text, n in counts.items():
            groups.setdefault(unicodedata.normalize("NFC", text).strip().lower(), []).append((text, n))
        for folded, items in groups.items():
            if len(items) >= 2:
                top = sorted(items, key=lambda t: (-t[1], t[0]))[0][0]
                want.append((field, folded, len(items), sum(n for _, n in items), top))
    got = [tuple(r) for r in analytics.category_variants(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_approximate_aggregates_within_tolerance(spark, sf001):
    payments = screening.parse_payloads(spark, sf001).cache()
    pdf = payments.select("user_id", "event_ts", "merchant_category", "amount").toPandas()
    pdf["day"] = pd.to_datetime(pdf["event_ts"], utc=True).dt.date
    exact_users = pdf.groupby("day")["user_id"].nunique()
    for r in approx.approx_distinct_users_daily(payments).collect():
        assert abs(r.users_estimate - exact_users[r.day]) <= 0.05 * exact_users[r.day]
    for r in approx.approx_amount_quantiles(payments).collect():
        values = sorted(pdf.loc[pdf.merchant_category == r.merchant_category, "amount"])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    counts = pdf["user_id"].value_counts()
    heavy = {r.user_id: r.rows_estimate for r in approx.approx_heavy_users(payments).collect()}
    n = len(pdf)
    assert set(counts[counts >= 0.01 * n].index) <= set(heavy)
    assert all(counts[u] >= 0.005 * n and abs(est - counts[u]) <= 0.01 * counts[u] for u, est in heavy.items())


def test_injection_is_partition_independent_and_caught(spark, sf001):
    payments = screening.parse_payloads(spark, sf001)
    one = synthetic.inject_high_value(payments.repartition(1)).orderBy("tx_id").collect()
    many = synthetic.inject_high_value(payments.repartition(7, "user_id")).orderBy("tx_id").collect()
    assert one == many
    injected = synthetic.inject_high_value(payments)
    verdicts = analytics.classify_injected(injected).filter(F.col("injected").isNotNull())
    assert verdicts.filter(F.col("fraud_reason").isNull()).count() == 0
    travel_a = synthetic.inject_travel(payments.repartition(3)).orderBy("tx_id").collect()
    travel_b = synthetic.inject_travel(payments.repartition(5, "tx_id")).orderBy("tx_id").collect()
    assert travel_a == travel_b
    moved = [r for r in travel_a if r.injected == "IMPOSSIBLE_TRAVEL"]
    assert moved and all(r.location in synthetic.TRAVEL_COUNTRIES for r in moved)


def test_backtest_default_set_matches_classification(spark, sf001):
    default = [r for r in analytics.rule_backtest(spark, sf001).collect() if r.rule_set_id == 1][0]
    cls = screening.classified_payments(spark, sf001)
    counts = {r.fraud_reason: r["count"] for r in cls.groupBy("fraud_reason").count().collect()}
    assert default.high_value_alerts == counts.get("HIGH_VALUE", 0)
    assert default.travel_alerts == counts.get("IMPOSSIBLE_TRAVEL", 0)
    assert default.validated == counts.get(None, 0)
    changes = analytics.rule_backtest_changes(spark, sf001)
    assert changes.filter(F.col("rule_set_id") == 1).count() == 0


def test_fraud_score_beats_rules_on_held_out_rows(spark, sf001, out_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from paysift.plans import modeling

    scores = modeling.fraud_score_model(spark, sf001, out_dir=out_dir)
    verdicts = screening.classify_transactions(spark, sf001).select("tx_id", F.col("is_fraud").cast("double").alias("rule"))
    held = scores.join(verdicts, "tx_id").filter(F.col("held_out") & F.col("label").isNotNull())
    held = held.withColumn("label", F.col("label").cast("double"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    model_auc = evaluator.setRawPredictionCol("score").evaluate(held)
    rule_auc = evaluator.setRawPredictionCol("rule").evaluate(held)
    assert model_auc >= rule_auc - 0.02
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_generator_is_partition_independent_with_expected_shares(spark):
    from datetime import datetime, timezone

    start = datetime(2026, 5, 10, tzinfo=timezone.utc)
    a = synthetic.baseline_transactions(spark, 20000, start, num_partitions=1).orderBy("tx_id").collect()
    b = synthetic.baseline_transactions(spark, 20000, start, num_partitions=7).orderBy("tx_id").collect()
    assert a == b
    users = {r.user_id for r in a}
    assert users <= {f"U{i}" for i in range(1001, 1201)} and len(users) > 150
    amounts = [r.amount for r in a]
    assert min(amounts) >= 1.0 and 170 < sum(amounts) / len(amounts) < 200
    mixed = synthetic.inject_mix(synthetic.baseline_transactions(spark, 100000, start)).groupBy("injected").count()
    shares = {r.injected: r["count"] / 100000 for r in mixed.collect()}
    assert abs(shares.get("HIGH_VALUE", 0) + shares.get("IMPOSSIBLE_TRAVEL", 0) - 0.08) < 0.005


@pytest.mark.parametrize("rows_per_bucket", [10**9, 25])
def test_velocity_counts(spark, odd_dir, rows_per_bucket):
    payments = screening.parsed_payments_checkpoint(spark, odd_dir)
    got = profiles.velocity(payments, 600, rows_per_bucket).select("tx_id", "in_window").toPandas().set_index("tx_id")
    pdf = payments.select("tx_id", "user_id", "event_ts").toPandas()
    pdf["us"] = pd.to_datetime(pdf["event_ts"], utc=True).astype("int64") // 1000
    want = {}
    for _, g in pdf.groupby("user_id"):
        us = sorted(g["us"])
        for tx, t in zip(g["tx_id"], g["us"]):
            want[tx] = bisect.bisect_right(us, t) - bisect.bisect_left(us, t - 600_000_000)
    assert len(got) == len(want)
    assert all(got.loc[tx, "in_window"] == n for tx, n in want.items())
