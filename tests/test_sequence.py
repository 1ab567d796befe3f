"""Bucketed per-key sequence operators against a plain per-key computation."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.operators import ingest, rules, sequence
from paysift.sources import tables


@pytest.fixture(scope="module")
def payments(spark, odd_dir):
    return ingest.parse_payloads(tables.tx_messages(spark, odd_dir), with_kafka_ts=True).cache()


@pytest.fixture(scope="module")
def expected(payments):
    pdf = payments.select("tx_id", "user_id", "event_ts", "kafka_ts", "location").toPandas()
    pdf = pdf.sort_values(["user_id", "event_ts", "tx_id"]).reset_index(drop=True)
    g = pdf.groupby("user_id", sort=False)
    pdf["prev_tx_id"] = g["tx_id"].shift(1)
    pdf["seq"] = g.cumcount() + 1
    arrival = pdf.sort_values(["user_id", "kafka_ts", "tx_id"])
    arrival["latest_before"] = arrival.groupby("user_id")["event_ts"].transform(lambda s: s.cummax().shift(1))
    return pdf.set_index("tx_id"), arrival.set_index("tx_id")


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10**9])
def test_previous_row(payments, expected, bucket_seconds):
    got = rules.with_previous_event(payments, bucket_seconds).select("tx_id", "prev_tx_id").toPandas().set_index("tx_id")
    want = expected[0]["prev_tx_id"]
    assert len(got) == len(want)
    assert (got["prev_tx_id"].astype("float").fillna(-1) == want.reindex(got.index).astype("float").fillna(-1)).all()


@pytest.mark.parametrize("rows_per_bucket", [1, 20, 10**9])
def test_previous_row_adaptive_buckets(payments, expected, rows_per_bucket):
    got = rules.with_previous_event(payments, rows_per_bucket=rows_per_bucket)
    assert "_user_bucket" not in got.columns
    got = got.select("tx_id", "prev_tx_id").toPandas().set_index("tx_id")
    want = expected[0]["prev_tx_id"]
    assert (got["prev_tx_id"].astype("float").fillna(-1) == want.reindex(got.index).astype("float").fillna(-1)).all()


def test_hot_key_buckets_split_only_big_keys(payments):
    split, bucket = sequence.split_hot_keys(payments, "user_id", F.unix_micros("event_ts"), rows_per_bucket=100)
    assert bucket is not None
    per_user = split.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct(bucket).alias("b"))
    rows = per_user.collect()
    assert all(r.b == 1 for r in rows if r.n <= 100)
    assert any(r.b > 1 for r in rows if r.n > 100)


def test_no_hot_keys_means_no_buckets(payments):
    _, bucket = sequence.split_hot_keys(payments, "user_id", F.unix_micros("event_ts"), rows_per_bucket=10**9)
    assert bucket is None


@pytest.mark.parametrize("bucket_seconds", [60, 86400, None])
def test_position(payments, expected, bucket_seconds):
    got = rules.user_sequence(payments, bucket_seconds, rows_per_bucket=50).toPandas().set_index("tx_id")
    assert (got["seq"] == expected[0]["seq"].reindex(got.index)).all()
    counts = expected[0].groupby("user_id").size()
    assert (got["user_rows"].values == counts.reindex(got["user_id"]).values).all()


def test_running_max_before(payments, expected):
    got = sequence.running_max_before(
        payments, "user_id", ("kafka_ts", "tx_id"), "event_ts",
        F.floor(F.unix_micros("kafka_ts") / F.lit(60_000_000)), "latest_before",
    ).select("tx_id", "latest_before").toPandas().set_index("tx_id")
    want = expected[1]["latest_before"].reindex(got.index)
    both = pd.DataFrame({"g": got["latest_before"], "w": want})
    assert ((both.g == both.w) | (both.g.isna() & both.w.isna())).all()


def test_hot_key_is_spread(payments):
    # The hot account's rows land in as many window partitions as it has buckets.
    hot = payments.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    rows = payments.filter(F.col("user_id") == hot)
    bucketed = rows.withColumn("_b", rules.event_bucket(3600)).repartition(8, "user_id", "_b")
    used = bucketed.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    assert sum(1 for n in used if n > 0) > 1
