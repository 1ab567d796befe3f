"""Jobs parse the topic once and read their payments as few times as they can."""

import os

import pytest

from paysift.operators import profiles, scoring, stream_model
from paysift.plans import ledgers, screening


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_typed_payments_are_not_parsed_again(spark, tables_dir):
    assert "from_json" not in plan(ledgers.ledger_typing(spark, tables_dir))


def test_velocity_needs_no_join(spark, tables_dir):
    assert "Join" not in plan(profiles.velocity(screening.parse_payloads(spark, tables_dir)))


def test_stays_take_one_pass(spark, tables_dir):
    with_previous = screening.payments_with_previous(spark, tables_dir)
    assert plan(profiles.location_switches_by_user(with_previous)).count("Join") == plan(with_previous).count("Join")


def test_stream_verdicts_take_one_pass(spark, tables_dir):
    payments = screening.parse_payloads(spark, tables_dir).withColumn("kafka_ts", screening.F.col("event_ts"))
    assert "Union" not in plan(stream_model.stream_classify(payments))


def test_training_rows_are_kept_while_fitting(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(scoring.Pipeline, "fit", lambda self, rows: kept.append(rows.is_cached))
    # Feature values made up for the test.
    rows = spark.createDataFrame([(*[1.0] * len(scoring.FEATURES), 1, False)], [*scoring.FEATURES, "label", "held_out"])
    scoring.train(rows)
    assert kept == [True]
