"""The audit of what became of each record, and alerts published by the live stream."""

import json
import os

from pyspark.sql import functions as F

from paysift.operators import audit, ingest, stream_model
from paysift.plans import live, screening
from paysift.sources import tables


def test_audit_and_alerts_follow_the_stream(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    records = tables.tx_messages(spark, tables_dir)
    model = stream_model.stream_classify(ingest.parse_payloads(records, with_kafka_ts=True)).cache()

    rows = live.ingress_audit(spark, tables_dir, parts=1).collect()
    came = records.toPandas()
    for row in rows:
        mine = came[(came.topic == row.topic) & (came.kafka_partition == row.kafka_partition)]
        offsets = set(mine.kafka_offset)
        assert (row.records, row.redelivered) == (len(offsets), len(mine) - len(offsets))
        assert row.missing_offsets == max(offsets) - min(offsets) + 1 - len(offsets)
        assert row.rejected + row.late + row.alerts + row.validated == row.records
        assert row.lost_amount == row.ingress_amount - row.ledger_amount
    late = model.where("late").agg(F.count("*"), F.sum(F.round(F.col("amount").cast("decimal(20,6)"), 2))).first()
    assert (sum(row.late for row in rows), sum(row.lost_amount for row in rows)) == (late[0], late[1])

    topic = {row.tx_id: row for row in live.publish_fraud_alerts(spark, tables_dir, parts=1).collect()}
    alerts = model.where("not late and is_fraud").collect()
    assert len(topic) == len(alerts) > 0
    for row in alerts:
        sent = topic[row.tx_id]
        assert bytes(sent.key).decode() == row.user_id
        assert tuple(sent)[2:] == (row.user_id, row.event_ts, row.amount, row.merchant_category, row.location, row.fraud_reason)


def test_losses_and_doubles_are_reported(spark, data_root):
    # A loss and a double, planted for the test.
    records = tables.tx_messages(spark, os.path.join(data_root, "sf0.001"))
    ids = sorted(row.msg_id for row in records.select("msg_id").distinct().collect())
    outcomes = spark.createDataFrame([(k,) for k in [*ids[:7], *ids[8:], ids[20]]], "id long")
    assert sorted(map(tuple, audit.unaccounted(records, outcomes).collect())) == [(ids[7], 0), (ids[20], 2)]


def test_published_payments_parse_back(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    sent = {row.tx_id: json.loads(bytes(row.value)) for row in screening.publish_transactions(spark, tables_dir).collect()}
    parsed = screening.parse_payloads(spark, tables_dir).collect()
    assert {row.tx_id: (row.amount, row.location) for row in parsed} == {tx: (body["amount"], body["location"]) for tx, body in sent.items()}
