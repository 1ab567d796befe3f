"""Parsing and validation of broker records."""

import json
import math
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import record, records_df
from paysift.operators import ingest
from paysift.sources import tables

# A payment payload made up for the test; the cases below change one thing each,
# including deliberately corrupted payloads.
SAMPLE = {
    "user_id": "U1001",
    "timestamp": "2026-05-10T10:00:00+00:00",
    "merchant_category": "electronics",
    "amount": 123.45,
    "location": "Sri Lanka",
}


def with_change(**change):
    body = dict(SAMPLE)
    for k, v in change.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return body


# (payload, expected reject reason or None)
CASES = [
    (SAMPLE, None),
    (with_change(extra="field"), None),
    (with_change(timestamp="2026-05-10T15:30:00.123456+05:30"), None),
    (with_change(timestamp="2026-05-10T10:00:00"), None),
    (with_change(user_id=7), None),
    (with_change(amount=5000.004), None),
    ('{bad', "malformed_json"),
    ("", "malformed_json"),
    ("[]", "malformed_json"),
    ("null", "malformed_json"),
    (b'{"user_id": "\xff\xfe"}', "malformed_json"),
    (None, "malformed_json"),
    (with_change(amount="12.5"), "malformed_json"),
    (with_change(location=["a"]), "malformed_json"),
    (with_change(user_id=True), "malformed_json"),
    (with_change(timestamp=...), "bad_timestamp"),
    (with_change(timestamp="nope"), "bad_timestamp"),
    (with_change(timestamp=1772750722), "bad_timestamp"),
    (with_change(timestamp="03/02/2026 10:00"), "bad_timestamp"),
    (with_change(timestamp="2026-02-30T10:00:00Z"), "bad_timestamp"),
    (with_change(location=...), "missing_field"),
    (with_change(merchant_category=None), "missing_field"),
    (with_change(user_id=...), "missing_field"),
    (with_change(amount=None), "missing_field"),
    (with_change(amount="NaN"), "bad_amount"),
    (json.dumps(SAMPLE).replace("123.45", "NaN"), "bad_amount"),
    (json.dumps(SAMPLE).replace("123.45", "-Infinity"), "bad_amount"),
    (with_change(amount=1e12), "bad_amount"),
    (with_change(amount=999999999999.995), "bad_amount"),
    (with_change(user_id="U" * 33), "too_long"),
    (with_change(location="L" * 129), "too_long"),
    (with_change(location="L" * 128), None),
    (json.dumps(SAMPLE) + '{"b": 2}', "malformed_json"),
    (json.dumps(SAMPLE) + " garbage }", "malformed_json"),
    (json.dumps(SAMPLE) + "] garbage }", "malformed_json"),
    (json.dumps(SAMPLE) + "," + json.dumps(SAMPLE), "malformed_json"),
    (json.dumps(SAMPLE) + " \n", None),
    (json.dumps(SAMPLE).replace('"', "'"), "malformed_json"),
    (json.dumps(SAMPLE).replace('"amount": 123.45', '"amount": 1.0, "amount": 2.5'), None),
    (json.dumps(with_change(note="a: NaN, b")).replace("123.45", "NaN"), "bad_amount"),
    (json.dumps(SAMPLE).replace('"U1001"', "NaN"), "malformed_json"),
    (with_change(timestamp="2026-05-10T10:00:00Z\n"), "bad_timestamp"),
]


def test_reject_reasons(spark):
    rows = [record(i, payload) for i, (payload, _) in enumerate(CASES)]
    got = {r.tx_id: r.reject_reason for r in ingest.screen_distinct_records(records_df(spark, rows)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_parsed_values(spark):
    rows = [record(i, payload) for i, (payload, _) in enumerate(CASES[:6])]
    got = {r.tx_id: r for r in ingest.parse_payloads(records_df(spark, rows)).collect()}
    assert got[2].event_ts.astimezone(timezone.utc) == datetime(2026, 5, 10, 10, 0, 0, 123456, tzinfo=timezone.utc)
    assert got[2].timestamp == "2026-05-10T15:30:00.123456+05:30"
    assert got[3].event_ts.astimezone(timezone.utc) == datetime(2026, 5, 10, 10, 0, tzinfo=timezone.utc)
    assert got[4].user_id == "7"
    assert got[5].amount == 5000.004


def test_redelivered_record_counts_once(spark):
    # The same record delivered twice, and a producer retry under a new id.
    rows = [record(1, SAMPLE), record(1, SAMPLE), record(2, SAMPLE)]
    assert ingest.parse_payloads(records_df(spark, rows)).count() == 2
    retries = ingest.repeated_payloads(records_df(spark, rows)).collect()
    assert [(r.copies, r.first_msg_id) for r in retries] == [(2, 1)]


_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def brute_force_reason(value):
    """The validation rules written out in plain Python, record by record."""
    if value is None or len(value) == 0:
        return "malformed_json"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    amount = obj.get("amount")
    if isinstance(amount, str) and amount not in ("NaN", "Infinity", "-Infinity"):
        return "malformed_json"
    for k in ("amount", "user_id", "merchant_category", "location"):
        if isinstance(obj.get(k), (bool, list, dict)):
            return "malformed_json"
    for k in ("user_id", "merchant_category", "location", "amount"):
        if obj.get(k) is None:
            return "missing_field"
    ts = obj.get("timestamp")
    if not isinstance(ts, str) or not _TS.match(ts):
        return "bad_timestamp"
    try:
        datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return "bad_timestamp"
    if isinstance(amount, str) or math.isnan(amount) or math.isinf(amount):
        return "bad_amount"
    if abs(Decimal(repr(float(amount))).quantize(Decimal("0.01"), ROUND_HALF_UP)) >= 10**12:
        return "bad_amount"
    text = {k: obj[k] if isinstance(obj[k], str) else json.dumps(obj[k]) for k in ("user_id", "merchant_category", "location")}
    if len(text["user_id"]) > 32 or len(text["merchant_category"]) > 128 or len(text["location"]) > 128:
        return "too_long"
    return None


def test_odd_table_matches_brute_force(spark, odd_dir):
    recs = tables.tx_messages(spark, odd_dir)
    expected = {r.msg_id: brute_force_reason(r.value) for r in recs.select("msg_id", "value").collect()}
    got = {r.tx_id: r.reject_reason for r in ingest.screen_distinct_records(recs).select("tx_id", "reject_reason").collect()}
    assert got == expected
    accepted = ingest.parse_payloads(recs).count()
    rejected = ingest.rejected_payloads(recs).count()
    assert accepted + rejected == recs.select("msg_id").distinct().count()


@pytest.mark.parametrize(
    "raw,expected",
    [
        (b"A\xff\xfeB", "A\ufffd\ufffdB"),
        # Deliberately cut and overlong characters, made up for the test: each byte counts.
        ("é€😀".encode() + b"\xe2\x82A\xf0\x9f\x98", "é€😀\ufffd\ufffdA\ufffd\ufffd\ufffd"),
        (b"\xc0\xaf$1\\", "\ufffd\ufffd$1\\"),
        (b"", ""),
        (None, None),
    ],
)
def test_decode_replaces_invalid_bytes(spark, raw, expected):
    got = ingest.decode_payloads(records_df(spark, [record(1, raw if raw is not None else None)])).first().payload
    assert got == expected


def test_published_messages_parse_back_unchanged(spark, odd_dir):
    from pyspark.sql import functions as F

    from paysift.sinks import topic

    payments = ingest.parse_payloads(tables.tx_messages(spark, odd_dir))
    # Messages travel through the topic, so the test materialises them first.
    messages = topic.encode_messages(payments).checkpoint(eager=True)
    as_records = messages.select(
        F.col("tx_id").alias("msg_id"), F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.col("tx_id").alias("kafka_offset"), F.current_timestamp().alias("kafka_ts"), "key", "value",
    )
    back = ingest.parse_payloads(as_records).select("tx_id", "user_id", "event_ts", "merchant_category", "amount", "location")
    original = payments.select("tx_id", "user_id", "event_ts", "merchant_category", "amount", "location")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    keyed = messages.join(payments.select("tx_id", "user_id"), "tx_id")
    assert keyed.filter(F.col("key") != F.encode("user_id", "UTF-8")).count() == 0


def test_repeated_field_counts_once_and_its_last_value_holds(spark):
    # A payload with repeated fields, made up for the test.
    payload = '{"user_id": "U1", "timestamp": "2026-05-10T10:00:00Z", "merchant_category": "x", ' \
              '"amount": 1.0, "amount": 2.5, "location": "Peru", "extra": {"a": 1, "a": 2}}'
    records = records_df(spark, [record(1, payload), record(2, "{}"), record(3, "{} {}"), record(4, "[]"), record(1, payload)])
    row = ingest.parse_payloads(records).first()
    assert row.amount == 2.5
    census = {r.field: (r.records, r.share) for r in ingest.payload_field_census(records).collect()}
    assert census == {name: (1, 0.5) for name in ("user_id", "timestamp", "merchant_category", "amount", "location", "extra")}


@pytest.mark.parametrize("number", ["12.50", "12.0", "1e5", "-0", "123456789012345678901234567890"])
def test_number_as_text_stays_as_written(spark, number):
    # Numbers inside a string, made up for the test, must not be taken for the field's.
    payload = json.dumps(with_change(note='"user_id": 7, \\" 8', location="Area 51")).replace('"U1001"', number)
    row = ingest.parse_payloads(records_df(spark, [record(1, payload)])).first()
    assert (row.user_id, row.location, row.amount) == (number, "Area 51", 123.45)
