"""Ingestion: broker records -> typed payments, or quarantined rejects.

One pass computes, for every record, either the five parsed payment fields
with the event instant, or the first reject reason that applies:

1. malformed_json - value null, empty, not UTF-8, not one JSON object, amount a
   string other than NaN / Infinity / -Infinity, or a text field (user_id,
   merchant_category, location) or the amount an array, object or boolean;
2. missing_field - user_id, merchant_category, location or amount absent or null;
3. bad_timestamp - timestamp absent, null, not a string or not ISO-8601 as accepted;
4. bad_amount - amount NaN or infinite (bare or quoted), or its absolute value in
   cents not below 10^12;
5. too_long - user_id over 32 characters, or category or location over 128.

Text is kept exactly as decoded (escapes resolved): no trimming, case folding
or Unicode normalisation.  A record redelivered under the same msg_id counts
once; equal payloads under different msg_ids are separate payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions import payload as P
from paysift.operators.common import spread, with_totals

# Columns of an accepted payment.
PAYMENT_COLUMNS = ("tx_id", "user_id", "timestamp", "event_ts", "merchant_category", "amount", "location")
REJECT_COLUMNS = ("tx_id", "kafka_ts", "value", "reject_reason")


def decode_payloads(records: DataFrame) -> DataFrame:
    """One row per distinct msg_id: tx_id and the payload decoded as UTF-8.

    Invalid bytes become U+FFFD; a null value stays null, an empty one is ''.
    """
    return (
        records.select(F.col("msg_id").alias("tx_id"), P.decoded_text(F.col("value")).alias("payload"))
        .dropDuplicates(["tx_id"])
    )


def screen_records(records: DataFrame, barrier: bool = False) -> DataFrame:
    """Every record with its parsed fields and reject_reason (null when accepted).

    Records are not deduplicated here.  Output columns: tx_id, kafka_ts, value,
    the payment columns, and reject_reason.

    barrier: pass the rows through a generator, which filters on reject_reason
    cannot be pushed below; without it (or an aggregate such as deduplication in
    between) Catalyst inlines the whole parse into such a filter.  Streams use it.
    """
    text = P.payload_text(F.col("value"))
    kinds = {name: F.col(f"_k_{name}") for name in P.PAYLOAD_FIELDS}

    # Derived fields are materialised step by step; each is referenced several
    # times below and must not be re-inlined into every output column.
    parsed = spread(records).select(
        F.col("msg_id").alias("tx_id"),
        "kafka_ts",
        "value",
        F.when(F.is_valid_utf8(text), P.parse_pair(text, P.PAYLOAD_TYPE)).alias("_pair"),
    )
    parsed = parsed.select("*", P.parsed_object(text, F.col("_pair")).alias("_v")).drop("_pair")
    parsed = parsed.select("*", *[P.json_kind(F.col(f"_v.{name}")).alias(f"_k_{name}") for name in P.PAYLOAD_FIELDS])
    any_number = F.lit(False)
    for name in P.TEXT_FIELDS:
        any_number = any_number | F.coalesce(P.is_number_kind(kinds[name]), F.lit(False))
    parsed = parsed.select("*", F.when(any_number, P.number_texts(text)).alias("_numbers"))

    parsed = parsed.select(
        "*",
        F.col("_v").isNotNull().alias("_object"),
        F.when(kinds["amount"] == "STRING", F.try_variant_get("_v.amount", "$", "string")).alias("_amount_text"),
        F.when(P.is_number_kind(kinds["amount"]), F.try_variant_get("_v.amount", "$", "double")).alias("_amount"),
        F.when(kinds["timestamp"] == "STRING", F.try_variant_get("_v.timestamp", "$", "string")).alias("_ts_text"),
        *[
            F.when(kinds[name] == "STRING", F.try_variant_get(f"_v.{name}", "$", "string"))
            .when(P.is_number_kind(kinds[name]), F.col(f"_numbers.{name}"))
            .alias(f"_t_{name}")
            for name in P.TEXT_FIELDS
        ],
    ).drop("_v", "_numbers")
    parsed = parsed.select("*", P.parse_event_time(F.col("_ts_text")).alias("_event_ts"))

    def container(kind):
        return kind.isin("BOOLEAN", "ARRAY", "OBJECT")

    bare_text = F.lit(False)
    for name in P.TEXT_FIELDS:
        bare_text = bare_text | (P.is_number_kind(kinds[name]) & F.col(f"_t_{name}").isin(*P.NON_FINITE_TEXTS))
    malformed = (
        ~F.col("_object")
        | ((kinds["amount"] == "STRING") & ~F.col("_amount_text").isin(*P.NON_FINITE_TEXTS))
        | F.coalesce(bare_text, F.lit(False))
        | container(kinds["amount"])
        | container(kinds["user_id"])
        | container(kinds["merchant_category"])
        | container(kinds["location"])
    )
    missing = F.lit(False)
    for name in ("user_id", "merchant_category", "location", "amount"):
        missing = missing | kinds[name].isNull() | (kinds[name] == "VOID")
    bad_amount = (
        (kinds["amount"] == "STRING")
        | P.cents(F.col("_amount")).isNull()
    )
    too_long = (
        (F.char_length("_t_user_id") > C.MAX_USER_ID_CHARS)
        | (F.char_length("_t_merchant_category") > C.MAX_TEXT_CHARS)
        | (F.char_length("_t_location") > C.MAX_TEXT_CHARS)
    )
    reason = (
        F.when(malformed, F.lit(C.MALFORMED_JSON))
        .when(missing, F.lit(C.MISSING_FIELD))
        .when(F.col("_event_ts").isNull(), F.lit(C.BAD_TIMESTAMP))
        .when(bad_amount, F.lit(C.BAD_AMOUNT))
        .when(too_long, F.lit(C.TOO_LONG))
    )
    parsed = parsed.select("*", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    out = [
        F.col("tx_id"),
        F.col("kafka_ts"),
        F.col("value"),
        F.when(ok, F.col("_t_user_id")).alias("user_id"),
        F.when(ok, F.col("_ts_text")).alias("timestamp"),
        F.when(ok, F.col("_event_ts")).alias("event_ts"),
        F.when(ok, F.col("_t_merchant_category")).alias("merchant_category"),
        F.when(ok, F.col("_amount")).alias("amount"),
        F.when(ok, F.col("_t_location")).alias("location"),
        F.col("reject_reason"),
    ]
    if barrier:
        return parsed.select(F.inline(F.array(F.struct(*out))))
    return parsed.select(*out)


def screen_distinct_records(records: DataFrame) -> DataFrame:
    """screen_records with each msg_id once.

    Deduplicating before any filter on reject_reason also keeps Catalyst from
    pushing that filter below the parse and inlining the parse into it.
    """
    return screen_records(records).dropDuplicates(["tx_id"])


def parse_payloads(records: DataFrame, with_kafka_ts: bool = False) -> DataFrame:
    """Accepted payments, one row per msg_id (tx_id)."""
    cols = list(PAYMENT_COLUMNS) + (["kafka_ts"] if with_kafka_ts else [])
    return screen_distinct_records(records).filter(F.col("reject_reason").isNull()).select(*cols)


def rejected_payloads(records: DataFrame) -> DataFrame:
    """Quarantine: one row per rejected msg_id with the raw value and its reason."""
    return (
        screen_distinct_records(records)
        .filter(F.col("reject_reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def payload_field_census(records: DataFrame) -> DataFrame:
    """Which top-level fields JSON-object payloads carry, and how often.

    Counts every distinct record (accepted or not) whose value is UTF-8 text
    holding one JSON object; a field counts whether its value is null or not.
    """
    text = P.payload_text(F.col("value"))
    distinct_records = records.select("msg_id", "value").dropDuplicates(["msg_id"])
    pairs = distinct_records.select("value", F.when(F.is_valid_utf8(text), P.parse_pair(text, "map<string, string>")).alias("_pair"))
    objects = pairs.select(F.array_distinct(F.map_keys(P.parsed_object(text, F.col("_pair")))).alias("_fields")).filter(
        F.col("_fields").isNotNull()
    )
    total = objects.agg(F.count(F.lit(1)).alias("objects"))
    fields = objects.select(F.explode("_fields").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("records"))
    return with_totals(fields, total).select(
        "field", "records", (F.col("records") / F.col("objects")).alias("share")
    )


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Producer retries: identical non-empty payload bytes under two or more msg_ids."""
    distinct_records = records.select("msg_id", "kafka_ts", "value").dropDuplicates(["msg_id"])
    return (
        distinct_records.filter(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("kafka_ts", "msg_id")).alias("_first"),
            F.max("kafka_ts").alias("last_kafka_ts"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "value",
            "copies",
            F.col("_first.msg_id").alias("first_msg_id"),
            F.col("_first.kafka_ts").alias("first_kafka_ts"),
            "last_kafka_ts",
        )
    )
