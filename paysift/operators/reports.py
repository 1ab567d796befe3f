"""Reconciliation and fraud reports over the two ledgers.

All sums over ledger amounts are exact DECIMAL sums (never floats) and an
empty ledger contributes 0, so a reconciliation row always exists.  Totals
over both ledgers are one aggregate over the tagged union of the two, i.e. a
single pass with map-side partial aggregation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.timeutil import iso_utc_text, run_instant, utc_day
from paysift.operators.common import exact_sum

RECONCILIATION_COLUMNS = ("generated_at_utc", "total_ingress_amount", "validated_amount", "fraud_amount")


def tagged_ledgers(validated: DataFrame, alerts: DataFrame, columns: tuple[str, ...] = ("amount",)) -> DataFrame:
    """Rows of both ledgers with a `ledger` column; fraud_reason is null for validated rows."""
    v = validated.select(
        F.lit(C.VALIDATED_LEDGER).alias("ledger"),
        *columns,
        *([F.lit(None).cast("string").alias("fraud_reason")] if "fraud_reason" not in columns else []),
    )
    a = alerts.select(
        F.lit(C.ALERT_LEDGER).alias("ledger"),
        *columns,
        *([F.col("fraud_reason")] if "fraud_reason" not in columns else []),
    )
    return v.unionByName(a)


def _in(ledger: str, col: str):
    return F.when(F.col("ledger") == ledger, F.col(col))


def reconciliation(validated: DataFrame, alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row: validated_amount, fraud_amount and their sum as total_ingress_amount."""
    stamp = iso_utc_text(run_instant(as_of))
    both = tagged_ledgers(validated, alerts)
    sums = both.agg(
        exact_sum(_in(C.VALIDATED_LEDGER, "amount")).alias("validated_amount"),
        exact_sum(_in(C.ALERT_LEDGER, "amount")).alias("fraud_amount"),
    )
    return sums.select(
        F.lit(stamp).alias("generated_at_utc"),
        (F.col("validated_amount") + F.col("fraud_amount")).cast("decimal(38,2)").alias("total_ingress_amount"),
        "validated_amount",
        "fraud_amount",
    )


def ledger_total(ledger: DataFrame, name: str) -> DataFrame:
    """One row: the exact sum of a ledger's amounts, 0 when empty."""
    return ledger.agg(exact_sum("amount").alias(name))


def fraud_by_category(alerts: DataFrame) -> DataFrame:
    """Alert rows per exact category text, ranked most first, ties by category.

    The ranking window runs over the aggregated table (one row per category),
    never over the ledger rows.
    """
    counts = alerts.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("fraud_attempts"))
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_attempts"), F.asc("merchant_category")))
    return counts.select(rank.cast("long").alias("rank"), "merchant_category", "fraud_attempts")


def ledger_counts(validated: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows, distinct users and insert-time range per ledger; both ledgers always present."""
    both = tagged_ledgers(validated, alerts, ("user_id", "created_at"))
    stats = both.groupBy("ledger").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    names = both.sparkSession.createDataFrame(
        [(C.VALIDATED_LEDGER,), (C.ALERT_LEDGER,)], "ledger string"
    )
    # stats holds at most one row per ledger.
    return names.join(F.broadcast(stats), "ledger", "left").select(
        "ledger",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        "first_created_at",
        "last_created_at",
    )


def daily_reconciliation(validated: DataFrame, alerts: DataFrame) -> DataFrame:
    """Reconciliation totals per UTC day of the ledgers' event timestamps."""
    both = tagged_ledgers(validated, alerts, ("timestamp", "amount"))
    return (
        both.groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(
            F.count(_in(C.VALIDATED_LEDGER, "amount")).alias("validated_rows"),
            F.count(_in(C.ALERT_LEDGER, "amount")).alias("alert_rows"),
            exact_sum(_in(C.VALIDATED_LEDGER, "amount")).alias("validated_amount"),
            exact_sum(_in(C.ALERT_LEDGER, "amount")).alias("fraud_amount"),
        )
        .withColumn(
            "total_ingress_amount", (F.col("validated_amount") + F.col("fraud_amount")).cast("decimal(38,2)")
        )
    )


_BUSINESS = ("user_id", "timestamp", "amount", "merchant_category", "location")


def ledger_duplicates(validated: DataFrame, alerts: DataFrame) -> DataFrame:
    """Groups of ledger rows equal in every business column (ids and insert times
    ignored), with the amount the extra copies overstate."""
    both = tagged_ledgers(validated, alerts, ("id",) + _BUSINESS)
    keys = ["ledger", *_BUSINESS, "fraud_reason"]
    groups = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    return groups.filter(F.col("copies") >= 2).select(
        "ledger",
        "first_id",
        *_BUSINESS,
        "fraud_reason",
        "copies",
        (F.col("amount") * (F.col("copies") - 1)).cast("decimal(38,2)").alias("extra_amount"),
    )


def ledger_constraint_violations(validated: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every (ledger row, violated rule) against the ledger table constraints."""
    cols = ("id", "user_id", "timestamp", "amount", "merchant_category", "location", "created_at")
    v = validated.select(F.lit(C.VALIDATED_LEDGER).alias("ledger"), *cols, F.lit("-").alias("fraud_reason"))
    a = alerts.select(F.lit(C.ALERT_LEDGER).alias("ledger"), *cols, "fraud_reason")
    both = v.unionByName(a)
    any_null = F.lit(False)
    for c in cols + ("fraud_reason",):
        any_null = any_null | F.col(c).isNull()
    reason_text = F.when(F.col("ledger") == C.ALERT_LEDGER, F.col("fraud_reason"))
    checks = [
        F.when(any_null, F.struct(F.lit("null").alias("rule"), F.lit(None).cast("string").alias("value"))),
        F.when(
            F.char_length("user_id") > C.MAX_USER_ID_CHARS,
            F.struct(F.lit("user_id_length").alias("rule"), F.col("user_id").alias("value")),
        ),
        F.when(
            F.char_length("merchant_category") > C.MAX_TEXT_CHARS,
            F.struct(F.lit("category_length").alias("rule"), F.col("merchant_category").alias("value")),
        ),
        F.when(
            F.char_length("location") > C.MAX_TEXT_CHARS,
            F.struct(F.lit("location_length").alias("rule"), F.col("location").alias("value")),
        ),
        F.when(
            F.char_length(reason_text) > C.MAX_REASON_CHARS,
            F.struct(F.lit("reason_length").alias("rule"), reason_text.alias("value")),
        ),
        F.when(
            F.abs(F.col("amount")) >= F.lit(C.AMOUNT_LIMIT),
            F.struct(F.lit("amount_range").alias("rule"), F.col("amount").cast("string").alias("value")),
        ),
    ]
    found = both.select("ledger", "id", F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_v"))
    return found.filter(F.size("_v") > 0).select("ledger", "id", F.inline("_v"))


def incremental_extract(validated: DataFrame, last_id: int | None = None) -> DataFrame:
    """Validated rows inserted after the previous run's high-water id (all when None)."""
    rows = validated if last_id is None else validated.filter(F.col("id") > F.lit(last_id))
    return rows.select("id", *_BUSINESS)
