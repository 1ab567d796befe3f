"""Fraud injection into payment tables, reproducible under any partitioning.

A row is selected by a uniform draw hashed from (seed, tx_id), so the same
rows are selected whatever the partitioning, and reruns are identical.
Injected rows are marked in `injected`; that mark is what was injected, not
the verdict the rules will give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.draws import uniform, uniform_int
from paysift.operators import rules, sequence

# Upper end of injected high-value amounts.
HIGH_VALUE_CEILING = 15000.0
# Margin above the threshold for the lower end of injected high-value amounts.
HIGH_VALUE_MARGIN = 50.0
# Countries an injected impossible-travel payment moves to (the generator's country list).
TRAVEL_COUNTRIES = (
    "Sri Lanka",
    "Germany",
    "United Kingdom",
    "Singapore",
    "India",
    "United Arab Emirates",
    "Australia",
    "Canada",
    "Japan",
)
INJECTED_COLUMNS = ("tx_id", "user_id", "event_ts", "merchant_category", "amount", "location", "injected")

# Merchant categories of generated baseline payments (the generator's category list).
BASELINE_CATEGORIES = (
    "electronics",
    "grocery",
    "travel",
    "fashion",
    "fuel",
    "healthcare",
    "gaming",
    "utilities",
    "restaurants",
)
# Generated users are U1001 .. U1200.
FIRST_USER, USER_COUNT = 1001, 200
# Share of generated payments made by a recently active user, and how far back "recent" reaches.
REPEAT_SHARE, REPEAT_WINDOW = 0.65, 1000
# Generated amounts: max(1, Normal(180, 120)), in cents.
AMOUNT_MEAN, AMOUNT_SD = 180.0, 120.0


def high_value_amount(seed: int, tx_id: Column, threshold: float) -> Column:
    """Uniform in [threshold + 50, 15000], rounded to cents."""
    lo, hi = threshold + HIGH_VALUE_MARGIN, HIGH_VALUE_CEILING
    return F.round(F.lit(lo) + uniform(seed, tx_id, "amount") * F.lit(hi - lo), 2)


def inject_high_value(
    payments: DataFrame, seed: int = 42, share: float = 0.04, threshold: float = 5000.0
) -> DataFrame:
    """Replace the amount of a seeded share of rows by a high-value amount."""
    selected = uniform(seed, F.col("tx_id"), "select") < F.lit(share)
    return payments.select(
        "tx_id",
        "user_id",
        "event_ts",
        "merchant_category",
        F.when(selected, high_value_amount(seed, F.col("tx_id"), threshold)).otherwise(F.col("amount")).alias("amount"),
        "location",
        F.when(selected, F.lit(C.HIGH_VALUE)).alias("injected"),
    )


def inject_travel(
    payments: DataFrame,
    seed: int = 42,
    share: float = 0.04,
    threshold: float = 5000.0,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Move a seeded share of payments to another country minutes after the user's
    latest earlier unselected payment (the anchor).

    With an anchor: location becomes a country other than the anchor's, event_ts
    = max(anchor event_ts + k minutes, own event_ts) with k uniform in 1..10.
    Without one the row gets a high-value amount instead.
    """
    return _injected(payments, seed, share, F.lit(True), threshold, bucket_seconds)


def inject_mix(
    payments: DataFrame,
    seed: int = 42,
    share: float = 0.08,
    threshold: float = 5000.0,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Inject fraud into a seeded share of rows: one draw selects a row, another makes it
    high value or impossible travel, equally likely.

    Travel is as in inject_travel, so no selected row, of either kind, is an anchor.
    """
    return _injected(payments, seed, share, uniform(seed, F.col("tx_id"), "kind") < F.lit(0.5), threshold, bucket_seconds)


def _injected(
    payments: DataFrame, seed: int, share: float, for_travel: Column, threshold: float, bucket_seconds: int | None
) -> DataFrame:
    """Select a share of rows; those `for_travel` that have an anchor move, the others get a high-value amount."""
    selected = uniform(seed, F.col("tx_id"), "select") < F.lit(share)
    marked = payments.select(*[c for c in INJECTED_COLUMNS if c != "injected"], selected.alias("_sel"))
    split, bucket = rules.ordering_buckets(marked, bucket_seconds)
    anchored = sequence.last_marked(
        split,
        key="user_id",
        order=rules.ORDER,
        mark=~F.col("_sel"),
        carry=("event_ts", "location"),
        bucket=bucket,
        prefix="anchor_",
    )
    travel = F.col("_sel") & for_travel & F.col("anchor_event_ts").isNotNull()
    high = F.col("_sel") & ~travel
    others = F.array_remove(F.array(*[F.lit(c) for c in TRAVEL_COUNTRIES]), F.col("anchor_location"))
    pick = F.element_at(others, (F.floor(uniform(seed, F.col("tx_id"), "country") * F.size(others)) + 1).cast("int"))
    minutes = uniform_int(seed, F.col("tx_id"), "minutes", 1, 10)
    moved_ts = F.greatest(F.col("anchor_event_ts") + F.make_dt_interval(mins=minutes), F.col("event_ts"))
    return anchored.select(
        "tx_id",
        "user_id",
        F.when(travel, moved_ts).otherwise(F.col("event_ts")).alias("event_ts"),
        "merchant_category",
        F.when(high, high_value_amount(seed, F.col("tx_id"), threshold)).otherwise(F.col("amount")).alias("amount"),
        F.when(travel, pick).otherwise(F.col("location")).alias("location"),
        F.when(travel, F.lit(C.IMPOSSIBLE_TRAVEL)).when(high, F.lit(C.HIGH_VALUE)).alias("injected"),
    )


def _pick(values: tuple[str, ...], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(draw * len(values)) + 1).cast("int"))


def _base_user(seed: int, row: Column) -> Column:
    index = F.floor(uniform(seed, row, "user") * USER_COUNT) + FIRST_USER
    return F.concat(F.lit("U"), index.cast("long").cast("string"))


def baseline_transactions(
    spark, rows: int, start, seed: int = 42, per_second: float = 5.0, num_partitions: int | None = None
) -> DataFrame:
    """Generate clean payments: tx_id, user_id, event_ts, merchant_category, amount, location.

    Row i happens at start + i / per_second.  A user is uniform over the 200
    users, except that with probability 0.65 it is the user of a row up to 1000
    rows earlier (recently active users come back).  Category and country are
    uniform; the amount is max(1, Normal(180, 120)) in cents (Box-Muller on two
    draws).  Every value is a function of (seed, row), so the output does not
    depend on partitioning.
    """
    ids = spark.range(0, rows, numPartitions=num_partitions)
    row = F.col("id")
    back = uniform_int(seed, row, "back", 1, REPEAT_WINDOW)
    repeat = (uniform(seed, row, "repeat") < F.lit(REPEAT_SHARE)) & (row - back >= 0)
    user = F.when(repeat, _base_user(seed, row - back)).otherwise(_base_user(seed, row))
    u1 = F.greatest(uniform(seed, row, "n1"), F.lit(1e-12))
    u2 = uniform(seed, row, "n2")
    normal = F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)
    amount = F.round(F.greatest(F.lit(1.0), F.lit(AMOUNT_MEAN) + F.lit(AMOUNT_SD) * normal), 2)
    offset_us = (row * F.lit(1_000_000.0 / per_second)).cast("long")
    return ids.select(
        row.alias("tx_id"),
        user.alias("user_id"),
        F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) + offset_us).alias("event_ts"),
        _pick(BASELINE_CATEGORIES, uniform(seed, row, "category")).alias("merchant_category"),
        amount.alias("amount"),
        _pick(TRAVEL_COUNTRIES, uniform(seed, row, "country")).alias("location"),
    )
