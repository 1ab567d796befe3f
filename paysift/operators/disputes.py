"""Customer disputes against screening verdicts.

Disputes reference broker records by msg_id; they are joined to screening
results on that id, a uniformly distributed key (a record has at most a few
disputes), so the joins shuffle evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.common import exact_sum

CONFIRMED = "fraud_confirmed"
REJECTED_CLAIM = "rejected"
WITHDRAWN = "withdrawn"


def record_labels(disputes: DataFrame) -> DataFrame:
    """What closed disputes say about a record: msg_id and fraud, true if any was confirmed, false if else any was rejected."""
    closed = disputes.where(F.col("msg_id").isNotNull() & F.col("outcome").isin(CONFIRMED, REJECTED_CLAIM))
    return closed.groupBy("msg_id").agg(F.max(F.col("outcome") == CONFIRMED).alias("fraud"))


def missed_fraud(disputes: DataFrame, classified: DataFrame) -> DataFrame:
    """Confirmed-fraud disputes on payments screening validated (false negatives)."""
    clean = classified.filter(~F.col("is_fraud")).select(
        F.col("tx_id").alias("msg_id"),
        F.col("user_id").alias("_user_id"),
        "event_ts",
        "amount",
        "merchant_category",
        "location",
    )
    confirmed = disputes.filter(F.col("outcome") == CONFIRMED).select(
        "dispute_id", "msg_id", "disputed_amount", "opened_at"
    )
    return confirmed.join(clean, "msg_id").select(
        "dispute_id",
        "msg_id",
        F.col("_user_id").alias("user_id"),
        "event_ts",
        "amount",
        "merchant_category",
        "location",
        "disputed_amount",
        "opened_at",
    )


def dispute_repeat_cases(disputes: DataFrame) -> DataFrame:
    """Records disputed more than once, which must not be counted or refunded twice."""
    return (
        disputes.filter(F.col("msg_id").isNotNull())
        .groupBy("msg_id")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.min(F.struct("opened_at", "dispute_id")).alias("_first"),
            F.max("opened_at").alias("last_opened_at"),
            F.count(F.when(F.col("outcome").isNull(), 1)).alias("open_cases"),
            F.count_distinct("outcome").alias("outcomes"),
        )
        .filter(F.col("cases") >= 2)
        .select(
            "msg_id",
            "cases",
            F.col("_first.dispute_id").alias("first_dispute_id"),
            "last_opened_at",
            "open_cases",
            "outcomes",
        )
    )


def dispute_exposure_by_category(disputes: DataFrame, classified: DataFrame) -> DataFrame:
    """Disputed and confirmed money per category of the disputed accepted record."""
    records = classified.select(F.col("tx_id").alias("msg_id"), "merchant_category", "is_fraud")
    joined = disputes.select("msg_id", "disputed_amount", "outcome").join(records, "msg_id")
    confirmed = F.col("outcome") == CONFIRMED
    return joined.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("disputes"),
        exact_sum("disputed_amount").alias("disputed_amount"),
        F.count(F.when(confirmed, 1)).alias("confirmed"),
        exact_sum(F.when(confirmed, F.col("disputed_amount"))).alias("confirmed_amount"),
        F.count(F.when(confirmed & F.col("is_fraud"), 1)).alias("flagged_confirmed"),
    )


def record_verdicts(classified: DataFrame, rejected: DataFrame) -> DataFrame:
    """One verdict per distinct record: its fraud reason, VALIDATED or REJECTED."""
    accepted = classified.select(
        F.col("tx_id").alias("msg_id"), F.coalesce("fraud_reason", F.lit("VALIDATED")).alias("verdict")
    )
    return accepted.unionByName(rejected.select(F.col("tx_id").alias("msg_id"), F.lit("REJECTED").alias("verdict")))


def dispute_rule_quality(disputes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """How each screening verdict fares against dispute outcomes, with precision."""
    joined = (
        disputes.filter(F.col("msg_id").isNotNull())
        .select("msg_id", "outcome", "disputed_amount")
        .join(verdicts, "msg_id", "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit("UNKNOWN")))
    )
    stats = joined.groupBy("verdict").agg(
        F.count(F.lit(1)).alias("disputes"),
        F.count(F.when(F.col("outcome") == CONFIRMED, 1)).alias("confirmed"),
        F.count(F.when(F.col("outcome") == REJECTED_CLAIM, 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == WITHDRAWN, 1)).alias("withdrawn"),
        F.count(F.when(F.col("outcome").isNull(), 1)).alias("open"),
        exact_sum(F.when(F.col("outcome") == CONFIRMED, F.col("disputed_amount"))).alias("confirmed_amount"),
    )
    decided = F.col("confirmed") + F.col("rejected")
    return stats.select(
        "verdict",
        "disputes",
        "confirmed",
        "rejected",
        "withdrawn",
        "open",
        F.when(decided > 0, F.col("confirmed") / decided).alias("precision"),
        "confirmed_amount",
    )


def dispute_refunds(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """The payment and the refund of every dispute that was confirmed as fraud.

    payments: accepted payments (tx_id, user_id, event_ts) with their amount in cents. A dispute without
    a reference is about its user's last payment of the disputed amount before it was opened. Disputes of
    one payment are settled in order of closing, until the payment's amount is used up.
    """
    confirmed = disputes.where(F.col("outcome") == CONFIRMED).select("dispute_id", "msg_id", "user_id", "disputed_amount", "opened_at", "closed_at")
    paid = payments.select(F.col("tx_id").alias("payment_id"), "user_id", "event_ts", F.col("amount").alias("payment_amount"))
    referred = confirmed.where("msg_id is not null").join(paid.drop("user_id", "event_ts"), F.col("msg_id") == F.col("payment_id"), "left")

    # Searches and payments of a user and amount in one order of time: each search takes the last payment before it.
    searched = confirmed.where("msg_id is null")
    keys = searched.select("user_id", F.col("disputed_amount").alias("payment_amount")).distinct()
    candidates = paid.join(keys, ["user_id", "payment_amount"], "left_semi").select(
        "user_id", F.col("payment_amount").alias("disputed_amount"), F.col("event_ts").alias("at"), F.lit(0).alias("kind"), "payment_id")
    events = candidates.unionByName(searched.withColumn("at", F.col("opened_at")).withColumn("kind", F.lit(1)), allowMissingColumns=True)
    earlier = Window.partitionBy("user_id", "disputed_amount").orderBy("at", "kind", "payment_id").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("payment_id", F.last("payment_id", ignorenulls=True).over(earlier)).where("kind = 1").drop("at", "kind")
    found = found.withColumn("payment_amount", F.when(F.col("payment_id").isNotNull(), F.col("disputed_amount")))

    both = referred.unionByName(found)
    # With D claimed so far and P paid, refunds so far are min(D, P): all claims are 0 or more, and so is what is left.
    settled = Window.partitionBy("payment_id").orderBy(F.col("closed_at").asc_nulls_last(), "dispute_id")
    claim, limit = F.greatest("disputed_amount", F.lit(0)), F.greatest("payment_amount", F.lit(0))
    so_far = F.sum(claim).over(settled.rowsBetween(Window.unboundedPreceding, 0))
    refund = F.least(so_far, limit) - F.least(so_far - claim, limit)
    has_payment = F.col("payment_id").isNotNull()
    how = F.when(has_payment & F.col("msg_id").isNotNull(), "reference").when(has_payment, "search").otherwise("none")
    settled_now = both.where(has_payment).withColumn("refund", refund).unionByName(both.where(~has_payment).withColumn("refund", F.lit(0)))
    return settled_now.select(
        "dispute_id", "payment_id", how.alias("found"), "user_id", "disputed_amount",
        F.col("payment_amount").cast("decimal(14,2)").alias("payment_amount"), F.col("refund").cast("decimal(14,2)").alias("refund"),
    )
