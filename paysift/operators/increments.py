"""Upkeep of verdicts as payments arrive: only new payments and those right after them are looked at.

A verdict depends on the payment before, and only if that lies within the travel window. So a new payment
can change the verdict of no other but the next one of its user, and only within the window. Known
payments farther from all new ones are neither read into the comparison nor classified again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.operators import rules, sequence

PAYMENT = ("tx_id", "user_id", "event_ts", "amount", "location")


def changed_verdicts(new: DataFrame, known: DataFrame, params: C.RuleParams = C.DEFAULT_RULES) -> DataFrame:
    """Verdicts that are given first or changed once `new` payments join the `known` ones.

    `known` has the columns of a payment and its present fraud_reason. Returns these columns with the
    new fraud_reason, old_reason, and restated: whether the payment was known.
    """
    width = max(1, params.travel_window_micros)
    span = F.floor(F.unix_micros("event_ts") / F.lit(width))
    reached = new.select("user_id", F.explode(F.array(span - 1, span, span + 1)).alias("span")).distinct()
    near = known.withColumn("span", span).join(reached, ["user_id", "span"], "left_semi")
    rows = new.select(*PAYMENT, F.lit(None).cast("string").alias("old_reason"), F.lit(True).alias("fresh")).unionByName(
        near.select(*PAYMENT, F.col("fraud_reason").alias("old_reason"), F.lit(False).alias("fresh"))
    )
    split, bucket = rules.ordering_buckets(rows)
    with_previous = sequence.previous_row(split, key="user_id", order=rules.ORDER, carry=(*rules.PREV_CARRY, "fresh"), bucket=bucket)
    judged = rules.classify(with_previous, params)
    # Between payments that are farther apart there may be known ones that were not read.
    close = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts") <= params.travel_window_micros
    restated = F.col("prev_fresh") & close & ~F.col("old_reason").eqNullSafe(F.col("fraud_reason"))
    return judged.where(F.col("fresh") | restated).select(*PAYMENT, "old_reason", "fraud_reason", (~F.col("fresh")).alias("restated"))
