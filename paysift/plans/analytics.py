"""Analytics jobs over screened payments, disputes and parameter sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import config as C
from paysift.functions.payload import cents
from paysift.operators import approx, backtest, disputes, profiles, rules, synthetic
from paysift.plans.screening import (
    classified_payments,
    parse_payloads,
    parsed_payments_checkpoint,
    payments_with_previous,
    rejected_from,
    screened_records_checkpoint,
)
from paysift.sources import tables


def _payments_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_payments_checkpoint(spark, tables_dir, with_kafka_ts=True)


def alerts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: alerts of each kind and the money they flag."""
    return profiles.alerts_by_user(classified_payments(spark, tables_dir))


def top_users_by_volume(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k users with the most payments: the hot accounts that skew per-user work."""
    return profiles.top_users_by_volume(parse_payloads(spark, tables_dir), k)


def fraud_share_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and alerts per country, with the flagged share."""
    return profiles.fraud_share_by_location(classified_payments(spark, tables_dir))


def hourly_alert_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly series of payments and alerts by reason in event time."""
    return profiles.hourly_alert_rate(classified_payments(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user."""
    return profiles.user_activity_summary(parse_payloads(spark, tables_dir))


def location_switches_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: country changes between consecutive payments and the longest stay."""
    return profiles.location_switches_by_user(payments_with_previous(spark, tables_dir))


def fraud_by_category_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts by category and country with subtotals and a grand total."""
    return profiles.fraud_by_category_location(classified_payments(spark, tables_dir))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and country texts that differ only by case, spaces or Unicode form."""
    return profiles.category_variants(parse_payloads(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late payments reach the broker, in five delay buckets."""
    return profiles.late_arrival_profile(_payments_with_arrival(spark, tables_dir))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that arrive after a later event of the same user."""
    return profiles.out_of_order_arrivals(_payments_with_arrival(spark, tables_dir))


def travel_alert_explain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impossible-travel alert with the payment it was compared with."""
    return profiles.travel_alert_explain(classified_payments(spark, tables_dir))


def travel_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impossible-travel alerts per (from, to) country pair."""
    return profiles.travel_route_counts(travel_alert_explain(spark, tables_dir))


def velocity_alerts(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Users with more than `limit` payments inside some 10-minute event-time window."""
    return profiles.velocity_alerts(parsed_payments_checkpoint(spark, tables_dir), limit)


def travel_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive impossible-travel alerts of a user."""
    return profiles.travel_bursts(classified_payments(spark, tables_dir))


def screening_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of a screening run: rejects by reason, alerts by reason, validated."""
    screened = screened_records_checkpoint(spark, tables_dir)
    classified = classified_payments(spark, tables_dir, screened=screened)
    accepted = classified.select(
        F.coalesce("fraud_reason", F.lit("VALIDATED")).alias("outcome"), "amount"
    )
    rejected = rejected_from(screened).select(
        F.col("reject_reason").alias("outcome"), F.lit(None).cast("double").alias("amount")
    )
    counts = accepted.unionByName(rejected).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("_amount")
    )
    outcomes = spark.createDataFrame(
        [(o, o in (C.HIGH_VALUE, C.IMPOSSIBLE_TRAVEL, "VALIDATED")) for o in
         (C.HIGH_VALUE, C.IMPOSSIBLE_TRAVEL, "VALIDATED", *C.REJECT_REASONS)],
        "outcome string, _accepted boolean",
    )
    # counts has one row per outcome (eight at most).
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("_accepted"), F.coalesce("_amount", F.lit(0.0))).cast("double").alias("amount"),
    )


# Disputes


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    screened = screened_records_checkpoint(spark, tables_dir)
    return disputes.record_verdicts(classified_payments(spark, tables_dir, screened=screened), rejected_from(screened))


def missed_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed-fraud disputes on payments screening validated."""
    return disputes.missed_fraud(tables.disputes(spark, tables_dir), classified_payments(spark, tables_dir))


def dispute_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to refund for each dispute confirmed as fraud, never more than its payment's amount."""
    payments = parsed_payments_checkpoint(spark, tables_dir).withColumn("amount", cents(F.col("amount")))
    return disputes.dispute_refunds(tables.disputes(spark, tables_dir), payments)


def dispute_repeat_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments disputed more than once."""
    return disputes.dispute_repeat_cases(tables.disputes(spark, tables_dir))


def dispute_exposure_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disputed and confirmed money per category, and how much screening flagged."""
    return disputes.dispute_exposure_by_category(tables.disputes(spark, tables_dir), classified_payments(spark, tables_dir))


def dispute_rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each screening verdict matches closed disputes."""
    return disputes.dispute_rule_quality(tables.disputes(spark, tables_dir), _verdicts(spark, tables_dir))


# Approximate aggregates


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct paying users per UTC day."""
    return approx.approx_distinct_users_daily(parse_payloads(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of amounts per category."""
    return approx.approx_amount_quantiles(parse_payloads(spark, tables_dir))


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least 1% of all payments."""
    return approx.approx_heavy_users(parse_payloads(spark, tables_dir))


# Parameter sets


def rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and flagged money under each screening parameter set."""
    sets = backtest.load_rule_sets(tables.rule_sets(spark, tables_dir))
    return backtest.rule_backtest(payments_with_previous(spark, tables_dir), sets)


def rule_backtest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose verdict changes between the default and each other parameter set."""
    sets = backtest.load_rule_sets(tables.rule_sets(spark, tables_dir))
    return backtest.rule_backtest_changes(payments_with_previous(spark, tables_dir), sets)


def rule_set_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed fraud caught and missed, and false alarms, under each screening parameter set."""
    sets = backtest.load_rule_sets(tables.rule_sets(spark, tables_dir))
    return backtest.rule_set_evaluation(payments_with_previous(spark, tables_dir), tables.disputes(spark, tables_dir), sets)


def high_value_threshold_for_share(spark: SparkSession, tables_dir: str, target: float = 0.04) -> DataFrame:
    """Lowest high-value threshold keeping high-value alerts at or below a share."""
    return backtest.threshold_for_share(parsed_payments_checkpoint(spark, tables_dir), target)


# Fraud injection


def inject_high_value(spark: SparkSession, tables_dir: str, seed: int = 42, share: float = 0.04) -> DataFrame:
    """Accepted payments with high-value fraud injected into a seeded share."""
    return synthetic.inject_high_value(parse_payloads(spark, tables_dir), seed, share)


def inject_travel(spark: SparkSession, tables_dir: str, seed: int = 42, share: float = 0.04) -> DataFrame:
    """Accepted payments with impossible-travel fraud injected into a seeded share."""
    return synthetic.inject_travel(parsed_payments_checkpoint(spark, tables_dir), seed, share)


def inject_mix(spark: SparkSession, tables_dir: str, seed: int = 42, share: float = 0.08) -> DataFrame:
    """Accepted payments with high-value and impossible-travel fraud injected into a seeded share, half of each."""
    return synthetic.inject_mix(parsed_payments_checkpoint(spark, tables_dir), seed, share)


def classify_injected(injected: DataFrame, params: C.RuleParams = C.DEFAULT_RULES) -> DataFrame:
    """Classify an injected table with the screening rules (to check what injection caught)."""
    return rules.classify(rules.with_previous_event(injected), params)
