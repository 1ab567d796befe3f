"""A learned fraud score from closed dispute outcomes (Spark MLlib).

Features use only a payment's own fields and the same user's previous
payment (the predecessor the rules use), never disputes, arrival time or
later rows, so the score can be computed the moment a payment is screened.
The rule verdicts are features too, which lets the model start from the
rules and improve on them.  Records with tx_id divisible by 5 are held out of
training to measure quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift import config as C
from paysift.operators import rules

FEATURES = (
    "f_amount",
    "f_log_amount",
    "f_high_value",
    "f_travel",
    "f_location_changed",
    "f_log_gap",
    "f_has_prev",
    "f_hour",
)
HOLDOUT_MODULUS = 5


def features(
    with_prev: DataFrame, params: C.RuleParams = C.DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Numeric features of each payment from its own fields and its predecessor;
    `keep` names extra input columns to carry along."""
    gap_s = (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) / F.lit(float(C.MICROS_PER_SECOND))
    return with_prev.select(
        "tx_id",
        "user_id",
        "event_ts",
        "amount",
        *keep,
        F.col("amount").alias("f_amount"),
        F.log1p(F.abs("amount")).alias("f_log_amount"),
        rules.high_value(F.col("amount"), params.high_value_threshold).cast("double").alias("f_high_value"),
        rules.impossible_travel(params.travel_window_micros).cast("double").alias("f_travel"),
        F.coalesce((F.col("location") != F.col("prev_location")).cast("double"), F.lit(0.0)).alias(
            "f_location_changed"
        ),
        F.coalesce(F.log1p(F.abs(gap_s)) * F.signum(gap_s), F.lit(-1.0)).alias("f_log_gap"),
        F.col("prev_tx_id").isNotNull().cast("double").alias("f_has_prev"),
        F.hour(F.timestamp_micros(F.unix_micros("event_ts"))).cast("double").alias("f_hour"),
    )


def dispute_labels(disputes: DataFrame) -> DataFrame:
    """Per disputed record: 1 when any case confirmed fraud, else 0 when a claim was rejected."""
    return (
        disputes.filter(F.col("msg_id").isNotNull())
        .groupBy(F.col("msg_id").alias("tx_id"))
        .agg(
            F.max((F.col("outcome") == "fraud_confirmed").cast("int")).alias("_confirmed"),
            F.max((F.col("outcome") == "rejected").cast("int")).alias("_rejected"),
        )
        .select(
            "tx_id",
            F.when(F.col("_confirmed") == 1, F.lit(1)).when(F.col("_rejected") == 1, F.lit(0)).alias("label"),
        )
    )


def labelled_features(with_prev: DataFrame, disputes: DataFrame) -> DataFrame:
    return features(with_prev).join(dispute_labels(disputes), "tx_id", "left").withColumn(
        "held_out", (F.col("tx_id") % HOLDOUT_MODULUS) == 0
    )


def train(labelled: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit gradient-boosted trees on labelled rows that are not held out."""
    train_rows = labelled.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=30, seed=seed),
        ]
    )
    # Fitting reads its rows many times; only what it needs of labelled payments is kept meanwhile.
    # Each of the many steps runs a task per partition, so there are no more of these than cores.
    kept = train_rows.select(*FEATURES, F.col("label").cast("double").alias("label"))
    kept = kept.coalesce(kept.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        return pipeline.fit(kept)
    finally:
        kept.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `score`, the model's probability of fraud, in [0, 1]."""
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
