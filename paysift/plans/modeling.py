"""Learned fraud scoring: train on closed disputes, score batch and stream."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import scoring
from paysift.plans.screening import payments_with_previous
from paysift.sinks import files
from paysift.sources import tables

log = logging.getLogger("paysift.modeling")


def fraud_score_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Train the fraud score, save the model, and score every accepted payment.

    Returns tx_id, score, label (1 confirmed fraud, 0 rejected claim, null
    unlabelled) and held_out (tx_id divisible by 5: never used in training).
    """
    labelled = scoring.labelled_features(payments_with_previous(spark, tables_dir), tables.disputes(spark, tables_dir))
    model = scoring.train(labelled, seed)
    path = files.run_path(files.output_base(spark, out_dir), "fraud_score_model", files.new_run_id())
    model.write().save(path)
    log.info("fraud score model saved to %s", path)
    return scoring.score(model, labelled).select(
        "tx_id", "score", F.col("label").cast("int").alias("label"), "held_out"
    )


def load_model(path: str) -> PipelineModel:
    """Load a fraud score model saved by fraud_score_model, e.g. to score the live stream."""
    return PipelineModel.load(path)
