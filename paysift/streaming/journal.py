"""What a streaming job keeps between micro-batches: a log of completed steps, and state tables.

A step writes its rows and state under a name of its own (its attempt) and is logged last. Whatever a
killed or failed step wrote is in no log, so readers and later steps never see it, and a micro-batch that
is delivered again after it was logged is skipped.

The log holds each step's counts and amounts. A log file repeats the steps since the last full hundred,
so readers open one file for each hundred steps, however many micro-batches there were.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS_PER_FILE = 100
# A step has one row without a ledger, holding its facts, and one for each ledger and category it wrote.
LOG_SCHEMA = (
    "step long, batch_id long, attempt string, facts string, "
    "ledger string, merchant_category string, rows long, amount decimal(38,2)"
)


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def _log_folders(spark: SparkSession, folder: str) -> list[str]:
    """The newest log of each hundred steps."""
    try:
        logs = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(f"{folder}/log")
    except AnalysisException as err:
        if not _missing(err):
            raise
        return []
    newest = {}
    for path in sorted(file.rpartition("/")[0] for file in logs.inputFiles()):
        newest[int(path.rpartition("/")[2].partition("-")[0]) // STEPS_PER_FILE] = path
    return list(newest.values())


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and amounts of all completed steps; empty before the first one."""
    logs = _log_folders(spark, folder)
    return spark.read.schema(LOG_SCHEMA).parquet(*logs) if logs else spark.createDataFrame([], LOG_SCHEMA)


def read_completed(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """Rows of a table (partitioned by attempt) that completed steps wrote."""
    steps = read_log(spark, folder).where("ledger is null").select("attempt")
    try:
        rows = spark.read.schema(f"{schema}, attempt string").parquet(f"{folder}/{table}")
    except AnalysisException as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], schema)
    return rows.join(steps, "attempt", "left_semi").drop("attempt")


class Journal:
    """The writing side: one per running job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.step, self.batch_id, self.attempt, self.facts = -1, -1, None, {}
        self._own_states: list[str] = []
        logs = _log_folders(spark, self.folder)
        self._log = logs[-1] if logs else None
        if self._log:
            last = spark.read.schema(LOG_SCHEMA).parquet(self._log).where("ledger is null").orderBy(F.desc("step")).first()
            self.step, self.batch_id, self.attempt, self.facts = last.step, last.batch_id, last.attempt, json.loads(last.facts)

    def done(self, batch_id: int) -> bool:
        """Whether a micro-batch is complete already, and only comes again because its source was not told."""
        return batch_id <= self.batch_id

    def state(self, name: str, schema: str) -> DataFrame:
        """A state table as the last completed step left it."""
        if self.attempt is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/state/{self.attempt}/{name}")

    def write_state(self, attempt: str, name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.folder}/state/{attempt}/{name}")

    def commit(self, batch_id: int, attempt: str, facts: dict, figures: DataFrame) -> None:
        """Log a step as complete. `figures` has ledger, merchant_category, rows and amount."""
        step = self.step + 1
        marker = self.spark.createDataFrame([(json.dumps(facts),)], "facts string").select(
            "facts", *(F.lit(None).cast(kind).alias(name) for name, kind in (("ledger", "string"), ("merchant_category", "string"), ("rows", "long"), ("amount", "decimal(38,2)")))
        )
        rows = marker.unionByName(figures, allowMissingColumns=True).select(
            F.lit(step).cast("long").alias("step"), F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"), "facts",
            "ledger", "merchant_category", F.col("rows").cast("long").alias("rows"), F.col("amount").cast("decimal(38,2)").alias("amount"),
        )
        if step % STEPS_PER_FILE:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self._log).unionByName(rows)
        log = f"{self.folder}/log/{step:012d}-{attempt}"
        rows.coalesce(1).write.parquet(log)
        self._log, self.step, self.batch_id, self.attempt, self.facts = log, step, batch_id, attempt, facts
        self._own_states.append(f"{self.folder}/state/{attempt}")
        if len(self._own_states) > 2:
            self._remove(self._own_states.pop(0))

    def _remove(self, path: str) -> None:
        """Delete a state that this job wrote and that two later ones have replaced."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
