"""File outputs: snapshots, totals JSON and report CSVs.

Each run writes its outputs into a new run folder, ``<base>/<name>/run_id=<id>``,
and never deletes what an earlier run wrote.  A manifest under ``<base>/current``
names the current folder of each output.  It is written last, in one step, so
readers (``current_path``) see either all outputs of a run or none, and never
rows of two runs.  Reports are a handful of rows, so they are written as one
file each (coalesce(1)); the ledger snapshot keeps its parallelism.

The base folder comes from the caller or, by default, from the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is the
shared folder every executor can reach.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def new_run_id(now: datetime | None = None) -> str:
    """A sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    moment = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return moment.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep their outputs by default: the session's
    checkpoint directory, else its SQL warehouse directory."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise ValueError("no output folder given and neither spark.checkpoint.dir nor a warehouse is set")
    return path.rstrip("/")


def output_base(spark: SparkSession, out_dir: str | None) -> str:
    """Where a job writes: out_dir, or a per-job folder under the shared directory."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/paysift-output"


def run_path(base: str, name: str, run_id: str) -> str:
    return f"{base}/{name}/run_id={run_id}"


def current_versions(spark: SparkSession, base: str) -> dict[str, str]:
    """The current folder of every output under base, by the output's name."""
    schema = "name string, path string"
    try:
        manifests = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{base}/current")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return {}
        raise
    # Manifests are named by time; each repeats what it does not change.
    newest = max(manifests.inputFiles(), default=None)
    return {row.name: row.path for row in spark.read.schema(schema).parquet(newest).collect()} if newest else {}


def current_path(spark: SparkSession, base: str, name: str) -> str | None:
    """The folder that holds an output's current version; None before its first run."""
    return current_versions(spark, base.rstrip("/")).get(name)


def make_current(spark: SparkSession, base: str, outputs: dict[str, str]) -> None:
    """Switch these outputs (name to folder) to new versions, all at once. One run at a time may do so."""
    versions = current_versions(spark, base) | outputs
    manifest = spark.createDataFrame(list(versions.items()), "name string, path string")
    manifest.coalesce(1).write.parquet(f"{base}/current/{new_run_id()}")


def write_parquet(df: DataFrame, base: str, name: str, run_id: str) -> str:
    path = run_path(base, name, run_id)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset; a location that does not exist reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_single_csv(
    df: DataFrame,
    base: str,
    name: str,
    run_id: str,
    sort_cols: list[str] | None = None,
    columns: list[str] | None = None,
) -> str:
    """Write a small report as one CSV file with a header, rows in sort_cols order,
    keeping only `columns` (default: all)."""
    path = run_path(base, name, run_id)
    out = df.coalesce(1)
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    if columns:
        out = out.select(*columns)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_single_json(df: DataFrame, base: str, name: str, run_id: str) -> str:
    """Write a one-row DataFrame as one JSON object in one file."""
    path = run_path(base, name, run_id)
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", False).json(path)
