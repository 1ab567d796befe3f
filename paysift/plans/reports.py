"""Report jobs over the two ledgers.

The periodic report job reads both ledgers whole, snapshots the validated
ledger, totals both, and writes the totals JSON, the reconciliation CSV and
the fraud-by-category CSV.  Each run's outputs replace the last run's at once
(see paysift.sinks.files): files.current_path names the folder to read.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators import reports
from paysift.sinks import files
from paysift.sources import tables

log = logging.getLogger("paysift.reports")

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("generated_at_utc", T.StringType()),
        T.StructField("total_ingress_amount", T.DecimalType(38, 2)),
        T.StructField("validated_amount", T.DecimalType(38, 2)),
        T.StructField("fraud_amount", T.DecimalType(38, 2)),
    ]
)
CATEGORY_SCHEMA = T.StructType(
    [T.StructField("merchant_category", T.StringType()), T.StructField("fraud_attempts", T.LongType())]
)


def _ledgers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.validated_ledger(spark, tables_dir), tables.alert_ledger(spark, tables_dir)


def reconciliation(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """All-time totals: validated, fraud and their sum as ingress; exactly one row."""
    return reports.reconciliation(*_ledgers(spark, tables_dir), as_of)


def validated_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total amount of the validated ledger."""
    return reports.ledger_total(tables.validated_ledger(spark, tables_dir), "validated_amount")


def fraud_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total amount of the fraud-alert ledger."""
    return reports.ledger_total(tables.alert_ledger(spark, tables_dir), "fraud_amount")


def fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud attempts per merchant category, ranked."""
    return reports.fraud_by_category(tables.alert_ledger(spark, tables_dir))


def ledger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users and insert-time range of each ledger."""
    return reports.ledger_counts(*_ledgers(spark, tables_dir))


def daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation totals per UTC day of event time."""
    return reports.daily_reconciliation(*_ledgers(spark, tables_dir))


def ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows inserted more than once, with the amount they overstate."""
    return reports.ledger_duplicates(*_ledgers(spark, tables_dir))


def ledger_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the ledger table constraints."""
    return reports.ledger_constraint_violations(*_ledgers(spark, tables_dir))


def validated_incremental_extract(
    spark: SparkSession, tables_dir: str, last_id: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Validated rows inserted since the previous run's high-water id.

    The new high-water id is stored in state_dir, by default a new one. With a
    given state_dir the previous run's is read from there unless last_id is given.
    Rows inserted while this runs have higher ids and are left to the next run.
    """
    validated = tables.validated_ledger(spark, tables_dir)
    if last_id is None and state_dir:
        last_id = read_high_water(spark, state_dir)
    extract = reports.incremental_extract(validated, last_id)
    mark = extract.agg(F.max("id").alias("high_water_id")).first()["high_water_id"]
    store_high_water(spark, state_dir or f"{files.shared_dir(spark)}/extract-{files.new_run_id()}", mark if mark is not None else last_id)
    return extract.where(F.col("id") <= F.lit(mark).cast("long"))


def read_high_water(spark: SparkSession, state_dir: str) -> int | None:
    marks = files.read_parquet(
        spark, f"{state_dir}/high_water", T.StructType([T.StructField("run_id", T.StringType()),
                                                         T.StructField("high_water_id", T.LongType())])
    )
    row = marks.orderBy(F.desc("run_id")).select("high_water_id").first()
    return None if row is None else row["high_water_id"]


def store_high_water(spark: SparkSession, state_dir: str, high_water_id: int | None) -> None:
    run_id = files.new_run_id()
    row = spark.createDataFrame([(run_id, high_water_id)], "run_id string, high_water_id long")
    row.coalesce(1).write.mode("append").parquet(f"{state_dir}/high_water")


def validated_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Export the validated ledger's five business columns to a new snapshot and read it back."""
    base = files.output_base(spark, out_dir)
    run_id = run_id or files.new_run_id()
    snapshot = tables.validated_ledger(spark, tables_dir).select(*SNAPSHOT_SCHEMA.fieldNames())
    path = files.write_parquet(snapshot, base, "validated_snapshot", run_id)
    files.make_current(spark, base, {"validated_snapshot": path})
    return files.read_parquet(spark, path, SNAPSHOT_SCHEMA)


def totals_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Write the reconciliation totals as one JSON object and read them back."""
    base = files.output_base(spark, out_dir)
    run_id = files.new_run_id()
    path = files.write_single_json(reconciliation(spark, tables_dir, as_of), base, "totals", run_id)
    files.make_current(spark, base, {"totals": path})
    return files.read_json(spark, path, TOTALS_SCHEMA)


def reconciliation_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Write the reconciliation report (header and one row) and read it back."""
    base = files.output_base(spark, out_dir)
    run_id = files.new_run_id()
    path = files.write_single_csv(reconciliation(spark, tables_dir, as_of), base, "reconciliation_report", run_id)
    files.make_current(spark, base, {"reconciliation_report": path})
    return files.read_csv(spark, path, TOTALS_SCHEMA)


def write_category_report(ranked: DataFrame, base: str, run_id: str) -> str:
    """The category report: header merchant_category,fraud_attempts, rows in rank order."""
    return files.write_single_csv(
        ranked, base, "fraud_by_merchant_category", run_id,
        sort_cols=["rank"], columns=["merchant_category", "fraud_attempts"],
    )


def read_category_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the category report back with 1-based line numbers in file order.

    The report is one small file read by one task, so the generated ids follow
    the file order; the numbering window runs over the report's rows only.
    """
    rows = files.read_csv(spark, path, CATEGORY_SCHEMA).withColumn("_pos", F.monotonically_increasing_id())
    return rows.select(
        F.row_number().over(Window.orderBy("_pos")).cast("long").alias("line"), "merchant_category", "fraud_attempts"
    )


def category_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fraud-by-category report in rank order and read it back with line numbers."""
    base = files.output_base(spark, out_dir)
    path = write_category_report(fraud_by_category(spark, tables_dir), base, files.new_run_id())
    files.make_current(spark, base, {"fraud_by_merchant_category": path})
    return read_category_report(spark, path)


def report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """The periodic report job.  Returns the reconciliation row it wrote."""
    base = files.output_base(spark, out_dir)
    run_id = files.new_run_id()
    validated, alerts = _ledgers(spark, tables_dir)

    snapshot_path = files.write_parquet(validated.select(*SNAPSHOT_SCHEMA.fieldNames()), base, "validated_snapshot", run_id)
    snapshot = files.read_parquet(spark, snapshot_path, SNAPSHOT_SCHEMA)
    log.info("validated snapshot %s: %s rows", run_id, snapshot.count())

    totals = reports.reconciliation(snapshot, alerts, as_of)
    totals_path = files.write_single_json(totals, base, "totals", run_id)
    totals_back = files.read_json(spark, totals_path, TOTALS_SCHEMA)
    report_path = files.write_single_csv(totals_back, base, "reconciliation_report", run_id)
    category_path = write_category_report(reports.fraud_by_category(alerts), base, run_id)
    files.make_current(spark, base, {
        "validated_snapshot": snapshot_path, "totals": totals_path,
        "reconciliation_report": report_path, "fraud_by_merchant_category": category_path,
    })
    return totals_back
