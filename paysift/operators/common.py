"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an input that arrives in fewer partitions than the cluster has
    cores (e.g. one large Parquet row group), so per-row work runs in parallel.

    Large inputs already come in many splits and are returned unchanged, so the
    extra shuffle is only paid where the input is small.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate to every row of df.

    `totals` must be an ungrouped aggregate (exactly one row), so the broadcast
    side holds one row whatever the data size and the result has the rows of df.
    """
    return df.join(F.broadcast(totals), how="inner")


def exact_sum(col: str, precision: int = 38, scale: int = 2):
    """Exact decimal sum, 0 (not null) over no rows."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(f"decimal({precision},{scale})")


def double_sum(col):
    """Double sum, 0.0 (not null) over no rows."""
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double")


# Repeated keys up to this number are broadcast.
REPEATED_BROADCAST_LIMIT = 1_000_000


def each_once(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for a table in which few keys repeat and that is cheap to read again.

    Only rows whose key repeats are shuffled, and the keys themselves.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col(key).alias("_repeated"))
    found = repeated.limit(REPEATED_BROADCAST_LIMIT + 1).toArrow()
    if found.num_rows > REPEATED_BROADCAST_LIMIT:
        return df.dropDuplicates([key])
    if not found.num_rows:
        return df
    keys = F.broadcast(df.sparkSession.createDataFrame(found))
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(keys, same, "left_anti").unionByName(df.join(keys, same, "left_semi").dropDuplicates([key]))
