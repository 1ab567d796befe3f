"""Per-key sequence operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(user_id)`` puts every row of a user in one task;
an account holding a third of all payments would then be sorted by a single
task.  These operators partition by (key, time bucket) instead, so a hot key
is spread over as many tasks as it has buckets.  What a row needs from
earlier buckets (the previous row, a count, a running maximum, the last
marked row) is carried over from a per-(key, bucket) summary: one small row
per bucket, ordered per key by a second, much smaller window.

The bucket column must be monotone in the ordering (rows of a later bucket
never sort before rows of an earlier one), e.g. an event-time slice when the
order starts with event time.  The bucketed window and the summary both read
the input, so callers pass an input that is cheap to read twice (a
checkpoint).  With no bucket column (bucket=None) a key is ordered whole by one
window and no summary is built; split_hot_keys chooses between the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"

# Rows one (key, bucket) partition should hold at most, for the adaptive buckets.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Largest number of hot keys whose bucket widths are broadcast; beyond it they are joined.
HOT_KEY_BROADCAST_LIMIT = 200_000


def split_hot_keys(
    df: DataFrame,
    key: str,
    position: Column,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    out_col: str = "_hot_bucket",
) -> tuple[DataFrame, Column | None]:
    """Bucket rows so that only keys with more than rows_per_bucket rows are split.

    position: a number that never decreases along the ordering (e.g. epoch
    microseconds of the first order column).  A bigger key's range of positions
    is cut into equal slices sized to hold about rows_per_bucket rows each;
    every other key gets bucket 0 and is ordered whole.  There are at most
    rows / rows_per_bucket such keys; their slice widths are broadcast when that
    count is within HOT_KEY_BROADCAST_LIMIT (checked here), else joined by key.

    Returns (rows with out_col, that column), or (df, None) when no key is that
    big, in which case the operators below order each key whole and need no
    carry between buckets.
    """
    pos = "_pos"
    with_pos = df.withColumn(pos, position)
    hot = (
        with_pos.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_lo"), F.max(pos).alias("_hi"))
        .filter(F.col("_n") > F.lit(rows_per_bucket))
        .select(
            key,
            "_lo",
            F.greatest(
                F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) * F.lit(rows_per_bucket) / F.col("_n"))
            ).alias("_width"),
        )
    )
    hot_count = hot.count()
    if hot_count == 0:
        return df, None
    side = F.broadcast(hot) if hot_count <= HOT_KEY_BROADCAST_LIMIT else hot
    joined = with_pos.join(side, key, "left")
    bucket = F.when(F.col("_width").isNull(), F.lit(0)).otherwise(
        F.floor((F.col(pos) - F.col("_lo")) / F.col("_width"))
    )
    return joined.select(*df.columns, bucket.cast("long").alias(out_col)), F.col(out_col)


def _bucketed(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket).repartition(key, _B)


def _order_struct(order: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]


def previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column | None,
    prefix: str = "prev_",
    dedupe_on: str | None = None,
) -> DataFrame:
    """Add prefix+c for each carry column c, taken from the previous row of the
    same key in `order`; null for a key's first row.

    dedupe_on: a column that identifies copies of one row (copies are equal in
    every column, so they sort next to each other); all but one copy is dropped.
    bucket None: keys are small enough to be ordered whole (no carry needed).
    """
    row = F.struct(*[F.col(c) for c in carry])
    if bucket is None:
        w = Window.partitionBy(key).orderBy(*order)
        out = df.withColumn("_prev", F.lag(row).over(w))
        if dedupe_on is not None:
            out = out.withColumn("_lag_id", F.lag(dedupe_on).over(w)).filter(
                F.col("_lag_id").isNull() | (F.col("_lag_id") != F.col(dedupe_on))
            )
        return out.select(*df.columns, *[F.col(f"_prev.{c}").alias(prefix + c) for c in carry])
    data = _bucketed(df, key, bucket)
    w = Window.partitionBy(key, _B).orderBy(*order)
    local = data.withColumn("_lag", F.lag(row).over(w))
    if dedupe_on is not None:
        local = local.withColumn("_lag_id", F.lag(dedupe_on).over(w)).filter(
            F.col("_lag_id").isNull() | (F.col("_lag_id") != F.col(dedupe_on))
        ).drop("_lag_id")

    last = data.groupBy(key, _B).agg(F.max(F.struct(*_order_struct(order), row.alias("row"))).alias("_last"))
    carried = last.select(
        key, _B, F.lag("_last.row").over(Window.partitionBy(key).orderBy(_B)).alias("_carry")
    )
    out = local.join(carried, [key, _B], "left").withColumn("_prev", F.coalesce("_lag", "_carry"))
    return out.select(
        *[c for c in df.columns], *[F.col(f"_prev.{c}").alias(prefix + c) for c in carry]
    )


def position(
    df: DataFrame, key: str, order: Sequence[str], bucket: Column | None, seq: str = "seq", total: str = "key_rows"
) -> DataFrame:
    """Add the 1-based position of each row within its key in `order`, and the
    number of rows of the key."""
    if bucket is None:
        return df.select(
            *df.columns,
            F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long").alias(seq),
            F.count(F.lit(1)).over(Window.partitionBy(key)).cast("long").alias(total),
        )
    data = _bucketed(df, key, bucket)
    local = data.withColumn("_rn", F.row_number().over(Window.partitionBy(key, _B).orderBy(*order)))
    per_key = Window.partitionBy(key).orderBy(_B)
    counts = data.groupBy(key, _B).agg(F.count(F.lit(1)).alias("_n")).select(
        key,
        _B,
        F.coalesce(F.sum("_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_all"),
    )
    out = local.join(counts, [key, _B], "left")
    return out.select(
        *df.columns,
        (F.col("_rn") + F.col("_before")).cast("long").alias(seq),
        F.col("_all").cast("long").alias(total),
    )


def running_sum(df: DataFrame, key: str, order: str, value: str, bucket: Column | None, out_col: str) -> DataFrame:
    """Add the sum of `value` over the same key's rows up to each row, rows of equal `order` included.

    Buckets must keep rows of equal `order` together.
    """
    if bucket is None:
        w = Window.partitionBy(key).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", F.sum(value).over(w).alias(out_col))
    data = _bucketed(df, key, bucket)
    w = Window.partitionBy(key, _B).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    sums = data.groupBy(key, _B).agg(F.sum(value).alias("_s")).select(key, _B, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_carry"))
    out = data.withColumn("_local", F.sum(value).over(w)).join(sums, [key, _B], "left")
    return out.select(*df.columns, (F.col("_local") + F.col("_carry")).alias(out_col))


def running_max_before(
    df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column | None, out_col: str
) -> DataFrame:
    """Add the largest `value` among the same key's rows strictly before each row."""
    if bucket is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(*df.columns, F.max(value).over(w).alias(out_col))
    data = _bucketed(df, key, bucket)
    w = Window.partitionBy(key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = data.withColumn("_local", F.max(value).over(w))
    maxima = data.groupBy(key, _B).agg(F.max(value).alias("_m")).select(
        key,
        _B,
        F.max("_m").over(Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_carry"
        ),
    )
    out = local.join(maxima, [key, _B], "left")
    return out.select(*df.columns, F.greatest("_local", "_carry").alias(out_col))


def last_marked(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    mark: Column,
    carry: Sequence[str],
    bucket: Column | None,
    prefix: str,
    include_current: bool = False,
) -> DataFrame:
    """Add prefix+c for each carry column c, taken from the latest row of the
    same key, before each row (or at it, with include_current), for which
    `mark` is true; null when there is none."""
    row = F.when(F.col("_mark"), F.struct(*[F.col(c) for c in carry]))
    end = 0 if include_current else -1
    if bucket is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        out = df.withColumn("_mark", mark).withColumn("_hit", F.last(row, ignorenulls=True).over(w))
        return out.select(*df.columns, *[F.col(f"_hit.{c}").alias(prefix + c) for c in carry])
    data = _bucketed(df.withColumn("_mark", mark), key, bucket)
    w = Window.partitionBy(key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = data.withColumn("_local", F.last(row, ignorenulls=True).over(w))
    last = (
        data.filter(F.col("_mark"))
        .groupBy(key, _B)
        .agg(F.max(F.struct(*_order_struct(order), F.struct(*[F.col(c) for c in carry]).alias("row"))).alias("_l"))
    )
    # A bucket takes the last marked row of the nearest earlier bucket that has one.
    buckets = data.select(key, _B).distinct()
    per_key = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        buckets.join(last, [key, _B], "left")
        .select(key, _B, F.last("_l.row", ignorenulls=True).over(per_key).alias("_carry"))
    )
    out = local.join(carried, [key, _B], "left").withColumn("_hit", F.coalesce("_local", "_carry"))
    return out.select(*df.columns, *[F.col(f"_hit.{c}").alias(prefix + c) for c in carry])
