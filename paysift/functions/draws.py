"""Seeded uniform draws that depend only on (seed, row id, tag).

Spark's rand(seed) depends on how rows are partitioned.  A draw hashed from
the row id gives the same value for a row under any partitioning or rerun,
and can be reproduced in plain SQL from the first eight hex digits of md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(16**8)


def uniform(seed: int, row_id: Column, tag: str) -> Column:
    """A draw in [0, 1) from md5('seed:row_id:tag')."""
    key = F.concat_ws(":", F.lit(str(seed)), row_id.cast("string"), F.lit(tag))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, row_id: Column, tag: str, low: int, high: int) -> Column:
    """An integer uniform in [low, high], both included."""
    return (F.lit(low) + F.floor(uniform(seed, row_id, tag) * F.lit(high - low + 1))).cast("int")
