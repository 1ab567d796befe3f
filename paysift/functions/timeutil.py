"""Time expressions that do not depend on the session time zone.

Spark's date_trunc, to_date and date_format follow the session zone; the
reports here are defined in UTC, so they work on epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.config import MICROS_PER_SECOND

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def gap_seconds(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, microseconds kept, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def floor_to(ts: Column, step_micros: int) -> Column:
    """Start of the UTC-aligned interval of length step_micros holding ts."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step_micros)) * F.lit(step_micros))


def bucket_index(ts: Column, step_micros: int) -> Column:
    """Index of the UTC-aligned interval of length step_micros holding ts."""
    return F.floor(F.unix_micros(ts) / F.lit(step_micros))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def run_instant(as_of: datetime | None) -> datetime:
    """The report instant: as_of, or now, as an aware UTC datetime."""
    moment = as_of or datetime.now(timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def iso_utc_text(moment: datetime) -> str:
    """ISO-8601 text of a UTC instant without offset, e.g. 2026-03-02T06:00:00.123456."""
    return moment.astimezone(timezone.utc).replace(tzinfo=None).isoformat()


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with six fraction digits and +00:00,
    e.g. 2026-05-10T10:00:00.000000+00:00, whatever the session time zone."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    rem = us - day * F.lit(MICROS_PER_DAY)

    def pad(value: Column, width: int) -> Column:
        return F.lpad(value.cast("long").cast("string"), width, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        pad(F.floor(rem / F.lit(MICROS_PER_HOUR)), 2),
        F.lit(":"),
        pad(F.floor((rem % F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)), 2),
        F.lit(":"),
        pad(F.floor((rem % F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)), 2),
        F.lit("."),
        pad(rem % F.lit(MICROS_PER_SECOND), 6),
        F.lit("+00:00"),
    )
