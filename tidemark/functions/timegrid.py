"""Time-grid arithmetic on UTC instants.

Pipeline windows lie on a grid of a fixed interval aligned to the Unix epoch.
All column helpers work on microseconds since the epoch, so they give the
same answer whatever the session time zone is, and they stay inside Spark's
generated code (no Python per row).
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The three window sizes a pipeline is normally declared with.
STANDARD_INTERVALS = ("1 minute", "5 minutes", "1 hour")

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}
_INTERVAL_RE = re.compile(r"^\s*(\d+)\s+(second|minute|hour|day)s?\s*$", re.IGNORECASE)


def interval_micros(text: str) -> int:
    """Length in microseconds of an interval such as ``'5 minutes'``."""
    match = _INTERVAL_RE.match(text or "")
    if not match:
        raise ValueError(f"unsupported interval: {text!r}")
    amount = int(match.group(1))
    if amount <= 0:
        raise ValueError(f"interval must be positive: {text!r}")
    return amount * _UNIT_SECONDS[match.group(2).lower()] * MICROS_PER_SECOND


def interval_micros_expr(col: Column) -> Column:
    """Column form of :func:`interval_micros` for the three standard texts.

    Any other text maps to NULL, so ledgers with unknown intervals stay
    visible but are never scheduled.
    """
    return (
        F.when(col == F.lit("1 minute"), F.lit(60 * MICROS_PER_SECOND))
        .when(col == F.lit("5 minutes"), F.lit(300 * MICROS_PER_SECOND))
        .when(col == F.lit("1 hour"), F.lit(3600 * MICROS_PER_SECOND))
        .cast("long")
    )


def as_utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def to_micros(ts: datetime) -> int:
    delta = as_utc(ts) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def floor_time(ts: datetime, step_micros: int) -> datetime:
    """Last grid point at or before ``ts``."""
    m = to_micros(ts)
    return from_micros(m - m % step_micros)


def micros(col: Column) -> Column:
    return F.unix_micros(col)


def floor_to_grid(col: Column, step_micros: int | Column) -> Column:
    """Last grid point at or before each timestamp, as a timestamp."""
    m = F.unix_micros(col)
    step = step_micros if isinstance(step_micros, Column) else F.lit(step_micros)
    return F.timestamp_micros(m - F.pmod(m, step))


def utc_date(col: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    m = F.unix_micros(col)
    day = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_month(col: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(col), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` rendering of a timestamp in UTC."""
    m = F.unix_micros(col)
    in_day = F.pmod(m, F.lit(MICROS_PER_DAY))
    secs = (in_day / F.lit(MICROS_PER_SECOND)).cast("long")
    frac = F.pmod(in_day, F.lit(MICROS_PER_SECOND))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(col), "yyyy-MM-dd"),
        F.lit(" "),
        two((secs / 3600).cast("long")),
        F.lit(":"),
        two(F.pmod((secs / 60).cast("long"), F.lit(60))),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
        F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
    )


def ts_lit(ts: datetime | None) -> Column:
    """Timestamp literal for a UTC instant (NULL for None)."""
    if ts is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(to_micros(ts)))


def with_window(df, ts_col: str, interval: str, prefix: str = "window"):
    """Add the tumbling window ``[start, end)`` of ``interval`` holding each row."""
    step = interval_micros(interval)
    start = floor_to_grid(F.col(ts_col), step)
    return df.withColumn(f"{prefix}_start", start).withColumn(
        f"{prefix}_end", F.timestamp_micros(F.unix_micros(start) + F.lit(step))
    )
