"""Exact money arithmetic on ``decimal(10,2)`` amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_decimal(col: Column, precision: int = 14, scale: int = 2) -> Column:
    """Cast an exact sum to ``decimal(precision, scale)`` or fail.

    A value too large for the declared type raises an error instead of being
    wrapped, rounded or turned into NULL, whatever the session's ANSI setting.
    """
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision + 1},0)")
    too_big = F.abs(col) >= limit
    return (
        F.when(too_big, F.raise_error(F.concat(F.lit(f"total does not fit decimal({precision},{scale}): "), col.cast("string"))))
        .otherwise(col)
        .cast(f"decimal({precision},{scale})")
    )


def sum_or_zero(col: Column) -> Column:
    """Sum that yields 0.00 instead of NULL for an empty or all-NULL group."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(20,2)"))
