"""Hashes that stand for whole rows where only their equality matters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str]) -> Column:
    """A 64-bit hash of the named columns, in which a NULL's place counts too.

    Compare it only among the few rows that share a key: there, two different
    rows have equal hashes about once in 10^19 comparisons.
    """
    names = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(*names, *[c.isNull() for c in names])
