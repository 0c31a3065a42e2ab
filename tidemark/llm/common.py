"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_workspace
from tidemark.sources.fs import delete

# Stands for a NULL document id where ids are compared or joined.
NO_ID = -(2**63)
# Rows that one task numbers at a time in running_start.
ROWS_PER_BUCKET = 20_000
# Folders written by ``saved`` since the innermost ``settled`` began.
_WRITTEN: ContextVar[list[str]] = ContextVar("written", default=[])


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    The written files replace the lineage: losing an executor costs the tasks
    it was running, not the stages before this point.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    _WRITTEN.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """What ``make`` returns, saved. Tables that were saved on the way to it are removed, unless it fails."""
    outer = _WRITTEN.set([])
    try:
        out = saved(make(), label)
        *passing, kept = _WRITTEN.get()
    finally:
        _WRITTEN.reset(outer)
    _WRITTEN.get().append(kept)
    for path in passing:
        delete(out.sparkSession, path)
    return out


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``doc``: the id with NULL replaced, for grouping and joining."""
    return docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"))


def without(docs: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rows whose hash of ``doc_id`` and ``text`` is the ``key`` of a row of ``rejected``."""
    key = unused(docs, "key")
    # Saved, so that Spark knows the size before it chooses whether to shuffle the texts.
    rejected = saved(rejected.select(F.col("key").alias(key)).distinct(), label)
    return docs.join(rejected, F.xxhash64("doc_id", "text") == F.col(key), "left_anti")


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL is empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def rows(schema: pa.Schema, *columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def running_start(df: DataFrame, starts: dict[str, tuple[Sequence[str], Column]], order: Sequence[str | Column]) -> DataFrame:
    """Add columns that hold, for each row, the sum of a weight over the rows before it.

    ``starts`` maps a new column to its group columns and its weight; a weight
    of 1 numbers the rows of a group from 0 without gaps. ``order`` must tell
    rows apart, but for rows that are equal throughout.

    No group is brought into one task: rows are dealt by a hash of ``order``
    into buckets whose number follows the row count, summed within their
    bucket, and shifted by the totals of the buckets before. ``df`` is read
    three times, so pass a saved table or a cheap plan.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    out = dealt
    for name, (groups, weight) in starts.items():
        inside = Window.partitionBy("_bucket", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        totals = dealt.groupBy("_bucket", *groups).agg(F.sum(weight).alias("_total"))
        shifts = totals.select("_bucket", *groups, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
        out = out.withColumn(name, F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        out = out.join(shifts, ["_bucket", *groups]).withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")
    return out.drop("_bucket")
