"""Keep a date-partitioned copy of a mutable source current.

Three strategies for sources that update and delete rows:

* :func:`merge_into` - upsert changed rows by key (never deletes);
* :func:`reload_recent` - replace the last N days with the source's rows;
* :func:`apply_change_log` - apply a log of inserts, updates and deletes.

Each works out which dates are affected (only their names reach the Spark
driver), builds those dates' new content from the copy and the changes, and
puts it in place in one step, so readers never see a date half done. How far
the source has been followed is recorded in the same step (:func:`marks`): a
call that failed anywhere is simply made again.

The copy may be any :class:`~tidemark.sources.snapshots.CopyTable`, also one that a
sync keeps loading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import as_utc, from_micros, ts_lit, utc_date
from tidemark.operators import mutable as mut
from tidemark.session import new_workspace
from tidemark.sources import fs
from tidemark.sources.snapshots import BATCH_COLUMN, CopyTable, day_text, in_dates
from tidemark.sources.tables import DATE_COLUMN, MUTABLE_SCHEMA

AppChange = Callable[[dict], dict | None]


@contextmanager
def _computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table in the shared folder, removed afterwards: a rewrite reads its changes several times."""
    spark, path = df.sparkSession, new_workspace(df.sparkSession, "changes")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete(spark, path)


def marks(spark: SparkSession, path: str) -> dict[str, int]:
    """How far each step has followed its source: the change log's ``seq``, times in microseconds."""
    return CopyTable(spark, path).snapshot().app.get("marks", {})


def _marking(name: str, value: int | None, then: AppChange | None = None) -> AppChange:
    """Record a mark, which never goes back."""

    def change(app: dict) -> dict | None:
        known = app.get("marks", {})
        if value is not None and value > known.get(name, value - 1):
            app = {**app, "marks": {**known, name: value}}
        return then(app) if then else app

    return change


def _affected(target: DataFrame, keys: DataFrame, new_rows: DataFrame, key: str) -> list[str]:
    """Dates that hold a row of ``keys`` or will; only the keys' range is read from the copy."""
    least, greatest = keys.agg(F.min(key), F.max(key)).first()
    old = target.where(F.col(key).between(least, greatest)).join(keys, key, "left_semi").select(DATE_COLUMN)
    new = new_rows.select(utc_date(F.col("txn_ts")).alias(DATE_COLUMN))
    return [day_text(r[0]) for r in old.unionByName(new).distinct().collect()]


def _without_batch(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BATCH_COLUMN, F.lit(None).cast("long"))


def merge_into(
    spark: SparkSession,
    path: str,
    changes: DataFrame,
    key: str = "txn_id",
    order_by: str = "updated_at",
    schema: T.StructType = MUTABLE_SCHEMA,
    record: AppChange = lambda app: app,
) -> list[str]:
    """Upsert ``changes`` into the copy at ``path`` by ``key``; return the dates rewritten.

    The latest change per key (by ``order_by``) replaces every copy row of
    that key as a whole; unmatched changes are inserted; nothing is deleted.
    A row whose time moved to another day ends up once, on the new day.
    """
    columns = schema.fieldNames()
    with _computed_once(mut.latest_change_per_key(changes, key, order_by).select(*columns)) as latest:

        def plan(target: DataFrame) -> tuple[DataFrame, list[str]] | None:
            days = _affected(target, latest.select(key), latest, key)
            if not days:
                return None
            current = target.where(in_dates(days)).select(*columns, BATCH_COLUMN)
            return mut.upsert(current, _without_batch(latest), key), days

        return CopyTable(spark, path).rewrite(plan, record)


def reload_recent(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    days: int = 7,
    as_of: datetime | None = None,
    schema: T.StructType = MUTABLE_SCHEMA,
    batch: int | None = None,
    record: AppChange = lambda app: app,
) -> list[str]:
    """Replace the span from midnight ``days`` before ``as_of`` up to ``as_of``.

    Copy rows in the span are dropped, stale or repeated, and the source's
    current rows for the span are written; days outside are untouched.
    """
    as_of = as_utc(as_of or datetime.now(timezone.utc))
    start = datetime.combine(as_of.date() - timedelta(days=days), datetime.min.time(), tzinfo=timezone.utc)
    last = (as_of - timedelta(microseconds=1)).date()
    dates = [day_text(start.date() + timedelta(days=i)) for i in range((last - start.date()).days + 1)]
    in_span = (F.col("txn_ts") >= ts_lit(start)) & (F.col("txn_ts") < ts_lit(as_of))
    columns = schema.fieldNames()
    fresh = source.where(in_span).select(*columns, F.lit(batch).cast("long").alias(BATCH_COLUMN))

    def plan(target: DataFrame) -> tuple[DataFrame, list[str]]:
        kept = target.where(in_dates(dates) & ~F.coalesce(in_span, F.lit(False))).select(*columns, BATCH_COLUMN)
        return kept.unionByName(fresh), dates

    return CopyTable(spark, path).rewrite(plan, record)


def apply_change_log(spark: SparkSession, path: str, log: DataFrame, schema: T.StructType = MUTABLE_SCHEMA) -> list[str]:
    """Apply inserts, updates and deletes by ``seq`` to the copy at ``path``.

    For each key the change with the greatest ``seq`` decides, whatever the
    arrival order, so an old update never resurrects a deleted row and a
    second application changes nothing. The greatest ``seq`` and change time
    applied are recorded as the marks ``change_seq`` and ``change_time``.
    """
    columns = schema.fieldNames()
    with _computed_once(mut.final_change_per_key(log)) as final:
        new_images = mut.images(final)
        seq = final.agg(F.max("seq")).first()[0]
        time = log.where(F.col("op").isin(*mut.VALID_OPS)).agg(F.unix_micros(F.max("changed_at"))).first()[0]

        def plan(target: DataFrame) -> tuple[DataFrame, list[str]] | None:
            days = _affected(target, final.select("txn_id"), new_images, "txn_id")
            if not days:
                return None
            current = target.where(in_dates(days)).select(*columns, BATCH_COLUMN)
            return current.join(final.select("txn_id"), "txn_id", "left_anti").unionByName(_without_batch(new_images)), days

        return CopyTable(spark, path).rewrite(plan, _marking("change_seq", seq, _marking("change_time", time)))


def merge_since(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    mark: datetime | None = None,
    seq: str = "updated_at",
    key: str = "txn_id",
    schema: T.StructType = MUTABLE_SCHEMA,
) -> datetime | None:
    """A keyed sequence sync: upsert every source row changed since the mark.

    Rows with ``mark <= seq`` are merged by ``key``; the new mark, recorded
    with the table, is the greatest ``seq`` plus one microsecond, so rows
    sharing that instant are not read again. With no newer rows the mark
    stays. Without ``mark`` the last recorded one is used.
    """
    if mark is None:
        last = marks(spark, path).get("merged")
        mark = from_micros(last) if last is not None else None
    changes = source if mark is None else source.where(F.col(seq) >= ts_lit(mark))
    top = changes.agg(F.unix_micros(F.max(seq))).collect()[0][0]
    if top is None:
        return mark
    merge_into(spark, path, changes, key, seq, schema, _marking("merged", top + 1))
    return from_micros(top + 1)
