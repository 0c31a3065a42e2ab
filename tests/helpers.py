"""Small tables built by tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tidemark.session import new_workspace
from tidemark.sources.tables import CHANGES_SCHEMA, MUTABLE_SCHEMA, SOURCE_SCHEMA, nullable

UTC = timezone.utc
DAY = datetime(2025, 12, 1, tzinfo=UTC)


def at(minutes: float, base: datetime = DAY) -> datetime:
    return base + timedelta(minutes=minutes)


def txn(tid, ts, committed=None, merchant="Shop", amount="10.00", status="POSTED", customer=1):
    """One source row (made up for the test)."""
    return (tid, customer, merchant, "misc", Decimal(amount), "USD", "Nowhere", ts, status, committed or ts)


def mrow(tid, ts, updated=None, merchant="Shop", amount="10.00"):
    return (tid, 1, merchant, "misc", Decimal(amount), "USD", "Nowhere", ts, "POSTED", updated or ts)


def change(seq, op, tid, ts, changed_at, merchant="Shop"):
    if op == "D":
        return (seq, op, tid, None, None, None, None, None, None, None, None, changed_at)
    return (seq, op, tid, 1, merchant, "misc", Decimal("10.00"), "USD", "Nowhere", ts, "POSTED", changed_at)


def write(spark, rows, schema, label="table"):
    path = f"{new_workspace(spark, 'test')}/{label}"
    spark.createDataFrame(rows, nullable(schema)).write.parquet(path)
    return path


def source_table(spark, rows):
    return write(spark, rows, SOURCE_SCHEMA, "txn_source")


def mutable_rows(spark, rows):
    return spark.createDataFrame(rows, nullable(MUTABLE_SCHEMA))


def changes_frame(spark, rows):
    return spark.createDataFrame(rows, nullable(CHANGES_SCHEMA))


def ids(df, col="txn_id"):
    return sorted(r[0] for r in df.select(col).collect())
