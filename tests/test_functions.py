"""Time-grid helpers, checked sums and sizes."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.money import checked_decimal
from tidemark.functions.timegrid import (
    floor_time,
    floor_to_grid,
    interval_micros,
    to_micros,
    ts_lit,
    utc_date,
    utc_text,
)
from tidemark.sources.tables import readable_size

UTC = timezone.utc


def test_interval_parsing():
    assert interval_micros("1 minute") == 60_000_000
    assert interval_micros("5 minutes") == 300_000_000
    assert interval_micros("1 hour") == 3_600_000_000
    with pytest.raises(ValueError):
        interval_micros("fortnight")


def test_floor_time_on_epoch_grid():
    t = datetime(2025, 12, 27, 13, 7, 31, tzinfo=UTC)
    assert floor_time(t, interval_micros("5 minutes")) == datetime(2025, 12, 27, 13, 5, tzinfo=UTC)
    assert floor_time(t, interval_micros("1 hour")) == datetime(2025, 12, 27, 13, tzinfo=UTC)
    exact = datetime(2025, 12, 27, 13, 0, tzinfo=UTC)
    assert floor_time(exact, interval_micros("1 hour")) == exact


def test_utc_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        t = datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
        row = spark.range(1).select(
            utc_date(ts_lit(t)).alias("d"),
            F.unix_micros(floor_to_grid(ts_lit(t), interval_micros("1 hour"))).alias("h"),
            utc_text(ts_lit(t)).alias("s"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["d"] == date(2025, 12, 31)
    assert row["h"] == to_micros(datetime(2025, 12, 31, 23, tzinfo=UTC))
    assert row["s"] == "2025-12-31 23:59:59.999999"


def test_checked_decimal_raises_on_overflow(spark):
    ok = spark.createDataFrame([(Decimal("999999999999.99"),)], "x decimal(20,2)")
    assert ok.select(checked_decimal(F.col("x"))).collect()[0][0] == Decimal("999999999999.99")
    big = spark.createDataFrame([(Decimal("1000000000000.00"),)], "x decimal(20,2)")
    with pytest.raises(Exception, match="does not fit"):
        big.select(checked_decimal(F.col("x"))).collect()


def test_readable_size():
    assert readable_size(512) == "512 bytes"
    assert readable_size(88 * 1024 * 1024) == "88 MB"
