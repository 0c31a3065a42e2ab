"""Sync-window analysis: how rows fall into the windows of each interval.

These reports size the freshness setting of a time-interval pipeline. Each
makes a single scan of the source: wider grids are derived from the finest
one (the grids nest because all are aligned to the Unix epoch), and several
intervals are computed as columns of one aggregate and then unpivoted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timegrid import (
    STANDARD_INTERVALS,
    floor_time,
    floor_to_grid,
    interval_micros,
    seconds_between,
    ts_lit,
    with_window,
)


def window_load_sizes(txns: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Rows and amount per non-empty window ``[w, w + interval)``."""
    return (
        with_window(txns, "txn_ts", interval)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount_usd").alias("gross_usd"))
    )


def window_batch_counts(txns: DataFrame, intervals=STANDARD_INTERVALS) -> DataFrame:
    """Non-empty windows (hence written batches) of a full sync, per interval.

    The source is aggregated once on the finest grid; coarser windows are
    sums of finer ones, so the other intervals never touch raw rows.
    """
    steps = sorted((interval_micros(i), i) for i in intervals)
    finest = steps[0][0]
    if any(s % finest for s, _ in steps):
        raise ValueError("intervals must nest: each must be a multiple of the finest")
    base = txns.groupBy(floor_to_grid(F.col("txn_ts"), finest).alias("w")).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for step, text in steps:
        per_window = base.groupBy(floor_to_grid(F.col("w"), step).alias("w")).agg(F.sum("n").alias("n"))
        parts.append(
            per_window.agg(
                F.lit(text).alias("time_interval"),
                F.count(F.lit(1)).alias("windows"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.max("n").cast("long").alias("max_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "time_interval",
        "windows",
        "rows",
        F.try_divide("rows", "windows").cast("double").alias("rows_per_window"),
        "max_rows",
    )


def freshness_by_interval(
    txns: DataFrame,
    lo: datetime,
    hi: datetime,
    intervals=STANDARD_INTERVALS,
) -> DataFrame:
    """Rows loaded, rows missed and load lag per interval, over ``[lo, hi)``.

    A row is loaded when it was committed by the end of its window, the
    moment an incremental run closes that window; otherwise the run misses it.
    All intervals are columns of one aggregate over a single scan.
    """
    rows = txns.where((F.col("txn_ts") >= ts_lit(lo)) & (F.col("txn_ts") < ts_lit(hi)))
    aggs = []
    for i, text in enumerate(intervals):
        step = interval_micros(text)
        end = F.timestamp_micros(F.unix_micros(floor_to_grid(F.col("txn_ts"), step)) + F.lit(step))
        loaded = F.col("committed_at") <= end
        lag = F.when(loaded, seconds_between(end, F.col("txn_ts")))
        aggs += [
            F.count(F.when(loaded, 1)).alias(f"l{i}"),
            F.count(F.when(~loaded, 1)).alias(f"m{i}"),
            F.avg(lag).alias(f"a{i}"),
            F.max(lag).alias(f"x{i}"),
        ]
    wide = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(text).alias("time_interval"),
            F.col(f"l{i}").cast("long").alias("rows_loaded"),
            F.col(f"m{i}").cast("long").alias("rows_missed"),
            F.col(f"a{i}").cast("double").alias("mean_lag_seconds"),
            F.col(f"x{i}").cast("double").alias("max_lag_seconds"),
        )
        for i, text in enumerate(intervals)
    ]
    return wide.select(F.inline(F.array(*structs)))


def missed_late_rows(txns: DataFrame, first_tick: datetime, last_tick: datetime, interval: str = "1 minute") -> DataFrame:
    """Rows an incremental schedule never loads: committed after their window.

    The schedule backfills at ``first_tick`` and then runs every whole minute
    up to ``last_tick``; the run at a window's end loads that window, so a
    row committed later than its window's end is missed for good.
    """
    step = interval_micros(interval)
    lo = floor_time(first_tick, step)
    hi = floor_time(last_tick, step)
    end = F.timestamp_micros(F.unix_micros(floor_to_grid(F.col("txn_ts"), step)) + F.lit(step))
    return (
        txns.where((F.col("txn_ts") >= ts_lit(lo)) & (F.col("txn_ts") < ts_lit(hi)))
        .withColumn("window_end", end)
        .where(F.col("committed_at") > F.col("window_end"))
        .select(
            "txn_id",
            "txn_ts",
            "committed_at",
            "window_end",
            seconds_between(F.col("committed_at"), F.col("txn_ts")).alias("lag_seconds"),
        )
    )
