"""Questions answered from pipeline definitions and their run ledger.

``pipelines`` has one row per declared pipeline (``pipeline_name,
source_relation, target_relation, time_interval, start_time, created_at``).
``runs`` has one row per ledger event (``pipeline_name, batch_id, event,
range_lo, range_hi, rows_loaded, logged_at``) where ``event`` is ``'intent'``
(bounds chosen, before the write) or ``'commit'`` (range written). Ledgers
may hold repeated events; every function here is insensitive to them.

All functions aggregate per pipeline or per batch first, so their cost grows
with the number of runs, never with the data the runs moved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timegrid import interval_micros_expr, to_micros

INTENT = "intent"
COMMIT = "commit"
# A repair adds late rows below the mark: it covers no range of its own, so its
# events are kept apart from those of window loads.
REPAIR = "repair"
REPAIRED = "repaired"
# Days of the copy were read again from the source, late rows included.
RELOADED = "reloaded"
# Loads were taken back out of the copy; the range is what has to be loaded again.
UNDONE = "undone"


def _events(runs: DataFrame) -> DataFrame:
    return runs.select("pipeline_name", "batch_id", "event", "range_lo", "range_hi", "rows_loaded", "logged_at").distinct()


def _marks(runs: DataFrame) -> DataFrame:
    return (
        runs.where(F.col("event") == F.lit(COMMIT))
        .groupBy("pipeline_name")
        .agg(F.max("range_hi").alias("last_processed_time"))
    )


def status(pipelines: DataFrame, runs: DataFrame, name: str | None = None) -> DataFrame:
    """Each pipeline with its source, interval and committed mark."""
    defs = pipelines.select("pipeline_name", "source_relation", "time_interval")
    if name is not None:
        defs = defs.where(F.col("pipeline_name") == F.lit(name))
    return defs.join(_marks(runs), "pipeline_name", "left").select(
        "pipeline_name", "source_relation", "time_interval", "last_processed_time"
    )


def run_history(runs: DataFrame) -> DataFrame:
    """One row per run: bounds, start, finish, outcome and rows loaded.

    Bounds come from the batch's earliest event; the finish and row count
    from its earliest commit.
    """
    ev = _events(runs).where(F.col("event").isin(INTENT, COMMIT))
    is_commit = F.col("event") == F.lit(COMMIT)
    per_batch = ev.groupBy("pipeline_name", "batch_id").agg(
        F.min(F.struct("logged_at", "range_lo", "range_hi")).alias("first"),
        F.min(F.when(F.col("event") == F.lit(INTENT), F.col("logged_at"))).alias("started_at"),
        F.min(F.when(is_commit, F.struct("logged_at", "rows_loaded"))).alias("commit"),
    )
    return per_batch.select(
        "pipeline_name",
        "batch_id",
        F.col("first.range_lo").alias("range_lo"),
        F.col("first.range_hi").alias("range_hi"),
        "started_at",
        F.col("commit.logged_at").alias("finished_at"),
        F.when(F.col("commit").isNotNull(), F.lit("committed")).otherwise(F.lit("open")).alias("outcome"),
        F.col("commit.rows_loaded").alias("rows_loaded"),
    )


def _latest_batch(runs: DataFrame) -> DataFrame:
    """Per pipeline: highest batch id, and whether it is an open intent."""
    ev = runs.select("pipeline_name", "batch_id", "event", "range_lo", "range_hi")
    per_batch = ev.groupBy("pipeline_name", "batch_id").agg(
        F.max((F.col("event") == F.lit(INTENT)).cast("int")).alias("has_intent"),
        F.max((F.col("event") == F.lit(COMMIT)).cast("int")).alias("has_commit"),
        F.min(F.when(F.col("event") == F.lit(INTENT), F.struct("range_lo", "range_hi"))).alias("bounds"),
    )
    top = per_batch.groupBy("pipeline_name").agg(
        F.max(F.struct("batch_id", "has_intent", "has_commit", "bounds")).alias("top")
    )
    return top.select(
        "pipeline_name",
        F.col("top.batch_id").alias("top_batch"),
        ((F.col("top.has_intent") == 1) & (F.col("top.has_commit") == 0)).alias("open_intent"),
        F.col("top.bounds.range_lo").alias("open_lo"),
        F.col("top.bounds.range_hi").alias("open_hi"),
    )


def _floor_clock(as_of: datetime, step: "F.Column") -> "F.Column":
    m = F.lit(to_micros(as_of))
    return F.timestamp_micros(m - F.pmod(m, step))


def next_window(pipelines: DataFrame, runs: DataFrame, as_of: datetime) -> DataFrame:
    """Bounds of each pipeline's next run at clock ``as_of``.

    An intent that never committed is reused as it was recorded, so a
    restarted run repeats exactly the range it had chosen.
    """
    step = interval_micros_expr(F.col("time_interval"))
    state = (
        pipelines.select("pipeline_name", "time_interval", "start_time")
        .join(_latest_batch(runs), "pipeline_name", "left")
        .join(_marks(runs), "pipeline_name", "left")
    )
    reuse = F.coalesce(F.col("open_intent"), F.lit(False))
    lo = F.when(reuse, F.col("open_lo")).otherwise(F.coalesce(F.col("last_processed_time"), F.col("start_time")))
    hi = F.when(step.isNull(), F.lit(None).cast("timestamp")).when(reuse, F.col("open_hi")).otherwise(_floor_clock(as_of, step))
    batch = F.when(reuse, F.col("top_batch")).otherwise(F.coalesce(F.col("top_batch"), F.lit(0)) + 1)
    out = state.select(
        "pipeline_name",
        batch.cast("long").alias("batch_id"),
        lo.alias("range_lo"),
        hi.alias("range_hi"),
        reuse.alias("reuses_open_intent"),
    )
    runnable = F.coalesce(
        F.col("range_lo").isNotNull() & F.col("range_hi").isNotNull() & (F.col("range_hi") > F.col("range_lo")), F.lit(False)
    )
    return out.withColumn("runnable", runnable)


def stalled(pipelines: DataFrame, runs: DataFrame, as_of: datetime, k: int = 2) -> DataFrame:
    """Pipelines with no commit, or whose mark lags ``floor(as_of)`` by > k windows."""
    step = interval_micros_expr(F.col("time_interval"))
    state = (
        pipelines.where(step.isNotNull())
        .select("pipeline_name", "time_interval")
        .join(_marks(runs), "pipeline_name", "left")
        .join(_latest_batch(runs), "pipeline_name", "left")
    )
    now_floor = F.unix_micros(_floor_clock(as_of, step))
    lag_micros = now_floor - F.unix_micros(F.col("last_processed_time"))
    out = state.where(F.col("last_processed_time").isNull() | (lag_micros > F.lit(k) * step))
    return out.select(
        "pipeline_name",
        "time_interval",
        "last_processed_time",
        F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        F.coalesce(F.col("open_intent"), F.lit(False)).alias("has_open_intent"),
    )


def gaps_and_overlaps(runs: DataFrame) -> DataFrame:
    """Consecutive committed ranges that do not tile time, and conflicts.

    The ordering window is partitioned by pipeline over one row per
    committed batch, so its input is the ledger, not the data.
    """
    committed = (
        runs.where(F.col("event") == F.lit(COMMIT)).select("pipeline_name", "batch_id", "range_lo", "range_hi").distinct()
    )
    w = Window.partitionBy("pipeline_name").orderBy("range_lo", "range_hi", "batch_id")
    paired = committed.select(
        "pipeline_name",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        "batch_id",
        F.lag("range_hi").over(w).alias("prev_range_hi"),
        "range_lo",
    )
    breaks = paired.where(F.col("prev_batch_id").isNotNull() & (F.col("range_lo") != F.col("prev_range_hi"))).withColumn(
        "kind", F.when(F.col("range_lo") > F.col("prev_range_hi"), F.lit("gap")).otherwise(F.lit("overlap"))
    )
    conflicts = (
        committed.groupBy("pipeline_name", "batch_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("range_lo").alias("lo"), F.min("range_hi").alias("hi"))
        .where(F.col("n") > 1)
        .select(
            "pipeline_name",
            F.col("batch_id").alias("prev_batch_id"),
            "batch_id",
            F.col("hi").alias("prev_range_hi"),
            F.col("lo").alias("range_lo"),
            F.lit("conflict").alias("kind"),
        )
    )
    return breaks.unionByName(conflicts)


def failed_runs(pipelines: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs never committed ('open') or committed only by a later retry."""
    ev = _events(runs)
    per_batch = ev.groupBy("pipeline_name", "batch_id").agg(
        F.min(F.when(F.col("event") == F.lit(INTENT), F.struct("logged_at", "range_lo", "range_hi"))).alias("intent"),
        F.min(F.when(F.col("event") == F.lit(COMMIT), F.col("logged_at"))).alias("commit_at"),
    )
    step = interval_micros_expr(F.col("time_interval"))
    joined = per_batch.where(F.col("intent").isNotNull()).join(
        pipelines.select("pipeline_name", step.alias("step")), "pipeline_name", "left"
    )
    took = F.unix_micros(F.col("commit_at")) - F.unix_micros(F.col("intent.logged_at"))
    status_col = (
        F.when(F.col("commit_at").isNull(), F.lit("open"))
        .when(F.col("step").isNotNull() & (took >= F.col("step")), F.lit("retried"))
    )
    return (
        joined.withColumn("status", status_col)
        .where(F.col("status").isNotNull())
        .select(
            "pipeline_name",
            "batch_id",
            F.col("intent.range_lo").alias("range_lo"),
            F.col("intent.range_hi").alias("range_hi"),
            F.col("intent.logged_at").alias("intent_at"),
            "commit_at",
            "status",
        )
    )


def rows_loaded_by_day(runs: DataFrame) -> DataFrame:
    """Commits and rows written per pipeline and UTC day of commit."""
    from tidemark.functions.timegrid import utc_date

    commits = (
        runs.where(F.col("event") == F.lit(COMMIT))
        .groupBy("pipeline_name", "batch_id")
        .agg(F.min(F.struct("logged_at", F.col("rows_loaded").alias("rows"))).alias("c"))
    )
    return commits.groupBy("pipeline_name", utc_date(F.col("c.logged_at")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(F.coalesce(F.col("c.rows"), F.lit(0))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count(F.when(F.col("c.rows") == 0, 1)).alias("empty_runs"),
    )


def commit_delays(pipelines: DataFrame, runs: DataFrame) -> DataFrame:
    """How long after its window closed each pipeline committed it.

    Per declared pipeline: committed batches, mean and greatest delay from a
    batch's ``range_hi`` to its first commit, and how many took at least one
    interval, which is the lateness a reader of that pipeline must allow for.
    """
    first_commit = (
        runs.where(F.col("event") == F.lit(COMMIT))
        .groupBy("pipeline_name", "batch_id")
        .agg(F.min("logged_at").alias("at"), F.max("range_hi").alias("hi"))
    )
    delay = (F.unix_micros("at") - F.unix_micros("hi")) / F.lit(1_000_000.0)
    step = interval_micros_expr(F.col("time_interval")) / F.lit(1_000_000.0)
    per_pipe = first_commit.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
    slow = first_commit.join(pipelines.select("pipeline_name", step.alias("step")), "pipeline_name").groupBy(
        "pipeline_name"
    ).agg(F.count(F.when(delay >= F.col("step"), 1)).alias("slow_commits"))
    return (
        pipelines.select("pipeline_name", "time_interval")
        .join(per_pipe, "pipeline_name", "left")
        .join(slow, "pipeline_name", "left")
        .select(
            "pipeline_name",
            "time_interval",
            F.coalesce(F.col("commits"), F.lit(0)).cast("long").alias("commits"),
            "avg_delay_seconds",
            "max_delay_seconds",
            F.coalesce(F.col("slow_commits"), F.lit(0)).cast("long").alias("slow_commits"),
        )
    )
