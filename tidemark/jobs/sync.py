"""Sync jobs: declare a pipeline over the operational source and run it.

Each job writes its pipeline store (targets and ledger) in a fresh folder
under the session's shared root and returns the committed rows of the copy,
read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reports as rep
from tidemark.plans.pipeline import PipelineStore, TimeIntervalPipeline
from tidemark.session import configure, new_workspace
from tidemark.sources.catalog import LinkedCatalog
from tidemark.sources.tables import (
    SOURCE_REQUIRED,
    SOURCE_SCHEMA,
    TXN_COLUMNS,
    append_rows,
    load,
    read_table,
    table_path,
)

UTC = timezone.utc
PIPELINE = "transactions_sync"
TARGET = "transactions_copy"

_COPY_COLUMNS = "txn_id, customer_id, merchant, category, amount_usd, currency, country, timezone('UTC', txn_ts) AS txn_ts, status"


def _store(spark: SparkSession, label: str) -> PipelineStore:
    configure(spark)
    return PipelineStore(spark, new_workspace(spark, label))


def source_pipeline(root: str, interval: str, start_time: datetime | None = None) -> TimeIntervalPipeline:
    """The sync of ``txn_source`` that these jobs declare."""
    return TimeIntervalPipeline(
        name=PIPELINE,
        source=table_path(root, "txn_source"),
        source_relation="txn_source",
        target_relation=TARGET,
        interval=interval,
        start_time=start_time,
    )


def backfilled_copy(
    spark: SparkSession,
    root: str,
    interval: str = "1 minute",
    as_of: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    start_time: datetime | None = None,
) -> tuple[PipelineStore, DataFrame]:
    store = _store(spark, "sync")
    store.declare(source_pipeline(root, interval, start_time), as_of)
    return store, store.read(PIPELINE)


SYNC_BACKFILL_SQL = f"""
WITH v AS (SELECT * FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT {_COPY_COLUMNS} FROM v
WHERE txn_ts >= (SELECT min(txn_ts) FROM v) AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def sync_backfill(
    spark: SparkSession,
    root: str,
    interval: str = "1 minute",
    as_of: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    start_time: datetime | None = None,
) -> DataFrame:
    """Declare a sync of ``txn_source`` and backfill it up to the last closed window."""
    return backfilled_copy(spark, root, interval, as_of, start_time)[1]


BACKFILL_DAILY_VOLUME_SQL = f"""
WITH v AS (SELECT * FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
c AS (SELECT * FROM v WHERE txn_ts >= (SELECT min(txn_ts) FROM v) AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(14,2)) AS gross_usd
FROM c GROUP BY 1 ORDER BY txn_date DESC LIMIT 14
"""


def backfill_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the copy, read it back and report its 14 latest days."""
    _, copy = backfilled_copy(spark, root)
    return rep.daily_volume(copy, 14)


RECONCILE_COUNTS_SQL = """
WITH v AS (SELECT * FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT (SELECT count(*) FROM txn_source) AS source_rows,
       (SELECT count(*) FROM v WHERE txn_ts >= (SELECT min(txn_ts) FROM v)
          AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS target_rows
"""


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the source and of its backfilled copy, as written."""
    _, copy = backfilled_copy(spark, root)
    return rep.reconcile(load(spark, root, "txn_source"), copy)


RECONCILE_BY_DAY_SQL = """
WITH v AS (SELECT * FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
c AS (SELECT * FROM v WHERE txn_ts >= (SELECT min(txn_ts) FROM v) AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
s AS (SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, count(*) AS n FROM txn_source GROUP BY 1),
t AS (SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, count(*) AS n FROM c GROUP BY 1)
SELECT txn_date, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.n, 0) - coalesce(t.n, 0) AS missing_rows
FROM s FULL OUTER JOIN t USING (txn_date)
"""


def reconcile_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date, rows of the source and of its backfilled copy as written."""
    _, copy = backfilled_copy(spark, root)
    return rep.reconcile_by_day(load(spark, root, "txn_source"), copy)


def _incremental_sql(interval_us: int, late_us: int, t0: str, t1: str) -> str:
    floor_t0 = f"((epoch_us(TIMESTAMPTZ '{t0}') - {late_us}) // {interval_us}) * {interval_us}"
    floor_t1 = f"((epoch_us(TIMESTAMPTZ '{t1}') - {late_us}) // {interval_us}) * {interval_us}"
    return f"""
WITH s AS (SELECT min(txn_ts) AS st FROM txn_source WHERE committed_at <= TIMESTAMPTZ '{t0}')
SELECT {_COPY_COLUMNS} FROM txn_source, s
WHERE txn_ts >= s.st AND epoch_us(txn_ts) < {floor_t1}
  AND CASE WHEN epoch_us(txn_ts) < {floor_t0} THEN committed_at <= TIMESTAMPTZ '{t0}'
           ELSE epoch_us(committed_at) <= (epoch_us(txn_ts) // {interval_us}) * {interval_us} + {interval_us} + {late_us} END
"""


SYNC_INCREMENTAL_SQL = _incremental_sql(60_000_000, 0, "2025-12-01 00:00:00+00", "2026-01-01 00:00:00+00")


def sync_incremental(
    spark: SparkSession,
    root: str,
    interval: str = "1 minute",
    first_tick: datetime = datetime(2025, 12, 1, tzinfo=UTC),
    last_tick: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    start_time: datetime | None = None,
    lateness: timedelta = timedelta(0),
) -> DataFrame:
    """Backfill at ``first_tick``, then run on every minute up to ``last_tick``.

    Each minute's run is its own ledger batch; the whole schedule executes as
    one distributed job (see :meth:`PipelineStore.replay`).
    """
    store = _store(spark, "sync_incremental")
    store.declare(source_pipeline(root, interval, start_time), first_tick, lateness=lateness)
    store.replay(PIPELINE, first_tick, last_tick, every=timedelta(minutes=1), lateness=lateness)
    return store.read(PIPELINE)


LATE_ROW_REPAIR_SQL = f"""
WITH s AS (SELECT min(txn_ts) AS st FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00')
SELECT {_COPY_COLUMNS} FROM txn_source, s
WHERE txn_ts >= s.st AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def late_row_repair(
    spark: SparkSession,
    root: str,
    first_tick: datetime = datetime(2025, 12, 1, tzinfo=UTC),
    last_tick: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Incremental sync, then one repair run that loads every late row it missed."""
    store = _store(spark, "late_row_repair")
    store.declare(source_pipeline(root, "1 minute"), first_tick)
    store.replay(PIPELINE, first_tick, last_tick)
    store.repair(PIPELINE, last_tick)
    return store.read(PIPELINE)


SYNC_INFLIGHT_GUARD_SQL = _incremental_sql(60_000_000, 600_000_000, "2025-12-01 00:00:00+00", "2026-01-01 00:00:00+00")


def sync_inflight_guard(spark: SparkSession, root: str, lateness: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Incremental sync that holds each window open for ``lateness``."""
    return sync_incremental(spark, root, lateness=lateness)


SYNC_CATCH_UP_SQL = f"""
WITH s AS (SELECT min(txn_ts) AS st FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2025-12-20 00:02:00+00')
SELECT {_COPY_COLUMNS} FROM txn_source, s
WHERE (txn_ts >= s.st AND txn_ts < TIMESTAMPTZ '2025-12-20 00:00:00+00' AND committed_at <= TIMESTAMPTZ '2025-12-20 00:02:00+00')
   OR (txn_ts >= TIMESTAMPTZ '2025-12-20 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2025-12-27 13:05:00+00'
       AND committed_at <= TIMESTAMPTZ '2025-12-27 13:07:00+00')
"""


def sync_catch_up(
    spark: SparkSession,
    root: str,
    backfill_at: datetime = datetime(2025, 12, 20, 0, 2, tzinfo=UTC),
    resume_at: datetime = datetime(2025, 12, 27, 13, 7, tzinfo=UTC),
) -> DataFrame:
    """Backfill, then one run after an outage loads every missed window at once."""
    store = _store(spark, "sync_catch_up")
    store.declare(source_pipeline(root, "5 minutes"), backfill_at)
    store.run(PIPELINE, resume_at)
    return store.read(PIPELINE)


SYNC_RESET_SQL = f"""
WITH s AS (SELECT min(txn_ts) AS st FROM txn_source WHERE committed_at <= TIMESTAMPTZ '2025-12-15 08:20:00+00')
SELECT {_COPY_COLUMNS} FROM txn_source, s
WHERE committed_at <= TIMESTAMPTZ '2025-12-15 08:20:00+00' AND txn_ts >= s.st
  AND txn_ts < TIMESTAMPTZ '2025-12-15 08:00:00+00'
"""


def sync_reset(
    spark: SparkSession,
    root: str,
    first_at: datetime = datetime(2025, 11, 1, tzinfo=UTC),
    run_at: datetime = datetime(2025, 11, 15, tzinfo=UTC),
    again_at: datetime = datetime(2025, 12, 15, 8, 20, tzinfo=UTC),
) -> DataFrame:
    """Sync, reset the pipeline, declare it again: a fresh full backfill."""
    store = _store(spark, "sync_reset")
    store.declare(source_pipeline(root, "1 hour"), first_at)
    store.run(PIPELINE, run_at)
    store.reset(PIPELINE)
    store.declare(source_pipeline(root, "1 hour"), again_at)
    return store.read(PIPELINE)


def linked_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of ``txn_source`` as a read-only linked reader sees it."""
    configure(spark)
    catalog = LinkedCatalog(spark, root, prefix="linked")
    return rep.row_count(catalog.table("txn_source"))


LINKED_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM txn_source"


def live_insert(
    spark: SparkSession,
    source: str,
    lake: str,
    rows: list[tuple],
    backfill_at: datetime,
    k: int = 5,
) -> DataFrame:
    """Backfill, insert rows into the source, tick once, refresh, show the newest.

    ``source`` is a writable source table folder and ``lake`` the store
    root. The tick a minute after the backfill loads only the newly closed
    window; the reader sees the new rows only after it refreshes.
    """
    configure(spark)
    store = PipelineStore(spark, lake)
    pipeline = TimeIntervalPipeline(PIPELINE, source, TARGET, "1 minute", source_relation="txn_source")
    store.declare(pipeline, backfill_at)
    reader = store.reader()
    before = reader.table(TARGET).count()
    append_rows(spark, source, rows, SOURCE_SCHEMA, SOURCE_REQUIRED)
    store.run(PIPELINE, backfill_at + timedelta(minutes=1))
    if reader.table(TARGET).count() != before:
        raise RuntimeError("a reader that has not refreshed must keep its snapshot")
    reader.refresh()
    return rep.latest(reader.table(TARGET), k).select(*TXN_COLUMNS)


def refresh_visibility(spark: SparkSession, root: str, table: str, rows: list[tuple]) -> DataFrame:
    """Counts a linked reader returns before and after refreshing, across an append."""
    configure(spark)
    catalog = LinkedCatalog(spark, root)
    catalog.table(table).count()
    append_rows(spark, catalog.tables[table], rows, SOURCE_SCHEMA, SOURCE_REQUIRED)
    before = catalog.table(table).count()
    catalog.refresh(table)
    after = catalog.table(table).count()
    return spark.createDataFrame([(before, after)], "before_refresh bigint, after_refresh bigint")


def walkthrough(
    spark: SparkSession,
    source: str,
    customers: str,
    lake: str,
    rows: list[tuple],
    as_of: datetime,
) -> DataFrame:
    """The whole flow: sync the source, load the dimension, link, refresh, report.

    Returns one receipt row per step with the row count it produced.
    """
    from tidemark.jobs.tables import load_dimension

    configure(spark)
    store = PipelineStore(spark, f"{lake}/pipelines")
    store.declare(TimeIntervalPipeline(PIPELINE, source, TARGET, "1 minute", source_relation="txn_source"), as_of)
    load_dimension(read_table(spark, customers), f"{lake}/tables/customers")
    append_rows(spark, source, rows, SOURCE_SCHEMA, SOURCE_REQUIRED)
    store.run(PIPELINE, as_of + timedelta(minutes=1))
    reader = store.reader()
    dims = LinkedCatalog(spark, f"{lake}/tables")
    txns = reader.table(TARGET)
    steps = [
        ("source_rows", read_table(spark, source)),
        ("copy_rows", txns),
        ("customers", dims.table("customers")),
        ("daily_volume", rep.daily_volume(txns)),
        ("top_merchants", rep.top_merchants(txns)),
        ("customer_ltv", rep.customer_ltv(dims.table("customers"), txns)),
        ("latest_transactions", rep.latest(txns)),
    ]
    out = None
    for step, df in steps:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
