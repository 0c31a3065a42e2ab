"""Jobs in which a sync's copy is loaded, maintained and described by several steps.

All of them work on the copy that the sync itself keeps loading, in a fresh
store under the session's shared root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.sync import PIPELINE, source_pipeline
from tidemark.plans import maintain, statistics
from tidemark.plans.pipeline import PipelineStore, TimeIntervalPipeline, oldest_open_write, sequence_pipeline
from tidemark.session import configure, new_workspace
from tidemark.sources.catalog import LinkedCatalog
from tidemark.sources.tables import CHANGES_SCHEMA, DATE_COLUMN, load, table_path

UTC = timezone.utc
YEAR_END = datetime(2026, 1, 1, tzinfo=UTC)

_TXN = "txn_id, customer_id, merchant, category, amount_usd, currency, country, timezone('UTC', txn_ts) AS txn_ts, status"


def _store(spark: SparkSession, label: str) -> PipelineStore:
    configure(spark)
    return PipelineStore(spark, new_workspace(spark, label))


SYNC_OVERLAPPING_RUNS_SQL = f"""
SELECT {_TXN} FROM txn_source
WHERE txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND committed_at <= CASE
    WHEN txn_ts < TIMESTAMPTZ '2025-12-30 00:00:00+00' THEN TIMESTAMPTZ '2025-12-30 00:00:00+00'
    WHEN txn_ts < TIMESTAMPTZ '2025-12-31 00:00:00+00' THEN TIMESTAMPTZ '2025-12-31 00:00:00+00'
    ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END
"""


def sync_overlapping_runs(spark: SparkSession, root: str) -> DataFrame:
    """Two runs of the same tick at once load its windows once; the next tick goes on from there."""
    store = _store(spark, "overlapping_runs")
    store.declare(source_pipeline(root, "1 hour"), datetime(2025, 12, 30, tzinfo=UTC))
    with ThreadPoolExecutor(2) as both:
        runners = [PipelineStore(spark, store.root) for _ in range(2)]
        list(both.map(lambda s: s.run(PIPELINE, datetime(2025, 12, 31, tzinfo=UTC)), runners))
    store.run(PIPELINE, YEAR_END)
    return store.read(PIPELINE)


SYNC_WITH_NIGHTLY_RELOAD_SQL = f"""
SELECT {_TXN} FROM txn_source
WHERE txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND committed_at <= least(greatest(timezone('UTC', date_trunc('day', timezone('UTC', txn_ts)) + INTERVAL 2 DAY),
                                     TIMESTAMPTZ '2025-12-22 00:00:00+00'), TIMESTAMPTZ '2026-01-01 00:00:00+00')
"""


def sync_with_nightly_reload(
    spark: SparkSession,
    root: str,
    first: datetime = datetime(2025, 12, 22, tzinfo=UTC),
    last: datetime = YEAR_END,
    days: int = 2,
) -> DataFrame:
    """Load every minute's window, and each midnight read the last days again for rows that came late."""
    store = _store(spark, "nightly_reload")
    store.declare(source_pipeline(root, "1 minute"), first)
    night = first
    while night < last:
        store.replay(PIPELINE, night, night + timedelta(days=1))
        night += timedelta(days=1)
        store.reload(PIPELINE, days, night)
    return store.read(PIPELINE)


BOOTSTRAP_MUTABLE_COPY_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM txn_changes WHERE op IN ('I', 'U', 'D') ORDER BY seq),
f AS (SELECT DISTINCT ON (txn_id) * FROM v ORDER BY txn_id, seq DESC),
u AS (SELECT * FROM txn_mutable WHERE updated_at >= coalesce((SELECT max(changed_at) FROM v), TIMESTAMPTZ '0001-01-01 00:00:00+00')),
r AS (SELECT * FROM txn_target t WHERE updated_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f WHERE f.txn_id = t.txn_id)
      UNION ALL
      SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status, changed_at FROM f WHERE op <> 'D'),
o AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.txn_id = r.txn_id) UNION ALL SELECT * FROM u)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, timezone('UTC', txn_ts) AS txn_ts, status,
       timezone('UTC', updated_at) AS updated_at FROM o
"""


def bootstrap_mutable_copy(spark: SparkSession, root: str) -> DataFrame:
    """Start a copy of a mutable source from its past state, and bring it up to date by log and upsert."""
    store = _store(spark, "bootstrap")
    name = "mutable_copy"
    store.declare(sequence_pipeline(name, table_path(root, "txn_target"), name, source_relation="txn_target"), YEAR_END)
    follow_mutable_source(spark, store.copy_path(name), load(spark, root, "txn_changes"), load(spark, root, "txn_mutable"))
    return store.read(name)


def follow_mutable_source(spark: SparkSession, path: str, log: DataFrame, source: DataFrame) -> None:
    """Apply a change log to a copy, then upsert what the source changed since the log's last change.

    Each step records its mark with its rows. After a failure, at any point,
    call it again: steps that were done change nothing.
    """
    maintain.apply_change_log(spark, path, log)
    until = maintain.marks(spark, path).get("change_time")
    maintain.merge_into(spark, path, source if until is None else source.where(F.unix_micros("updated_at") >= F.lit(until)))


HOURLY_TOTALS = """
SELECT timestamp_micros(unix_micros(txn_ts) - pmod(unix_micros(txn_ts), 3600000000)) AS hour_start, category,
       count(*) AS txns, sum(amount_usd) AS gross_usd
FROM {rows} GROUP BY ALL
"""

HOURLY_ROLLUP_SYNC_SQL = """
SELECT date_trunc('hour', timezone('UTC', txn_ts)) AS hour_start, category, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd
FROM txn_source
WHERE txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND committed_at <= CASE
    WHEN txn_ts < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN TIMESTAMPTZ '2025-12-01 00:00:00+00'
    WHEN txn_ts < TIMESTAMPTZ '2025-12-15 00:00:00+00' THEN TIMESTAMPTZ '2025-12-15 00:00:00+00'
    ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END
GROUP BY ALL
"""


def hourly_rollup_sync(spark: SparkSession, root: str) -> DataFrame:
    """Keep hourly totals per category in step; the transform is declared once and survives a restart."""
    store = _store(spark, "hourly_rollup")
    rollup = TimeIntervalPipeline(
        "hourly_totals", table_path(root, "txn_source"), "hourly_totals", "1 hour", transform=HOURLY_TOTALS, date_column="hour_start"
    )
    store.declare(rollup, datetime(2025, 12, 1, tzinfo=UTC))
    restarted = PipelineStore(spark, store.root)
    restarted.run(rollup.name, datetime(2025, 12, 15, tzinfo=UTC))
    restarted.run(rollup.name, YEAR_END)
    return restarted.read(rollup.name)


SYNC_ALL_SOURCES_SQL = """
SELECT 'txn_source' AS source_relation, TIMESTAMP '2026-01-01 00:00:00' AS mark_time, NULL::BIGINT AS mark_seq,
       (SELECT count(*) FROM txn_source WHERE txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        AND committed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS rows_loaded
UNION ALL
SELECT 'txn_mutable', timezone('UTC', max(updated_at)) + INTERVAL 1 MICROSECOND, NULL, count(*) FROM txn_mutable
UNION ALL
SELECT 'txn_changes', NULL, max(seq) + 1, count(*) FROM txn_changes
"""


def sync_all_sources(spark: SparkSession, root: str, as_of: datetime = YEAR_END) -> DataFrame:
    """Sync three sources, each by its own progress column, and tell how far each got."""
    store = _store(spark, "all_sources")
    declared = [
        source_pipeline(root, "1 minute"),
        sequence_pipeline("mutable_sync", table_path(root, "txn_mutable"), "mutable_copy", source_relation="txn_mutable"),
        sequence_pipeline(
            "changes_sync", table_path(root, "txn_changes"), "changes_copy", "seq",
            date_column="changed_at", columns=tuple(CHANGES_SCHEMA.fieldNames()), source_relation="txn_changes",
        ),
    ]
    for pipeline in declared:
        store.declare(pipeline, as_of)
        store.run(pipeline.name, as_of)
    counts = [store.read(p.name).agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn("pipeline_name", F.lit(p.name)) for p in declared]
    loaded = reduce(DataFrame.unionByName, counts)
    return store.marks().join(loaded, "pipeline_name").select("source_relation", "mark_time", "mark_seq", "rows_loaded")


# Each date's rows, and how many loads brought some: it has at least as many files before.
COMPACTION_ROWS_SQL = """
WITH loads AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-12-31 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 4 HOUR)) AS t),
c AS (SELECT txn_ts, committed_at, (SELECT min(t) FROM loads WHERE t > txn_ts) AS load FROM txn_source)
SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, count(*) AS rows, count(DISTINCT load) AS loads
FROM c WHERE committed_at <= load GROUP BY 1
"""


def compaction_report(spark: SparkSession, root: str, files_per_date: int = 1) -> DataFrame:
    """Files and bytes of each date of a synced copy, before and after merging its small files."""
    store = _store(spark, "compaction")
    clock = datetime(2025, 12, 31, tzinfo=UTC)
    store.declare(source_pipeline(root, "1 hour"), clock)
    while clock < YEAR_END:
        clock += timedelta(hours=4)
        store.run(PIPELINE, clock)
    table = store.table(PIPELINE)
    before = table.inventory()
    store.compact(PIPELINE, files_per_date)
    after = table.inventory().select(DATE_COLUMN, F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
    return before.join(after, DATE_COLUMN).select(
        DATE_COLUMN, "rows", F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before"), "files_after", "bytes_after"
    )


SYNC_WAITS_FOR_WRITERS_SQL = """
WITH r AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-12-22 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 1 DAY)) AS t),
o AS (SELECT t, min(txn_ts) AS oldest FROM r LEFT JOIN txn_source ON txn_ts < t AND committed_at > t GROUP BY t),
m AS (SELECT t, oldest, date_trunc('minute', coalesce(oldest, t)) AS mark FROM o),
b AS (SELECT *, coalesce(lag(mark) OVER (ORDER BY t), TIMESTAMPTZ '0001-01-01 00:00:00+00') AS lo FROM m)
SELECT timezone('UTC', t) AS run_at, timezone('UTC', oldest) AS oldest_open, timezone('UTC', mark) AS last_processed_time,
       (SELECT count(*) FROM txn_source WHERE txn_ts >= lo AND txn_ts < mark) AS rows_loaded
FROM b
"""


def sync_waits_for_writers(
    spark: SparkSession, root: str, first: datetime = datetime(2025, 12, 22, tzinfo=UTC), last: datetime = YEAR_END
) -> DataFrame:
    """Run each midnight, but close no window while a write that began in it is open; report the runs."""
    store, source = _store(spark, "open_writers"), load(spark, root, "txn_source")
    runs, clock = [], first
    while clock <= last:
        oldest = oldest_open_write(source, clock)
        if clock == first:
            done = store.declare(source_pipeline(root, "1 minute"), clock, oldest_open=oldest)
        else:
            done = store.run(PIPELINE, clock, oldest_open=oldest)
        runs.append((clock, oldest, done.range_hi, done.rows_loaded))
        clock += timedelta(days=1)
    return spark.createDataFrame(runs, "run_at timestamp, oldest_open timestamp, last_processed_time timestamp, rows_loaded bigint")


# Rows, and of each column the bounds and the exact number of distinct values, after each load.
COPY_STATISTICS_SQL = """
WITH r AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-12-25 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 1 DAY)) AS t),
c AS (SELECT *, (SELECT min(t) FROM r WHERE t > txn_ts) AS load FROM txn_source),
v AS (SELECT r.t, c.* FROM r JOIN c ON c.load <= r.t AND c.committed_at <= c.load)
""" + " UNION ALL ".join(
    f"""SELECT timezone('UTC', t) AS loaded_at, '{name}' AS column_name, count(*) AS row_count, {text.format(f"min({name})")} AS min_value,
    {text.format(f"max({name})")} AS max_value, count(DISTINCT {name}) AS distinct_count FROM v GROUP BY t"""
    for name, text in {
        **dict.fromkeys(("txn_id", "customer_id", "merchant", "category", "amount_usd", "currency", "country", "status"), "CAST({} AS VARCHAR)"),
        "txn_ts": "strftime(timezone('UTC', {}), '%Y-%m-%d %H:%M:%S.%f')",
    }.items()
)


def copy_statistics_upkeep(
    spark: SparkSession, root: str, first: datetime = datetime(2025, 12, 25, tzinfo=UTC), last: datetime = YEAR_END
) -> DataFrame:
    """Bring a copy's stored statistics up to date after each load, from its rows alone; report them as of every load."""
    store = _store(spark, "statistics_upkeep")
    store.declare(source_pipeline(root, "1 minute"), first)
    table, clock, loads = store.table(PIPELINE), first, []
    while True:
        statistics.refresh(table)
        loads.append((clock, table.snapshot()))
        if clock >= last:
            break
        clock += timedelta(days=1)
        store.run(PIPELINE, clock)
    each = [
        statistics.column_statistics(table, then).select(
            F.lit(at).alias("loaded_at"), "column_name", "row_count", "min_value", "max_value", "distinct_count"
        )
        for at, then in loads
    ]
    return reduce(DataFrame.unionByName, each)


def all_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every table of every schema under ``root``, with its columns and row count."""
    configure(spark)
    return LinkedCatalog(spark, root, schemas=True).contents()
