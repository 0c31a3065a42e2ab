"""Jobs over recorded pipeline definitions and run ledgers.

They read the ``sync_pipelines`` and ``sync_runs`` tables of a folder (the
same shapes a :class:`~tidemark.plans.pipeline.PipelineStore` keeps) and
answer operational questions: marks, run history, next bounds, stalls,
ledger holes and crashed runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import ledger
from tidemark.plans.folding import FoldedLedger
from tidemark.session import configure, new_workspace
from tidemark.sources.tables import load

UTC = timezone.utc
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return load(spark, root, "sync_pipelines"), load(spark, root, "sync_runs")


SYNC_STATUS_SQL = """
SELECT p.pipeline_name, p.source_relation, p.time_interval,
       timezone('UTC', (SELECT max(r.range_hi) FROM sync_runs r
                        WHERE r.pipeline_name = p.pipeline_name AND r.event = 'commit')) AS last_processed_time
FROM sync_pipelines p
"""


def sync_status(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Each declared sync with its source, window size and committed mark."""
    pipelines, runs = _tables(spark, root)
    return ledger.status(pipelines, runs, name)


SYNC_RUN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM sync_runs WHERE event IN ('intent', 'commit'))
SELECT pipeline_name, batch_id,
       timezone('UTC', arg_min(range_lo, (logged_at, range_lo, range_hi))) AS range_lo,
       timezone('UTC', arg_min(range_hi, (logged_at, range_lo, range_hi))) AS range_hi,
       timezone('UTC', min(logged_at) FILTER (WHERE event = 'intent')) AS started_at,
       timezone('UTC', min(logged_at) FILTER (WHERE event = 'commit')) AS finished_at,
       CASE WHEN count(*) FILTER (WHERE event = 'commit') > 0 THEN 'committed' ELSE 'open' END AS outcome,
       arg_min(rows_loaded, (logged_at, rows_loaded)) FILTER (WHERE event = 'commit') AS rows_loaded
FROM e GROUP BY pipeline_name, batch_id
"""


def sync_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every run of every sync: range, timing, outcome and rows loaded."""
    return ledger.run_history(_tables(spark, root)[1])


_STEP = "CASE time_interval WHEN '1 minute' THEN 60000000 WHEN '5 minutes' THEN 300000000 WHEN '1 hour' THEN 3600000000 END"

SYNC_NEXT_WINDOW_SQL = f"""
WITH b AS (SELECT pipeline_name, batch_id,
                  bool_or(event = 'intent') AS has_intent, bool_or(event = 'commit') AS has_commit,
                  min(range_lo) FILTER (WHERE event = 'intent') AS lo,
                  arg_min(range_hi, range_lo) FILTER (WHERE event = 'intent') AS hi
           FROM sync_runs GROUP BY 1, 2),
t AS (SELECT pipeline_name, max(batch_id) AS top FROM sync_runs GROUP BY 1),
m AS (SELECT pipeline_name, max(range_hi) AS mark FROM sync_runs WHERE event = 'commit' GROUP BY 1),
s AS (SELECT p.pipeline_name, p.start_time, {_STEP} AS step, t.top, m.mark,
             coalesce(b.has_intent AND NOT b.has_commit, false) AS reuse, b.lo, b.hi
      FROM sync_pipelines p LEFT JOIN t USING (pipeline_name) LEFT JOIN m USING (pipeline_name)
      LEFT JOIN b ON b.pipeline_name = p.pipeline_name AND b.batch_id = t.top),
r AS (SELECT pipeline_name,
             CASE WHEN reuse THEN top ELSE coalesce(top, 0) + 1 END AS batch_id,
             CASE WHEN reuse THEN lo ELSE coalesce(mark, start_time) END AS range_lo,
             CASE WHEN step IS NULL THEN NULL WHEN reuse THEN hi
                  ELSE make_timestamptz((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') // step) * step) END AS range_hi,
             reuse AS reuses_open_intent
      FROM s)
SELECT pipeline_name, batch_id, timezone('UTC', range_lo) AS range_lo, timezone('UTC', range_hi) AS range_hi,
       reuses_open_intent, coalesce(range_lo IS NOT NULL AND range_hi IS NOT NULL AND range_hi > range_lo, false) AS runnable
FROM r
"""


def sync_next_window(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each sync's next run bounds for a restart at ``as_of``."""
    pipelines, runs = _tables(spark, root)
    return ledger.next_window(pipelines, runs, as_of)


STALLED_SYNCS_SQL = f"""
WITH m AS (SELECT pipeline_name, max(range_hi) AS mark FROM sync_runs WHERE event = 'commit' GROUP BY 1),
t AS (SELECT pipeline_name, max(batch_id) AS top FROM sync_runs GROUP BY 1),
b AS (SELECT pipeline_name, batch_id, bool_or(event = 'intent') AND NOT bool_or(event = 'commit') AS open
      FROM sync_runs GROUP BY 1, 2),
s AS (SELECT p.pipeline_name, p.time_interval, {_STEP} AS step, m.mark, coalesce(b.open, false) AS has_open_intent
      FROM sync_pipelines p LEFT JOIN m USING (pipeline_name) LEFT JOIN t USING (pipeline_name)
      LEFT JOIN b ON b.pipeline_name = p.pipeline_name AND b.batch_id = t.top)
SELECT pipeline_name, time_interval, timezone('UTC', mark) AS last_processed_time,
       ((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') // step) * step - epoch_us(mark)) // 1000000 AS lag_seconds,
       has_open_intent
FROM s WHERE step IS NOT NULL
  AND (mark IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') // step) * step - epoch_us(mark) > 2 * step)
"""


def stalled_syncs(spark: SparkSession, root: str, as_of: datetime = AS_OF, k: int = 2) -> DataFrame:
    """Syncs whose mark lags ``as_of`` by more than ``k`` windows, or that never committed."""
    pipelines, runs = _tables(spark, root)
    return ledger.stalled(pipelines, runs, as_of, k)


LEDGER_GAPS_OVERLAPS_SQL = """
WITH c AS (SELECT DISTINCT pipeline_name, batch_id, range_lo, range_hi FROM sync_runs WHERE event = 'commit'),
o AS (SELECT pipeline_name, batch_id, range_lo,
             lag(batch_id) OVER w AS prev_batch_id, lag(range_hi) OVER w AS prev_range_hi
      FROM c WINDOW w AS (PARTITION BY pipeline_name ORDER BY range_lo, range_hi, batch_id))
SELECT pipeline_name, prev_batch_id, batch_id, timezone('UTC', prev_range_hi) AS prev_range_hi,
       timezone('UTC', range_lo) AS range_lo, CASE WHEN range_lo > prev_range_hi THEN 'gap' ELSE 'overlap' END AS kind
FROM o WHERE prev_batch_id IS NOT NULL AND range_lo <> prev_range_hi
UNION ALL
SELECT pipeline_name, batch_id, batch_id, timezone('UTC', min(range_hi)), timezone('UTC', min(range_lo)), 'conflict'
FROM c GROUP BY pipeline_name, batch_id HAVING count(*) > 1
"""


def ledger_gaps_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Committed ranges that leave a gap, overlap, or disagree for one batch."""
    return ledger.gaps_and_overlaps(_tables(spark, root)[1])


FAILED_RUNS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM sync_runs),
b AS (SELECT pipeline_name, batch_id,
             min(logged_at) FILTER (WHERE event = 'intent') AS intent_at,
             arg_min(range_lo, (logged_at, range_lo, range_hi)) FILTER (WHERE event = 'intent') AS range_lo,
             arg_min(range_hi, (logged_at, range_lo, range_hi)) FILTER (WHERE event = 'intent') AS range_hi,
             min(logged_at) FILTER (WHERE event = 'commit') AS commit_at
      FROM e GROUP BY 1, 2),
j AS (SELECT b.*, (SELECT {_STEP} FROM sync_pipelines p WHERE p.pipeline_name = b.pipeline_name) AS step
      FROM b WHERE intent_at IS NOT NULL)
SELECT pipeline_name, batch_id, timezone('UTC', range_lo) AS range_lo, timezone('UTC', range_hi) AS range_hi,
       timezone('UTC', intent_at) AS intent_at, timezone('UTC', commit_at) AS commit_at,
       CASE WHEN commit_at IS NULL THEN 'open' ELSE 'retried' END AS status
FROM j WHERE commit_at IS NULL OR (step IS NOT NULL AND epoch_us(commit_at) - epoch_us(intent_at) >= step)
"""


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that crashed after choosing bounds: still open, or committed by a later retry."""
    pipelines, runs = _tables(spark, root)
    return ledger.failed_runs(pipelines, runs)


ROWS_LOADED_BY_DAY_SQL = """
WITH c AS (SELECT pipeline_name, batch_id, min(logged_at) AS first_at,
                  arg_min(rows_loaded, (logged_at, rows_loaded)) AS n
           FROM sync_runs WHERE event = 'commit' GROUP BY 1, 2)
SELECT pipeline_name, CAST(timezone('UTC', first_at) AS DATE) AS load_date, count(*) AS runs,
       coalesce(sum(coalesce(n, 0)), 0)::BIGINT AS rows_loaded, count(*) FILTER (WHERE n = 0) AS empty_runs
FROM c GROUP BY 1, 2
"""


def rows_loaded_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Commits and rows written per sync and UTC day, from the ledger."""
    return ledger.rows_loaded_by_day(_tables(spark, root)[1])


COMMIT_DELAY_BY_PIPELINE_SQL = f"""
WITH c AS (SELECT pipeline_name, batch_id, min(logged_at) AS first_at, max(range_hi) AS hi
           FROM sync_runs WHERE event = 'commit' GROUP BY 1, 2),
d AS (SELECT pipeline_name, (epoch_us(first_at) - epoch_us(hi)) / 1e6 AS delay FROM c)
SELECT p.pipeline_name, p.time_interval, count(d.delay) AS commits,
       avg(d.delay) AS avg_delay_seconds, max(d.delay) AS max_delay_seconds,
       count(*) FILTER (WHERE d.delay >= ({_STEP}) / 1e6) AS slow_commits
FROM sync_pipelines p LEFT JOIN d USING (pipeline_name)
GROUP BY p.pipeline_name, p.time_interval
"""


def commit_delay_by_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """Per sync: commits, mean and greatest delay after window close, and slow commits."""
    pipelines, runs = _tables(spark, root)
    return ledger.commit_delays(pipelines, runs)


FOLD_SYNC_LEDGER_SQL = """
WITH e AS (SELECT * FROM sync_runs WHERE event IN ('intent', 'commit')),
p AS (SELECT pipeline_name, max(batch_id) AS last_batch_id, max(range_hi) FILTER (WHERE event = 'commit') AS mark,
             count(*) FILTER (WHERE logged_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00') AS later_events FROM e GROUP BY 1),
o AS (SELECT DISTINCT ON (pipeline_name) pipeline_name, range_lo, range_hi FROM e JOIN p USING (pipeline_name)
      WHERE event = 'intent' AND batch_id = last_batch_id AND NOT EXISTS (
          SELECT 1 FROM e c WHERE c.event = 'commit' AND c.pipeline_name = e.pipeline_name AND c.batch_id = e.batch_id)
      ORDER BY pipeline_name, logged_at, range_lo, range_hi)
SELECT pipeline_name, last_batch_id, timezone('UTC', mark) AS last_processed_time, timezone('UTC', range_lo) AS open_lo,
       timezone('UTC', range_hi) AS open_hi, later_events
FROM p LEFT JOIN o USING (pipeline_name)
"""


def fold_sync_ledger(spark: SparkSession, root: str, before: datetime = datetime(2025, 12, 31, tzinfo=UTC)) -> DataFrame:
    """Fold the ledger's events before an instant, and tell each sync's state without reading them again."""
    folded = FoldedLedger(spark, f"{new_workspace(spark, 'ledger')}/runs")
    folded.append(_tables(spark, root)[1])
    folded.fold(before)
    return folded.status()
