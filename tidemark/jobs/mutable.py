"""Jobs that keep the stale copy ``txn_target`` in step with the mutable
source ``txn_mutable`` and its change log ``txn_changes``.

Jobs that rewrite the copy first load it into a date-partitioned table in a
fresh folder under the shared root, then run the maintenance operation and
return the table as read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timegrid import ts_lit
from tidemark.operators import mutable as mut
from tidemark.plans import maintain
from tidemark.plans.pipeline import PipelineStore, sequence_pipeline
from tidemark.session import configure, new_workspace
from tidemark.sources.partitioned import import_table, read_partitioned
from tidemark.sources.tables import MUTABLE_SCHEMA, load, table_path

UTC = timezone.utc
MARK = datetime(2025, 12, 17, tzinfo=UTC)
_COLS = (
    "txn_id, customer_id, merchant, category, amount_usd, currency, country, "
    "timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', updated_at) AS updated_at"
)


def _copy(spark: SparkSession, root: str, label: str) -> str:
    """Load ``txn_target`` into a date-partitioned table; return its path."""
    configure(spark)
    path = f"{new_workspace(spark, label)}/txn_target"
    import_table(load(spark, root, "txn_target"), path, MUTABLE_SCHEMA)
    return path


MERGE_UPSERT_SQL = f"""
WITH c AS (SELECT * FROM txn_mutable WHERE updated_at >= TIMESTAMPTZ '2025-12-17 00:00:00+00')
SELECT {_COLS} FROM txn_target t WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.txn_id = t.txn_id)
UNION ALL SELECT {_COLS} FROM c
"""


def merge_upsert(spark: SparkSession, root: str, mark: datetime = MARK) -> DataFrame:
    """Upsert rows changed since ``mark`` into the copy by ``txn_id``."""
    path = _copy(spark, root, "merge_upsert")
    changes = load(spark, root, "txn_mutable").where(F.col("updated_at") >= ts_lit(mark))
    maintain.merge_into(spark, path, changes)
    return read_partitioned(spark, path, MUTABLE_SCHEMA)


ROLLING_RELOAD_SQL = f"""
SELECT {_COLS} FROM txn_target
WHERE txn_ts IS NULL OR txn_ts < TIMESTAMPTZ '2025-12-25 00:00:00+00' OR txn_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
UNION ALL
SELECT {_COLS} FROM txn_mutable
WHERE txn_ts >= TIMESTAMPTZ '2025-12-25 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def rolling_reload(
    spark: SparkSession, root: str, days: int = 7, as_of: datetime = datetime(2026, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Replace the copy's last ``days`` days with the source's current rows."""
    path = _copy(spark, root, "rolling_reload")
    maintain.reload_recent(spark, path, load(spark, root, "txn_mutable"), days, as_of)
    return read_partitioned(spark, path, MUTABLE_SCHEMA)


def _cdc_sql(where: str = "") -> str:
    return f"""
WITH v AS (SELECT DISTINCT ON (seq) * FROM txn_changes WHERE op IN ('I', 'U', 'D') {where} ORDER BY seq),
f AS (SELECT DISTINCT ON (txn_id) * FROM v ORDER BY txn_id, seq DESC)
SELECT {_COLS} FROM txn_target t WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.txn_id = t.txn_id)
UNION ALL
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country,
       timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', changed_at) AS updated_at
FROM f WHERE op <> 'D'
"""


CDC_APPLY_SQL = _cdc_sql()


def cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change log to the copy in ``seq`` order."""
    path = _copy(spark, root, "cdc_apply")
    maintain.apply_change_log(spark, path, load(spark, root, "txn_changes"))
    return read_partitioned(spark, path, MUTABLE_SCHEMA)


STATE_AS_OF_SQL = _cdc_sql("AND changed_at < TIMESTAMPTZ '2025-12-25 00:00:00+00'")


def state_as_of(
    spark: SparkSession, root: str, instant: datetime = datetime(2025, 12, 25, tzinfo=UTC)
) -> DataFrame:
    """The mutable source's rows as they stood at ``instant``."""
    configure(spark)
    return mut.state_as_of(load(spark, root, "txn_target"), load(spark, root, "txn_changes"), instant)


VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM txn_changes WHERE op IN ('I', 'U', 'D') ORDER BY seq),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY txn_id ORDER BY seq) AS nxt FROM v)
SELECT seq, txn_id, customer_id, merchant, category, amount_usd, currency, country,
       timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', changed_at) AS valid_from,
       timezone('UTC', nxt) AS valid_to, nxt IS NULL AS is_current
FROM n WHERE op <> 'D'
"""


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Row versions with validity intervals, from the change log."""
    configure(spark)
    return mut.version_history(load(spark, root, "txn_changes"))


VALIDATE_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM txn_changes),
c AS (SELECT *, count(*) OVER (PARTITION BY seq) AS copies FROM d),
r AS (SELECT seq, txn_id, op,
             CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
                  WHEN copies > 1 THEN 'conflicting_seq'
                  WHEN op IN ('I', 'U') AND (customer_id IS NULL OR merchant IS NULL OR category IS NULL
                       OR amount_usd IS NULL OR currency IS NULL OR country IS NULL OR txn_ts IS NULL
                       OR status IS NULL) THEN 'missing_image' END AS reason
      FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def validate_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine change-log rows that cannot be applied, with the reason.

    The quarantine and the rows that pass are written as two tables; an apply
    step reads the second.
    """
    configure(spark)
    folder = new_workspace(spark, "validate_change_log")
    return split_changes(load(spark, root, "txn_changes"), folder)[1].select("seq", "txn_id", "op", "reason")


def split_changes(log: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``log`` as ``passed``, unchanged, and ``quarantine``, distinct rows with a reason; return both."""
    spark, quarantine, passed = log.sparkSession, f"{folder}/quarantine", f"{folder}/passed"
    mut.change_problems(log).where(F.col("reason").isNotNull()).write.parquet(quarantine)
    held = spark.read.parquet(quarantine)
    same = [log[c].eqNullSafe(held[c]) for c in log.columns]
    log.join(held, same, "left_anti").write.parquet(passed)
    return spark.read.parquet(passed), held


TARGET_SOURCE_DIFF_SQL = """
WITH t AS (SELECT * FROM txn_target WHERE txn_id IS NOT NULL),
k AS (SELECT txn_id FROM t UNION SELECT txn_id FROM txn_mutable),
d AS (SELECT k.txn_id,
             (SELECT count(*) FROM t WHERE t.txn_id = k.txn_id) AS target_copies,
             EXISTS (SELECT 1 FROM txn_mutable m WHERE m.txn_id = k.txn_id) AS in_source,
             EXISTS (SELECT 1 FROM t JOIN txn_mutable m USING (txn_id) WHERE t.txn_id = k.txn_id AND NOT (
                 t.customer_id IS NOT DISTINCT FROM m.customer_id AND t.merchant IS NOT DISTINCT FROM m.merchant
                 AND t.category IS NOT DISTINCT FROM m.category AND t.amount_usd IS NOT DISTINCT FROM m.amount_usd
                 AND t.currency IS NOT DISTINCT FROM m.currency AND t.country IS NOT DISTINCT FROM m.country
                 AND t.txn_ts IS NOT DISTINCT FROM m.txn_ts AND t.status IS NOT DISTINCT FROM m.status
                 AND t.updated_at IS NOT DISTINCT FROM m.updated_at)) AS differs
      FROM k)
SELECT txn_id, CASE WHEN target_copies = 0 THEN 'insert' WHEN NOT in_source THEN 'delete'
                    WHEN differs THEN 'update' ELSE 'same' END AS change, target_copies
FROM d
"""


def target_source_diff(spark: SparkSession, root: str) -> DataFrame:
    """Classify each key of the copy or the source: insert, delete, update, same."""
    configure(spark)
    return mut.diff(load(spark, root, "txn_target"), load(spark, root, "txn_mutable"))


CDC_CHANGE_STATS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM txn_changes ORDER BY seq, changed_at, op, txn_id)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date, op, count(*) AS changes,
       count(DISTINCT txn_id) AS keys
FROM s GROUP BY 1, 2
"""


def cdc_change_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily inserts, updates and deletes in the change log, repeats removed."""
    configure(spark)
    return mut.change_stats(load(spark, root, "txn_changes"))


PENDING_SETTLEMENT_TIMES_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM txn_changes WHERE op IN ('I', 'U', 'D')),
m AS (SELECT *, coalesce(op IN ('I', 'U') AND status = 'PENDING', false) AS pending FROM v),
s AS (SELECT *, pending AND NOT coalesce(lag(pending) OVER (PARTITION BY txn_id ORDER BY seq), false) AS begins FROM m),
e AS (SELECT b.category, b.changed_at,
             (SELECT min(x.seq) FROM s x WHERE x.txn_id = b.txn_id AND x.seq > b.seq AND NOT x.pending) AS end_seq
      FROM s b WHERE b.begins),
o AS (SELECT e.category, CASE WHEN end_seq IS NULL THEN 'OPEN' WHEN v.op = 'D' THEN 'DELETED' ELSE v.status END AS outcome,
             epoch_us(v.changed_at) - epoch_us(e.changed_at) AS us
      FROM e LEFT JOIN v ON v.seq = e.end_seq)
SELECT category, outcome, count(*) AS spells, sum(us) / count(us) / 3600000000.0::DOUBLE AS mean_hours,
       max(us) / 3600000000.0::DOUBLE AS max_hours
FROM o GROUP BY 1, 2
"""


def pending_settlement_times(spark: SparkSession, root: str) -> DataFrame:
    """How long transactions stay pending, and how that ends."""
    configure(spark)
    return mut.pending_times(load(spark, root, "txn_changes"))


SEQUENCE_SYNC_SQL = f"""
SELECT {_COLS} FROM txn_mutable WHERE updated_at >= TIMESTAMPTZ '2025-12-17 00:00:00+00'
"""


def sequence_sync(spark: SparkSession, root: str, mark: datetime = MARK) -> DataFrame:
    """One run of a sequence pipeline on ``updated_at`` from ``mark``."""
    configure(spark)
    store = PipelineStore(spark, new_workspace(spark, "sequence_sync"))
    pipeline = sequence_pipeline(
        "mutable_sequence_sync",
        table_path(root, "txn_mutable"),
        "transactions_changes",
        start=mark,
        source_relation="txn_mutable",
    )
    store.declare(pipeline, datetime.now(UTC))
    return store.read(pipeline.name)
