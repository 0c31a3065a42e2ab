"""Table jobs: load a dimension, guard required columns, cluster, compact,
collect statistics and discover tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import statistics
from tidemark.session import configure, new_workspace
from tidemark.sources import partitioned as part
from tidemark.sources.catalog import LinkedCatalog
from tidemark.sources.snapshots import CopyTable
from tidemark.sources.tables import (
    CUSTOMER_SCHEMA,
    DATE_COLUMN,
    MUTABLE_SCHEMA,
    SOURCE_SCHEMA,
    TXN_COLUMNS,
    conform,
    load,
    null_counts,
    nullable,
    read_table,
    require_not_null,
    with_date,
    write_table,
)

LOAD_CUSTOMER_DIMENSION_SQL = "SELECT customer_id, name, email, signup_date, country FROM shop_customers"


def load_dimension(df: DataFrame, path: str) -> DataFrame:
    """Create or replace an unpartitioned dimension table with declared types.

    Rows are written as given, repeats and NULLs included; running it again
    replaces the table instead of adding to it.
    """
    write_table(conform(df, CUSTOMER_SCHEMA), path)
    return read_table(df.sparkSession, path, nullable(CUSTOMER_SCHEMA))


def load_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Load ``shop_customers`` into a typed dimension table."""
    configure(spark)
    path = f"{new_workspace(spark, 'dimension')}/shop_customers"
    return load_dimension(load(spark, root, "shop_customers"), path)


REQUIRED_COLUMNS_CHECK_SQL = """
SELECT * FROM (VALUES
  ('txn_id', (SELECT count(*) FROM txn_target WHERE txn_id IS NULL)),
  ('customer_id', (SELECT count(*) FROM txn_target WHERE customer_id IS NULL)),
  ('merchant', (SELECT count(*) FROM txn_target WHERE merchant IS NULL)),
  ('category', (SELECT count(*) FROM txn_target WHERE category IS NULL)),
  ('amount_usd', (SELECT count(*) FROM txn_target WHERE amount_usd IS NULL)),
  ('currency', (SELECT count(*) FROM txn_target WHERE currency IS NULL)),
  ('country', (SELECT count(*) FROM txn_target WHERE country IS NULL)),
  ('txn_ts', (SELECT count(*) FROM txn_target WHERE txn_ts IS NULL)),
  ('status', (SELECT count(*) FROM txn_target WHERE status IS NULL))) v(column_name, null_rows)
"""


def write_if_complete(df: DataFrame, path: str, required) -> tuple[DataFrame, bool]:
    """Count NULLs per required column, then write only if there are none.

    The rows are first written beside the destination, where a NULL fails its
    task, so a row arriving after the count cannot get in. Only a complete
    table replaces the destination; a failed write leaves it as it was.
    """
    counts = null_counts(df, list(required))
    rows = counts.collect()
    if any(r["null_rows"] for r in rows):
        return counts, False
    staged = f"{new_workspace(df.sparkSession, 'staged')}/table"
    require_not_null(df, list(required), table=path).write.parquet(staged)
    df.sparkSession.read.schema(df.schema).parquet(staged).write.mode("overwrite").parquet(path)
    return counts, True


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of ``txn_target``'s required columns; write it only if all are 0."""
    configure(spark)
    dest = f"{new_workspace(spark, 'required_columns')}/transactions_strict"
    counts, _ = write_if_complete(load(spark, root, "txn_target"), dest, TXN_COLUMNS)
    return counts


CLUSTERED_SOURCE_WRITE_SQL = """
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country,
       timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', committed_at) AS committed_at,
       CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date
FROM txn_source
"""


def cluster_by_time(df: DataFrame, path: str, ts_col: str = "txn_ts") -> None:
    """Write a table partitioned by UTC date and ordered by time in each file.

    Range partitioning on (date, time) gives each task a contiguous slice of
    time, so a large day is split across tasks and each file covers a narrow
    time range; INT64 micros timestamps keep per-file min/max usable.
    """
    out = with_date(df, ts_col).repartitionByRange(F.col(DATE_COLUMN), F.col(ts_col))
    out = out.sortWithinPartitions(DATE_COLUMN, ts_col)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DATE_COLUMN).parquet(path)


def clustered_source_write(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite ``txn_source`` clustered by time, partitioned by date."""
    configure(spark)
    path = f"{new_workspace(spark, 'clustered')}/txn_source"
    cluster_by_time(load(spark, root, "txn_source"), path)
    return spark.read.parquet(path).select(*SOURCE_SCHEMA.fieldNames(), DATE_COLUMN)


COMPACT_SMALL_FILES_SQL = """
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country,
       timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', updated_at) AS updated_at
FROM txn_target
"""


def compact_small_files(spark: SparkSession, root: str, files_per_date: int = 1) -> DataFrame:
    """Load ``txn_target`` as a date-partitioned table and compact each date."""
    configure(spark)
    path = f"{new_workspace(spark, 'compact')}/txn_target"
    part.import_table(load(spark, root, "txn_target"), path, MUTABLE_SCHEMA)
    part.compact(spark, path, files_per_date)
    return part.read_partitioned(spark, path, MUTABLE_SCHEMA)


def analyze(spark: SparkSession, path: str, name: str) -> None:
    """Register a table in the session catalog and store its column statistics."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def table_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Load a copy of ``txn_source``, store its statistics with it, and report them per column."""
    configure(spark)
    path = f"{new_workspace(spark, 'statistics')}/txn_source"
    part.import_table(load(spark, root, "txn_source"), path, SOURCE_SCHEMA)
    copy = CopyTable(spark, path)
    statistics.refresh(copy)
    return statistics.column_statistics(copy).drop("row_count")


def linked_tables(spark: SparkSession, root: str) -> DataFrame:
    """Discover every table under ``root`` and count rows through the views."""
    configure(spark)
    return LinkedCatalog(spark, root).row_counts()
