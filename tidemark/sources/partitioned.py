"""Date-partitioned tables addressed by their folder.

An analytic copy of a mutable source is a :class:`~tidemark.sources.snapshots.CopyTable`
partitioned by the UTC date of ``txn_ts`` (rows with no time have a partition of
their own). The copies that syncs write are such tables too, so everything here
works on them as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.snapshots import CopyTable
from tidemark.sources.tables import DATE_COLUMN


def import_table(df: DataFrame, path: str, schema: T.StructType, ts_col: str = "txn_ts") -> None:
    """Create the table at ``path``, or replace all its rows, with ``df``."""
    spark = df.sparkSession
    table = CopyTable(spark, path) if CopyTable.exists(spark, path) else CopyTable.create(spark, path, schema, ts_col)
    write = table.claim_next().version
    table.put(write, df)
    table.commit(write, replace_all=True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, with_date: bool = False) -> DataFrame:
    columns = [*schema.fieldNames(), DATE_COLUMN] if with_date else schema.fieldNames()
    return CopyTable(spark, path).read(details=True).select(*columns)


def compact(spark: SparkSession, path: str, files_per_date: int = 1) -> int:
    """Merge the files of crowded dates; see :meth:`CopyTable.compact`."""
    return CopyTable(spark, path).compact(files_per_date)
