"""Read-only discovery of every table under a shared root.

A reader links a root once and finds its tables, with no per-table setup: a
``<name>`` folder, a ``<name>.parquet`` file or folder, or the copy that a sync
keeps. With ``schemas`` the root's folders are schemas that hold the tables. Each
table opens as a temporary view when it is first asked for and keeps the
snapshot it was opened with until it is refreshed. Views over DataFrames cannot be
written through (Spark rejects INSERT into them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import fs
from tidemark.sources.snapshots import CopyTable

_SUFFIX = ".parquet"


def read_only(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as a query that cannot be written through."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns]).where(F.lit(True))


def discover(spark: SparkSession, root: str) -> dict[str, str]:
    """``{table_name: path}`` for every table directly under ``root``.

    A sync's copy is found at its current generation, and not at all once
    the sync was reset. Names with a leading ``_`` or ``.`` are no tables.
    """
    found = {}
    for name, is_dir in fs.list_dir(spark, root):
        if name.startswith(("_", ".")) or not (is_dir or name.endswith(_SUFFIX)):
            continue
        path = f"{root.rstrip('/')}/{name}"
        current = fs.read_text(spark, f"{path}/_current") if is_dir else None
        if current != "":
            found[name.removesuffix(_SUFFIX)] = f"{path}/{current}" if current else path
    return found


def discover_schemas(spark: SparkSession, root: str) -> dict[str, str]:
    """``{schema.table: path}`` for every table of every schema under ``root``."""
    schemas = [n for n, is_dir in fs.list_dir(spark, root) if is_dir and not n.startswith(("_", "."))]
    return {f"{s}.{t}": path for s in schemas for t, path in discover(spark, f"{root.rstrip('/')}/{s}").items()}


class LinkedCatalog:
    """A read-only, self-populating set of tables; ``schema.table`` names with ``schemas``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None, schemas: bool = False):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self._find = discover_schemas if schemas else discover
        self._opened: set[str] = set()
        self.tables = self._find(spark, root)

    def view_name(self, table: str) -> str:
        """Name of a table in SQL, after :meth:`table` or :meth:`expose` opened it."""
        name = f"{self.prefix}_{table}" if self.prefix else table
        return f"`{name}`" if "." in name else name

    def _read(self, path: str) -> DataFrame:
        if CopyTable.exists(self.spark, path):
            return CopyTable(self.spark, path).read()
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.createDataFrame([], "`_none` int")  # a table without files has no columns yet

    def _open(self, table: str) -> None:
        # A projection over the scan makes the view a query rather than the
        # table itself, so INSERT through the view name is rejected.
        read_only(self._read(self.tables[table])).createOrReplaceTempView(self.view_name(table))
        self._opened.add(table)

    def discover(self) -> list[str]:
        """Look for new and vanished tables; return the table names."""
        current = self._find(self.spark, self.root)
        for gone in [t for t in self._opened if current.get(t) != self.tables[t]]:
            self.spark.catalog.dropTempView(self.view_name(gone).strip("`"))
            self._opened.discard(gone)
        self.tables = current
        return sorted(self.tables)

    def expose(self) -> list[str]:
        """Open every table, for use by name in SQL."""
        for table in self.tables:
            self.table(table)
        return [self.view_name(t) for t in sorted(self.tables)]

    def refresh(self, table: str | None = None) -> None:
        """Move the reader to the latest committed files of one or all open tables."""
        for t in [table] if table else sorted(self._opened):
            self._open(t)

    def table(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._open(table)
        return self.spark.table(self.view_name(table))

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` of every linked table."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in sorted(self.tables)
        ]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        return reduce(DataFrame.unionByName, parts)

    def contents(self) -> DataFrame:
        """``schema_name, table_name, column_names, row_count`` of every table of every schema."""
        columns = self.spark.createDataFrame(
            [(t, self.table(t).columns) for t in sorted(self.tables)], "table string, column_names array<string>"
        )
        counts = self.row_counts().withColumnRenamed("table_name", "table")
        name = F.split("table", "\\.", 2)
        return columns.join(counts, "table").select(
            name[0].alias("schema_name"), name[1].alias("table_name"), "column_names", "row_count"
        )
