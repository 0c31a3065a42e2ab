"""Column statistics that are stored with a copy and follow its writes.

Each date of each write has a summary of its own: nulls, bounds and a sketch of
the distinct values of every column. Files of a committed write never change, so
a refresh reads only rows written since the last one, and the statistics of the
table are the summaries of its live files put together. Rewritten dates drop out
by themselves.

Summaries lie in ``<table>/_statistics``, one folder for each refresh, and serve any
later session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import sketches
from tidemark.sources import fs
from tidemark.sources.snapshots import WRITE_COLUMN, CopyTable, Snapshot
from tidemark.sources.tables import DATE_COLUMN


def _refreshes(table: CopyTable) -> list[str]:
    """Folders of complete refreshes, by the version of the table that they saw."""
    root = f"{table.path}/_statistics"
    names = sorted(name for name, _ in fs.list_dir(table.spark, root))
    return [f"{root}/{name}" for name in names if fs.exists(table.spark, f"{root}/{name}/_SUCCESS")]


def refresh(table: CopyTable) -> None:
    """Summarise what was committed since the last refresh."""
    now, done = table.snapshot(), _refreshes(table)
    rows = table.read(now, details=True)
    if done:
        last = table.snapshot(int(done[-1].rsplit("/", 1)[1].split("-")[0]))
        if last.version == now.version:
            return
        # A write that had begun by then may have been committed since.
        rows = rows.where((F.col(WRITE_COLUMN) > last.version) | F.col(WRITE_COLUMN).isin(last.hidden))
    parts = sketches.summaries(rows, table.schema.fields, DATE_COLUMN, WRITE_COLUMN)
    parts.write.parquet(f"{table.path}/_statistics/{now.version:012d}-{uuid.uuid4().hex[:8]}")


def column_statistics(table: CopyTable, snapshot: Snapshot | None = None) -> DataFrame:
    """Statistics of each column as of the last refresh, less the dates that were rewritten since; see :func:`sketches.merged`.

    With a ``snapshot`` that was refreshed at the time, they describe the table as it was then.
    """
    done = _refreshes(table)
    if not done:
        raise FileNotFoundError(f"no statistics of {table.path}; call refresh first")
    # Two refreshes at the same time may both have summarised a write, with equal results.
    stored = table.spark.read.option("mergeSchema", "true").parquet(*done)
    parts = table.live(stored, snapshot).dropDuplicates([DATE_COLUMN, WRITE_COLUMN])
    return sketches.merged(parts, table.schema.fields)
