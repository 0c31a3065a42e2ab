"""Sync pipelines: one declaration that backfills and then loads each newly
closed window, or each newly reached stretch of a sequence, exactly once.

Files under a store root ``R``::

    R/_sync/<pipeline>/CURRENT                generation now in force
    R/_sync/<pipeline>/gen=<g>.json           definition, SQL transform included
    R/_sync/<pipeline>/gen=<g>-<n>.json       the same, after the source's columns changed
    R/<target>/_current                       the same generation, for readers
    R/<target>/gen=<g>/                       the copy, a CopyTable

A copy's snapshots also hold the pipeline's ledger: its mark, the run that is
open and the latest events. Data and progress therefore change in one step.
Older events are folded into Parquet tables, so that neither a tick nor a
status question reads more after years of runs.

Exactly-once protocol of one run:

1. If a run is open, reuse its bounds: it crashed or is still going. Otherwise
   choose ``[mark, floor(clock - lateness))``. Claim the next snapshot with
   that intent; if another run was first, read the state and decide again.
2. Write the rows into the claimed write's own folder, which nobody reads yet.
3. Commit rows, mark and row count together, unless another run has committed
   this batch meanwhile. Its rows then stand and this run's are removed.

A run reads one consistent snapshot of the source: the rows committed at or
before the run's clock (``commit_column``), when the source records commit
times.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import as_utc, floor_time, from_micros, interval_micros, to_micros, ts_lit
from tidemark.plans import ledger, maintain
from tidemark.sources import fs
from tidemark.sources.catalog import read_only
from tidemark.sources.snapshots import BATCH_COLUMN, CopyTable, with_events
from tidemark.sources.tables import TXN_COLUMNS

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("range_lo", T.TimestampType()),
        T.StructField("range_hi", T.TimestampType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("seq_lo", T.LongType()),
        T.StructField("seq_hi", T.LongType()),
    ]
)

DEFINITION_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("source_relation", T.StringType()),
        T.StructField("target_relation", T.StringType()),
        T.StructField("time_interval", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class TimeIntervalPipeline:
    """Declaration of a sync from a source table to a target table.

    ``transform`` is applied to the rows of each range before they are written.
    As SQL text over ``{rows}`` it is kept with the definition::

        SELECT category, count(*) AS txns FROM {rows} GROUP BY category

    A function cannot be kept: each new process passes it to ``use_transform``.
    """

    name: str
    source: str
    target_relation: str
    interval: str = "1 minute"
    start_time: datetime | int | None = None
    source_relation: str | None = None
    time_column: str = "txn_ts"
    commit_column: str | None = "committed_at"
    columns: tuple[str, ...] = TXN_COLUMNS
    transform: str | Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    date_column: str | None = None


SEQUENCE = "sequence"


def sequence_pipeline(
    name: str,
    source: str,
    target_relation: str,
    sequence_column: str = "updated_at",
    start: datetime | int | None = None,
    date_column: str = "txn_ts",
    columns: tuple[str, ...] = TXN_COLUMNS + ("updated_at",),
    source_relation: str | None = None,
) -> TimeIntervalPipeline:
    """Declaration of a pipeline that advances on a column of times or whole numbers.

    Each run appends every row from the mark to the greatest value found; the
    new mark is the next value. The target is partitioned by the UTC date of
    ``date_column``.
    """
    return TimeIntervalPipeline(
        name=name,
        source=source,
        target_relation=target_relation,
        interval=SEQUENCE,
        start_time=start,
        source_relation=source_relation,
        time_column=sequence_column,
        commit_column=None,
        columns=columns,
        date_column=date_column,
    )


@dataclass(frozen=True)
class RunResult:
    pipeline_name: str
    batch_id: int | None
    range_lo: datetime | int | None
    range_hi: datetime | int | None
    rows_loaded: int
    retried: bool = False
    skipped: bool = False


@dataclass(frozen=True)
class _Definition:
    """What a pipeline's definition file holds. Positions are numbers: microseconds, or the sequence itself."""

    pipeline_name: str
    source_relation: str
    target_relation: str
    time_interval: str
    source_path: str
    time_column: str
    commit_column: str | None
    columns: list[str]
    start: int | None
    created_at: int
    numeric: bool
    transform: str | None
    has_function: bool
    generation: str
    lost: list[str] = field(default_factory=list)  # columns of the copy that the source no longer has
    revision: int = 0

    def position(self, value: int | None) -> datetime | int | None:
        return value if self.numeric or value is None else from_micros(value)

    def literal(self, value: int) -> Column:
        return F.lit(value) if self.numeric else ts_lit(from_micros(value))

    def number(self, column: Column) -> Column:
        return column.cast("long") if self.numeric else F.unix_micros(column)

    def event(self, batch: int, kind: str, lo: int, hi: int, rows: int | None, at: datetime) -> list:
        """A ledger row in the order of ``RUNS_SCHEMA``."""
        times, numbers = ([None, None], [lo, hi]) if self.numeric else ([lo, hi], [None, None])
        return [self.pipeline_name, batch, kind, *times, rows, to_micros(at), *numbers]

    def within(self, lo: int, hi: int) -> Column:
        at = F.col(self.time_column)
        return (at >= self.literal(lo)) & (at < self.literal(hi))


def oldest_open_write(
    source: DataFrame, as_of: datetime, time_column: str = "txn_ts", commit_column: str = "committed_at"
) -> datetime | None:
    """Earliest time of a row whose write had begun at ``as_of`` but was committed later.

    This is for loading a recorded past. Of a live source, ask its database for
    the start of the oldest open transaction.
    """
    open_writes = source.where((F.col(time_column) < ts_lit(as_of)) & (F.col(commit_column) > ts_lit(as_of)))
    first = open_writes.agg(F.unix_micros(F.min(time_column))).first()[0]
    return None if first is None else from_micros(first)


class PipelineStore:
    """Pipelines, their ledgers and their target tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()
        self._transforms: dict[str, Callable[[DataFrame], DataFrame]] = {}
        self._definitions: dict[tuple[str, str], _Definition] = {}

    # ------------------------------------------------------------------ paths
    def _pipe_dir(self, name: str) -> str:
        return f"{self.root}/_sync/{name}"

    def _definition_path(self, name: str, gen: str) -> str:
        return f"{self._pipe_dir(name)}/gen={gen}.json"

    def target_path(self, target_relation: str, gen: str) -> str:
        return f"{self.root}/{target_relation}/gen={gen}"

    def copy_path(self, name: str) -> str:
        """Folder of a pipeline's copy, for operations on tables."""
        d = self._definition(name)
        return self.target_path(d.target_relation, d.generation)

    def table(self, name: str) -> CopyTable:
        """The copy of a pipeline."""
        return CopyTable(self.spark, self.copy_path(name))

    def generation(self, name: str) -> str | None:
        text = fs.read_text(self.spark, f"{self._pipe_dir(name)}/CURRENT")
        return text.strip() or None if text else None

    def pipeline_names(self) -> list[str]:
        return sorted(n for n, is_dir in fs.list_dir(self.spark, f"{self.root}/_sync") if is_dir and self.generation(n))

    # ------------------------------------------------------------ definitions
    def declare(
        self,
        pipeline: TimeIntervalPipeline,
        as_of: datetime | None = None,
        lateness: timedelta = timedelta(0),
        oldest_open: datetime | None = None,
    ) -> RunResult:
        """Register a pipeline, create its empty target and run its backfill.

        The backfill loads ``[start_time, floor(as_of - lateness))`` in one
        batch; ``start_time`` defaults to the smallest visible time value.
        ``lateness`` and ``oldest_open`` are those of :meth:`run`.
        """
        if self.generation(pipeline.name):
            raise ValueError(f"pipeline {pipeline.name!r} already exists; reset it first")
        as_of = as_utc(as_of or datetime.now(timezone.utc))
        if pipeline.interval != SEQUENCE:
            interval_micros(pipeline.interval)
        gen = uuid.uuid4().hex[:12]
        source = self.spark.read.parquet(pipeline.source)
        numeric = not isinstance(source.schema[pipeline.time_column].dataType, (T.TimestampType, T.TimestampNTZType))
        start, function = pipeline.start_time, pipeline.transform if callable(pipeline.transform) else None
        d = _Definition(
            pipeline_name=pipeline.name,
            source_relation=pipeline.source_relation or pipeline.source,
            target_relation=pipeline.target_relation,
            time_interval=pipeline.interval,
            source_path=pipeline.source,
            time_column=pipeline.time_column,
            commit_column=pipeline.commit_column,
            columns=list(pipeline.columns),
            start=start if start is None or isinstance(start, int) else to_micros(start),
            created_at=to_micros(as_of),
            numeric=numeric,
            transform=None if function else pipeline.transform,
            has_function=function is not None,
            generation=gen,
        )
        if function:
            self._transforms[pipeline.name] = function
        target = self.target_path(pipeline.target_relation, gen)
        app = {"mark": None, "batch": 0, "open": None, "recent": [], "tables": []}
        CopyTable.create(self.spark, target, self._shape(d, source).schema, pipeline.date_column or pipeline.time_column, app)
        fs.write_text(self.spark, self._definition_path(pipeline.name, gen), json.dumps(asdict(d)))
        self._created.update({self._definition_path(pipeline.name, gen), target})
        fs.write_text(self.spark, f"{self._pipe_dir(pipeline.name)}/CURRENT", gen)
        fs.write_text(self.spark, f"{self.root}/{pipeline.target_relation}/_current", f"gen={gen}")
        return self.run(pipeline.name, as_of, lateness, oldest_open)

    def change_source(self, name: str, source: str | None = None, columns: Sequence[str] | None = None) -> None:
        """Go on with a source whose columns have changed, or that has moved to the path ``source``.

        ``columns`` are those to copy from now on, by default all that the
        source has. The copy gains those it lacks, NULL in earlier rows; columns
        that are no longer copied stay, NULL in later rows. Nothing is loaded again.
        """
        while True:
            d, table = self._definition(name), self.table(name)
            if d.transform or d.has_function:
                raise ValueError("the columns of a transformed copy follow from its transform; declare it anew")
            path = source or d.source_path
            found = self.spark.read.parquet(path).schema
            copied = list(columns or [c for c in found.fieldNames() if c != d.commit_column])
            missing = {d.time_column, *([d.commit_column] if d.commit_column else []), *copied} - set(found.fieldNames())
            if missing:
                raise ValueError(f"the source has no column {', '.join(sorted(missing))}")
            table.add_columns(found[c] for c in copied)
            lost = [c for c in table.schema.fieldNames() if c not in copied]
            new = replace(d, source_path=path, columns=copied, lost=lost, revision=d.revision + 1)
            revised = self._definition_path(name, f"{d.generation}-{new.revision:06d}")
            if fs.create_new(self.spark, revised, json.dumps(asdict(new))):
                self._created.add(revised)
                return

    def use_transform(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Give this process the function that a pipeline was declared with.

        Until then runs of the pipeline fail rather than copy untransformed
        rows. Transforms given as SQL text need no such call.
        """
        self._transforms[name] = transform

    def _definition(self, name: str) -> _Definition:
        gen = self.generation(name)
        if not gen:
            raise KeyError(f"no pipeline named {name!r}")
        path = self._definition_paths(name, gen)[-1]
        if (name, path) not in self._definitions:
            self._definitions[(name, path)] = _Definition(**json.loads(fs.read_text(self.spark, path)))
        return self._definitions[(name, path)]

    def _definition_paths(self, name: str, gen: str) -> list[str]:
        """A definition and its revisions, the one in force last."""
        names = sorted(n for n, _ in fs.list_dir(self.spark, self._pipe_dir(name)) if n.startswith(f"gen={gen}-"))
        return [self._definition_path(name, gen), *(f"{self._pipe_dir(name)}/{n}" for n in names)]

    def definitions(self) -> DataFrame:
        """Current definition of every pipeline in the store."""
        found = [self._definition(n) for n in self.pipeline_names()]
        rows = [
            (d.pipeline_name, d.source_relation, d.target_relation, d.time_interval,
             None if d.start is None or d.numeric else from_micros(d.start), from_micros(d.created_at))
            for d in found
        ]
        return self.spark.createDataFrame(rows, DEFINITION_SCHEMA)

    def runs(self, name: str | None = None) -> DataFrame:
        """Ledger events of one pipeline, or of every pipeline."""
        events = self.spark.createDataFrame([], RUNS_SCHEMA)
        for n in [name] if name else self.pipeline_names():
            events = events.unionByName(self.table(n).events(RUNS_SCHEMA))
        return events

    def status(self, name: str | None = None) -> DataFrame:
        """``pipeline_name, source_relation, time_interval, last_processed_time``."""
        marks = self.marks()
        if name is not None:
            marks = marks.where(F.col("pipeline_name") == F.lit(name))
        return marks.select("pipeline_name", "source_relation", "time_interval", F.col("mark_time").alias("last_processed_time"))

    def marks(self) -> DataFrame:
        """How far each pipeline got, by time or by number; one small file is read for each."""
        rows = []
        for n in self.pipeline_names():
            d, mark = self._definition(n), self.table(n).snapshot().app["mark"]
            rows.append((n, d.source_relation, d.time_interval, None if d.numeric else d.position(mark), mark if d.numeric else None))
        return self.spark.createDataFrame(
            rows, "pipeline_name string, source_relation string, time_interval string, mark_time timestamp, mark_seq bigint"
        )

    def history(self, name: str | None = None) -> DataFrame:
        return ledger.run_history(self.runs(name))

    # ------------------------------------------------------------------- runs
    def _source(self, d: _Definition, clock: datetime | None) -> DataFrame:
        src = self.spark.read.parquet(d.source_path)
        if d.commit_column and clock is not None:
            src = src.where(F.col(d.commit_column) <= ts_lit(clock))
        return src

    def _shape(self, d: _Definition, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rows as the target holds them; ``keep`` names further columns that an untransformed copy passes on."""
        if d.transform:
            return self.spark.sql(d.transform, rows=rows.select(*d.columns))
        if not d.has_function:
            return rows.select(*d.columns, *[F.lit(None).alias(c) for c in d.lost], *keep)
        if d.pipeline_name not in self._transforms:
            raise RuntimeError(f"pipeline {d.pipeline_name!r} has a transform; pass it to use_transform() first")
        return self._transforms[d.pipeline_name](rows.select(*d.columns))

    def _write(self, table: CopyTable, write: int, rows: DataFrame) -> int:
        table.put(write, rows)
        return table.count(write)

    def _claim(self, table: CopyTable, d: _Definition, choose: Callable[[dict], list | None], as_of: datetime) -> tuple[int, dict, bool] | None:
        """Begin a write for the open run, or for a new one whose ``[kind, lo, hi]`` ``choose`` gives."""
        while True:
            last = table.snapshot()
            run, retried = last.app["open"], last.app["open"] is not None
            app = last.app
            if not retried:
                chosen = choose(app)
                if chosen is None:
                    return None
                kind, lo, hi = chosen
                run = {"kind": kind, "batch": app["batch"] + 1, "lo": lo, "hi": hi}
                app = with_events({**app, "open": run}, d.event(run["batch"], kind, lo, hi, None, as_of))
            claimed = table.claim(last, app)
            if claimed:
                return claimed.version, run, retried

    def _commit(self, table: CopyTable, d: _Definition, write: int, run: dict, event: str, rows: int, as_of: datetime) -> bool:
        """Publish a run's rows with its mark, unless another run of the same batch was faster."""

        def close(app: dict) -> dict | None:
            if app["open"] is None or app["open"]["batch"] != run["batch"]:
                return None
            mark = max(app["mark"], run["hi"]) if app["mark"] is not None else run["hi"]
            done = {**app, "open": None, "batch": run["batch"], "mark": mark}
            return with_events(done, d.event(run["batch"], event, run["lo"], run["hi"], rows, as_of))

        if table.commit(write, close):
            table.fold_events(RUNS_SCHEMA)
            return True
        table.discard(write)
        return False

    def run(
        self,
        name: str,
        as_of: datetime | None = None,
        lateness: timedelta = timedelta(0),
        oldest_open: datetime | None = None,
    ) -> RunResult:
        """Load every window closed since the mark, as one batch.

        ``lateness`` keeps windows open until writers that may still be
        committing into them are done; ``oldest_open`` (the start time of the
        oldest transaction still open in the source, if known) caps the
        upper bound further. A run with no newly closed window does nothing.
        A sequence pipeline loads every row from its mark on.
        """
        as_of = as_utc(as_of or datetime.now(timezone.utc))
        d, table = self._definition(name), self.table(name)
        clock = as_of if d.time_interval != SEQUENCE else None
        if self._open_kind(table) == ledger.REPAIR:
            self.repair(name, as_of)

        def next_window(app: dict) -> list | None:
            until = min(as_of - lateness, as_utc(oldest_open)) if oldest_open else as_of - lateness
            hi = to_micros(floor_time(until, interval_micros(d.time_interval)))
            lo = app["mark"]
            if lo is None and d.start is not None:
                return [ledger.INTENT, d.start, max(hi, d.start)]
            if lo is None:
                first = self._source(d, as_of).agg(F.unix_micros(F.min(d.time_column))).first()[0]
                return [ledger.INTENT, hi if first is None else min(first, hi), hi]
            return [ledger.INTENT, lo, hi] if hi > lo else None

        def next_stretch(app: dict) -> list | None:
            lo = app["mark"] if app["mark"] is not None else d.start
            at = F.col(d.time_column)
            src = self._source(d, None) if lo is None else self._source(d, None).where(at >= d.literal(lo))
            first, top = src.agg(d.number(F.min(at)), d.number(F.max(at))).first()
            return None if top is None else [ledger.INTENT, first if lo is None else lo, top + 1]

        claimed = self._claim(table, d, next_window if clock else next_stretch, as_of)
        if claimed is None:
            mark = d.position(table.snapshot().app["mark"])
            return RunResult(name, None, mark, mark, 0, skipped=True)
        write, run, retried = claimed
        if "ticks" in run:
            raise RuntimeError(f"an interrupted replay of {name!r} is open; rerun replay() with the same schedule")
        rows = self._source(d, clock).where(d.within(run["lo"], run["hi"]))
        loaded = self._write(table, write, self._shape(d, rows).withColumn(BATCH_COLUMN, F.lit(run["batch"]).cast("long")))
        won = self._commit(table, d, write, run, ledger.COMMIT, loaded, as_of)
        bounds = d.position(run["lo"]), d.position(run["hi"])
        return RunResult(name, run["batch"], *bounds, loaded if won else 0, retried=retried, skipped=not won)

    @staticmethod
    def _open_kind(table: CopyTable) -> str | None:
        run = table.snapshot().app["open"]
        return run["kind"] if run else None

    def begin(self, name: str, as_of: datetime) -> tuple[int, datetime, datetime]:
        """Record the intent of the next run and return its batch and bounds.

        The caller then writes with :meth:`write_batch`; a later :meth:`run`
        completes the batch (reusing these bounds) if the caller crashes.
        """
        d, table = self._definition(name), self.table(name)
        if self._open_kind(table) == ledger.REPAIR:
            self.repair(name, as_of)
        hi = to_micros(floor_time(as_utc(as_of), interval_micros(d.time_interval)))
        _, run, _ = self._claim(table, d, lambda app: [ledger.INTENT, app["mark"], hi], as_utc(as_of))
        return run["batch"], d.position(run["lo"]), d.position(run["hi"])

    def write_batch(self, name: str, batch: int, rows: DataFrame) -> int:
        """Write rows as (part of) a batch without committing it."""
        table = self.table(name)
        shaped = self._shape(self._definition(name), rows).withColumn(BATCH_COLUMN, F.lit(batch).cast("long"))
        return self._write(table, table.claim_next().version, shaped)

    def source(self, name: str, as_of: datetime | None = None) -> DataFrame:
        """The pipeline's source as visible at ``as_of``."""
        return self._source(self._definition(name), as_utc(as_of) if as_of else None)

    def replay(
        self,
        name: str,
        first_tick: datetime,
        last_tick: datetime,
        every: timedelta = timedelta(minutes=1),
        lateness: timedelta = timedelta(0),
    ) -> int:
        """Perform every run of a regular tick schedule as one distributed job.

        The schedule has a tick at each multiple of ``every`` in
        ``(first_tick, last_tick]``. Each tick that closes a window is a batch
        of its own: rows carry its number, the ledger has its bounds and
        the count of rows stored under it, and a row is loaded only if
        it was committed by then, exactly as with live runs. Use it to catch a
        target up over a long outage with the result a live schedule would
        have produced. Returns the number of batches.
        """
        d, table = self._definition(name), self.table(name)
        if d.transform or d.has_function:
            raise ValueError("a transformed copy is caught up by run(); its rows do not show which tick loads them")
        step = interval_micros(d.time_interval)
        e, late = (int(t.total_seconds() * 1_000_000) for t in (every, lateness))
        k_first, k_last = to_micros(first_tick) // e + 1, to_micros(last_tick) // e
        top = (k_last * e - late) - (k_last * e - late) % step
        schedule = [k_first, k_last, e, late]

        before = table.snapshot().app
        if before["mark"] is None:
            raise ValueError("replay needs a backfilled pipeline")
        if before["open"] and "ticks" not in before["open"]:
            raise ValueError("the last run is not committed; call run() to finish it first")
        if before["open"] and before["open"]["ticks"] != schedule:
            raise ValueError("an interrupted replay must be rerun with the same schedule")
        if k_last < k_first or top <= before["mark"]:
            return 0
        while True:
            last = table.snapshot()
            run = last.app["open"] or {
                "kind": ledger.INTENT, "batch": last.app["batch"] + 1, "lo": last.app["mark"], "hi": top, "ticks": schedule
            }
            claimed = table.claim(last, {**last.app, "open": run})
            if claimed:
                break
        base, mark = run["batch"] - 1, run["lo"]

        def floored(c: Column) -> Column:
            return c - F.pmod(c, F.lit(step))

        closes = floored(F.unix_micros(F.col(d.time_column))) + F.lit(step)
        tick = closes + F.lit(late) + F.pmod(-(closes + F.lit(late)), F.lit(e))
        rows = self._source(d, None).where(d.within(mark, top))
        if d.commit_column:
            rows = rows.where(F.unix_micros(F.col(d.commit_column)) <= tick)
        if step % e == 0 and late % e == 0 and mark % step == 0:
            # Ticks are at least as fine as windows and aligned with them, so
            # window i after the mark closes at the tick mark + i*step + late.
            n = (top - mark) // step
            h = F.lit(mark) + F.col("id") * F.lit(step)
            batches = self.spark.range(1, n + 1).select(
                (F.lit(base) + F.col("id")).alias("batch_id"), (h + F.lit(late)).alias("t"), h.alias("h"), (h - F.lit(step)).alias("lo")
            )
            rows = rows.withColumn(BATCH_COLUMN, F.lit(base) + ((closes - F.lit(mark)) / F.lit(step)).cast("long"))
        else:
            t = F.col("id") * F.lit(e)
            ticks = self.spark.range(k_first, k_last + 1).select(
                t.alias("t"), floored(t - F.lit(late)).alias("h"), floored(t - F.lit(e) - F.lit(late)).alias("hp")
            )
            # One row per tick that closes a window: bounded by the schedule's
            # length, not by the data, so numbering it in one ordered pass is cheap.
            batches = ticks.where((F.col("h") > F.col("hp")) & (F.col("h") > F.lit(mark))).select(
                (F.lit(base) + F.row_number().over(Window.orderBy("h"))).cast("long").alias("batch_id"),
                "t",
                "h",
                F.greatest(F.col("hp"), F.lit(mark)).alias("lo"),
            )
            n = batches.count()
            numbers = batches.select("h", F.col("batch_id").alias(BATCH_COLUMN))
            rows = rows.withColumn("h", floored(tick - F.lit(late))).join(numbers, "h")
        self._write(table, claimed.version, self._shape(d, rows, keep=(BATCH_COLUMN,)))

        counts = table.written(claimed.version).groupBy(F.col(BATCH_COLUMN).alias("batch_id")).agg(F.count(F.lit(1)).alias("n"))
        both = F.array(
            F.struct(F.lit(ledger.INTENT).alias("event"), F.lit(None).cast("long").alias("rows_loaded")),
            F.struct(F.lit(ledger.COMMIT).alias("event"), F.coalesce("n", F.lit(0)).alias("rows_loaded")),
        )
        events = batches.join(counts, "batch_id", "left").select("*", F.inline(both)).select(
            F.lit(name).alias("pipeline_name"),
            "batch_id",
            "event",
            F.timestamp_micros("lo").alias("range_lo"),
            F.timestamp_micros("h").alias("range_hi"),
            "rows_loaded",
            F.timestamp_micros("t").alias("logged_at"),
        )
        path = table.new_event_table()
        events.coalesce(1).write.parquet(path)

        def close(app: dict) -> dict | None:
            if app["open"] != run:
                return None
            return {**app, "open": None, "batch": base + n, "mark": top, "tables": [*app["tables"], path]}

        if table.commit(claimed.version, close) is None:  # the same replay ran twice, and the other one was faster
            table.discard(claimed.version)
            fs.delete(self.spark, path)
        return n

    def repair(self, name: str, as_of: datetime | None = None) -> RunResult:
        """Load rows that committed after their window had been loaded.

        The ledger says when each window was loaded (the latest commit
        covering it, repairs and reloads included); every row below the mark
        that is visible now but committed after that moment is appended as
        one repair batch, so the copy again holds every visible row of
        ``[start, mark)`` exactly once. A repair that was interrupted is done
        again in place, by this method or by the next :meth:`run`.
        """
        as_of = as_utc(as_of or datetime.now(timezone.utc))
        d, table = self._definition(name), self.table(name)
        if self._open_kind(table) == ledger.INTENT:
            raise ValueError("the last run is not committed; call run() to finish it first")
        if table.snapshot().app["mark"] is None or d.time_interval == SEQUENCE:
            return RunResult(name, None, None, None, 0, skipped=True)
        step = interval_micros(d.time_interval)
        loads = self.runs(name).where(F.col("event").isin(ledger.COMMIT, ledger.REPAIRED, ledger.RELOADED))
        lo, hi = loads.agg(F.unix_micros(F.min("range_lo")), F.unix_micros(F.max("range_hi"))).first()
        claimed = self._claim(table, d, lambda app: [ledger.REPAIR, lo, hi], as_of)
        write, run, retried = claimed
        first, last = F.unix_micros("range_lo"), F.unix_micros("range_hi")
        windows = (
            loads.where(last > first)
            .select(
                F.explode(F.sequence(first - F.pmod(first, F.lit(step)), last - F.lit(1), F.lit(step))).alias("w"),
                F.unix_micros("logged_at").alias("at"),
            )
            .groupBy("w")
            .agg(F.max("at").alias("loaded_at"))
        )
        at = F.unix_micros(F.col(d.time_column))
        missed = (
            self._source(d, as_of)
            .where(d.within(run["lo"], run["hi"]))
            .withColumn("w", at - F.pmod(at, F.lit(step)))
            .join(windows, "w")
            .where(F.unix_micros(F.col(d.commit_column)) > F.col("loaded_at"))
        )
        loaded = self._write(table, write, self._shape(d, missed).withColumn(BATCH_COLUMN, F.lit(run["batch"]).cast("long")))
        won = self._commit(table, d, write, run, ledger.REPAIRED, loaded, as_of)
        return RunResult(name, run["batch"], d.position(run["lo"]), d.position(run["hi"]), loaded if won else 0, retried, not won)

    # ------------------------------------------------------------- maintenance
    def reload(self, name: str, days: int, as_of: datetime | None = None) -> list[str]:
        """Read the copy's last ``days`` days again from the source, late rows included.

        The span ends at the mark, so the next run adds only windows that no
        one has loaded. The ledger keeps the time of the reload, so a later
        :meth:`repair` doesn't add its rows again.
        """
        as_of = as_utc(as_of or datetime.now(timezone.utc))
        d, table = self._definition(name), self.table(name)
        app = table.snapshot().app
        if app["open"]:
            self.run(name, as_of)
            app = table.snapshot().app
        if app["mark"] is None or d.numeric or d.transform or d.has_function:
            raise ValueError("only a loaded copy of the source's own rows can be reloaded")
        until = min(as_of, from_micros(app["mark"]))
        start = to_micros(until.replace(hour=0, minute=0, second=0, microsecond=0) - timedelta(days=days))

        def record(app: dict) -> dict:
            return with_events(app, d.event(app["batch"], ledger.RELOADED, start, to_micros(until), None, as_of))

        source = self._shape(d, self._source(d, as_of))
        return maintain.reload_recent(self.spark, table.path, source, days, until, table.schema, app["batch"], record)

    def undo(self, name: str, mark: datetime | int, as_of: datetime | None = None) -> None:
        """Take every load beyond ``mark`` back out of the copy; the next run loads its range again.

        The copy returns to its latest state whose mark was not beyond ``mark``,
        and its progress with it, in one step. Whatever else was done to
        the copy since (reloads, merges, compaction) is taken back too; a run that
        is still going is given up. Earlier loads stay as they are.
        """
        as_of = as_utc(as_of or datetime.now(timezone.utc))
        d, table = self._definition(name), self.table(name)
        until = mark if isinstance(mark, int) else to_micros(mark)
        then = now = table.snapshot()
        while then.app["open"] or then.app["mark"] is None or then.app["mark"] > until:
            if then.version == 1:
                raise ValueError(f"{name!r} was never at {mark} or before; reset it to start anew")
            then = table.snapshot(then.version - 1)
        if then is now:
            return

        def record(before: dict, after: dict) -> dict:
            batch = after["open"]["batch"] if after["open"] else after["batch"]  # numbers are not given twice
            event = d.event(batch, ledger.UNDONE, before["mark"], after["mark"], None, as_of)
            return with_events({**before, "batch": batch}, event)

        table.restore(then.version, record)

    def compact(self, name: str, files_per_date: int = 1) -> int:
        """Merge the small files that frequent runs leave; rows and their batches stay."""
        return self.table(name).compact(files_per_date)

    # ---------------------------------------------------------------- readers
    def read(self, name: str, with_partitions: bool = False) -> DataFrame:
        """Committed rows of a pipeline's target; runs that are not committed are hidden."""
        return self.table(name).read(details=with_partitions)

    def reader(self) -> "StoreReader":
        """A reader that sees each target as of its last refresh."""
        return StoreReader(self)

    # ------------------------------------------------------------------ reset
    def reset(self, name: str) -> list[str]:
        """Drop a pipeline with its copy and progress.

        The pipeline disappears from status at once and its next declaration
        starts from a new generation, so it backfills the whole history.
        Files this store created are removed; those of a generation made
        by an earlier process are left in place and returned, for the owner
        to remove.
        """
        d = self._definition(name)
        fs.write_text(self.spark, f"{self.root}/{d.target_relation}/_current", "")
        fs.write_text(self.spark, f"{self._pipe_dir(name)}/CURRENT", "")
        self._transforms.pop(name, None)
        left = []
        for path in (*self._definition_paths(name, d.generation), self.target_path(d.target_relation, d.generation)):
            if path in self._created:
                fs.delete(self.spark, path)
                self._created.discard(path)
            else:
                left.append(path)
        return left


class StoreReader:
    """Read-only views of every pipeline target in a store, by target name.

    Opening (or refreshing) a view fixes the snapshot it reads, so a reader
    keeps a consistent state while pipelines keep loading, until it refreshes.
    """

    def __init__(self, store: PipelineStore):
        self.store = store
        self.views: dict[str, str] = {}
        self.refresh()

    def refresh(self) -> list[str]:
        """Discover targets (new ones appear, dropped ones vanish) and reopen them."""
        spark = self.store.spark
        current = {self.store._definition(name).target_relation: name for name in self.store.pipeline_names()}
        for gone in set(self.views) - set(current):
            spark.catalog.dropTempView(gone)
        for target, name in current.items():
            read_only(self.store.read(name)).createOrReplaceTempView(target)
        self.views = current
        return sorted(current)

    def table(self, target: str) -> DataFrame:
        return self.store.spark.table(target)
