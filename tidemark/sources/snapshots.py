"""Date-partitioned Parquet tables with atomic writes.

Every write puts its files in a folder of its own, and a small snapshot file
says which of them are live::

    <table>/sync_write=<w>/txn_date=<d>/part-*.parquet
    <table>/_log/<..>/<version>.json      one snapshot for each change
    <table>/_table.json                   columns and the column that dates rows
    <table>/_columns/<revision>.json      the same, after columns were added

A change becomes visible when the next numbered snapshot is created, which
only one writer can do: the others read the new state and decide again.
Readers take the newest snapshot and keep seeing it whatever is written
later, so appends, rewritten dates and compaction never show half done.

Of date ``d`` the live writes are those from ``base[d]`` on (the last one to
rewrite the date), those in ``late[d]`` (appended while it was being
rewritten), less the ``hidden`` ones (begun but not committed) and those taken
back since (``undone``). A snapshot thus grows with the number of dates, not
with the number of writes.

Files that no snapshot needs any more stay until the owner of the table removes
them; :meth:`CopyTable.obsolete` names their folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import from_micros, utc_date
from tidemark.sources import fs
from tidemark.sources.tables import DATE_COLUMN, conform

WRITE_COLUMN = "sync_write"
BATCH_COLUMN = "sync_batch"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
REWRITE_ATTEMPTS = 10
# Events kept in the snapshot itself, and tables of older ones, before they are folded.
RECENT_EVENTS = 100
EVENT_TABLES = 20


@dataclass(frozen=True)
class Snapshot:
    """The live writes of a table, and what its owner records with them (``app``)."""

    version: int = 0
    floor: int = 0
    hidden: list[int] = field(default_factory=list)
    base: dict[str, int] = field(default_factory=dict)
    late: dict[str, list[int]] = field(default_factory=dict)
    app: dict = field(default_factory=dict)
    undone: list[list[int]] = field(default_factory=list)  # first and last write of each stretch that was taken back
    change: dict | None = None  # what this version added: its write, the dates and whether it replaced them

    def first_write(self, day: str) -> int:
        return self.base.get(day, self.floor)


def day_text(day: date | None) -> str:
    return NO_DATE if day is None else day.isoformat()


def in_dates(days: Iterable[str]) -> Column:
    """Rows of the given dates, as a filter that prunes partitions."""
    known = [date.fromisoformat(d) for d in days if d != NO_DATE]
    found = F.col(DATE_COLUMN).isin(known) if known else F.lit(False)
    return found | F.col(DATE_COLUMN).isNull() if NO_DATE in days else found


def with_events(app: dict, *events: list) -> dict:
    """Add events to what an owner records: rows of plain values, times in microseconds."""
    return {**app, "recent": [*app.get("recent", []), *events]}


class CopyTable:
    """One table at ``path``; see the module's description of its files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._about: dict | None = None

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: T.StructType, ts_col: str = "txn_ts", app: dict | None = None) -> "CopyTable":
        """Make an empty table, whose rows are dated by the UTC date of ``ts_col``."""
        table = cls(spark, path)
        fields = [T.StructField(f.name, f.dataType, True) for f in schema.fields]
        fs.write_text(spark, f"{table.path}/_table.json", json.dumps({"ts_col": ts_col, "schema": T.StructType(fields).jsonValue()}))
        if not table._publish(Snapshot(version=1, app=app or {})):
            raise ValueError(f"a table exists at {path}")
        return table

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return fs.exists(spark, f"{path.rstrip('/')}/_table.json")

    def _table(self) -> dict:
        if self._about is None:
            revisions = sorted(n for n, _ in fs.list_dir(self.spark, f"{self.path}/_columns") if not n.startswith("."))
            text = fs.read_text(self.spark, f"{self.path}/_columns/{revisions[-1]}" if revisions else f"{self.path}/_table.json")
            if text is None:
                raise FileNotFoundError(f"no table at {self.path}")
            self._about = json.loads(text)
        return self._about

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(self._table()["schema"])

    def add_columns(self, fields: Iterable[T.StructField]) -> None:
        """Add those columns that the table lacks; rows written before hold NULL there."""
        wanted = list(fields)
        while True:
            self._about = None
            about, known = self._table(), self.schema
            new = [T.StructField(f.name, f.dataType, True) for f in wanted if f.name not in known.fieldNames()]
            if not new:
                return
            revision = about.get("revision", 0) + 1
            text = json.dumps({**about, "revision": revision, "schema": T.StructType([*known.fields, *new]).jsonValue()})
            fs.create_new(self.spark, f"{self.path}/_columns/{revision:06d}.json", text)

    # -------------------------------------------------------------- snapshots
    def _version_path(self, version: int) -> str:
        digits = f"{version:010d}"  # folders of at most a hundred entries, however many versions there are
        return "/".join([f"{self.path}/_log", *(digits[i : i + 2] for i in range(0, 8, 2)), f"{digits}.json"])

    def _publish(self, snapshot: Snapshot) -> bool:
        return fs.create_new(self.spark, self._version_path(snapshot.version), json.dumps(asdict(snapshot)))

    def _newest(self, folder: str) -> str | None:
        names = sorted((e for e in fs.list_dir(self.spark, folder) if not e[0].startswith(".")), reverse=True)
        for name, is_dir in names:
            found = self._newest(f"{folder}/{name}") if is_dir else f"{folder}/{name}"
            if found:
                return found
        return None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The newest snapshot, or a given one."""
        path = self._version_path(version) if version else self._newest(f"{self.path}/_log")
        if path is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return Snapshot(**json.loads(fs.read_text(self.spark, path)))

    def update(self, change: Callable[[dict], dict]) -> Snapshot:
        """Change what the owner records with the table, and nothing else."""
        while True:
            last = self.snapshot()
            new = replace(last, version=last.version + 1, app=change(last.app), change=None)
            if self._publish(new):
                return new

    # ------------------------------------------------------------------ events
    def _event_rows(self, events: list[list], schema: T.StructType) -> DataFrame:
        timed = [isinstance(f.dataType, T.TimestampType) for f in schema.fields]
        rows = [tuple(from_micros(v) if t and v is not None else v for v, t in zip(e, timed)) for e in events]
        return self.spark.createDataFrame(rows, schema)

    def events(self, schema: T.StructType) -> DataFrame:
        """All events recorded with the table."""
        app = self.snapshot().app
        recent, tables = self._event_rows(app.get("recent", []), schema), app.get("tables", [])
        return recent.unionByName(self.spark.read.schema(schema).parquet(*tables)) if tables else recent

    def new_event_table(self) -> str:
        return f"{self.path}/_events/{uuid.uuid4().hex}"

    def fold_events(self, schema: T.StructType) -> None:
        """Move events from the snapshot to Parquet once there are many.

        What a snapshot holds, and the number of tables to read for all
        events, thus stay bounded however old the table gets.
        """
        start = self.snapshot().app
        recent, tables = start.get("recent", []), start.get("tables", [])
        if len(recent) < RECENT_EVENTS:
            return
        events, kept = self._event_rows(recent, schema), tables
        if len(tables) >= EVENT_TABLES:
            events, kept = self.events(schema), []
        path = self.new_event_table()
        events.coalesce(1).write.parquet(path)

        def fold(app: dict) -> dict:
            if app.get("tables", []) != tables or app["recent"][: len(recent)] != recent:
                return app  # another run folded them
            return {**app, "recent": app["recent"][len(recent) :], "tables": [*kept, path]}

        if path not in self.update(fold).app["tables"]:
            fs.delete(self.spark, path)

    # ----------------------------------------------------------------- reading
    def _live(self, s: Snapshot) -> Column:
        write = F.col(WRITE_COLUMN)
        live = write >= F.lit(s.floor)
        if s.base:
            day = F.coalesce(F.col(DATE_COLUMN).cast("string"), F.lit(NO_DATE))
            firsts = F.from_json(F.lit(json.dumps(s.base)), T.MapType(T.StringType(), T.LongType()))
            live = write >= F.coalesce(F.try_element_at(firsts, day), F.lit(s.floor))
            for late_day, writes in s.late.items():
                live = live | ((day == F.lit(late_day)) & write.isin(writes))
        live = live & (write <= F.lit(s.version))
        if s.hidden:
            live = live & ~write.isin(s.hidden)
        for first, last in s.undone:
            live = live & ~write.between(first, last)
        return live

    def _files(self, path: str) -> DataFrame:
        extra = [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(WRITE_COLUMN, T.LongType()), T.StructField(DATE_COLUMN, T.DateType())]
        names = {f.name for f in extra}
        full = T.StructType([f for f in self.schema.fields if f.name not in names] + extra)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(path)

    def read(self, snapshot: Snapshot | None = None, details: bool = False) -> DataFrame:
        """Live rows; with ``details`` also their date, batch and write."""
        rows = self._files(self.path).where(self._live(snapshot or self.snapshot()))
        return rows if details else rows.select(*self.schema.fieldNames())

    def live(self, about: DataFrame, snapshot: Snapshot | None = None) -> DataFrame:
        """Rows of ``about`` whose date and write are live; for what is kept about writes besides their files."""
        return about.where(self._live(snapshot or self.snapshot()))

    def inventory(self, snapshot: Snapshot | None = None) -> DataFrame:
        """``txn_date, rows, files, bytes`` of the live files of each date."""
        files = (
            self.read(snapshot, details=True)
            .groupBy(DATE_COLUMN, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return files.groupBy(DATE_COLUMN).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
        )

    # ----------------------------------------------------------------- writing
    def folder(self, write: int) -> str:
        return f"{self.path}/{WRITE_COLUMN}={write}"

    def claim(self, last: Snapshot, app: dict | None = None) -> Snapshot | None:
        """Begin a write, whose number is the returned snapshot's version.

        None if the table changed since ``last``: read it again and decide anew.
        """
        version = last.version + 1
        new = replace(last, version=version, hidden=[*last.hidden, version], app=last.app if app is None else app, change=None)
        return new if self._publish(new) else None

    def claim_next(self) -> Snapshot:
        while True:
            claimed = self.claim(self.snapshot())
            if claimed:
                return claimed

    def put(self, write: int, rows: DataFrame, files_per_date: int | None = None) -> None:
        """Write the rows of a begun write; nobody sees them before :meth:`commit`.

        Adaptive execution merges small dates and splits large ones into evenly
        sized files, sorted by time so that range scans can skip them. With
        ``files_per_date`` a date gets at most that many files.
        """
        ts_col = self._table()["ts_col"]
        if BATCH_COLUMN not in rows.columns:
            rows = rows.withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
        out = conform(rows, T.StructType([*self.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
        out = out.withColumn(DATE_COLUMN, utc_date(F.col(ts_col)))
        if files_per_date:
            bucket = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(files_per_date))
            out = out.repartition(F.col(DATE_COLUMN), bucket)
        else:
            out = out.hint("rebalance", DATE_COLUMN)
        out.sortWithinPartitions(DATE_COLUMN, ts_col).write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(self.folder(write))

    def written(self, write: int) -> DataFrame:
        """Rows of one write, committed or not."""
        return self._files(self.path).where(F.col(WRITE_COLUMN) == F.lit(write))

    def count(self, write: int) -> int:
        """Rows in a write's files, taken from their footers."""
        return self._files(self.folder(write)).count() if self._days(write) else 0

    def _days(self, write: int) -> list[str]:
        names = [n for n, is_dir in fs.list_dir(self.spark, self.folder(write)) if is_dir]
        return [n.split("=", 1)[1] for n in names if n.startswith(f"{DATE_COLUMN}=")]

    def discard(self, write: int) -> None:
        """Remove the files of a write begun here that will not be committed."""
        fs.delete(self.spark, self.folder(write))

    def commit(
        self,
        write: int,
        app: Callable[[dict], dict | None] = lambda app: app,
        replaced: Iterable[str] | None = None,
        since: int = 0,
        keep_appended: bool = False,
        replace_all: bool = False,
    ) -> Snapshot | None:
        """Make a write visible, or return None if the table moved on without it.

        ``app`` gets what the owner had recorded and returns what to record now,
        in the same step; None gives the write up. ``replaced`` dates lose
        their earlier rows. That was worked out from version ``since``: if
        anyone changed one of them after it, the write is given up too, except
        that with ``keep_appended`` rows appended meanwhile stay beside it.
        """
        days = self._days(write)
        while True:
            last = self.snapshot()
            recorded = app(last.app)
            if recorded is None or any(first <= write <= end for first, end in last.undone):
                return None
            version, base, late = last.version + 1, dict(last.base), {d: list(w) for d, w in last.late.items()}
            floor = last.floor
            if replace_all:
                floor, base, late = write, {}, {}
            elif replaced is not None:
                meanwhile = [c for v in range(since + 1, version) if (c := self.snapshot(v).change)]
                for day in replaced:
                    appended = [c for c in meanwhile if day in c["days"]]
                    if any(c["replaced"] or not keep_appended for c in appended):
                        return None
                    base[day] = write
                    late.pop(day, None)
                    if appended:
                        late[day] = [c["write"] for c in appended]
            else:
                for day in days:
                    if write < last.first_write(day):  # the date was rewritten while these rows were being appended
                        late.setdefault(day, []).append(write)
            changed = days if replaced is None else sorted({*days, *replaced})
            new = replace(
                last,
                version=version,
                floor=floor,
                hidden=[w for w in last.hidden if w != write and w >= floor],
                base=base,
                late=late,
                app=recorded,
                change={"write": write, "days": changed, "replaced": replaced is not None or replace_all},
            )
            if self._publish(new):
                return new

    def restore(self, version: int, app: Callable[[dict, dict], dict] = lambda then, now: then) -> Snapshot:
        """Take everything that was committed after ``version`` back, in one step.

        ``app`` gets what the owner had recorded then and what it has recorded
        now, and returns what to record. Writes that have begun since ``version``
        are given up when they try to commit.
        """
        then = self.snapshot(version)
        while True:
            last = self.snapshot()
            new = replace(
                then,
                version=last.version + 1,
                app=app(then.app, last.app),
                undone=[*then.undone, [version + 1, last.version]],
                change=None,
            )
            if self._publish(new):
                return new

    def rewrite(
        self,
        plan: Callable[[DataFrame], tuple[DataFrame, list[str]] | None],
        app: Callable[[dict], dict | None] = lambda app: app,
        keep_appended: bool = False,
        files_per_date: int | None = None,
    ) -> list[str]:
        """Replace whole dates; return them.

        ``plan`` gets the live rows with their details and returns the dates
        to replace and all rows these shall hold (None: nothing to do). If
        another writer changes one of the dates meanwhile, it is asked again.
        """
        for _ in range(REWRITE_ATTEMPTS):
            start = self.claim_next()
            planned = plan(self.read(start, details=True))
            if planned is None:
                self.update(app)
                return []
            rows, days = planned
            self.put(start.version, rows, files_per_date)
            stray = set(self._days(start.version)) - set(days)
            if stray:
                self.discard(start.version)
                raise ValueError(f"rows for dates outside the rewrite: {sorted(stray)[:5]}")
            if self.commit(start.version, app, days, start.version, keep_appended):
                return days
            self.discard(start.version)
        raise RuntimeError(f"{self.path} kept changing; the rewrite was given up after {REWRITE_ATTEMPTS} attempts")

    def compact(self, files_per_date: int = 1) -> int:
        """Merge the files of dates that have more than ``files_per_date``; return how many dates.

        Rows keep their batch. Loads may go on meanwhile: what they append stays.
        """

        def plan(rows: DataFrame) -> tuple[DataFrame, list[str]] | None:
            files = rows.groupBy(DATE_COLUMN).agg(F.count_distinct("_metadata.file_path").alias("files"))
            crowded = [day_text(r[0]) for r in files.where(F.col("files") > files_per_date).collect()]
            return (rows.where(in_dates(crowded)), crowded) if crowded else None

        return len(self.rewrite(plan, keep_appended=True, files_per_date=files_per_date))

    def obsolete(self) -> list[str]:
        """Folders of whole writes, below the oldest one still in use, that no row comes from."""
        live = {r[0] for r in self.read(details=True).select(WRITE_COLUMN).distinct().collect()}
        pending = set(self.snapshot().hidden)
        names = [n for n, is_dir in fs.list_dir(self.spark, self.path) if is_dir and n.startswith(f"{WRITE_COLUMN}=")]
        return [f"{self.path}/{n}" for n in names if int(n.split("=")[1]) not in live | pending]
