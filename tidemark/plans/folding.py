"""A run ledger whose old part is folded into one summary per sync.

A sync that runs every minute logs a million events a year. Status and restarts
need little of that: the last batch, whether it is still open and the mark. Folding
keeps just this of the events before an instant and moves the events themselves to
the history, which only questions about past runs read::

    <path>/_folds/<version>.json     which of the folders below are in force
    <path>/summaries-<id>/           one row for each sync
    <path>/later-<id>/               events that are not folded yet
    <path>/history-<id>/             folded events

Each change takes effect when its numbered file is created, which only one writer
can do; others read the new state and decide again.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import ts_lit
from tidemark.plans.ledger import COMMIT, INTENT
from tidemark.sources import fs

SUMMARY_SCHEMA = (
    "pipeline_name string, batch_id bigint, committed boolean, "
    "intent struct<logged_at: timestamp, range_lo: timestamp, range_hi: timestamp>, mark timestamp"
)


def _single(events: DataFrame) -> DataFrame:
    """Each event as a summary of itself."""
    is_commit = F.col("event") == F.lit(COMMIT)
    return events.where(F.col("event").isin(INTENT, COMMIT)).select(
        "pipeline_name",
        "batch_id",
        is_commit.alias("committed"),
        F.when(~is_commit, F.struct("logged_at", "range_lo", "range_hi")).alias("intent"),
        F.when(is_commit, F.col("range_hi")).alias("mark"),
    )


def summarise(parts: DataFrame, *sums: str) -> DataFrame:
    """Put summaries together: the last batch of each sync with its first intent, and the greatest mark.

    Repeated parts change nothing except the ``sums``, which are added up.
    """
    batches = parts.groupBy("pipeline_name", "batch_id").agg(
        F.max("committed").alias("committed"), F.min("intent").alias("intent"), F.max("mark").alias("mark"), *[F.sum(s).alias(s) for s in sums]
    )
    last = F.max_by(F.struct("batch_id", "committed", "intent"), "batch_id")
    each = batches.groupBy("pipeline_name").agg(last.alias("last"), F.max("mark").alias("mark"), *[F.sum(s).alias(s) for s in sums])
    return each.select("pipeline_name", "last.*", "mark", *sums)


class FoldedLedger:
    """The ledger at ``path``; see the module's description of its files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _state(self) -> dict:
        names = sorted(n for n, _ in fs.list_dir(self.spark, f"{self.path}/_folds") if not n.startswith("."))
        if not names:
            return {"version": 0, "summaries": None, "later": [], "history": [], "schema": None}
        return json.loads(fs.read_text(self.spark, f"{self.path}/_folds/{names[-1]}"))

    def _publish(self, state: dict) -> bool:
        version = state["version"] + 1
        return fs.create_new(self.spark, f"{self.path}/_folds/{version:010d}.json", json.dumps({**state, "version": version}))

    def _save(self, rows: DataFrame, kind: str) -> str:
        path = f"{self.path}/{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return path

    def _read(self, state: dict, paths: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(state["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _summaries(self, state: dict) -> DataFrame:
        stored = self.spark.read.schema(SUMMARY_SCHEMA)
        return stored.parquet(state["summaries"]) if state["summaries"] else self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def append(self, events: DataFrame) -> None:
        """Log events."""
        path = self._save(events, "later")
        while True:
            state = self._state()
            schema = state["schema"] or events.schema.jsonValue()
            if self._publish({**state, "schema": schema, "later": [*state["later"], path]}):
                return

    def fold(self, before: datetime) -> None:
        """Fold the events logged before an instant; to fold again, at any instant, changes no answer."""
        start = self._state()
        if not start["later"]:
            return
        events = self._read(start, start["later"])
        old = F.coalesce(F.col("logged_at") < ts_lit(before), F.lit(False))
        made = [
            self._save(summarise(self._summaries(start).unionByName(_single(events.where(old)))), "summaries"),
            self._save(events.where(~old), "later"),
            self._save(events.where(old), "history"),
        ]
        while True:
            now = self._state()
            if now["summaries"] != start["summaries"] or now["later"][: len(start["later"])] != start["later"]:
                for path in made:  # another fold was faster
                    fs.delete(self.spark, path)
                return
            later = [made[1], *now["later"][len(start["later"]) :]]
            if self._publish({**now, "summaries": made[0], "later": later, "history": [*now["history"], made[2]]}):
                return

    def status(self) -> DataFrame:
        """Each sync's last batch, mark and open run, from the summaries and the events after them.

        ``later_events`` tells how many events had to be read besides.
        """
        state = self._state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no ledger at {self.path}")
        folded = self._summaries(state).withColumn("later_events", F.lit(0).cast("long"))
        later = _single(self._read(state, state["later"])).withColumn("later_events", F.lit(1).cast("long"))
        still_open = ~F.col("committed")
        return summarise(folded.unionByName(later), "later_events").select(
            "pipeline_name",
            F.col("batch_id").alias("last_batch_id"),
            F.col("mark").alias("last_processed_time"),
            F.when(still_open, F.col("intent.range_lo")).alias("open_lo"),
            F.when(still_open, F.col("intent.range_hi")).alias("open_hi"),
            "later_events",
        )

    def events(self) -> DataFrame:
        """Every event ever logged, for questions about past runs."""
        state = self._state()
        return self._read(state, [*state["history"], *state["later"]])
