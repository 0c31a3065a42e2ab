"""Keeping a copy of a mutable source current: upserts, reloads, change logs.

Pure ``DataFrame`` functions compute what the copy should hold; the
rewrites of :mod:`tidemark.sources.snapshots` tables put it in place.
Everything is keyed on ``txn_id``: per-key work is an aggregate (map-side
combined) or a join on the key, never a collection of a group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.functions.timegrid import micros, ts_lit, utc_date
from tidemark.sources.tables import DATE_COLUMN, MUTABLE_COLUMNS, TXN_COLUMNS

VALID_OPS = ("I", "U", "D")
IMAGE_COLUMNS = TXN_COLUMNS[1:]


def latest_change_per_key(changes: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Two rows sharing a key's greatest ``order_by`` make the job fail rather
    than pick one silently, and so does a change without a key or order. The
    steps are aggregates with map-side combine, so a key holding many changes
    is never gathered into one task.
    """
    cols = changes.columns
    usable = F.col(key).isNotNull() & F.col(order_by).isNotNull()
    known = changes.withColumn(key, F.when(usable, F.col(key)).otherwise(F.raise_error(F.lit(f"a change has no {key} or {order_by}"))))
    row = F.struct(*[c for c in cols if c not in (key, order_by)])
    per_time = known.groupBy(key, order_by).agg(F.max(row).alias("_row"), F.count(F.lit(1)).alias("_n"))
    top = per_time.groupBy(key).agg(F.max(F.struct(order_by, "_row", "_n")).alias("_top"))
    tie = F.raise_error(F.lit(f"two changes share the latest {order_by} of one {key}"))
    single = top.where(F.when(F.col("_top._n") > 1, tie.cast("boolean")).otherwise(F.lit(True)))
    return single.select(key, f"_top.{order_by}", "_top._row.*").select(*cols)


def upsert(target: DataFrame, changes: DataFrame, key: str = "txn_id") -> DataFrame:
    """Target rows whose key did not change, plus every change row.

    Matched keys are replaced whole, new keys inserted, nothing deleted;
    target rows with a NULL key never match and stay.
    """
    return target.join(changes.select(key), key, "left_anti").unionByName(changes)


def valid_changes(log: DataFrame) -> DataFrame:
    """Changes with a known op, one row per ``seq`` (repeats are copies).

    If copies of a ``seq`` differ, the greatest row is kept, so every
    evaluation of the log makes the same choice.
    """
    others = [c for c in log.columns if c != "seq"]
    one = log.where(F.col("op").isin(*VALID_OPS)).groupBy("seq").agg(F.max(F.struct(*others)).alias("_c"))
    return one.select("seq", *[F.col(f"_c.{c}").alias(c) for c in others]).select(*log.columns)


def final_change_per_key(log: DataFrame) -> DataFrame:
    """For each key, the valid change with the greatest ``seq``.

    A max over a struct led by ``seq`` is an aggregate with map-side combine,
    so the order in which changes arrived never matters.
    """
    image = [c for c in log.columns if c not in ("seq", "txn_id")]
    last = valid_changes(log).groupBy("txn_id").agg(F.max(F.struct("seq", *image)).alias("c"))
    return last.select("txn_id", *[F.col(f"c.{c}").alias(c) for c in ["seq", *image]])


def images(final: DataFrame) -> DataFrame:
    """Rows that inserts and updates leave: the image, stamped with its change time."""
    return final.where(F.col("op") != F.lit("D")).select(
        *TXN_COLUMNS, F.col("changed_at").alias("updated_at")
    )


def apply_changes(target: DataFrame, log: DataFrame) -> DataFrame:
    """The copy after applying a change log in ``seq`` order.

    Keys without a valid change keep their rows, repeats included.
    """
    final = final_change_per_key(log)
    return target.join(final.select("txn_id"), "txn_id", "left_anti").select(*MUTABLE_COLUMNS).unionByName(
        images(final)
    )


def state_as_of(target: DataFrame, log: DataFrame, instant: datetime) -> DataFrame:
    """Rows as they stood just before ``instant``: changes before it applied."""
    return apply_changes(target, log.where(F.col("changed_at") < ts_lit(instant)))


def version_history(log: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Row versions with validity intervals, from valid changes.

    Each insert or update opens a version that the key's next valid change
    (of any op) closes; deletes open none. Changes are grouped by key and by
    fixed-width ``seq`` chunks; since ``seq`` values are unique, no group
    holds more than ``chunk`` rows however many changes one key has. A
    version is closed by the next change in its group or, for a group's last
    change, by the first change of the key's next non-empty chunk.
    """
    valid = valid_changes(log).withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    local = valid.withColumn("_next", F.lead("changed_at").over(Window.partitionBy("txn_id", "_chunk").orderBy("seq")))
    firsts = valid.groupBy("txn_id", "_chunk").agg(F.min(F.struct("seq", "changed_at")).alias("_f"))
    carry = firsts.select(
        "txn_id",
        "_chunk",
        F.lead("_f.changed_at").over(Window.partitionBy("txn_id").orderBy("_chunk")).alias("_carry"),
    )
    closed = local.join(carry, ["txn_id", "_chunk"], "left").withColumn(
        "valid_to", F.coalesce(F.col("_next"), F.col("_carry"))
    )
    return closed.where(F.col("op") != F.lit("D")).select(
        "seq",
        *TXN_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def change_problems(log: DataFrame) -> DataFrame:
    """Distinct change rows with the first check each fails, or NULL.

    Checks in order: an op other than I, U or D; another row with the same
    ``seq`` that differs; an insert or update with part of its image missing.
    Copies per ``seq`` are counted by an aggregate and joined back.
    """
    rows = log.distinct()
    copies = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("_copies"))
    missing = None
    for c in IMAGE_COLUMNS:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    reason = (
        F.when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), F.lit("unknown_op"))
        .when(F.col("_copies") > 1, F.lit("conflicting_seq"))
        .when(F.col("op").isin("I", "U") & missing, F.lit("missing_image"))
    )
    joined = rows.join(copies, rows["seq"].eqNullSafe(copies["seq"]), "left").drop(copies["seq"])
    return joined.withColumn("reason", reason).drop("_copies")


def change_stats(log: DataFrame) -> DataFrame:
    """Changes and distinct keys per UTC day of ``changed_at`` and op."""
    per_seq = log.groupBy("seq").agg(F.min(F.struct("changed_at", "op", "txn_id")).alias("c"))
    return per_seq.groupBy(utc_date(F.col("c.changed_at")).alias("change_date"), F.col("c.op").alias("op")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("c.txn_id").alias("keys")
    )


def diff(target: DataFrame, source: DataFrame, key: str = "txn_id") -> DataFrame:
    """Classify each key as insert, delete, update or same.

    Both sides are reduced to keys and row hashes and aggregated together: all
    rows of a key are the same if its least and greatest hashes are. Only that
    is shuffled, once, after each task has combined its own rows.
    """
    cols = [f for f in source.schema if f.name != key]
    alike = target.where(F.col(key).isNotNull()).select(key, *[F.col(f.name).cast(f.dataType) for f in cols])
    row = row_hash([f.name for f in cols]).alias("row")
    both = alike.select(key, row, F.lit(1).alias("copy")).unionByName(source.select(key, row, F.lit(0).alias("copy")))
    per_key = both.groupBy(key).agg(
        F.sum("copy").cast("long").alias("target_copies"),
        F.min("copy").alias("missing"),
        (F.min("row") != F.max("row")).alias("differs"),
    )
    change = (
        F.when(F.col("target_copies") == 0, F.lit("insert"))
        .when(F.col("missing") == 1, F.lit("delete"))
        .when(F.col("differs"), F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return per_key.select(key, change.alias("change"), "target_copies")


def pending_times(log: DataFrame) -> DataFrame:
    """How long transactions stay pending, per category and outcome.

    A spell is a run of consecutive pending changes of one key. Only changes
    that begin or end a spell are kept, so the next one left is a spell's end.
    """
    valid = log.where(F.col("op").isin(*VALID_OPS)).dropDuplicates(["seq"])
    pending = F.coalesce(F.col("op").isin("I", "U") & (F.col("status") == "PENDING"), F.lit(False))
    by_seq = Window.partitionBy("txn_id").orderBy("seq")
    marked = valid.select("txn_id", "seq", "op", "category", "status", "changed_at", pending.alias("pending"))
    turns = marked.withColumn("before", F.lag("pending", 1, False).over(by_seq)).where("pending != before")
    ended = turns.withColumn("end", F.lead(F.struct("op", "status", "changed_at")).over(by_seq)).where("pending")
    outcome = F.when(F.col("end").isNull(), "OPEN").when(F.col("end.op") == "D", "DELETED").otherwise(F.col("end.status"))
    spells = ended.select("category", outcome.alias("outcome"), (micros(F.col("end.changed_at")) - micros(F.col("changed_at"))).alias("us"))
    hour = F.lit(3_600_000_000.0)
    return spells.groupBy("category", "outcome").agg(
        F.count(F.lit(1)).alias("spells"), (F.sum("us") / F.count("us") / hour).alias("mean_hours"), (F.max("us") / hour).alias("max_hours")
    )


def affected_dates(*frames: DataFrame) -> DataFrame:
    """Distinct UTC dates (of ``txn_ts``) appearing in any of the frames."""
    out = None
    for f in frames:
        d = f.select(utc_date(F.col("txn_ts")).alias(DATE_COLUMN))
        out = d if out is None else out.unionByName(d)
    return out.distinct()
