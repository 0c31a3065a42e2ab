"""Structured Streaming jobs over arriving source files.

Sources are folders that receive Parquet files; every stream reads them
with a declared schema (never inferred) and keeps a checkpoint in the
shared folder, so a stopped or failed query resumes where it committed:
files it has processed are never read again and files it has not are never
skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import utc_date
from tidemark.operators import mutable as mut
from tidemark.plans import maintain
from tidemark.sources.snapshots import BATCH_COLUMN, CopyTable, with_events
from tidemark.sources.tables import COPY_SCHEMA, DATE_COLUMN, MUTABLE_SCHEMA, TXN_COLUMNS

# Bytes of arriving files for each core in one micro-batch of a copy.
COPY_BYTES_PER_CORE = 32 << 20


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read arriving files; a micro-batch takes all that wait, or at most so many files or bytes (one file at least)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def _run(writer, once: bool = True, every: str = "0 seconds"):
    """Start a query; with ``once``, process what has arrived and stop, else look for more ``every`` so often."""
    query = writer.trigger(availableNow=True).start() if once else writer.trigger(processingTime=every).start()
    if once:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def stream_copy(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    once: bool = True,
    every: str = "0 seconds",
    files_per_batch: int | None = None,
):
    """Append every arriving row to a table partitioned by UTC date.

    ``every`` is the pace of a continuous copy; ``files_per_batch`` bounds the
    micro-batches in which a backlog is worked off. Without it their bytes are
    bounded by the cluster's cores: each task sorts what it reads by date, and
    its share would otherwise grow with the backlog.

    The file sink commits each micro-batch through its metadata log, so a
    replayed batch is never added twice; late rows are copied like any other.
    """
    batch_bytes = COPY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    arriving = read_stream(spark, landing, schema, files_per_batch, batch_bytes)
    rows = arriving.select(*TXN_COLUMNS).withColumn(DATE_COLUMN, utc_date(F.col("txn_ts")))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .partitionBy(DATE_COLUMN)
        .outputMode("append")
    )
    return _run(writer, once, every)


RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("files", T.LongType()),
        T.StructField("first_time", T.TimestampType()),
        T.StructField("last_time", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def stream_with_receipts(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    arrival_column: str = "committed_at",
    files_per_batch: int = 30,
    every: str = "1 second",
):
    """Copy a backlog in limited batches at a set pace, with a receipt for each.

    Batches take the files that have waited longest. A batch's rows and its
    receipt (files, span of ``arrival_column``, rows) enter the table in one
    step under the batch's number. A batch that is repeated after a failure is
    dropped if it had got that far, so a restart changes neither.
    """
    table = CopyTable(spark, target) if CopyTable.exists(spark, target) else CopyTable.create(spark, target, COPY_SCHEMA)
    arriving = read_stream(spark, landing, schema, files_per_batch).select("*", F.col("_metadata.file_path").alias("_file"))

    def copy(rows: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1
        if table.snapshot().app.get("batch", 0) >= batch:
            return
        at = F.unix_micros(arrival_column)
        receipt = rows.agg(F.count_distinct("_file"), F.min(at), F.max(at), F.count(F.lit(1))).first()
        write = table.claim_next().version
        table.put(write, rows.select(*TXN_COLUMNS, F.lit(batch).cast("long").alias(BATCH_COLUMN)))

        def record(app: dict) -> dict | None:
            done = app.get("batch", 0) >= batch
            return None if done else with_events({**app, "batch": batch}, [batch, *receipt])

        if table.commit(write, record) is None:
            table.discard(write)
        table.fold_events(RECEIPTS_SCHEMA)

    return _run(arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(copy), once=False, every=every)


def backlog_receipts(spark: SparkSession, landing: str, schema: T.StructType, folder: str, **pace) -> DataFrame:
    """Work off everything that waits in ``landing``, stop, and return the receipts so far."""
    query = stream_with_receipts(spark, landing, schema, f"{folder}/copy", f"{folder}/checkpoint", **pace)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    receipts = CopyTable(spark, f"{folder}/copy").events(RECEIPTS_SCHEMA)
    return receipts.select(
        "batch", "files", utc_date(F.col("first_time")).alias("first_date"), utc_date(F.col("last_time")).alias("last_date"), "rows"
    )


def _publish_totals(path: str) -> Callable[[DataFrame, int], None]:
    def publish(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(path)

    return publish


def stream_totals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    keys: list,
    aggs: list,
    totals_path: str,
    checkpoint: str,
    once: bool = True,
):
    """Running aggregates kept in the checkpoint's state store.

    After each micro-batch the complete totals (one row per key) replace the
    published table; the state, not the table, is the source of truth, so a
    replayed batch publishes the same totals again. Late rows update their
    key; none is dropped.
    """
    totals = read_stream(spark, landing, schema).groupBy(*keys).agg(*aggs)
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_totals(totals_path))
    )
    return _run(writer, once)


def daily_totals_aggs() -> tuple[list, list]:
    keys = [utc_date(F.col("txn_ts")).alias("txn_date")]
    aggs = [F.count(F.lit(1)).alias("txns"), F.sum("amount_usd").alias("gross_usd")]
    return keys, aggs


def merchant_totals_aggs() -> tuple[list, list]:
    keys = [F.col("merchant")]
    aggs = [F.count(F.lit(1)).alias("txns"), F.sum("amount_usd").alias("gross_usd"), F.max("txn_ts").alias("last_ts")]
    return keys, aggs


def stream_minute_counts(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    once: bool = True,
):
    """Per-minute counts, final once the watermark passes the minute's end.

    Rows later than the lateness bound behind the greatest time seen are
    dropped; each minute is written exactly once, when it is final.
    """
    rows = read_stream(spark, landing, schema).withWatermark("txn_ts", lateness)
    counts = rows.groupBy(F.window("txn_ts", "1 minute")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount_usd").alias("gross_usd")
    )
    out = counts.select(
        F.col("window.start").alias("minute_start"), F.col("window.end").alias("minute_end"), "txns", "gross_usd"
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target).outputMode(
        "append"
    )
    return _run(writer, once)


def null_reason(columns: list[str]):
    """The first NULL column of a row as ``'null_<column>'``, or NULL."""
    reason = None
    for c in columns:
        reason = (F.when(F.col(c).isNull(), F.lit(f"null_{c}")) if reason is None else reason.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    return reason


def stream_validated(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    passed_path: str,
    quarantine_path: str,
    checkpoint: str,
    once: bool = True,
):
    """Split arriving rows into passing rows and quarantined rows with a reason.

    Each micro-batch is written to the folder of its batch id, so a batch
    replayed after a failure replaces its own output instead of adding to it;
    no row lands in both tables. Rows are neither kept nor sorted for that.
    """
    columns = schema.fieldNames()

    def split(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", null_reason(columns))
        for path, cond, cols in (
            (passed_path, F.col("reason").isNull(), columns),
            (quarantine_path, F.col("reason").isNotNull(), columns + ["reason"]),
        ):
            tagged.where(cond).select(*cols).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = read_stream(spark, landing, schema).writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return _run(writer, once)


def stream_apply_changes(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    once: bool = True,
):
    """Apply an arriving change log to a date-partitioned copy.

    A streaming aggregate keeps, per key, the change with the greatest
    ``seq`` seen so far (deletes included) in the checkpointed state store.
    Each micro-batch emits the keys it touched with their winning change;
    applying a winner is idempotent, so an older change arriving late, or a
    replayed batch, changes nothing.
    """
    image = [c for c in schema.fieldNames() if c not in ("seq", "txn_id")]
    changes = read_stream(spark, landing, schema).where(F.col("op").isin(*mut.VALID_OPS))
    winners = changes.groupBy("txn_id").agg(F.max(F.struct("seq", *image)).alias("c"))
    flat = winners.select("txn_id", *[F.col(f"c.{c}").alias(c) for c in ["seq", *image]])

    def apply(batch: DataFrame, batch_id: int) -> None:
        maintain.apply_change_log(spark, target, batch.select(*schema.fieldNames()), MUTABLE_SCHEMA)

    writer = flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, once)
