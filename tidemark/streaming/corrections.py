"""A report on a mutable source that follows its change log as a stream.

Totals can't be kept by adding up arriving changes: a corrected amount, a moved
date or a deletion must first take out what the old row had brought in. So all rows
that arrived are kept beside the report, reduced to what it needs. They tell
what a transaction counted for before a batch and what it counts for now, and only
the difference goes on to the totals. Old changes that arrive late and repeated
deliveries make no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import utc_date
from tidemark.operators.mutable import VALID_OPS
from tidemark.sources import fs
from tidemark.streaming.sync import _run, read_stream


def _counted(rows: DataFrame, is_change: bool) -> DataFrame:
    """What the report needs of each row."""
    return rows.select(
        "txn_id",
        F.lit(is_change).alias("is_change"),
        (F.col("seq") if is_change else F.lit(None)).cast("long").alias("seq"),
        (F.col("op") != F.lit("D") if is_change else F.lit(True)).alias("stays"),
        utc_date(F.col("txn_ts")).alias("txn_date"),
        "status",
        F.coalesce(F.col("amount_usd"), F.lit(0)).cast("decimal(20,2)").alias("usd"),
    )


def _differences(arrived: DataFrame, batch_id: int) -> DataFrame:
    """What the totals gain and lose through the rows of a batch, given all that ``arrived`` up to it."""
    is_new = F.col("batch") == batch_id
    image = F.struct("seq", "stays", "txn_date", "status", "usd")
    # The change with the greatest seq decides, before the batch and now.
    changes = arrived.where("is_change").groupBy("txn_id").agg(F.max(F.when(~is_new, image)).alias("was"), F.max(image).alias("now"))
    moved = changes.where(~F.col("was").eqNullSafe(F.col("now")))
    # Rows of the start count until their id is changed; those without an id always do.
    start = arrived.where("not is_change")
    gained = [start.where(is_new).join(changes, "txn_id", "left_anti"), moved.select("now.*").where("stays")]
    lost = [start.where(~is_new).join(moved.where("was is null"), "txn_id", "left_semi"), moved.select("was.*").where("stays")]
    signed = [
        rows.select("txn_date", "status", F.lit(sign).cast("long").alias("txns"), (F.col("usd") * sign).cast("decimal(20,2)").alias("gross_usd"))
        for sign, part in ((1, gained), (-1, lost))
        for rows in part
    ]
    return reduce(DataFrame.unionByName, signed)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``txn_date, status, txns, gross_usd`` as of the latest batch."""
    done = [int(n.split("=")[1]) for n, _ in fs.list_dir(spark, path) if n.startswith("as_of=") and fs.exists(spark, f"{path}/{n}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], "txn_date date, status string, txns bigint, gross_usd decimal(20,2)")
    return spark.read.parquet(f"{path}/as_of={max(done)}")


def stream_report(
    spark: SparkSession,
    start: str,
    start_schema: T.StructType,
    changes: str,
    changes_schema: T.StructType,
    report: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int | None = None,
):
    """Keep transactions and amounts per UTC date and status in step with a change log.

    ``start`` is a folder with the source's rows at some time and ``changes`` one that
    receives its log, which may overlap that time. Each batch publishes whole
    totals under its number, from those of the batch before, so a repeated
    batch publishes the same again. Read them with :func:`read_report`. A batch
    reads a few columns of all that arrived before it.
    """
    rows = _counted(read_stream(spark, start, start_schema, files_per_batch), False)
    log = read_stream(spark, changes, changes_schema, files_per_batch).where(F.col("op").isin(*VALID_OPS))
    published: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{report}/arrived/batch={batch_id}")
        arrived = spark.read.schema(batch.schema).parquet(f"{report}/arrived").where(F.col("batch") <= batch_id)
        new = _differences(arrived, batch_id)
        earlier = f"{report}/as_of={batch_id - 1}"
        if fs.exists(spark, f"{earlier}/_SUCCESS"):
            new = new.unionByName(spark.read.parquet(earlier))
        totals = new.groupBy("txn_date", "status").agg(
            F.sum("txns").alias("txns"), F.sum("gross_usd").cast("decimal(20,2)").alias("gross_usd")
        )
        path = f"{report}/as_of={batch_id}"
        totals.where(F.col("txns") > 0).write.mode("overwrite").parquet(path)
        published.append(path)
        if len(published) > 3:  # readers of the last few totals may still be going
            fs.delete(spark, published.pop(0))

    return _run(rows.unionByName(_counted(log, True)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), once)
