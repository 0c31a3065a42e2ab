"""Range reads of an operational table over JDBC.

The partition bounds only split the read into parallel queries; they do not
filter, so the half-open range is also applied as a predicate, which Spark
pushes into each partition's WHERE clause.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timegrid import ts_lit


def read_range(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lo: datetime,
    hi: datetime,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``lo <= column < hi``, read by ``partitions`` queries."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lo.isoformat(sep=" "))
        .option("upperBound", hi.isoformat(sep=" "))
        .option("numPartitions", partitions)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().where((F.col(column) >= ts_lit(lo)) & (F.col(column) < ts_lit(hi)))
