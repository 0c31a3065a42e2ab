"""Schemas and reads and writes of the project's Parquet tables.

A table is a folder (or a single file) of Parquet data. Writers declare their
schema; readers take it from the Parquet footers, or from the declared schema
when a table may still be empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import utc_date
from tidemark.sources import fs

# Columns a sync copies from the operational source, in declared order.
TXN_COLUMNS = (
    "txn_id",
    "customer_id",
    "merchant",
    "category",
    "amount_usd",
    "currency",
    "country",
    "txn_ts",
    "status",
)

_TXN_FIELDS = [
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount_usd", T.DecimalType(10, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("txn_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
]

# The operational source: nine transaction columns plus its commit time.
SOURCE_SCHEMA = T.StructType(_TXN_FIELDS + [T.StructField("committed_at", T.TimestampType())])
# Columns the operational source declares NOT NULL.
SOURCE_REQUIRED = tuple(SOURCE_SCHEMA.fieldNames())
# The analytic copy of the append-only source: same nine columns, no constraints.
COPY_SCHEMA = T.StructType(list(_TXN_FIELDS))
# The mutable source and its copy: nine columns plus the last change time.
MUTABLE_SCHEMA = T.StructType(_TXN_FIELDS + [T.StructField("updated_at", T.TimestampType())])
MUTABLE_COLUMNS = tuple(MUTABLE_SCHEMA.fieldNames())
# Change log of the mutable source.
CHANGES_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())]
    + _TXN_FIELDS
    + [T.StructField("changed_at", T.TimestampType())]
)
# The customer dimension.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
    ]
)

DATE_COLUMN = "txn_date"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, an empty folder reads as no rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns, by name, to a declared schema."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def nullable(schema: T.StructType) -> T.StructType:
    """The same columns with every field nullable (no constraints)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def require_not_null(df: DataFrame, columns: Iterable[str], table: str = "table") -> DataFrame:
    """Make any NULL in a required column fail the job that evaluates it.

    Parquet has no NOT NULL constraint, so the check runs inside the write: a
    failing task aborts the job and the commit protocol publishes no file.
    """
    cols = set(columns)
    checked = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c} of {table}")))
        .otherwise(F.col(c))
        .alias(c)
        if c in cols
        else F.col(c)
        for c in df.columns
    ]
    return df.select(checked)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, null_rows`` for each column, from one pass over ``df``."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_rows")) for i, c in enumerate(columns)]
    )
    return agg.select(F.inline(pairs))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a table: the folder ends up holding exactly ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_date(df: DataFrame, ts_col: str = "txn_ts", name: str = DATE_COLUMN) -> DataFrame:
    """Add the UTC calendar date of ``ts_col``, the partition column of copies."""
    return df.withColumn(name, utc_date(F.col(ts_col)))


def append_rows(
    spark: SparkSession,
    path: str,
    rows: Sequence[Sequence] | Sequence[dict],
    schema: T.StructType,
    required: Iterable[str] = (),
) -> int:
    """Append literal rows to a table, by column name (dicts) or by position.

    Nothing is de-duplicated. A NULL in a required column fails the whole
    append before any file is published, so the table is left unchanged.
    """
    names = schema.fieldNames()
    if rows and isinstance(rows[0], dict):
        tuples = [tuple(r.get(n) for n in names) for r in rows]
    else:
        tuples = [tuple(r) for r in rows]
    for r in tuples:
        if len(r) != len(names):
            raise ValueError(f"row has {len(r)} values, table has {len(names)} columns")
    df = spark.createDataFrame(tuples, nullable(schema))
    df = require_not_null(df, list(required), table=path)
    df.coalesce(1).write.mode("append").parquet(path)
    return len(tuples)


def append_frame(df: DataFrame, path: str, schema: T.StructType, required: Iterable[str] = ()) -> None:
    """Append a DataFrame to a table, matching columns by name."""
    out = require_not_null(conform(df, schema), list(required), table=path)
    out.write.mode("append").parquet(path)


def stored_size(spark: SparkSession, path: str) -> int:
    """Bytes the table occupies on storage."""
    return fs.size_bytes(spark, path)


def readable_size(n: int) -> str:
    """Size as text with a binary unit, e.g. ``'88 MB'`` (powers of 1024)."""
    units = ["bytes", "kB", "MB", "GB", "TB", "PB"]
    value = float(n)
    for unit in units:
        if value < 1024 or unit == units[-1]:
            if unit == "bytes":
                return f"{int(value)} bytes"
            return f"{int(round(value))} {unit}"
        value /= 1024
    return f"{n} bytes"

