"""Approximate and statistical summaries with bounded memory per task.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are Spark aggregates with fixed-size,
mergeable buffers: each task keeps one small sketch per group and the
sketches are merged after the shuffle, so a hot group never grows a buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timegrid import utc_date, utc_text

# Relative standard deviation for distinct-count sketches: 1% keeps the
# estimate well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Registers (as a power of two) of the sketches behind column statistics; small counts come out exact.
DISTINCT_REGISTERS = 14
# Values that a frequent-items sketch follows; counts are off by a few rows in this many at most.
TRACKED_ITEMS = 20_000


def approx_daily_customers(txns: DataFrame) -> DataFrame:
    return txns.groupBy(utc_date(F.col("txn_ts")).alias("txn_date")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
        F.count(F.lit(1)).alias("txns"),
    )


def approx_amount_quantiles(txns: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    q = F.percentile_approx("amount_usd", list(quantiles), QUANTILE_ACCURACY)
    out = txns.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    names = ["p" + f"{x * 100:g}".replace(".", "_") for x in quantiles]
    return out.select(
        "category", "rows", *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)]
    )


def heavy_merchants(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with approximate counts.

    One pass with a frequent-items sketch of fixed size per task, however many
    merchants there are. Counts are exact while the sketch holds them all.
    """
    listed = int(2 / share)
    found = txns.agg(F.expr(f"approx_top_k(merchant, {listed}, {TRACKED_ITEMS})").alias("top"), F.count(F.lit(1)).alias("n"))
    each = found.select(F.explode("top").alias("m"), "n").where(F.col("m.count") >= F.lit(share) * F.col("n"))
    return each.select(F.col("m.item").alias("merchant"), F.col("m.count").alias("txns"))


def _as_text(col, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return utc_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def summaries(df: DataFrame, fields: Sequence[T.StructField], *by: str) -> DataFrame:
    """For each group, the nulls, bounds and a distinct-count sketch of every field; :func:`merged` puts groups together."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        sketch = F.hll_sketch_agg(c.cast("string"), DISTINCT_REGISTERS)
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), sketch.alias(f"d{i}")]
    return df.groupBy(*by).agg(*aggs)


def merged(parts: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Rows, nulls, bounds as text and distinct counts of every field, a row each, from :func:`summaries` of any groups.

    Distinct counts come from sketches of fixed size, which hold a few hundred
    values exactly and estimate beyond that. Groups summarised before a field
    was added count as NULL there.
    """
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.coalesce(f"n{i}", "rows")), F.lit(0)).alias("null_count"),
            _as_text(F.min(f"lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.max(f"hi{i}"), f.dataType).alias("max_value"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"d{i}")), F.lit(0)).alias("distinct_count"),
        )
        for i, f in enumerate(fields)
        if f"n{i}" in parts.columns
    ]
    return parts.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def column_statistics(df: DataFrame) -> DataFrame:
    """Nulls, bounds and distinct counts of every column, in one scan."""
    return merged(summaries(df, df.schema.fields), df.schema.fields)
