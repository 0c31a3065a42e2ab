"""Transaction reports over a source or its analytic copy.

Every report is a pure ``DataFrame -> DataFrame`` function. Aggregations rely
on Spark's partial (map-side) aggregation, so a hot merchant or customer is
collapsed inside each task before any shuffle; top-k results are planned as
``TakeOrderedAndProject`` (per-partition top-k, then a k-row merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.functions.money import checked_decimal, sum_or_zero
from tidemark.functions.timegrid import floor_to_grid, utc_date, utc_month



def _rows():
    return F.count(F.lit(1))


def daily_volume(txns: DataFrame, k: int = 14) -> DataFrame:
    """Count and gross amount of the ``k`` latest UTC dates that have rows.

    Every status counts. ``gross_usd`` is ``decimal(14,2)``; a total that does
    not fit raises an error.
    """
    per_day = txns.groupBy(utc_date(F.col("txn_ts")).alias("txn_date")).agg(
        _rows().alias("txns"), F.sum("amount_usd").alias("gross")
    )
    top = per_day.orderBy(F.col("txn_date").desc()).limit(k)
    return top.select("txn_date", "txns", checked_decimal(F.col("gross"), 14).alias("gross_usd"))


def top_merchants(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest gross amount; ties by merchant."""
    per_merchant = txns.groupBy("merchant").agg(_rows().alias("txns"), F.sum("amount_usd").alias("gross"))
    top = per_merchant.orderBy(F.col("gross").desc(), F.col("merchant").asc()).limit(k)
    return top.select("merchant", "txns", checked_decimal(F.col("gross"), 14).alias("gross_usd"))


def customer_ltv(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Lifetime POSTED spend per customer country and name.

    Each dimension row pairs with every POSTED transaction of its id, so a
    dimension row stored twice counts twice and namesakes in one country
    merge. Transactions are first reduced to one row per customer id, which
    removes the skew of a hot customer before the join and keeps the join
    input as small as the dimension.
    """
    per_id = (
        txns.where(F.col("status") == F.lit("POSTED"))
        .groupBy("customer_id")
        .agg(F.count("txn_id").alias("n"), F.sum("amount_usd").alias("amount"))
    )
    pairs = customers.select("customer_id", "country", F.col("name").alias("customer_name")).join(
        per_id, "customer_id", "inner"
    )
    grouped = pairs.groupBy("country", "customer_name").agg(
        F.sum("n").cast("long").alias("num_txns"), F.sum("amount").alias("amount")
    )
    return grouped.select(
        "country", "customer_name", "num_txns", checked_decimal(F.col("amount"), 14).alias("lifetime_txn_usd")
    ).orderBy(F.col("lifetime_txn_usd").desc(), F.col("country").asc(), F.col("customer_name").asc())


def latest(txns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest rows, ties by greater ``txn_id``; all columns."""
    return txns.orderBy(F.col("txn_ts").desc(), F.col("txn_id").desc()).limit(k)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(_rows().alias("row_count"))


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row with the source's and the copy's row counts."""
    return source.agg(_rows().alias("source_rows")).crossJoin(target.agg(_rows().alias("target_rows")))


def reconcile_by_day(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows per UTC date in the source and in its copy, and the difference.

    Both sides are reduced to one row per date before the full outer join,
    so the join handles a few hundred rows per year of data.
    """
    day = utc_date(F.col("txn_ts")).alias("txn_date")
    s = source.groupBy(day).agg(_rows().alias("source_rows"))
    t = target.groupBy(utc_date(F.col("txn_ts")).alias("txn_date")).agg(_rows().alias("target_rows"))
    j = s.join(t, "txn_date", "full_outer")
    src_n = F.coalesce(F.col("source_rows"), F.lit(0)).cast("long")
    tgt_n = F.coalesce(F.col("target_rows"), F.lit(0)).cast("long")
    return j.select("txn_date", src_n.alias("source_rows"), tgt_n.alias("target_rows"), (src_n - tgt_n).alias("missing_rows"))


def profile(txns: DataFrame, size_text: str) -> DataFrame:
    """Receipt of a table: row count, first and last UTC dates, stored size."""
    return txns.agg(
        _rows().alias("total_rows"),
        utc_date(F.min("txn_ts")).alias("earliest"),
        utc_date(F.max("txn_ts")).alias("latest"),
    ).withColumn("size_on_disk", F.lit(size_text))


def monthly_volume(txns: DataFrame) -> DataFrame:
    posted = F.when(F.col("status") == F.lit("POSTED"), F.col("amount_usd"))
    return txns.groupBy(utc_month(F.col("txn_ts")).alias("month")).agg(
        _rows().alias("txns"), F.sum("amount_usd").alias("gross_usd"), sum_or_zero(posted).alias("posted_usd")
    )


def hourly_volume(txns: DataFrame) -> DataFrame:
    return txns.groupBy(floor_to_grid(F.col("txn_ts"), 3_600_000_000).alias("hour_start")).agg(
        _rows().alias("txns"),
        F.sum("amount_usd").alias("gross_usd"),
        F.countDistinct("customer_id").alias("customers"),
    )


def category_volume(txns: DataFrame) -> DataFrame:
    out = txns.groupBy("category").agg(
        _rows().alias("txns"),
        F.sum("amount_usd").alias("gross_usd"),
        F.countDistinct("customer_id").alias("customers"),
    )
    return out.withColumn("avg_usd", (F.col("gross_usd") / F.col("txns")).cast("double"))


def country_status_volume(txns: DataFrame) -> DataFrame:
    return txns.groupBy("country", "status").agg(_rows().alias("txns"), F.sum("amount_usd").alias("gross_usd"))


def currency_mix(txns: DataFrame) -> DataFrame:
    """Rows and amount per currency code as recorded, and its share of rows."""
    per_code = txns.groupBy("currency").agg(_rows().alias("txns"), F.sum("amount_usd").alias("gross_usd"))
    total = txns.agg(_rows().alias("_all"))
    return per_code.crossJoin(total).select(
        "currency", "txns", "gross_usd", (F.col("txns") / F.col("_all")).cast("double").alias("txn_share")
    )


def daily_status_volume(txns: DataFrame) -> DataFrame:
    return txns.groupBy(utc_date(F.col("txn_ts")).alias("txn_date"), "status").agg(
        _rows().alias("txns"), F.sum("amount_usd").alias("gross_usd")
    )


def merchant_daily_volume(txns: DataFrame) -> DataFrame:
    return txns.groupBy("merchant", utc_date(F.col("txn_ts")).alias("txn_date")).agg(
        _rows().alias("txns"), F.sum("amount_usd").alias("gross_usd")
    )


def top_merchants_per_country(txns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` merchants with the largest gross amount in each country.

    The ranking window runs over the per-(country, merchant) aggregate, not
    over raw rows, so its input is already collapsed.
    """
    groups = txns.groupBy("country", "merchant").agg(_rows().alias("txns"), F.sum("amount_usd").alias("gross_usd"))
    w = Window.partitionBy("country").orderBy(F.col("gross_usd").desc(), F.col("merchant").asc())
    ranked = groups.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("country", "rank", "merchant", "txns", "gross_usd")


def top_customers(txns: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer ids with the largest POSTED spend, ranked from 1."""
    per_id = (
        txns.where(F.col("status") == F.lit("POSTED"))
        .groupBy("customer_id")
        .agg(_rows().alias("txns"), F.sum("amount_usd").alias("gross_usd"))
    )
    order = [F.col("gross_usd").desc(), F.col("customer_id").asc()]
    top = per_id.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "txns", "gross_usd")


def latest_per_customer(txns: DataFrame) -> DataFrame:
    """Each customer's newest row (greatest ``txn_ts``, then ``txn_id``).

    A max over a struct is an aggregate, so each task keeps one row per
    customer before the shuffle; a hot customer costs no more than any other.
    """
    newest = txns.groupBy("customer_id").agg(
        F.max(F.struct("txn_ts", "txn_id", "merchant", "amount_usd", "status")).alias("r")
    )
    return newest.select("customer_id", "r.txn_id", "r.txn_ts", "r.merchant", "r.amount_usd", "r.status")


def duplicate_txn_report(txns: DataFrame) -> DataFrame:
    """Transaction ids stored more than once, and how many distinct rows.

    Rows are told apart by a hash, so only ids, hashes and commit times are
    shuffled. Copies collapse per id and hash first, so that one id with many
    different rows still spreads out, then per id.
    """
    distinct_rows = txns.groupBy("txn_id", row_hash(txns.columns).alias("row")).agg(
        _rows().alias("n"), F.min("committed_at").alias("first"), F.max("committed_at").alias("last")
    )
    return (
        distinct_rows.groupBy("txn_id")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            _rows().alias("distinct_rows"),
            F.min("first").alias("first_committed_at"),
            F.max("last").alias("last_committed_at"),
        )
        .where(F.col("copies") > 1)
    )


def source_range(txns: DataFrame, lo_col, hi_col, ts: str = "txn_ts") -> DataFrame:
    """Rows with ``lo <= ts < hi`` (half-open; never BETWEEN)."""
    return txns.where((F.col(ts) >= lo_col) & (F.col(ts) < hi_col))
