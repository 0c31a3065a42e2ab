"""Reports that join the customer dimension to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timegrid import utc_month


def _posted():
    return F.col("status") == F.lit("POSTED")


def _one_row_per_id(customers: DataFrame) -> DataFrame:
    """One (name, country) per non-null customer id: the least of its rows."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(F.col("name").alias("customer_name"), "country")).alias("c"))
        .select("customer_id", "c.customer_name", "c.country")
    )


def customer_ltv_by_id(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """POSTED spend per customer id that has a dimension row.

    Repeated dimension rows are collapsed to one per id before the join, so
    they cannot double an amount; namesakes keep separate rows.
    """
    per_id = txns.where(_posted()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_txns"), F.sum("amount_usd").alias("lifetime_txn_usd")
    )
    return _one_row_per_id(customers).join(per_id, "customer_id", "inner").select(
        "customer_id", "customer_name", "country", "num_txns", "lifetime_txn_usd"
    )


def customers_without_posted(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Dimension ids with no POSTED transaction, and their other rows."""
    per_id = txns.groupBy("customer_id").agg(
        F.count(F.when(_posted(), 1)).alias("posted"), F.count(F.lit(1)).alias("other_txns")
    )
    joined = _one_row_per_id(customers).join(per_id, "customer_id", "left")
    return joined.where(F.coalesce(F.col("posted"), F.lit(0)) == 0).select(
        "customer_id", "customer_name", "country", F.coalesce(F.col("other_txns"), F.lit(0)).cast("long").alias("other_txns")
    )


def orphan_customer_txns(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions whose customer id has no dimension row, summed per id.

    Transactions are aggregated per id before the anti-join, so the join
    sees one row per id rather than every transaction.
    """
    per_id = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount_usd").alias("gross_usd"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    )
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return per_id.join(known, "customer_id", "left_anti")


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Names shared by at least two ids in one country (exact text)."""
    ids = (
        customers.where(F.col("name").isNotNull() & F.col("customer_id").isNotNull())
        .select("country", "name", "customer_id")
        .distinct()
    )
    grouped = ids.groupBy("country", "name").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("ids")
    )
    return grouped.where(F.col("ids") >= 2)


def signup_retention(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Per sign-up month and payment month, the customers who paid and what they spent.

    Payments collapse to one row per customer and month before the join.
    """
    joined = (
        customers.where("customer_id is not null and signup_date is not null")
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    paid = txns.where("status = 'POSTED'").groupBy("customer_id", utc_month(F.col("txn_ts")).alias("txn_month")).agg(F.sum("amount_usd").alias("usd"))
    active = (
        paid.join(joined, "customer_id")
        .where("txn_month >= cohort_month")
        .groupBy("cohort_month", "txn_month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("usd").cast("decimal(20,2)").alias("posted_usd"))
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return active.join(sizes, "cohort_month").select("cohort_month", "txn_month", "cohort_size", "active_customers", "posted_usd", retention)
