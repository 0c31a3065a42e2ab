"""Report jobs over the operational source and the customer dimension.

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the input tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import customers as cust
from tidemark.operators import reports as rep
from tidemark.operators import sketches as sk
from tidemark.operators import windows as win
from tidemark.session import configure
from tidemark.sources.tables import load, readable_size, stored_size, table_path
from tidemark.functions.timegrid import ts_lit

UTC = timezone.utc


def _src(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return load(spark, root, "txn_source")


DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(14,2)) AS gross_usd
FROM txn_source GROUP BY 1 ORDER BY txn_date DESC LIMIT 14
"""


def daily_volume(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Count and gross amount for each of the ``k`` latest dates with rows."""
    return rep.daily_volume(_src(spark, root), k)


TOP_MERCHANTS_SQL = """
SELECT merchant, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(14,2)) AS gross_usd
FROM txn_source GROUP BY merchant ORDER BY gross_usd DESC, merchant LIMIT 10
"""


def top_merchants(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest gross amount."""
    return rep.top_merchants(_src(spark, root), k)


CUSTOMER_LTV_SQL = """
SELECT c.country, c.name AS customer_name, count(t.txn_id) AS num_txns,
       CAST(sum(t.amount_usd) AS DECIMAL(14,2)) AS lifetime_txn_usd
FROM shop_customers c JOIN txn_source t ON c.customer_id = t.customer_id
WHERE t.status = 'POSTED'
GROUP BY 1, 2 ORDER BY lifetime_txn_usd DESC, country, customer_name
"""


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime POSTED spend per customer country and name."""
    return rep.customer_ltv(load(spark, root, "shop_customers"), _src(spark, root))


LATEST_TRANSACTIONS_SQL = """
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country,
       timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', committed_at) AS committed_at
FROM txn_source ORDER BY txn_ts DESC, txn_id DESC LIMIT 5
"""


def latest_transactions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent transactions with all their columns."""
    return rep.latest(_src(spark, root), k)


SOURCE_PROFILE_SQL = None  # size_on_disk depends on the storage format


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, first and last UTC dates and stored size of the source."""
    path = table_path(root, "txn_source")
    return rep.profile(_src(spark, root), readable_size(stored_size(spark, path)))


MONTHLY_VOLUME_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE status = 'POSTED'), 0) AS DECIMAL(20,2)) AS posted_usd
FROM txn_source GROUP BY 1
"""


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Count, gross and POSTED amount per UTC calendar month."""
    return rep.monthly_volume(_src(spark, root))


HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', timezone('UTC', txn_ts)) AS hour_start, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd, count(DISTINCT customer_id) AS customers
FROM txn_source GROUP BY 1
"""


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Count, gross amount and distinct customers per UTC hour."""
    return rep.hourly_volume(_src(spark, root))


CATEGORY_VOLUME_SQL = """
SELECT category, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd,
       count(DISTINCT customer_id) AS customers, CAST(sum(amount_usd) AS DOUBLE) / count(*) AS avg_usd
FROM txn_source GROUP BY category
"""


def category_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, gross amount and distinct customers per category."""
    return rep.category_volume(_src(spark, root))


COUNTRY_STATUS_VOLUME_SQL = """
SELECT country, status, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd
FROM txn_source GROUP BY country, status
"""


def country_status_volume(spark: SparkSession, root: str) -> DataFrame:
    """Count and gross amount per payment country and status."""
    return rep.country_status_volume(_src(spark, root))


CURRENCY_MIX_SQL = """
SELECT currency, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd,
       count(*) / (SELECT count(*) FROM txn_source)::DOUBLE AS txn_share
FROM txn_source GROUP BY currency
"""


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows and amount by currency code, never converted."""
    return rep.currency_mix(_src(spark, root))


DAILY_STATUS_VOLUME_SQL = """
SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, status, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd
FROM txn_source GROUP BY 1, 2
"""


def daily_status_volume(spark: SparkSession, root: str) -> DataFrame:
    """Count and amount per UTC day and status."""
    return rep.daily_status_volume(_src(spark, root))


MERCHANT_DAILY_VOLUME_SQL = """
SELECT merchant, CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, count(*) AS txns,
       CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd
FROM txn_source GROUP BY 1, 2
"""


def merchant_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Count and gross amount per merchant and UTC day."""
    return rep.merchant_daily_volume(_src(spark, root))


TOP_MERCHANTS_PER_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, merchant, txns, gross_usd FROM (
  SELECT country, merchant, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd,
         row_number() OVER (PARTITION BY country ORDER BY sum(amount_usd) DESC, merchant) AS rank
  FROM txn_source GROUP BY country, merchant) WHERE rank <= 3
"""


def top_merchants_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` merchants with the largest gross amount in each country."""
    return rep.top_merchants_per_country(_src(spark, root), k)


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gross_usd DESC, customer_id) AS INTEGER) AS rank,
       customer_id, txns, gross_usd FROM (
  SELECT customer_id, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd
  FROM txn_source WHERE status = 'POSTED' GROUP BY customer_id)
ORDER BY rank LIMIT 100
"""


def top_customers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customer ids with the largest POSTED spend."""
    return rep.top_customers(_src(spark, root), k)


LATEST_PER_CUSTOMER_SQL = """
SELECT customer_id, txn_id, timezone('UTC', txn_ts) AS txn_ts, merchant, amount_usd, status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_ts DESC, txn_id DESC,
                               merchant DESC, amount_usd DESC, status DESC) AS rn
  FROM txn_source) WHERE rn = 1
"""


def latest_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most recent transaction."""
    return rep.latest_per_customer(_src(spark, root))


DUPLICATE_TXN_REPORT_SQL = """
SELECT txn_id, count(*) AS copies,
       count(DISTINCT (customer_id, merchant, category, amount_usd, currency, country, txn_ts, status, committed_at)) AS distinct_rows,
       timezone('UTC', min(committed_at)) AS first_committed_at, timezone('UTC', max(committed_at)) AS last_committed_at
FROM txn_source GROUP BY txn_id HAVING count(*) > 1
"""


def duplicate_txn_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids stored more than once, and whether copies differ."""
    return rep.duplicate_txn_report(_src(spark, root))


CUSTOMER_LTV_BY_ID_SQL = """
SELECT t.customer_id, c.name AS customer_name, c.country, t.num_txns, t.lifetime_txn_usd
FROM (SELECT customer_id, count(*) AS num_txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS lifetime_txn_usd
      FROM txn_source WHERE status = 'POSTED' GROUP BY customer_id) t
JOIN (SELECT customer_id, min({"a": name IS NOT NULL, "n": name, "b": country IS NOT NULL, "c": country}).n AS name,
             min({"a": name IS NOT NULL, "n": name, "b": country IS NOT NULL, "c": country}).c AS country
      FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) c USING (customer_id)
"""


def customer_ltv_by_id(spark: SparkSession, root: str) -> DataFrame:
    """POSTED spend per customer id, namesakes apart, repeats not doubled."""
    return cust.customer_ltv_by_id(load(spark, root, "shop_customers"), _src(spark, root))


CUSTOMERS_WITHOUT_POSTED_SQL = """
SELECT c.customer_id, c.name AS customer_name, c.country, coalesce(o.n, 0) AS other_txns
FROM (SELECT customer_id, min({"a": name IS NOT NULL, "n": name, "b": country IS NOT NULL, "c": country}).n AS name,
             min({"a": name IS NOT NULL, "n": name, "b": country IS NOT NULL, "c": country}).c AS country
      FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) c
LEFT JOIN (SELECT customer_id, count(*) AS n FROM txn_source GROUP BY customer_id) o USING (customer_id)
WHERE NOT EXISTS (SELECT 1 FROM txn_source t WHERE t.customer_id = c.customer_id AND t.status = 'POSTED')
"""


def customers_without_posted(spark: SparkSession, root: str) -> DataFrame:
    """Dimension customers with no POSTED transaction."""
    return cust.customers_without_posted(load(spark, root, "shop_customers"), _src(spark, root))


SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
           FROM shop_customers WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1),
p AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS txn_month, amount_usd
      FROM txn_source WHERE status = 'POSTED'),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, txn_month, cohort_size, count(DISTINCT customer_id) AS active_customers,
       CAST(sum(amount_usd) AS DECIMAL(20,2)) AS posted_usd, count(DISTINCT customer_id) / cohort_size AS retention
FROM p JOIN c USING (customer_id) JOIN s USING (cohort_month)
WHERE txn_month >= cohort_month GROUP BY 1, 2, 3
"""


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each sign-up month pay in later months, and how much."""
    return cust.signup_retention(load(spark, root, "shop_customers"), _src(spark, root))


ORPHAN_CUSTOMER_TXNS_SQL = """
SELECT customer_id, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd,
       timezone('UTC', min(txn_ts)) AS first_ts, timezone('UTC', max(txn_ts)) AS last_ts
FROM txn_source t
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = t.customer_id)
GROUP BY customer_id
"""


def orphan_customer_txns(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose customer has no dimension row, per id."""
    return cust.orphan_customer_txns(load(spark, root, "shop_customers"), _src(spark, root))


NAMESAKE_CUSTOMERS_SQL = """
SELECT country, name, list(DISTINCT customer_id ORDER BY customer_id) AS customer_ids,
       count(DISTINCT customer_id) AS ids
FROM shop_customers WHERE name IS NOT NULL AND customer_id IS NOT NULL
GROUP BY country, name HAVING count(DISTINCT customer_id) >= 2
"""


def namesake_customers(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several customer ids in one country."""
    configure(spark)
    return cust.namesake_customers(load(spark, root, "shop_customers"))


SOURCE_RANGE_SCAN_SQL = """
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country,
       timezone('UTC', txn_ts) AS txn_ts, status, timezone('UTC', committed_at) AS committed_at
FROM txn_source
WHERE txn_ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2025-06-02 00:00:00+00'
"""


def source_range_scan(
    spark: SparkSession,
    root: str,
    lo: datetime = datetime(2025, 6, 1, tzinfo=UTC),
    hi: datetime = datetime(2025, 6, 2, tzinfo=UTC),
) -> DataFrame:
    """Source rows in ``[lo, hi)``; the bounds reach the Parquet reader."""
    return rep.source_range(_src(spark, root), ts_lit(lo), ts_lit(hi))


WINDOW_LOAD_SIZES_SQL = """
SELECT date_trunc('hour', timezone('UTC', txn_ts)) AS window_start,
       date_trunc('hour', timezone('UTC', txn_ts)) + INTERVAL 1 hour AS window_end,
       count(*) AS rows, CAST(sum(amount_usd) AS DECIMAL(20,2)) AS gross_usd
FROM txn_source GROUP BY 1, 2
"""


def window_load_sizes(spark: SparkSession, root: str, interval: str = "1 hour") -> DataFrame:
    """Rows and amount per sync window of ``interval``."""
    return win.window_load_sizes(_src(spark, root), interval)


WINDOW_BATCH_COUNTS_SQL = """
WITH w AS (
  SELECT '1 minute' AS time_interval, epoch_us(txn_ts) // 60000000 AS w FROM txn_source
  UNION ALL SELECT '5 minutes', epoch_us(txn_ts) // 300000000 FROM txn_source
  UNION ALL SELECT '1 hour', epoch_us(txn_ts) // 3600000000 FROM txn_source),
c AS (SELECT time_interval, w, count(*) AS n FROM w GROUP BY 1, 2)
SELECT time_interval, count(*) AS windows, sum(n)::BIGINT AS rows,
       sum(n)::DOUBLE / count(*) AS rows_per_window, max(n)::BIGINT AS max_rows
FROM c GROUP BY 1
"""


def window_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty windows, hence written batches, per window size."""
    return win.window_batch_counts(_src(spark, root))


FRESHNESS_BY_INTERVAL_SQL = """
WITH r AS (SELECT * FROM txn_source
           WHERE txn_ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
i AS (SELECT * FROM (VALUES ('1 minute', 60000000), ('5 minutes', 300000000), ('1 hour', 3600000000)) v(time_interval, step)),
x AS (SELECT i.time_interval, epoch_us(r.committed_at) AS c, epoch_us(r.txn_ts) AS t,
             (epoch_us(r.txn_ts) // i.step) * i.step + i.step AS e
      FROM r CROSS JOIN i)
SELECT i.time_interval,
       count(*) FILTER (WHERE c <= e) AS rows_loaded,
       count(*) FILTER (WHERE c > e) AS rows_missed,
       avg((e - t) / 1e6) FILTER (WHERE c <= e) AS mean_lag_seconds,
       max((e - t) / 1e6) FILTER (WHERE c <= e) AS max_lag_seconds
FROM i LEFT JOIN x USING (time_interval) GROUP BY i.time_interval
"""


def freshness_by_interval(
    spark: SparkSession,
    root: str,
    lo: datetime = datetime(2025, 12, 1, tzinfo=UTC),
    hi: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Rows loaded, rows missed and load lag for each window size."""
    return win.freshness_by_interval(_src(spark, root), lo, hi)


MISSED_LATE_ROWS_SQL = """
SELECT txn_id, timezone('UTC', txn_ts) AS txn_ts, timezone('UTC', committed_at) AS committed_at,
       make_timestamp((epoch_us(txn_ts) // 60000000) * 60000000 + 60000000) AS window_end,
       (epoch_us(committed_at) - epoch_us(txn_ts)) / 1e6 AS lag_seconds
FROM txn_source
WHERE txn_ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND txn_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND epoch_us(committed_at) > (epoch_us(txn_ts) // 60000000) * 60000000 + 60000000
"""


def missed_late_rows(
    spark: SparkSession,
    root: str,
    first_tick: datetime = datetime(2025, 12, 1, tzinfo=UTC),
    last_tick: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Source rows the per-minute incremental sync never loads."""
    return win.missed_late_rows(_src(spark, root), first_tick, last_tick)


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and exact rows per UTC day."""
    return sk.approx_daily_customers(_src(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 amounts per category."""
    return sk.approx_amount_quantiles(_src(spark, root))


def approx_heavy_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants holding at least 1% of all rows."""
    return sk.heavy_merchants(_src(spark, root), 0.01)
