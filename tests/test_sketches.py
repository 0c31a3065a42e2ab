"""Approximate answers stay within their stated error of exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows
from tidemark.jobs import reports, tables
from tidemark.operators.sketches import column_statistics
from tidemark.plans import statistics
from tidemark.sources.snapshots import CopyTable


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_daily_customers_within_five_percent(spark, root):
    got = {r["txn_date"]: (r["customers"], r["txns"]) for r in reports.approx_daily_customers(spark, root).collect()}
    exact = duck_rows(
        "SELECT CAST(timezone('UTC', txn_ts) AS DATE), count(DISTINCT customer_id), count(*) FROM txn_source GROUP BY 1",
        root,
    )
    assert len(got) == len(exact)
    for day, customers, txns in exact:
        est, n = got[day]
        assert n == txns and abs(est - customers) <= 0.05 * customers


def test_amount_quantiles_within_one_percent_of_rank(spark, root):
    import duckdb

    got = {r["category"]: r for r in reports.approx_amount_quantiles(spark, root).collect()}
    con = duckdb.connect()
    amounts = con.execute(
        f"SELECT category, list(amount_usd ORDER BY amount_usd) FROM read_parquet('{root}/txn_source.parquet') GROUP BY 1"
    ).fetchall()
    for category, values in amounts:
        row = got[category]
        n = len(values)
        assert row["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_merchants_threshold(spark, root):
    got = {r["merchant"]: r["txns"] for r in reports.approx_heavy_merchants(spark, root).collect()}
    exact = dict(duck_rows("SELECT merchant, count(*) FROM txn_source GROUP BY 1", root))
    n = sum(exact.values())
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.005 * n and abs(exact[m] - c) <= 0.001 * n for m, c in got.items())


def test_column_statistics(spark, root):
    stats = {r["column_name"]: r for r in tables.table_statistics(spark, root).collect()}
    for col in ("txn_id", "merchant", "amount_usd", "status", "currency"):
        nulls, lo, hi, distinct = duck_rows(
            f"SELECT count(*) FILTER (WHERE {col} IS NULL), min({col})::VARCHAR, max({col})::VARCHAR, "
            f"count(DISTINCT {col}) FROM txn_source",
            root,
        )[0]
        s = stats[col]
        assert s["null_count"] == nulls and s["min_value"] == lo and s["max_value"] == hi
        if distinct <= 100:
            assert s["distinct_count"] == distinct
        else:
            assert abs(s["distinct_count"] - distinct) <= 0.05 * distinct
    ts = stats["txn_ts"]
    assert len(ts["min_value"]) == len("2025-01-01 00:00:00.000000")


def test_statistics_follow_a_copy_by_reading_new_writes_only(spark, root, tmp_path):
    rows = spark.read.parquet(f"{root}/txn_source.parquet").select("txn_id", "merchant", "txn_ts")
    old, new = rows.where("txn_id % 3 > 0"), rows.where("txn_id % 3 = 0")
    table = CopyTable.create(spark, str(tmp_path / "copy"), rows.schema)

    def write(part, **how):
        number = table.claim_next().version
        table.put(number, part)
        table.commit(number, **how)
        return number

    first = write(old)
    pending = table.claim_next().version  # begun before the refresh, committed after it
    table.put(pending, new)
    statistics.refresh(table)
    assert same(statistics.column_statistics(table), column_statistics(old))
    table.commit(pending)
    write(rows.limit(5).withColumn("merchant", F.lit(None).cast("string")))
    # Files that are summarised already can be gone: a refresh doesn't open them.
    hidden = tmp_path / "copy" / f"sync_write={first}"
    hidden.rename(tmp_path / "aside")
    statistics.refresh(table)
    (tmp_path / "aside").rename(hidden)
    again = CopyTable(spark, table.path)
    assert same(statistics.column_statistics(again), column_statistics(again.read()))
    write(old.where("merchant is not null").limit(100), replace_all=True)
    statistics.refresh(table)
    assert same(statistics.column_statistics(table), column_statistics(table.read()))


def same(got, want) -> bool:
    """Equal statistics, but for distinct counts, which may differ by the error of a sketch."""
    got, want = ({r["column_name"]: r for r in x.collect()} for x in (got, want))
    exact = ("null_count", "min_value", "max_value")
    return got.keys() == want.keys() and all(
        all(got[c][k] == want[c][k] for k in exact) and abs(got[c]["distinct_count"] - want[c]["distinct_count"]) <= 0.03 * want[c]["distinct_count"] for c in got
    )
