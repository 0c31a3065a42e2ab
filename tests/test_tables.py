"""Appends, required columns, discovery, compaction and clustering."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import DAY, at, mrow, mutable_rows, source_table, txn
from tidemark.jobs.tables import cluster_by_time, load_dimension, write_if_complete
from tidemark.session import new_workspace
from tidemark.sources import fs
from tidemark.sources.catalog import LinkedCatalog
from tidemark.sources.snapshots import CopyTable
from tidemark.sources.partitioned import compact, import_table, read_partitioned
from tidemark.sources.tables import (
    MUTABLE_SCHEMA,
    SOURCE_REQUIRED,
    SOURCE_SCHEMA,
    TXN_COLUMNS,
    append_rows,
    read_table,
)


def test_append_with_a_null_fails_and_leaves_table_unchanged(spark):
    path = source_table(spark, [txn(1, at(0))])
    with pytest.raises(Exception, match="NULL in required column"):
        append_rows(spark, path, [txn(2, at(1)), txn(3, None, committed=at(1))], SOURCE_SCHEMA, SOURCE_REQUIRED)
    assert read_table(spark, path).count() == 1
    append_rows(spark, path, [txn(1, at(0))], SOURCE_SCHEMA, SOURCE_REQUIRED)
    assert read_table(spark, path).count() == 2  # duplicates are kept


def test_write_refused_when_required_column_has_nulls(spark):
    rows = mutable_rows(spark, [mrow(1, at(0)), mrow(2, None)])
    dest = f"{new_workspace(spark, 'test_strict')}/strict"
    counts, written = write_if_complete(rows, dest, TXN_COLUMNS)
    assert not written and not fs.exists(spark, dest)
    assert {r["column_name"]: r["null_rows"] for r in counts.collect()}["txn_ts"] == 1


def test_discovery_sees_added_and_removed_tables_and_refuses_writes(spark):
    root = new_workspace(spark, "test_link")
    source_table_path = f"{root}/a"
    spark.range(3).write.parquet(source_table_path)
    catalog = LinkedCatalog(spark, root, prefix="t_link")
    assert catalog.discover() == ["a"]
    spark.range(5).write.parquet(f"{root}/b.parquet")
    assert catalog.discover() == ["a", "b"]
    assert {r["table_name"]: r["row_count"] for r in catalog.row_counts().collect()} == {"a": 3, "b": 5}
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO {catalog.view_name('a')} SELECT 9")
    fs.delete(spark, f"{root}/b.parquet")
    assert catalog.discover() == ["a"]


def test_a_linked_table_without_files_has_no_rows(spark):
    root = new_workspace(spark, "test_link_empty")
    spark.range(3).write.parquet(f"{root}/a")
    Path(root.removeprefix("file:"), "empty").mkdir()
    catalog = LinkedCatalog(spark, root, prefix="t_link_empty")
    assert {r["table_name"]: r["row_count"] for r in catalog.row_counts().collect()} == {"a": 3, "empty": 0}


def test_compaction_leaves_at_most_n_files_per_date_and_same_rows(spark):
    rows = [mrow(i, at(i * 97)) for i in range(200)] + [mrow(999, None)]
    path = f"{new_workspace(spark, 'test_compact')}/copy"
    import_table(mutable_rows(spark, rows).repartition(8), path, MUTABLE_SCHEMA)
    before = sorted((tuple(r) for r in read_partitioned(spark, path, MUTABLE_SCHEMA).collect()), key=repr)
    assert CopyTable(spark, path).inventory().agg(F.max("files")).first()[0] >= 1
    for i in range(3):
        table = CopyTable(spark, path)
        write = table.claim_next().version
        table.put(write, mutable_rows(spark, [mrow(1000 + i, at(0))]))
        table.commit(write)
        before.append(mutable_rows(spark, [mrow(1000 + i, at(0))]).first())
    assert compact(spark, path, 1) == 1
    after = sorted((tuple(r) for r in read_partitioned(spark, path, MUTABLE_SCHEMA).collect()), key=repr)
    assert sorted((tuple(r) for r in before), key=repr) == after
    assert {r["files"] for r in CopyTable(spark, path).inventory().collect()} == {1}
    assert compact(spark, path, 1) == 0


def test_clustered_table_prunes_dates_and_pushes_time_filter(spark):
    src = read_table(spark, source_table(spark, [txn(i, at(i * 600)) for i in range(100)]))
    path = f"{new_workspace(spark, 'test_cluster')}/src"
    cluster_by_time(src, path)
    lo, hi = at(1440), at(2880)
    scan = spark.read.parquet(path).where(
        (F.col("txn_date") == DAY.date().replace(day=2)) & (F.col("txn_ts") >= F.lit(lo)) & (F.col("txn_ts") < F.lit(hi))
    )
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan and "txn_ts" in plan
    assert scan.count() == 2


def test_refresh_visibility_and_live_insert_flows(spark):
    from tidemark.jobs import sync

    root = new_workspace(spark, "test_refresh")
    path = source_table(spark, [txn(i, at(i)) for i in range(5)])
    spark.read.parquet(path).write.parquet(f"{root}/txn_source")
    counts = sync.refresh_visibility(spark, root, "txn_source", [txn(100, at(50)), txn(101, at(51))]).collect()[0]
    assert (counts["before_refresh"], counts["after_refresh"]) == (5, 7)
    lake = new_workspace(spark, "test_live")
    latest = sync.live_insert(spark, f"{root}/txn_source", lake, [txn(200, at(60.5))], at(60))
    assert [r["txn_id"] for r in latest.collect()] == [200, 101, 100, 4, 3]


def test_append_frame_matches_columns_by_name(spark):
    from tidemark.sources.tables import append_frame

    path = source_table(spark, [txn(1, at(0))])
    extra = spark.createDataFrame([txn(2, at(1))], SOURCE_SCHEMA)
    shuffled = extra.select(*reversed(extra.columns))  # same columns, another order
    append_frame(shuffled, path, SOURCE_SCHEMA, SOURCE_REQUIRED)
    assert sorted(r["txn_id"] for r in read_table(spark, path).collect()) == [1, 2]


def test_analyze_stores_column_statistics_in_the_catalog(spark):
    from tidemark.jobs.tables import analyze

    path = source_table(spark, [txn(i, at(i)) for i in range(7)])
    analyze(spark, path, "tidemark_stats_probe")
    try:
        desc = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED tidemark_stats_probe txn_id").collect()}
        assert desc["min"] == "0" and desc["max"] == "6" and desc["num_nulls"] == "0"
        table = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED tidemark_stats_probe").collect()}
        assert "7 rows" in table["Statistics"]
    finally:
        spark.sql("DROP TABLE IF EXISTS tidemark_stats_probe")


def test_loading_a_dimension_again_replaces_it(spark):
    path = f"{new_workspace(spark, 'dimension')}/customers"
    rows = spark.createDataFrame(
        [(1, " Ann ", None, None, "us"), (1, " Ann ", None, None, "us"), (None, None, None, None, None)],
        "customer_id long, name string, email string, signup_date date, country string",
    )
    load_dimension(rows, path)
    assert sorted(load_dimension(rows, path).collect(), key=str) == sorted(rows.collect(), key=str)
