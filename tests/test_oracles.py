"""Every job that has SQL stating its result matches that SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_rows
from tidemark.jobs import copies, ledger, mutable, reports, sync, tables


def _pairs(module, names):
    return [pytest.param(getattr(module, n), getattr(module, f"{n.upper()}_SQL"), id=n) for n in names]


REPORTS = _pairs(
    reports,
    [
        "daily_volume", "top_merchants", "customer_ltv", "latest_transactions", "monthly_volume",
        "hourly_volume", "category_volume", "country_status_volume", "currency_mix", "daily_status_volume",
        "merchant_daily_volume", "top_merchants_per_country", "top_customers", "duplicate_txn_report", "latest_per_customer", "customer_ltv_by_id",
        "customers_without_posted",
        "signup_cohort_retention", "orphan_customer_txns", "namesake_customers", "source_range_scan", "window_load_sizes",
        "window_batch_counts", "freshness_by_interval", "missed_late_rows",
    ],
)
LEDGER = _pairs(
    ledger,
    ["sync_status", "sync_run_history", "sync_next_window", "stalled_syncs", "ledger_gaps_overlaps", "failed_runs",
     "rows_loaded_by_day", "commit_delay_by_pipeline", "fold_sync_ledger"],
)
MUTABLE = _pairs(
    mutable,
    ["merge_upsert", "rolling_reload", "cdc_apply", "state_as_of", "version_history", "validate_change_log",
     "target_source_diff", "cdc_change_stats", "pending_settlement_times", "sequence_sync"],
)
SYNC = _pairs(
    sync,
    ["sync_backfill", "backfill_daily_volume", "reconcile_counts", "reconcile_by_day", "sync_incremental", "sync_inflight_guard",
     "sync_catch_up", "sync_reset", "linked_row_count", "late_row_repair"],
)
COPIES = _pairs(
    copies,
    ["sync_overlapping_runs", "sync_with_nightly_reload", "bootstrap_mutable_copy", "hourly_rollup_sync", "sync_all_sources",
     "sync_waits_for_writers"],
)
TABLES = _pairs(
    tables,
    ["load_customer_dimension", "required_columns_check", "clustered_source_write", "compact_small_files"],
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS + LEDGER)
def test_reports_and_ledger(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MUTABLE + TABLES)
def test_mutable_and_tables(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", SYNC + COPIES)
def test_sync_jobs(spark, job, sql):
    root = data_dir("sf0.001")
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", _pairs(copies, ["bootstrap_mutable_copy", "sync_all_sources"]))
def test_copies_of_dirty_tables(spark, job, sql):
    root = data_dir("odd")
    assert_same_rows(job(spark, root), sql, root)


def test_stored_statistics_follow_every_load(spark):
    root = data_dir("sf0.001")
    got = {(r[0].replace(tzinfo=None), r[1]): tuple(r[2:]) for r in copies.copy_statistics_upkeep(spark, root).collect()}
    expected = {(r[0], r[1]): r[2:] for r in duck_rows(copies.COPY_STATISTICS_SQL, root)}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in expected.items()}
    for key, (*_, distinct) in expected.items():
        assert abs(got[key][3] - distinct) <= (0 if distinct <= 100 else 0.05 * distinct), key


def test_compaction_report_keeps_rows_and_leaves_one_file_a_date(spark):
    root = data_dir("sf0.001")
    got = {r["txn_date"]: r for r in copies.compaction_report(spark, root).collect()}
    expected = duck_rows(copies.COMPACTION_ROWS_SQL, root)
    assert {d: r["rows"] for d, r in got.items()} == {d: n for d, n, _ in expected}
    assert all(got[d]["files_before"] >= loads for d, _, loads in expected)
    assert {r["files_after"] for r in got.values()} == {1}
    assert all(r["bytes_before"] > 0 and r["bytes_after"] > 0 for r in got.values())
