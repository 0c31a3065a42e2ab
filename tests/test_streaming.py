"""Streams over files landed by the tests, with stops and restarts."""

from __future__ import annotations

from helpers import DAY, at, change, ids, mrow, mutable_rows, txn
from tidemark.session import new_workspace
from tidemark.sources.partitioned import import_table, read_partitioned
from tidemark.sources.tables import CHANGES_SCHEMA, MUTABLE_SCHEMA, SOURCE_SCHEMA, nullable
from tidemark.streaming import corrections
from tidemark.streaming import sync as st


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, nullable(schema)).coalesce(1).write.mode("append").parquet(folder)


def test_stream_copy_survives_restart_without_loss_or_repeats(spark):
    ws = new_workspace(spark, "test_stream")
    schema = nullable(SOURCE_SCHEMA)
    _land(spark, [txn(1, at(0)), txn(1, at(0)), txn(2, at(5))], schema, f"{ws}/in")
    st.stream_copy(spark, f"{ws}/in", schema, f"{ws}/out", f"{ws}/ckpt")
    st.stream_copy(spark, f"{ws}/in", schema, f"{ws}/out", f"{ws}/ckpt")  # restart, nothing new
    _land(spark, [txn(3, at(-600), committed=at(10))], schema, f"{ws}/in")  # a late row is still copied
    st.stream_copy(spark, f"{ws}/in", schema, f"{ws}/out", f"{ws}/ckpt")
    assert ids(spark.read.parquet(f"{ws}/out")) == [1, 1, 2, 3]


def test_a_backlog_is_copied_in_batches_of_limited_size(spark):
    ws = new_workspace(spark, "test_backlog")
    schema = nullable(SOURCE_SCHEMA)
    for i in range(3):
        _land(spark, [txn(i, at(i))], schema, f"{ws}/in")
    query = st.stream_copy(spark, f"{ws}/in", schema, f"{ws}/out", f"{ws}/ckpt", files_per_batch=1)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [1, 1, 1]
    assert ids(spark.read.parquet(f"{ws}/out")) == [0, 1, 2]


def test_a_large_backlog_is_copied_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(st, "COPY_BYTES_PER_CORE", 1)
    ws = new_workspace(spark, "test_backlog")
    schema = nullable(SOURCE_SCHEMA)
    for i in range(3):
        _land(spark, [txn(i, at(i)), txn(i, at(i))], schema, f"{ws}/in")
    query = st.stream_copy(spark, f"{ws}/in", schema, f"{ws}/out", f"{ws}/ckpt")
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [2, 2, 2]
    assert ids(spark.read.parquet(f"{ws}/out")) == [0, 0, 1, 1, 2, 2]


def test_stream_totals_count_late_rows(spark):
    ws = new_workspace(spark, "test_totals")
    schema = nullable(SOURCE_SCHEMA)
    keys, aggs = st.daily_totals_aggs()
    _land(spark, [txn(1, at(0)), txn(2, at(60 * 30))], schema, f"{ws}/in")
    st.stream_totals(spark, f"{ws}/in", schema, keys, aggs, f"{ws}/totals", f"{ws}/ckpt")
    _land(spark, [txn(3, at(5), committed=at(60 * 40))], schema, f"{ws}/in")
    st.stream_totals(spark, f"{ws}/in", schema, keys, aggs, f"{ws}/totals", f"{ws}/ckpt")
    got = {r["txn_date"]: r["txns"] for r in spark.read.parquet(f"{ws}/totals").collect()}
    assert got == {DAY.date(): 2, at(60 * 30).date(): 1}


def test_stream_validation_quarantines_rows_with_nulls(spark):
    ws = new_workspace(spark, "test_validate")
    schema = nullable(SOURCE_SCHEMA)
    bad = txn(2, at(1))[:2] + (None,) + txn(2, at(1))[3:]  # made-up row missing its merchant
    _land(spark, [txn(1, at(0)), bad], schema, f"{ws}/in")
    st.stream_validated(spark, f"{ws}/in", schema, f"{ws}/ok", f"{ws}/bad", f"{ws}/ckpt")
    st.stream_validated(spark, f"{ws}/in", schema, f"{ws}/ok", f"{ws}/bad", f"{ws}/ckpt")
    assert ids(spark.read.parquet(f"{ws}/ok")) == [1]
    assert [r["reason"] for r in spark.read.parquet(f"{ws}/bad").collect()] == ["null_merchant"]


def test_a_quarantine_without_rows_can_be_read(spark):
    ws = new_workspace(spark, "test_validate")
    schema = nullable(SOURCE_SCHEMA)
    _land(spark, [txn(1, at(0)), txn(1, at(0))], schema, f"{ws}/in")
    st.stream_validated(spark, f"{ws}/in", schema, f"{ws}/ok", f"{ws}/bad", f"{ws}/ckpt")
    assert ids(spark.read.parquet(f"{ws}/ok")) == [1, 1]
    assert spark.read.parquet(f"{ws}/bad").count() == 0


def test_stream_change_apply_ignores_older_change_arriving_late(spark):
    ws = new_workspace(spark, "test_cdc_stream")
    copy = f"{ws}/copy"
    import_table(mutable_rows(spark, [mrow(1, at(0)), mrow(2, at(0))]), copy, MUTABLE_SCHEMA)
    schema = nullable(CHANGES_SCHEMA)
    _land(spark, [change(5, "D", 1, None, at(50))], schema, f"{ws}/in")
    st.stream_apply_changes(spark, f"{ws}/in", schema, copy, f"{ws}/ckpt")
    _land(spark, [change(3, "U", 1, at(1), at(30)), change(4, "I", 7, at(2), at(40))], schema, f"{ws}/in")
    st.stream_apply_changes(spark, f"{ws}/in", schema, copy, f"{ws}/ckpt")
    assert ids(read_partitioned(spark, copy, MUTABLE_SCHEMA)) == [2, 7]


def test_a_report_takes_out_what_changes_replace(spark):
    ws = new_workspace(spark, "test_report")
    start, changes = nullable(MUTABLE_SCHEMA), nullable(CHANGES_SCHEMA)
    no_amount = (*mrow(None, at(0))[:4], None, *mrow(None, at(0))[5:])
    rows = [mrow(1, at(0)), mrow(2, at(0)), mrow(2, at(0)), mrow(3, at(0)), mrow(None, at(0)), mrow(None, at(0)), no_amount]
    _land(spark, rows, start, f"{ws}/start")

    def follow(*log):
        _land(spark, log, changes, f"{ws}/log")
        query = corrections.stream_report(spark, f"{ws}/start", start, f"{ws}/log", changes, f"{ws}/report", f"{ws}/ckpt")
        assert not query.lastProgress["stateOperators"]  # no step of its own for each transaction
        found = corrections.read_report(spark, f"{ws}/report").collect()
        return {(r["txn_date"], r["status"]): (r["txns"], float(r["gross_usd"])) for r in found}

    today, tomorrow = (DAY.date(), "POSTED"), (at(60 * 24).date(), "POSTED")
    moved = change(7, "U", 2, at(60 * 24), at(10))
    assert follow(moved, moved, change(1, "X", 1, at(0), at(1))) == {today: (5, 40.0), tomorrow: (1, 10.0)}
    # An older change arrives late, a delivery is repeated and an unknown id is deleted.
    assert follow(change(5, "D", 2, None, at(5)), moved, change(8, "D", 99, None, at(11))) == {today: (5, 40.0), tomorrow: (1, 10.0)}
    assert follow(change(9, "D", 2, None, at(12)), change(10, "I", 4, at(1), at(13))) == {today: (6, 50.0)}
