"""Upserts, reloads and change logs on small copies built here."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import DAY, at, change, changes_frame, ids, mrow, mutable_rows
from tidemark.jobs.mutable import split_changes
from tidemark.operators import mutable as mut
from tidemark.plans import maintain
from tidemark.session import new_workspace
from tidemark.sources.partitioned import import_table, read_partitioned
from tidemark.sources.tables import MUTABLE_SCHEMA

UTC = timezone.utc
D1 = DAY
D2 = datetime(2025, 12, 2, tzinfo=UTC)
D3 = datetime(2025, 12, 3, tzinfo=UTC)


def _copy(spark, rows):
    path = f"{new_workspace(spark, 'test_copy')}/copy"
    import_table(mutable_rows(spark, rows), path, MUTABLE_SCHEMA)
    return path


def _rows_on(spark, path, day):
    return read_partitioned(spark, path, MUTABLE_SCHEMA, with_date=True).where(F.col("txn_date") == day).count()


def test_merge_moves_row_to_new_day_and_empties_old_day(spark):
    path = _copy(spark, [mrow(1, at(10, D1)), mrow(2, at(10, D2)), mrow(2, at(10, D2)), mrow(None, at(5, D2))])
    changes = mutable_rows(spark, [mrow(1, at(30, D3), updated=at(0, D3)), mrow(3, at(40, D2), updated=at(1, D3))])
    maintain.merge_into(spark, path, changes)
    copy = read_partitioned(spark, path, MUTABLE_SCHEMA)
    assert sorted(ids(copy.where(F.col("txn_id").isNotNull()))) == [1, 2, 2, 3]
    assert copy.where(F.col("txn_id").isNull()).count() == 1
    assert _rows_on(spark, path, date(2025, 12, 1)) == 0
    assert _rows_on(spark, path, date(2025, 12, 3)) == 1


def test_merge_rejects_two_changes_at_the_same_instant(spark):
    path = _copy(spark, [mrow(1, at(10, D1))])
    changes = mutable_rows(spark, [mrow(1, at(1, D1), updated=at(0, D3), merchant="A"), mrow(1, at(1, D1), updated=at(0, D3), merchant="B")])
    with pytest.raises(Exception):
        maintain.merge_into(spark, path, changes)


def test_delete_then_older_update_stays_deleted_and_is_idempotent(spark):
    path = _copy(spark, [mrow(1, at(10, D1)), mrow(2, at(10, D1))])
    log = changes_frame(
        spark,
        [
            change(5, "D", 1, None, at(50, D2)),
            change(3, "U", 1, at(11, D1), at(30, D2)),  # older update delivered after the delete
            change(4, "U", 2, at(12, D2), at(40, D2), merchant="Moved"),
            change(4, "U", 2, at(12, D2), at(40, D2), merchant="Moved"),  # delivered twice
            change(6, "X", 2, at(13, D2), at(41, D2)),  # unknown op: skipped
        ],
    )
    maintain.apply_change_log(spark, path, log)
    first = sorted(tuple(r) for r in read_partitioned(spark, path, MUTABLE_SCHEMA).collect())
    maintain.apply_change_log(spark, path, log)
    second = sorted(tuple(r) for r in read_partitioned(spark, path, MUTABLE_SCHEMA).collect())
    assert first == second
    assert [r[0] for r in first] == [2]
    assert first[0][2] == "Moved"
    assert _rows_on(spark, path, date(2025, 12, 1)) == 0


def test_rolling_reload_replaces_only_the_span(spark):
    old = datetime(2025, 11, 1, tzinfo=UTC)
    path = _copy(spark, [mrow(1, at(0, old)), mrow(2, at(0, D2)), mrow(2, at(0, D2)), mrow(9, at(0, D3))])
    source = mutable_rows(spark, [mrow(2, at(5, D2), merchant="New"), mrow(3, at(0, D3))])
    maintain.reload_recent(spark, path, source, days=2, as_of=datetime(2025, 12, 4, tzinfo=UTC))
    copy = read_partitioned(spark, path, MUTABLE_SCHEMA)
    assert ids(copy) == [1, 2, 3]
    assert copy.where(F.col("txn_id") == 2).collect()[0]["merchant"] == "New"


def test_version_history_closes_versions(spark):
    log = changes_frame(
        spark,
        [change(1, "I", 7, at(0), at(1)), change(2, "U", 7, at(0), at(2)), change(3, "D", 7, None, at(3))],
    )
    rows = sorted(tuple(r) for r in mut.version_history(log).select("seq", "valid_to", "is_current").collect())
    assert [(r[0], r[2]) for r in rows] == [(1, False), (2, False)]
    assert rows[1][1].replace(tzinfo=None) == at(3).replace(tzinfo=None)


def test_diff_classifies_keys(spark):
    target = mutable_rows(spark, [mrow(1, at(0)), mrow(2, at(0)), mrow(2, at(0), merchant="Old"), mrow(4, at(0)), mrow(None, at(0))])
    source = mutable_rows(spark, [mrow(1, at(0)), mrow(2, at(0)), mrow(3, at(0))])
    got = {r["txn_id"]: (r["change"], r["target_copies"]) for r in mut.diff(target, source).collect()}
    assert got == {1: ("same", 1), 2: ("update", 2), 3: ("insert", 0), 4: ("delete", 1)}


def test_keyed_sequence_sync_advances_mark(spark):
    path = _copy(spark, [mrow(1, at(10, D1), updated=at(0, D1))])
    source = mutable_rows(spark, [mrow(1, at(10, D1), updated=at(5, D2), merchant="New"), mrow(2, at(0, D2), updated=at(5, D2))])
    mark = maintain.merge_since(spark, path, source, mark=at(0, D2))
    assert mark == at(5, D2) + timedelta(microseconds=1)
    copy = read_partitioned(spark, path, MUTABLE_SCHEMA)
    assert ids(copy) == [1, 2] and copy.where(F.col("txn_id") == 1).collect()[0]["merchant"] == "New"
    assert maintain.merge_since(spark, path, source) == mark


def test_change_to_a_row_without_time_empties_the_null_partition(spark):
    path = _copy(spark, [mrow(1, None), mrow(2, at(0, D1))])
    log = changes_frame(spark, [change(1, "U", 1, at(5, D2), at(0, D3))])
    maintain.apply_change_log(spark, path, log)
    copy = read_partitioned(spark, path, MUTABLE_SCHEMA, with_date=True)
    assert copy.where(F.col("txn_date").isNull()).count() == 0
    assert ids(copy) == [1, 2]


def test_merge_tie_with_nulls_is_still_an_error(spark):
    path = _copy(spark, [mrow(1, at(10, D1))])
    a = mrow(1, at(1, D1), updated=at(0, D3), merchant=None)
    b = mrow(1, at(1, D1), updated=at(0, D3), merchant="B")
    with pytest.raises(Exception):
        maintain.merge_into(spark, path, mutable_rows(spark, [a, b]))


def test_version_history_of_a_hot_key_split_across_chunks(spark):
    # One key holds every change, so it spans many chunks; one chunk has no change of it.
    rows = [change(i, "U" if i % 7 else "D", 42, at(i), at(i)) for i in range(1, 301) if not 120 <= i < 180]
    rows += [change(i, "U", 43, at(i), at(i)) for i in range(120, 180)]
    hist = mut.version_history(changes_frame(spark, rows), chunk=50)
    got = {r["seq"]: r["valid_to"] for r in hist.where("txn_id = 42").collect()}
    kept = [i for i in range(1, 301) if not 120 <= i < 180]
    following = dict(zip(kept, kept[1:] + [None]))
    expected = {i: (at(following[i]).replace(tzinfo=None) if following[i] else None) for i in kept if i % 7}
    assert got == expected


def test_changes_that_pass_validation_keep_their_repeats(spark):
    log = changes_frame(spark, [change(1, "I", 1, at(0), at(1)), change(1, "I", 1, at(0), at(1)), change(2, "X", 2, at(0), at(2)), change(3, "D", 1, None, at(3))])
    passed, quarantine = split_changes(log, new_workspace(spark, "test_split"))
    assert sorted(r.seq for r in passed.collect()) == [1, 1, 3]
    assert [(r.seq, r.reason) for r in quarantine.collect()] == [(2, "unknown_op")]


def test_diff_tells_apart_where_a_null_stands(spark):
    target = spark.createDataFrame([(1, None, "x"), (2, "a", "b"), (2, "a", "b"), (3, "a", "b")], "txn_id long, p string, q string")
    source = spark.createDataFrame([(1, "x", None), (2, "a", "b"), (4, "a", "b")], "txn_id long, p string, q string")
    got = {r.txn_id: (r.change, r.target_copies) for r in mut.diff(target, source).collect()}
    assert got == {1: ("update", 1), 2: ("same", 2), 3: ("delete", 1), 4: ("insert", 0)}
