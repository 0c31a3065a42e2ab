"""Time-interval and sequence pipelines on small sources built here."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import at, ids, mrow, source_table, txn, write
from tidemark.plans import ledger
from tidemark.plans.folding import FoldedLedger
from tidemark.plans.pipeline import RUNS_SCHEMA, PipelineStore, TimeIntervalPipeline, oldest_open_write, sequence_pipeline
from tidemark.session import new_workspace
from tidemark.sources.snapshots import CopyTable
from tidemark.sources.tables import MUTABLE_SCHEMA, SOURCE_SCHEMA


def _store(spark):
    return PipelineStore(spark, new_workspace(spark, "test_store"))


def _pipe(path, interval="1 minute", start=None):
    return TimeIntervalPipeline("p", path, "copy", interval, start_time=start)


def _ledger(store):
    rows = store.runs("p").where(F.col("event") == "commit").select("batch_id", "range_lo", "range_hi", "rows_loaded")
    return sorted(tuple(r) for r in rows.collect())


def test_backfill_loads_closed_windows_only(spark):
    rows = [
        txn(1, at(0)),
        txn(2, at(59.99)),
        txn(3, at(60)),  # exactly at the backfill's upper bound: next window
        txn(4, at(60.2)),  # open window
        txn(5, at(30), committed=at(61)),  # not yet committed at the backfill
        txn(6, at(10)),
        txn(6, at(10)),  # a repeated row is copied twice
    ]
    store = _store(spark)
    result = store.declare(_pipe(source_table(spark, rows)), at(60.5))
    assert (result.range_lo, result.range_hi) == (at(0), at(60))
    assert ids(store.read("p")) == [1, 2, 6, 6]
    assert store.status("p").collect()[0]["last_processed_time"].replace(tzinfo=None) == at(60).replace(tzinfo=None)
    assert store.run("p", at(60.9)).skipped
    nxt = store.run("p", at(61))
    assert (nxt.range_lo, nxt.range_hi, nxt.rows_loaded) == (at(60), at(61), 2)
    # The late row was committed after its window had been loaded: missed.
    assert ids(store.read("p")) == [1, 2, 3, 4, 6, 6]


def test_rows_before_start_time_never_load(spark):
    store = _store(spark)
    store.declare(_pipe(source_table(spark, [txn(1, at(0)), txn(2, at(5))]), start=at(3)), at(10))
    assert ids(store.read("p")) == [2]


def test_empty_source_still_records_the_mark(spark):
    store = _store(spark)
    path = write(spark, [], SOURCE_SCHEMA)
    result = store.declare(_pipe(path), at(10.5))
    assert result.rows_loaded == 0 and result.range_hi == at(10)
    assert store.read("p").count() == 0


def test_crash_retry_reuses_bounds_and_replaces_partial_output(spark):
    rows = [txn(i, at(i)) for i in range(1, 9)] + [txn(20, at(3), committed=at(6.5))]
    store = _store(spark)
    store.declare(_pipe(source_table(spark, rows)), at(2))
    batch, lo, hi = store.begin("p", at(5))
    partial = store.source("p", at(5)).where((F.col("txn_id") >= 2) & (F.col("txn_id") <= 3))
    store.write_batch("p", batch, partial)
    assert ids(store.read("p")) == [1]  # the uncommitted batch is hidden
    retry = store.run("p", at(7))
    assert retry.retried and (retry.batch_id, retry.range_lo, retry.range_hi) == (batch, lo, hi)
    assert ids(store.read("p")) == [1, 2, 3, 4, 20]
    store.run("p", at(9))
    assert ids(store.read("p")) == [1, 2, 3, 4, 5, 6, 7, 8, 20]


@pytest.mark.parametrize("interval,lateness", [("1 minute", 0), ("5 minutes", 2)])
def test_replay_equals_running_every_tick(spark, interval, lateness):
    delays = [0, 0.5, 1, 1.5, 2, 3, 7]
    rows = [txn(i, at(i * 0.7), committed=at(i * 0.7 + delays[i % len(delays)])) for i in range(40)]
    path = source_table(spark, rows)
    late = timedelta(minutes=lateness)
    live, replayed = _store(spark), _store(spark)
    live.declare(_pipe(path, interval), at(5), lateness=late)
    replayed.declare(_pipe(path, interval), at(5), lateness=late)
    for minute in range(6, 31):
        live.run("p", at(minute), lateness=late)
    replayed.replay("p", at(5), at(30), lateness=late)
    assert ids(live.read("p")) == ids(replayed.read("p"))
    assert _ledger(live) == _ledger(replayed)


def test_reset_then_declare_backfills_again(spark):
    path = source_table(spark, [txn(i, at(i)) for i in range(10)])
    store = _store(spark)
    store.declare(_pipe(path, "1 hour"), at(5))
    store.reset("p")
    assert store.status().count() == 0
    store.declare(_pipe(path), at(8))
    assert ids(store.read("p")) == list(range(8))


def test_sequence_pipeline_mark_is_max_plus_one_microsecond(spark):
    rows = [mrow(1, at(0), updated=at(10)), mrow(2, at(1), updated=at(20)), mrow(3, at(2), updated=at(20)), mrow(4, at(3), updated=at(5))]
    path = write(spark, rows, MUTABLE_SCHEMA, "txn_mutable")
    store = PipelineStore(spark, new_workspace(spark, "test_seq"))
    first = store.declare(sequence_pipeline("s", path, "changes", start=at(10)), at(30))
    assert first.range_hi == at(20) + timedelta(microseconds=1)
    assert ids(store.read("s")) == [1, 2, 3]
    assert store.run("s", at(40)).skipped


def test_reader_keeps_snapshot_until_refresh(spark):
    path = source_table(spark, [txn(i, at(i)) for i in range(6)])
    store = _store(spark)
    store.declare(_pipe(path), at(3))
    reader = store.reader()
    assert reader.table("copy").count() == 3
    store.run("p", at(6))
    assert reader.table("copy").count() == 3
    reader.refresh()
    assert reader.table("copy").count() == 6


def test_interrupted_replay_is_completed_by_rerunning_it(spark):
    rows = [txn(i, at(i * 0.5), committed=at(i * 0.5 + (i % 3))) for i in range(30)]
    path = source_table(spark, rows)
    clean, crashed = _store(spark), _store(spark)
    for s in (clean, crashed):
        s.declare(_pipe(path), at(2))
    clean.replay("p", at(2), at(16))
    # Simulate a crash after the intents and part of the data were written.
    real_write = crashed._write

    def failing_write(table, write, rows):
        real_write(table, write, rows.where(F.col("txn_ts") < at(9)))
        raise RuntimeError("executor lost")

    crashed._write = failing_write
    with pytest.raises(RuntimeError):
        crashed.replay("p", at(2), at(16))
    crashed._write = real_write
    assert ids(crashed.read("p")) == ids(clean.read("p").where(F.col("txn_ts") < at(2)))
    with pytest.raises(RuntimeError):
        crashed.run("p", at(17))
    crashed.replay("p", at(2), at(16))
    assert ids(crashed.read("p")) == ids(clean.read("p"))
    assert _ledger(crashed) == _ledger(clean)


def test_only_one_writer_creates_a_version(spark):
    from concurrent.futures import ThreadPoolExecutor

    from tidemark.sources import fs

    path = f"{new_workspace(spark, 'test_claim')}/log/0001.json"
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: fs.create_new(spark, path, f"writer {i}"), range(8)))
    assert won.count(True) == 1
    assert fs.read_text(spark, path) == f"writer {won.index(True)}"
    assert [n for n, _ in fs.list_dir(spark, path.rsplit("/", 1)[0])] == ["0001.json"]


def test_repair_loads_rows_committed_after_their_window(spark):
    rows = [txn(i, at(i), committed=at(i + (5 if i % 4 == 0 else 0.1))) for i in range(30)]
    store = _store(spark)
    store.declare(_pipe(source_table(spark, rows)), at(10))
    store.replay("p", at(10), at(25))
    loaded = set(ids(store.read("p")))
    assert 12 not in loaded and 13 in loaded  # row 12 committed five minutes after its window
    first = store.repair("p", at(40))
    assert ids(store.read("p")) == list(range(25))
    assert first.rows_loaded == 25 - len(loaded)
    assert store.repair("p", at(41)).rows_loaded == 0


def test_replay_with_ticks_coarser_than_windows_equals_live_runs(spark):
    rows = [txn(i, at(i * 0.6), committed=at(i * 0.6 + (i % 5) * 0.7)) for i in range(50)]
    path = source_table(spark, rows)
    live, replayed = _store(spark), _store(spark)
    for s in (live, replayed):
        s.declare(_pipe(path, "5 minutes"), at(5))
    for minute in range(6, 31, 2):
        live.run("p", at(minute))
    replayed.replay("p", at(5), at(30), every=timedelta(minutes=2))
    assert ids(live.read("p")) == ids(replayed.read("p"))
    assert _ledger(live) == _ledger(replayed)


@pytest.mark.parametrize("written", [False, True])
def test_interrupted_repair_is_done_again_in_place(spark, monkeypatch, written):
    rows = [txn(i, at(i), committed=at(i + (5 if i % 4 == 0 else 0.1))) for i in range(30)]
    store = _store(spark)
    store.declare(_pipe(source_table(spark, rows)), at(10))
    store.replay("p", at(10), at(25))
    write_rows = store._write

    def crash(*args):
        if written:
            write_rows(*args)
        raise OSError("stopped for the test")

    monkeypatch.setattr(store, "_write", crash)
    with pytest.raises(OSError, match="stopped"):
        store.repair("p", at(40))
    fresh = PipelineStore(spark, store.root)
    fresh.run("p", at(40))
    assert ids(fresh.read("p")) == list(range(30))
    assert ledger.gaps_and_overlaps(fresh.runs()).count() == 0


@pytest.mark.parametrize("moment", ["before the intent", "before the write", "after the write"])
def test_overlapping_runs_load_their_window_once(spark, monkeypatch, moment):
    store = _store(spark)
    store.declare(_pipe(source_table(spark, [txn(i, at(i)) for i in range(20)])), at(10))
    other, write_rows, claim = PipelineStore(spark, store.root), store._write, CopyTable.claim

    def late_claim(table, last, app=None):
        monkeypatch.setattr(CopyTable, "claim", claim)
        other.run("p", at(15))  # a whole run of the same tick, after this one has read its state
        return claim(table, last, app)

    def slow_write(*args):
        if moment == "before the write":
            other.run("p", at(15))
        written = write_rows(*args)
        if moment == "after the write":
            other.run("p", at(15))
        return written

    if moment == "before the intent":
        monkeypatch.setattr(CopyTable, "claim", late_claim)
    else:
        monkeypatch.setattr(store, "_write", slow_write)
    store.run("p", at(15))
    assert ids(store.read("p")) == list(range(15))
    assert [r[0] for r in _ledger(store)] == [1, 2]
    other.run("p", at(18))
    assert ids(other.read("p")) == list(range(18))


def test_oldest_open_transaction_keeps_its_window_open(spark):
    store = _store(spark)
    store.declare(_pipe(source_table(spark, [txn(i, at(i)) for i in range(20)])), at(5))
    assert store.run("p", at(15), oldest_open=at(9.5)).range_hi == at(9)
    assert store.run("p", at(15)).range_lo == at(9)
    assert ids(store.read("p")) == list(range(15))


def test_a_new_process_needs_the_transform(spark):
    path = source_table(spark, [txn(i, at(i)) for i in range(20)])
    def even(df):
        return df.where("txn_id % 2 = 0")

    store = _store(spark)
    store.declare(TimeIntervalPipeline("p", path, "copy", "1 minute", transform=even), at(10))
    fresh = PipelineStore(spark, store.root)
    with pytest.raises(RuntimeError, match="use_transform"):
        fresh.run("p", at(15))
    fresh.use_transform("p", even)
    fresh.run("p", at(15))
    assert ids(fresh.read("p")) == [0, 2, 4, 6, 8, 10, 12, 14]


def test_undone_loads_are_loaded_again_once(spark):
    rows = [txn(i, at(i)) for i in range(1, 9)] + [txn(20, at(3), committed=at(6))]
    store = _store(spark)
    store.declare(_pipe(source_table(spark, rows)), at(4))
    store.run("p", at(6))
    store.repair("p", at(6))  # brings the late row
    before = store.read("p")
    store.run("p", at(8))
    store.undo("p", at(4), at(8))
    assert ids(store.read("p")) == [1, 2, 3]
    assert ids(before) == [1, 2, 3, 4, 5, 20]  # a reader keeps its view
    assert store.marks().first()["mark_time"].replace(tzinfo=None) == at(4).replace(tzinfo=None)
    assert store.repair("p", at(8)).rows_loaded == 1  # the undone repair is due again
    again = store.run("p", at(9))
    assert (again.range_lo, again.range_hi, again.rows_loaded) == (at(4), at(9), 5)
    assert ids(store.read("p")) == [1, 2, 3, 4, 5, 6, 7, 8, 20]
    store.undo("p", at(9))  # nothing lies beyond
    assert ids(store.read("p")) == [1, 2, 3, 4, 5, 6, 7, 8, 20]
    with pytest.raises(ValueError, match="never"):
        store.undo("p", at(1))


def test_a_run_still_going_is_given_up_when_loads_are_undone(spark):
    store = _store(spark)
    store.declare(_pipe(source_table(spark, [txn(i, at(i)) for i in range(1, 9)])), at(3))
    store.run("p", at(5))
    table = store.table("p")
    write = table.claim_next().version
    table.put(write, table.read())
    store.undo("p", at(3))
    assert table.commit(write) is None
    assert ids(store.read("p")) == [1, 2]


def test_a_copy_follows_the_columns_of_its_source(spark):
    rows = spark.createDataFrame([txn(i, at(i)) for i in range(1, 7)], SOURCE_SCHEMA)
    old, new = (f"{new_workspace(spark, 'test')}/source" for _ in range(2))
    rows.drop("country").write.parquet(old)
    rows.drop("currency").withColumn("channel", F.lit("web")).write.parquet(new)
    store = _store(spark)
    store.declare(TimeIntervalPipeline("p", old, "copy", columns=("txn_id", "currency", "txn_ts")), at(3))
    with pytest.raises(ValueError, match="no column"):
        store.change_source("p", new, ["txn_id", "txn_ts", "currency"])
    store.change_source("p", new, ["txn_id", "txn_ts", "channel"])
    restarted = PipelineStore(spark, store.root)
    assert restarted.run("p", at(6)).rows_loaded == 3
    got = sorted(tuple(r) for r in restarted.read("p").select("txn_id", "currency", "channel").collect())
    assert got == [(i, "USD", None) if i < 3 else (i, None, "web") for i in range(1, 6)]
    store.reset("p")
    assert store.pipeline_names() == []


def test_windows_stay_open_while_a_write_in_them_is(spark):
    rows = [txn(1, at(1)), txn(2, at(2), committed=at(7)), txn(3, at(3)), txn(4, at(0.5), committed=at(4))]
    path = source_table(spark, rows)
    store, source = _store(spark), spark.read.parquet(path)
    # The very first row is still being written at the backfill.
    assert oldest_open_write(source, at(3.5)) == at(0.5)
    first = store.declare(_pipe(path), at(3.5), oldest_open=at(0.5))
    assert (first.range_hi, first.rows_loaded) == (at(0), 0)
    assert store.run("p", at(5), oldest_open=oldest_open_write(source, at(5))).rows_loaded == 2
    assert oldest_open_write(source, at(8)) is None
    store.run("p", at(8))
    assert ids(store.read("p")) == [1, 2, 3, 4]


def test_folding_a_ledger_keeps_its_answers(spark):
    def event(batch, kind, lo, hi, logged):
        return ("s", batch, kind, at(lo), at(hi), None, at(logged), None, None)

    log = [event(1, "intent", 0, 5, 5), event(1, "commit", 0, 5, 6), event(2, "intent", 5, 7, 7), event(2, "intent", 5, 7, 7)]
    folded = FoldedLedger(spark, f"{new_workspace(spark, 'test')}/runs")
    folded.append(spark.createDataFrame(log, RUNS_SCHEMA))

    def answer():
        return [tuple(v.replace(tzinfo=None) if hasattr(v, "replace") and not isinstance(v, str) else v for v in r) for r in folded.status().collect()]

    def expected(later, mark=5, last_open=True):
        bounds = (at(5).replace(tzinfo=None), at(7).replace(tzinfo=None)) if last_open else (None, None)
        return [("s", 2, at(mark).replace(tzinfo=None), *bounds, later)]

    assert answer() == expected(4)
    for before, later in ((6, 3), (7.5, 0), (2, 0), (9, 0)):
        folded.fold(at(before))
        assert answer() == expected(later)
    folded.append(spark.createDataFrame([event(2, "commit", 5, 7, 8)], RUNS_SCHEMA))
    assert answer() == expected(1, 7, False)
    assert folded.events().count() == 5
