"""Property: runs at any clocks, with crashes and retries, copy each row once."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import at, source_table, txn
from tidemark.plans.pipeline import PipelineStore, TimeIntervalPipeline
from tidemark.session import new_workspace

ROWS = [txn(i, at(i * 0.37), committed=at(i * 0.37)) for i in range(80)] + [txn(5, at(5 * 0.37))]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    steps=st.lists(st.tuples(st.integers(min_value=1, max_value=9), st.booleans()), min_size=1, max_size=4),
    interval=st.sampled_from(["1 minute", "5 minutes"]),
)
def test_copy_equals_source_below_mark(spark, steps, interval):
    path = source_table(spark, ROWS)
    store = PipelineStore(spark, new_workspace(spark, "prop"))
    store.declare(TimeIntervalPipeline("p", path, "copy", interval), at(3))
    clock = at(3)
    for advance, crash in steps:
        clock = clock + timedelta(minutes=advance)
        if crash:
            batch, lo, hi = store.begin("p", clock)
            part = store.source("p", clock).where((F.col("txn_ts") >= lo) & (F.col("txn_ts") < hi))
            store.write_batch("p", batch, part.where(F.col("txn_ts") < lo + (hi - lo) / 2))
            clock = clock + timedelta(minutes=1)
        store.run("p", clock)
    mark = store.status("p").collect()[0]["last_processed_time"]
    want = Counter(r[0] for r in ROWS if r[7].replace(tzinfo=None) < mark)
    got = Counter(r[0] for r in store.read("p").select("txn_id").collect())
    assert got == want
