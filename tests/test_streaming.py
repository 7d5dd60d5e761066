"""Streaming loads equal the batch load, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from roster_engine.plans import load as loading
from roster_engine.plans.store import RosterStore
from roster_engine.sources.tables import LANDING_SCHEMA, ROOM_SCHEMA, STUDENT_SCHEMA
from roster_engine.streaming import landing as landing_stream

UTC = dt.timezone.utc


def _log_rows():
    # made up for the test: three deliveries, a repeated id, an unknown room,
    # a redelivered file and a truncated element
    d1 = ("landing/students/2024-01-02/a.json", dt.datetime(2024, 1, 2, 9, tzinfo=UTC))
    d2 = ("landing/students/2024-01-03/b.json", dt.datetime(2024, 1, 3, 9, tzinfo=UTC))
    d3 = ("landing/students/2024-01-04/c.json", dt.datetime(2024, 1, 4, 9, tzinfo=UTC))
    d4 = ("landing/students/2024-01-02/a.json", dt.datetime(2024, 1, 9, 9, tzinfo=UTC))
    rec = lambda i, room, name="N": f'{{"birthday": "2000-01-0{1 + i % 9}", "id": {i}, "name": "{name}", "room": {room}, "sex": "F"}}'
    return [
        [(*d1, 0, rec(10, 1)), (*d1, 1, rec(11, 99)), (*d1, 2, rec(12, 2))],
        [(*d2, 0, rec(11, 2, "Later")), (*d2, 1, rec(10, 2, "Dup")), (*d2, 2, '{"id": 13, "na')],
        [(*d3, 0, rec(14, 1)), (*d3, 1, rec(14, 2, "Twice")), (*d3, 1, rec(14, 2, "Twice")), (*d3, 2, rec(11, 2, "Later"))],
        [(*d4, 0, rec(10, 1)), (*d4, 1, rec(11, 99)), (*d4, 2, rec(12, 2))],
    ]


def _store(spark, root):
    store = RosterStore(spark, root)
    store.seed("room", spark.createDataFrame([(1, "A"), (2, "B")], ROOM_SCHEMA))
    store.seed("student", spark.createDataFrame([], STUDENT_SCHEMA))
    return store


def test_stream_equals_batch_with_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = f"{base}/landing"
    deliveries = _log_rows()
    for i, rows in enumerate(deliveries):
        # one Parquet file per delivery, landing in order (modification times ascend)
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for f in os.listdir(landing):
            if f.startswith("part-") and f.endswith(".parquet"):
                target = os.path.join(landing, f"d{i}-{f}")
                os.replace(os.path.join(landing, f), target)
                os.utime(target, (1_700_000_000 + i * 100,) * 2)

    batch_store = _store(spark, f"{base}/batch")
    full_log = spark.read.schema(LANDING_SCHEMA).parquet(landing)
    loading.load_students(batch_store, full_log)
    expected = sorted(tuple(r) for r in batch_store.table("student").collect())

    stream_store = _store(spark, f"{base}/stream")
    stream = landing_stream.read_landing_stream(spark, landing, max_files_per_trigger=1)
    checkpoint = f"{base}/checkpoint"
    landing_stream.run_load_stream(stream_store, "student", stream, checkpoint)
    landing_stream.run_load_stream(stream_store, "student", stream, checkpoint)
    got = sorted(tuple(r) for r in stream_store.table("student").collect())
    assert got == expected
    assert {r.id for r in stream_store.table("student").collect()} == {10, 11, 12, 14}
    q = stream_store.quarantine("student").groupBy("file", "landed_at", "pos").count().filter("count > 1")
    assert q.count() == 0
    assert stream_store.quarantine("student").filter(F.col("rule") == "malformed").count() == 3


def test_batch_load_rerun_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="rerun-", dir="/tmp")
    store = _store(spark, f"{base}/s")
    log = spark.createDataFrame([r for rows in _log_rows() for r in rows], LANDING_SCHEMA)
    loading.load_students(store, log)
    first = sorted(tuple(r) for r in store.table("student").collect())
    quarantined = store.quarantine("student").count()
    assert loading.load(store, "student", log) == 0
    assert sorted(tuple(r) for r in store.table("student").collect()) == first
    assert store.quarantine("student").count() == quarantined
    names = {r.id: r.name for r in store.table("student").collect()}
    assert names[11] == "Later" and names[10] == "N" and names[14] == "N"
