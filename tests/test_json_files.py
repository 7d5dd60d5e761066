"""Landed JSON array files become a landing log; a truncated file is refused whole."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roster_engine.plans import load as loading
from roster_engine.plans import pipeline
from roster_engine.plans.store import RosterStore
from roster_engine.sources.landing import read_json_array_files
from roster_engine.sources.tables import ROOM_SCHEMA, STUDENT_SCHEMA


def test_array_files_to_rooms(spark):
    base = tempfile.mkdtemp(prefix="arrays-", dir="/tmp")
    os.makedirs(f"{base}/landing")
    # made up for the test: one good file, one truncated file, one empty array
    with open(f"{base}/landing/a.json", "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1, "name": "Room #1"},\n {"id": "2", "name": "Café <2>", "floor": 3},\n {"id": 1, "name": "Again"}]')
    with open(f"{base}/landing/b.json", "w", encoding="utf-8") as fh:
        fh.write('[{"id": 3, "name": "Three"}, {"id": 4, "na')
    with open(f"{base}/landing/c.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    log = read_json_array_files(spark, f"{base}/landing")
    assert log.filter(F.col("file").endswith("a.json")).count() == 3
    store = RosterStore(spark, f"{base}/store")
    store.seed("room", spark.createDataFrame([], ROOM_SCHEMA))
    store.seed("student", spark.createDataFrame([], STUDENT_SCHEMA))
    rooms = {r.id: r.name for r in loading.load_rooms(store, log).collect()}
    assert rooms == {1: "Room #1", 2: "Café <2>"}
    rules = {r.rule for r in store.quarantine("room").collect()}
    assert rules == {"malformed"}


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_the_whole_run_from_files_can_be_repeated(spark, tmp_path, fmt):
    def write(kind, name, text):
        (tmp_path / kind).mkdir(exist_ok=True)
        (tmp_path / kind / name).write_text(text, encoding="utf-8")
        os.utime(tmp_path / kind / name, (len(list((tmp_path / kind).iterdir())),) * 2)

    def student(key, room, **more):
        return json.dumps({"id": key, "name": f"S{key}", "birthday": "2004-03-01", "room": room, "sex": "F"} | more)

    # made up for the test: the second file of each kind has faults that refuse it whole
    write("room", "a.json", '[{"id": 1, "name": "One"}, {"id": 9, "id": 2, "name": "Two"}]')
    write("room", "b.json", json.dumps(['{"id": 3, "name": "Text that looks like an object"}']))
    write("student", "z.json", f"[{student(10, 1)}, {student(11, 2, sex='M')}, {student(12, 2)}, {student(13, 3)}]")
    write("student", "b.json", f"[{student(20, 1)}, {student(21, 1)}")
    write("student", "a.json", f"[{student(10, 2)}, {student(14, 1)}]")
    write("student", "one.json", student(22, 1))
    store = RosterStore(spark, str(tmp_path / "store"))

    def run():
        rows = pipeline.run_from_files(store, str(tmp_path / "room"), str(tmp_path / "student"), fmt, str(tmp_path / "out"))
        files = {x.name: x.read_text() for x in (tmp_path / "out").iterdir() if not x.name.startswith(".")}
        return [tuple(r) for r in rows.drop("row").orderBy("report", "position").collect()], files

    rows, files = run()
    assert rows == [
        (1, 1, 1, "One", 2), (1, 2, 2, "Two", 2), (2, 1, 1, "One", 20), (2, 2, 2, "Two", 20),
        (3, 1, 1, "One", 0), (3, 2, 2, "Two", 0), (4, 1, 2, "Two", None),
    ]
    assert sorted(files) == [f"output_{n}.{fmt}" for n in range(1, 5)]
    rules = {(r.file.rsplit("/", 1)[-1], r.rule) for r in store.quarantine("student").collect()}
    assert rules == {("z.json", "foreign_key"), ("b.json", "malformed"), ("one.json", "malformed")}
    assert run() == (rows, files)
    assert store.table("student").count() == 4
    write("student", "later.json", f"[{student(15, 1)}]")
    assert run()[0][0] == (1, 1, 1, "One", 3)
