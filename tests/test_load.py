"""The Spark load against the row-at-a-time reference loader."""

from __future__ import annotations

import pytest

from roster_engine import jobs
from tests import brute


def _expected(tables):
    rooms, room_q = brute.load_rooms(brute.read(tables, "room"), brute.read(tables, "room_json"))
    students, student_q, _ = brute.load_students(
        brute.read(tables, "student"), set(rooms), brute.read(tables, "student_json")
    )
    return rooms, room_q, students, student_q


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def case(request):
    tables = request.getfixturevalue(request.param)
    return tables, _expected(tables)


def test_load_rooms(spark, case):
    tables, (rooms, _, _, _) = case
    got = {r.id: r.name for r in jobs.load_rooms(spark, tables).collect()}
    assert got == rooms


def test_room_quarantine(spark, case):
    tables, (_, room_q, _, _) = case
    got = {(r.file, r.landed_at, r.pos): r.rule for r in jobs.room_quarantine(spark, tables).collect()}
    assert got == room_q


def test_load_students(spark, case):
    tables, (_, _, students, _) = case
    got = {r.id: tuple(r) for r in jobs.load_students(spark, tables).collect()}
    assert got == students


def test_student_quarantine(spark, case):
    tables, (_, _, _, student_q) = case
    rows = jobs.student_quarantine(spark, tables).collect()
    got = {(r.file, r.landed_at, r.pos): r.rule for r in rows}
    assert len(rows) == len(got)
    assert got == student_q


def test_reload_and_restart_equal_one_load(spark, case):
    tables, (_, _, students, _) = case
    for job in (jobs.reload_students, jobs.restart_load_after_stop):
        rows = job(spark, tables).collect()
        assert len(rows) == len(students)
        assert {r.id: tuple(r) for r in rows} == students


def test_strict_load_leaves_table(spark, case):
    tables, _ = case
    before = sorted(tuple(r) for r in brute.read(tables, "student") for r in [tuple(r.values())])
    got = sorted(tuple(r) for r in jobs.load_students_strict(spark, tables).collect())
    assert got == before
