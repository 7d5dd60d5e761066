"""Loading day by day with students that wait for their room, and taking files back."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from roster_engine import jobs
from roster_engine.plans import load, withdraw
from roster_engine.plans.store import RosterStore
from roster_engine.sources.tables import read_student_log
from tests import brute


def plain_days(rooms, students, room_log, student_log):
    """Row-at-a-time: per day the rooms, then waiting students, then the day's own."""
    rooms, stored = {r["id"]: r["name"] for r in rooms}, {s["id"] for s in students}
    by_day = defaultdict(lambda: ([], []))
    for i, log in enumerate((room_log, student_log)):
        for r in log:
            by_day[r["landed_at"].date()][i].append(r)
    added, waiting = {}, []
    for day in sorted(by_day):
        todays_rooms, todays_students = by_day[day]
        rooms, _ = brute.load_rooms([{"id": k, "name": v} for k, v in rooms.items()], todays_rooms)
        rows, bad = brute.elements_in_order(todays_students)
        for r in [*waiting, *[x for x in rows if (x["file"], x["landed_at"]) not in bad]]:
            one, rejected, _ = brute.load_students([], rooms, [r])
            if not one and "foreign_key" not in rejected.values():
                continue
            key = next(iter(one), None) or brute.whole32(brute.parse_object(r["record"])["id"])
            if key in stored or key in added:
                continue
            if one:
                added[key] = (*one[key], r["landed_at"].date(), day)
            elif r not in waiting:
                waiting.append(r)
    return added, {(r["file"], r["pos"]) for r in waiting if brute.whole32(brute.parse_object(r["record"])["id"]) not in stored | set(added)}


def as_rows(df):
    return {r.id: (r.birthday, r.id, r.name, r.room, r.sex, r.landed_day, r.loaded_day) for r in df.collect()}


# made up for the test: room 3 comes on the fourth day, room 4 never, and two students name one id
def made_log(spark, kind):
    def student(key, room, name="S"):
        return {"id": key, "name": name, "birthday": "2004-03-01", "room": room, "sex": "F"}

    days = {
        "room": {1: [{"id": 1, "name": "One"}], 4: [{"id": 3, "name": "Three"}], 5: [{"id": 5, "name": "Five"}]},
        "student": {
            1: [student(10, 1), student(11, 3, "waits"), student(12, 4), student(13, 3, "first"), student(14, 5)],
            2: [student(13, 3, "second"), student(11, 4), student(15, 3)], 3: [student(15, 1, "earlier"), {"id": 16}], 4: [student(11, 1, "late"), student(13, 1)],
        },
    }
    rows = [(f"{kind}/{d}.json", f"2024-01-{d:02} 10:00:00", i, json.dumps(e)) for d, es in days[kind].items() for i, e in enumerate(es)]
    return spark.createDataFrame(rows, "file string, landed_at string, pos long, record string").selectExpr("file", "to_timestamp(landed_at) AS landed_at", "pos", "record")


@pytest.mark.parametrize("step", [1, 5])
def test_students_wait_for_their_room(spark, tmp_path, step):
    store = RosterStore(spark, str(tmp_path / "store"))
    logs = made_log(spark, "room"), made_log(spark, "student")
    for day in range(step, 6, step):
        for _ in range(2):
            load.load_days(store, *logs, through=dt.date(2024, 1, day))
    got = {k: (v[2], v[3], v[5].day, v[6].day) for k, v in as_rows(load.days_loaded(store)).items()}
    assert got == {10: ("S", 1, 1, 1), 11: ("waits", 3, 1, 4), 13: ("first", 3, 1, 4), 14: ("S", 5, 1, 5), 15: ("earlier", 1, 3, 3)}
    assert {(r.id, r.room) for r in store.waiting().collect()} == {(12, 4)}
    assert {r.rule for r in store.quarantine("student").collect()} == {"required"}
    assert store.table("student").count() == 5


@pytest.fixture(params=["sf0001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_load_day_by_day(spark, tables):
    want, _ = plain_days(*(brute.read(tables, t) for t in ("room", "student", "room_json", "student_json")))
    assert as_rows(jobs.load_day_by_day(spark, tables)) == want


def test_withdrawn_files_never_landed(spark, tables):
    stored, log = brute.read(tables, "student"), brute.read(tables, "student_json")
    rooms, _ = brute.load_rooms(brute.read(tables, "room"), brute.read(tables, "room_json"))
    store, student_log = jobs.loaded_store(spark, tables, "withdraw-test"), read_student_log(spark, tables)
    gone, before = set(), brute.load_students(stored, rooms, log)[0]
    for file in list(dict.fromkeys(r["file"] for r in sorted(log, key=lambda r: (r["landed_at"], r["file"]))))[:2]:
        gone.add(file)
        after, quarantine, _ = brute.load_students(stored, rooms, [r for r in log if r["file"] not in gone])
        changes = {r.id: tuple(r)[1:] for r in withdraw.withdraw_student_files(store, student_log, [file, "never landed"]).collect()}
        want = {k: ("removed", None, None, None, None) if k not in after else ("replaced", after[k][0], *after[k][2:]) for k in before if before[k] != after.get(k)}
        assert changes == want
        load.load_students(store, student_log)
        rows = store.table("student").collect()
        assert {r.id: tuple(r) for r in rows} == after and len(rows) == len(after)
        assert {(r.file, r.landed_at, r.pos): r.rule for r in store.quarantine("student").collect()} == quarantine
        assert withdraw.withdraw_student_files(store, student_log, [file]).isEmpty()
        before = after
