"""Histories of students, and students under several ids, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from roster_engine import jobs
from roster_engine.operators.people import caseless, students_under_several_ids
from tests import brute


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_student_history(spark, request, folder):
    tables = request.getfixturevalue(folder)
    students = brute.read(tables, "student")
    rooms, _ = brute.load_rooms(brute.read(tables, "room"), brute.read(tables, "room_json"))
    rows, bad = brute.elements_in_order(brute.read(tables, "student_json"))
    timelines = {s["id"]: [(None, (s["birthday"], s["name"], s["room"], s["sex"]))] for s in students}
    seen, taken = set(), set()
    for r in rows:
        if (r["file"], r["landed_at"]) in bad or (repeat := (r["file"], r["pos"], r["record"])) in seen:
            continue
        seen.add(repeat)
        for key, (born, _, name, room, sex) in brute.load_students([], rooms, [r])[0].items():
            if (key, r["landed_at"]) not in taken:
                taken.add((key, r["landed_at"]))
                timelines.setdefault(key, []).append((r["landed_at"], (born, name, room, sex)))
    want = []
    for key, timeline in timelines.items():
        kept = [x for i, x in enumerate(timeline) if not i or x[1] != timeline[i - 1][1]]
        ends = [x[0] for x in kept[1:]] + [None]
        want += [(key, i, *values, start, end) for i, ((start, values), end) in enumerate(zip(kept, ends), 1)]
    got = [tuple(r) for r in jobs.student_history(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert max(r[1] for r in got) > 2


def test_students_under_several_ids(spark, sf001):
    people = defaultdict(list)
    for s in brute.read(sf001, "student"):
        people[s["birthday"].date(), caseless(s["name"])].append(s)
    want = [(min(s["id"] for s in same), s["id"], s["name"], s["room"]) for (_, name), same in people.items() if name and len(same) > 1 for s in same]
    assert want
    assert sorted(tuple(r) for r in jobs.students_under_several_ids(spark, sf001).collect()) == sorted(want)


def test_names_match_whatever_their_case_spaces_and_accents(spark):
    # made up for the test
    names = ["Zoe\u0308  Strau\u00df", " ZO\u00cb\u3000STRAUSS\n", "zoe strauss", " ", "\u2003", "Zo\u00eb Strau\u00df"]
    rows = [(i, f"2004-03-0{1 + (i == 5)} 0{i}:00:00", n, 1, "F") for i, n in enumerate(names)]
    students = spark.createDataFrame(rows, "id long, birthday string, name string, room long, sex string").selectExpr("id", "CAST(birthday AS timestamp_ntz) AS birthday", "name", "room", "sex")
    assert sorted((r.person, r.id) for r in students_under_several_ids(students).collect()) == [(0, 0), (0, 1)]
