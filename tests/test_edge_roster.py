"""Hand-built roster with leap days, month ends, times of day and future births."""

from __future__ import annotations

import datetime as dt

import pytest

from roster_engine.functions.ages import calendar_age, midnight
from roster_engine.operators import reports

AS_OF = dt.date(2024, 3, 1)
T = dt.datetime


@pytest.fixture(scope="module")
def roster(spark):
    rooms = spark.createDataFrame(
        [(i, "Café <4> & co" if i == 4 else f"Room #{i}") for i in range(1, 8)], "id long, name string"
    )
    students = spark.createDataFrame(
        [
            (T(1996, 5, 13), 1, "Alice", 1, "F"),
            (T(1997, 3, 21), 2, "Bob", 1, "M"),
            (T(2000, 2, 29), 3, "Cy", 2, "M"),
            (T(2000, 1, 31), 4, "Di", 2, "M"),
            (T(2004, 3, 1), 5, "Ed", 4, "F"),
            (T(2004, 3, 1, 13), 6, "Flo", 5, "F"),
            (T(2004, 3, 2), 7, "Gus", 5, "f"),
            (T(2025, 4, 20), 8, "Hal", 6, "M"),
            (T(2004, 3, 1), 9, "Ivy", 7, "F"),
        ],
        "birthday timestamp_ntz, id long, name string, room long, sex string",
    )
    return rooms, students


def test_calendar_ages(spark, roster):
    _, students = roster
    rows = students.select("id", calendar_age(midnight(AS_OF), students.birthday).alias("a")).collect()
    got = {r.id: (r.a.years, r.a.months, r.a.days) for r in rows}
    assert got == {
        1: (27, 9, 19), 2: (26, 11, 11), 3: (24, 0, 1), 4: (24, 1, 1), 5: (20, 0, 0),
        6: (19, 11, 30), 7: (19, 11, 30), 8: (-1, -1, -19), 9: (20, 0, 0),
    }


def test_reports(roster):
    rooms, students = roster
    assert [(r.id, r["count"]) for r in reports.room_occupancy(rooms, students).collect()] == [
        (1, 2), (2, 2), (3, 0), (4, 1), (5, 2), (6, 1), (7, 1)
    ]
    assert [(r.id, float(r.average_age)) for r in reports.youngest_rooms(rooms, students, AS_OF).collect()] == [
        (6, -1.0), (5, 19.0), (4, 20.0), (7, 20.0), (2, 24.0)
    ]
    seven = reports.youngest_rooms(rooms, students, AS_OF, k=7).collect()
    assert [(r.id, None if r.average_age is None else float(r.average_age)) for r in seven][5:] == [(1, 26.5), (3, None)]
    assert [(r.id, float(r.age_difference)) for r in reports.widest_age_gap_rooms(rooms, students, AS_OF).collect()] == [
        (1, 0.86), (2, 0.08), (4, 0.0), (5, 0.0), (6, 0.0)
    ]
    assert [r.id for r in reports.mixed_sex_rooms(rooms, students).collect()] == [1, 5]


def test_counts_sum_to_members(roster):
    rooms, students = roster
    total = sum(r["count"] for r in reports.room_occupancy(rooms, students).collect())
    assert total == students.count()
