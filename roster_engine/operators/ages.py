"""Student-level age queries: calendar and fractional ages, birthdays, extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.ages import (
    DEFAULT_AS_OF,
    UNITS_PER_YEAR,
    age_units,
    calendar_age,
    midnight,
    run_date,
)
from roster_engine.functions.numeric import round_ratio
from roster_engine.operators.reports import student_ages_sql as _ages


def student_calendar_age(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``id, years, months, days``: each student's calendar age at ``as_of`` midnight."""
    age = calendar_age(midnight(as_of), F.col("birthday"))
    return students.select("id", age.alias("age")).select("id", "age.years", "age.months", "age.days")


def age_as_of_run_date(students: DataFrame) -> DataFrame:
    """``id, run_date, years``: whole-year age on the day the job runs (session time zone)."""
    today = run_date()
    return students.select(
        "id",
        today.alias("run_date"),
        calendar_age(midnight(today), F.col("birthday")).getField("years").alias("years"),
    )


def student_fractional_age(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``id, age``: exact fractional age rounded to 6 places, as DECIMAL(12,6)."""
    units = age_units(midnight(as_of), F.col("birthday"))
    return students.select("id", round_ratio(units, UNITS_PER_YEAR, 6, precision=12).alias("age"))


def future_births(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students born after ``as_of`` midnight (pushed down to the Parquet scan)."""
    return students.filter(F.col("birthday") > midnight(as_of)).select("id", "birthday", "name", "room")


def birthdays_on_date(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students whose age at ``as_of`` is a whole number of years (their birthday)."""
    at = midnight(as_of)
    aged = students.select("id", "name", "room", "birthday", calendar_age(at, F.col("birthday")).alias("age"))
    return aged.filter(
        (F.col("age.months") == 0) & (F.col("age.days") == 0) & (F.col("birthday") <= at)
    ).select("id", "name", "room", F.col("age.years").alias("years"))


def age_distribution(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``years, students``: how many students have each whole-year age."""
    years = calendar_age(midnight(as_of), F.col("birthday")).getField("years")
    return students.groupBy(years.alias("years")).agg(F.count(F.lit(1)).alias("students"))


def room_age_extremes(students: DataFrame) -> DataFrame:
    """Per occupied room, its oldest and youngest students by birth instant; ties kept.

    The per-room extremes become ``(room, birthday, role)`` keys and are
    equi-joined on both columns, so a hot room's students spread over many
    partitions by birthday instead of landing in one.
    """
    ext = students.groupBy("room").agg(F.min("birthday").alias("oldest"), F.max("birthday").alias("youngest"))
    keys = ext.select(
        "room",
        F.explode(
            F.array(
                F.struct(F.lit("oldest").alias("role"), F.col("oldest").alias("at")),
                F.struct(F.lit("youngest").alias("role"), F.col("youngest").alias("at")),
            )
        ).alias("k"),
    ).select("room", "k.role", "k.at")
    s = students.select(F.col("room").alias("s_room"), "id", "birthday")
    return keys.join(s, (keys.room == s.s_room) & (keys.at == s.birthday), "inner").select(
        "room", "role", "id", "birthday"
    )


# Reference SQL (DuckDB) over view ``student``; the ages CTE is in ``reports``.

CALENDAR_AGE_SQL = "SELECT id, years, months, days FROM (" + _ages() + ") a"

FRACTIONAL_AGE_SQL = (
    "SELECT id, CAST(CAST(sign(units) * ((2000000 * abs(units) + 5844) // 11688) AS DECIMAL(18,0)) / 1000000"
    " AS DECIMAL(12,6)) AS age FROM (" + _ages() + ") a"
)

FUTURE_BIRTHS_SQL = (
    "SELECT id, birthday, name, room FROM student WHERE birthday > TIMESTAMP '2024-03-01 00:00:00'"
)

BIRTHDAYS_ON_DATE_SQL = (
    "SELECT id, name, room, years FROM (" + _ages() + ") a"
    " WHERE months = 0 AND days = 0 AND birthday <= TIMESTAMP '2024-03-01 00:00:00'"
)

AGE_DISTRIBUTION_SQL = "SELECT years, count(*) AS students FROM (" + _ages() + ") a GROUP BY years"

ROOM_AGE_EXTREMES_SQL = """
WITH e AS (SELECT room, min(birthday) AS lo, max(birthday) AS hi FROM student GROUP BY room)
SELECT s.room, 'oldest' AS role, s.id, s.birthday FROM student s JOIN e ON s.room = e.room AND s.birthday = e.lo
UNION ALL
SELECT s.room, 'youngest' AS role, s.id, s.birthday FROM student s JOIN e ON s.room = e.room AND s.birthday = e.hi
"""
