"""Room reports over a room table ``(id, name)`` and a student table
``(birthday, id, name, room, sex)``.

Every report aggregates students per room *before* joining rooms: the
aggregate is one row per room, Spark combines it map-side (so a room holding
a third of all students costs no more than any other), and AQE broadcasts it
when its measured size allows.  Students whose room is not a stored room are
never counted.  Ages use exact integer arithmetic (see ``functions.ages``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.functions.ages import (
    DEFAULT_AS_OF,
    UNITS_PER_YEAR,
    age_units,
    age_years,
    midnight,
)
from roster_engine.functions.numeric import round_ratio


def member_ages(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student: ``room, id, sex, years, units`` at ``as_of`` midnight."""
    at = midnight(as_of)
    return students.select(
        "room",
        "id",
        "sex",
        age_years(at, F.col("birthday")).alias("years"),
        age_units(at, F.col("birthday")).alias("units"),
    )


def room_age_stats(students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per occupied room: ``room, members, sum_years, min_units, max_units``."""
    return (
        member_ages(students, as_of)
        .groupBy("room")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("years").alias("sum_years"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
        )
    )


def _average_age(stats_members: str = "members", stats_sum: str = "sum_years"):
    return round_ratio(F.col(stats_sum), F.col(stats_members), 2)


def _age_difference():
    return round_ratio(F.col("max_units") - F.col("min_units"), UNITS_PER_YEAR, 2)


def room_counts(students: DataFrame) -> DataFrame:
    """``room, count``: student rows per room (partial aggregation, skew-safe)."""
    return students.groupBy("room").agg(F.count(F.lit(1)).alias("count"))


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every room with its student count, 0 when empty, ordered by id."""
    counts = room_counts(students)
    return (
        rooms.join(counts, rooms.id == counts.room, "left")
        .select(rooms.id, rooms.name, F.coalesce(counts["count"], F.lit(0)).cast("long").alias("count"))
        .orderBy("id")
    )


def room_average_age(rooms: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every room: members and mean whole-year age (NULL when empty)."""
    stats = room_age_stats(students, as_of)
    return rooms.join(stats, rooms.id == stats.room, "left").select(
        rooms.id,
        rooms.name,
        F.coalesce(stats.members, F.lit(0)).cast("long").alias("members"),
        _average_age().alias("average_age"),
    )


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the lowest mean whole-year age; NULLs last, ties by id."""
    return (
        room_average_age(rooms, students, as_of)
        .select("id", "name", "average_age")
        .orderBy(F.asc_nulls_last("average_age"), F.asc("id"))
        .limit(k)
    )


def room_age_gap(rooms: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every occupied room: spread of fractional ages, rounded to 2 places."""
    stats = room_age_stats(students, as_of)
    return rooms.join(stats, rooms.id == stats.room, "inner").select(
        rooms.id, rooms.name, _age_difference().alias("age_difference")
    )


def widest_age_gap_rooms(rooms: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` occupied rooms with the largest fractional age spread; ties by id."""
    return (
        room_age_gap(rooms, students, as_of)
        .orderBy(F.desc("age_difference"), F.asc("id"))
        .limit(k)
    )


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms with at least two distinct ``sex`` values (exact compare), by id.

    ``min(sex) <> max(sex)`` is equivalent to ``count(DISTINCT sex) > 1`` and
    needs a single partial aggregation instead of a distinct shuffle.
    """
    mixed = (
        students.groupBy("room")
        .agg(F.min("sex").alias("lo"), F.max("sex").alias("hi"))
        .filter(F.col("lo") != F.col("hi"))
        .select("room")
    )
    return rooms.join(mixed, rooms.id == mixed.room, "left_semi").select("id", "name").orderBy("id")


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms no student lives in, by id."""
    occupied = students.select(F.col("room").alias("occupied_room")).distinct()
    return (
        rooms.join(occupied, rooms.id == occupied.occupied_room, "left_anti")
        .select("id", "name")
        .orderBy("id")
    )


def largest_rooms(rooms: DataFrame, students: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rooms with the most students; ties by id (top-k, no global sort)."""
    return (
        room_occupancy(rooms, students)
        .orderBy(F.desc("count"), F.asc("id"))
        .limit(k)
    )


def room_sex_counts(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per room and distinct ``sex`` value: how many students carry it."""
    counts = students.groupBy("room", "sex").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(rooms, counts.room == rooms.id, "inner").select(
        counts.room, rooms.name.alias("room_name"), counts.sex, counts["count"]
    )


def room_distinct_sexes(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per room: number of distinct ``sex`` values, 0 when empty.

    Two partial aggregations (room+sex, then room) instead of a distinct
    aggregate, so a hot room is combined map-side at both levels.
    """
    per_room = (
        students.select("room", "sex").distinct().groupBy("room").agg(F.count("sex").alias("sexes"))
    )
    return rooms.join(per_room, rooms.id == per_room.room, "left").select(
        rooms.id, F.coalesce(per_room.sexes, F.lit(0)).cast("long").alias("sexes")
    )


def room_profile(rooms: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per room: members, mean whole-year age, fractional age spread, distinct sexes."""
    per_sex = (
        member_ages(students, as_of)
        .groupBy("room", "sex")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("years").alias("sy"),
            F.min("units").alias("lo"),
            F.max("units").alias("hi"),
        )
    )
    stats = per_sex.groupBy("room").agg(
        F.sum("n").alias("members"),
        F.sum("sy").alias("sum_years"),
        F.min("lo").alias("min_units"),
        F.max("hi").alias("max_units"),
        F.count("sex").alias("sexes"),
    )
    return rooms.join(stats, rooms.id == stats.room, "left").select(
        rooms.id,
        rooms.name,
        F.coalesce(stats.members, F.lit(0)).cast("long").alias("members"),
        _average_age().alias("average_age"),
        _age_difference().alias("age_difference"),
        F.coalesce(stats.sexes, F.lit(0)).cast("long").alias("sexes"),
    )


def left_join_rooms_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every room paired with each of its students; empty rooms once with NULLs.

    Written as inner join plus the anti-joined empty rooms: an outer join
    could only split skew on the room side, while the skew lives on the
    student side (one hot room).
    """
    r = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    s = students.select(
        F.col("room"), F.col("id").alias("student_id"), "birthday", "sex"
    )
    paired = s.join(r, s.room == r.room_id, "inner").select(
        "room_id", "room_name", "student_id", "birthday", "sex"
    )
    occupied = students.select("room").distinct()
    empty = r.join(occupied, r.room_id == occupied.room, "left_anti").select(
        "room_id",
        "room_name",
        F.lit(None).cast("long").alias("student_id"),
        F.lit(None).cast("timestamp_ntz").alias("birthday"),
        F.lit(None).cast("string").alias("sex"),
    )
    return paired.unionByName(empty)


def youngest_rooms_monthly(
    rooms: DataFrame, students: DataFrame, year: int = 2024, k: int = 5
) -> DataFrame:
    """``youngest_rooms`` for the first day of every month of ``year``.

    One aggregate per room has a sum of ages for each of the twelve dates; only
    its rows are expanded to dates.  They are ranked with a per-date
    ``row_number`` filter, which Spark runs as a group limit before the
    shuffle.  Empty rooms rank after every occupied room, by id; only the
    ``k`` lowest ids among them can ever qualify, so only those are added.
    """
    dates = [_dt.date(year, m, 1) for m in range(1, 13)]
    date_array = F.array(*[F.lit(d) for d in dates])
    sums = [F.sum(age_years(midnight(F.lit(d)), F.col("birthday"))) for d in dates]
    per_date = F.array(*[F.struct(F.lit(d).alias("as_of"), s.alias("sum_years")) for d, s in zip(dates, sums)])
    per_room = students.groupBy("room").agg(F.count(F.lit(1)).alias("members"), per_date.alias("dates"))
    stats = per_room.select("room", "members", F.inline("dates"))
    occupied = stats.join(rooms, stats.room == rooms.id, "left_semi").select(
        "as_of", F.col("room").alias("id"), _average_age().alias("average_age")
    )
    occupied_ids = students.select(F.col("room").alias("occupied")).distinct()
    first_empty = (
        rooms.join(occupied_ids, rooms.id == occupied_ids.occupied, "left_anti")
        .select("id")
        .orderBy("id")
        .limit(k)
    )
    empties = first_empty.select(
        F.explode(date_array).alias("as_of"), "id", F.lit(None).cast("decimal(10,2)").alias("average_age")
    )
    ranked = occupied.unionByName(empties).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("as_of").orderBy(F.asc_nulls_last("average_age"), F.asc("id"))
        ),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "as_of", F.col("rank").cast("int").alias("rank"), F.col("id").cast("long").alias("id"), "average_age"
    )


# --- Reference SQL (DuckDB) for the reports, over views ``room`` and ``student``.
# Ages are computed with the calendar rule and integer rounding, at 2024-03-01.

STUDENT_AGES_SQL = """
WITH base AS (
    SELECT s.*, TIMESTAMP '{as_of} 00:00:00' AS a FROM student s
), ends AS (
    SELECT *, least(a, birthday) AS lo, greatest(a, birthday) AS hi,
           CASE WHEN a < birthday THEN -1 ELSE 1 END AS sgn FROM base
), d AS (
    SELECT *, day(hi) - day(lo) - CASE WHEN CAST(hi AS TIME) < CAST(lo AS TIME) THEN 1 ELSE 0 END AS d0
    FROM ends
), t AS (
    SELECT *, 12 * (year(hi) - year(lo)) + month(hi) - month(lo) - CASE WHEN d0 < 0 THEN 1 ELSE 0 END AS tot,
           d0 + CASE WHEN d0 < 0 THEN day(last_day(lo)) ELSE 0 END AS dd
    FROM d
)
SELECT id, room, name, sex, birthday,
       CAST(sgn * (tot // 12) AS INTEGER) AS years,
       CAST(sgn * (tot % 12) AS INTEGER) AS months,
       CAST(sgn * dd AS INTEGER) AS days,
       CAST(487 * (12 * sgn * (tot // 12) + sgn * (tot % 12)) + 16 * sgn * dd AS BIGINT) AS units
FROM t
"""


def student_ages_sql(as_of: str = "2024-03-01") -> str:
    """The calendar-age CTE body of the reference SQL at ``as_of``."""
    return STUDENT_AGES_SQL.format(as_of=as_of)


ROOM_OCCUPANCY_SQL = """
SELECT r.id, r.name, count(s.id) AS count
FROM room r LEFT JOIN student s ON r.id = s.room
GROUP BY r.id, r.name ORDER BY r.id
"""

ROOM_STATS_SQL = (
    "WITH ages AS (" + student_ages_sql() + """),
stats AS (
    SELECT room, count(*) AS n, sum(years) AS sy, min(units) AS lo, max(units) AS hi,
           count(DISTINCT sex) AS sexes
    FROM ages GROUP BY room
)
"""
)

ROOM_AVERAGE_AGE_SQL = ROOM_STATS_SQL + """
SELECT r.id, r.name, coalesce(st.n, 0) AS members,
       CAST(CAST(sign(st.sy) * ((200 * abs(st.sy) + st.n) // (2 * st.n)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS average_age
FROM room r LEFT JOIN stats st ON r.id = st.room
"""

YOUNGEST_ROOMS_SQL = (
    "SELECT id, name, average_age FROM (" + ROOM_AVERAGE_AGE_SQL + ") q ORDER BY average_age ASC NULLS LAST, id LIMIT 5"
)

ROOM_AGE_GAP_SQL = ROOM_STATS_SQL + """
SELECT r.id, r.name,
       CAST(CAST(((hi - lo) * 200 + 5844) // 11688 AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS age_difference
FROM room r JOIN stats st ON r.id = st.room
"""

WIDEST_AGE_GAP_ROOMS_SQL = (
    "SELECT id, name, age_difference FROM (" + ROOM_AGE_GAP_SQL + ") q ORDER BY age_difference DESC, id LIMIT 5"
)

MIXED_SEX_ROOMS_SQL = """
SELECT r.id, r.name FROM room r LEFT JOIN student s ON r.id = s.room
GROUP BY r.id, r.name HAVING count(DISTINCT s.sex) > 1 ORDER BY r.id
"""

EMPTY_ROOMS_SQL = """
SELECT r.id, r.name FROM room r
WHERE NOT EXISTS (SELECT 1 FROM student s WHERE s.room = r.id) ORDER BY r.id
"""

LARGEST_ROOMS_SQL = """
SELECT id, name, count FROM (""" + ROOM_OCCUPANCY_SQL + """) q ORDER BY count DESC, id LIMIT 10
"""

ROOM_SEX_COUNTS_SQL = """
SELECT s.room, r.name AS room_name, s.sex, count(*) AS count
FROM student s JOIN room r ON r.id = s.room GROUP BY s.room, r.name, s.sex
"""

ROOM_DISTINCT_SEXES_SQL = """
SELECT r.id, count(DISTINCT s.sex) AS sexes FROM room r LEFT JOIN student s ON r.id = s.room GROUP BY r.id
"""

ROOM_PROFILE_SQL = ROOM_STATS_SQL + """
SELECT r.id, r.name, coalesce(st.n, 0) AS members,
       CAST(CAST(sign(st.sy) * ((200 * abs(st.sy) + st.n) // (2 * st.n)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS average_age,
       CAST(CAST(((hi - lo) * 200 + 5844) // 11688 AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS age_difference,
       coalesce(st.sexes, 0) AS sexes
FROM room r LEFT JOIN stats st ON r.id = st.room
"""

LEFT_JOIN_ROOMS_STUDENTS_SQL = """
SELECT r.id AS room_id, r.name AS room_name, s.id AS student_id, s.birthday, s.sex
FROM room r LEFT JOIN student s ON r.id = s.room
"""
