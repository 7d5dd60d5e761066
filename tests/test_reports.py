"""Reports and age queries against reference SQL in DuckDB, on several table sets."""

from __future__ import annotations

import pytest

from roster_engine import jobs
from roster_engine.operators import ages as age_sql
from roster_engine.operators import reports as report_sql
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = [
    ("room_occupancy", report_sql.ROOM_OCCUPANCY_SQL, True),
    ("youngest_rooms", report_sql.YOUNGEST_ROOMS_SQL, True),
    ("widest_age_gap_rooms", report_sql.WIDEST_AGE_GAP_ROOMS_SQL, True),
    ("mixed_sex_rooms", report_sql.MIXED_SEX_ROOMS_SQL, True),
    ("room_average_age", report_sql.ROOM_AVERAGE_AGE_SQL, False),
    ("room_age_gap", report_sql.ROOM_AGE_GAP_SQL, False),
    ("empty_rooms", report_sql.EMPTY_ROOMS_SQL, True),
    ("largest_rooms", report_sql.LARGEST_ROOMS_SQL, True),
    ("room_sex_counts", report_sql.ROOM_SEX_COUNTS_SQL, False),
    ("room_distinct_sexes", report_sql.ROOM_DISTINCT_SEXES_SQL, False),
    ("room_profile", report_sql.ROOM_PROFILE_SQL, False),
    ("left_join_rooms_students", report_sql.LEFT_JOIN_ROOMS_STUDENTS_SQL, False),
    ("calendar_age", age_sql.CALENDAR_AGE_SQL, False),
    ("fractional_age", age_sql.FRACTIONAL_AGE_SQL, False),
    ("future_births", age_sql.FUTURE_BIRTHS_SQL, False),
    ("birthdays_on_date", age_sql.BIRTHDAYS_ON_DATE_SQL, False),
    ("age_distribution", age_sql.AGE_DISTRIBUTION_SQL, False),
    ("room_age_extremes", age_sql.ROOM_AGE_EXTREMES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, ordered):
    tables = request.getfixturevalue(which)
    got = rows_of(getattr(jobs, name)(spark, tables))
    assert_same_rows(got, sql_rows(tables, sql), ordered=ordered)
