"""Checks and loads take elements as often as they are listed, and return each once."""

import pytest

from roster_engine.operators import arrival, elements

# All records here are made up for the test, the broken ones too.
GOOD = '{"id": 1, "name": "n", "room": 1, "sex": "F", "birthday": "2001-01-01"}'


@pytest.fixture
def parsed(spark):
    rows = [("f", 0, GOOD), ("f", 1, '{"id": -5, "name": null, "room": "-1", "sex": "FF", "birthday": "2001-01-01T10:00+02"}'), ("g", 0, GOOD), ("g", 1, "{")]
    log = spark.createDataFrame(rows * 2, "file string, pos long, record string").selectExpr("file", "timestamp'2024-01-01' AS landed_at", "pos", "record")
    return elements.parse_elements(log, "student", copies=True)


def test_each_outcome_comes_once(spark, parsed):
    none, room = spark.createDataFrame([], "id long"), spark.createDataFrame([(1,)], "id long")
    outcomes = lambda rooms: sorted((r.file, r.pos, r.outcome, r.rule) for r in arrival.resolve_students(parsed, none, rooms).collect())
    refused = [("f", 1, "rejected", "required"), ("g", 0, "rejected", "malformed"), ("g", 1, "rejected", "malformed")]
    assert outcomes(room) == [("f", 0, "loaded", None), *refused]
    assert outcomes(none) == [("f", 0, "rejected", "foreign_key"), *refused]
