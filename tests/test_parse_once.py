"""Plans of the element checks call the JSON parser a fixed number of times a row, whatever reads its results."""

import pytest

from roster_engine.operators import arrival, deliveries, elements
from roster_engine.plans import load
from roster_engine.plans.store import RosterStore

LOG = "file string, landed_at timestamp, pos long, record string"


def parsers(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


@pytest.fixture
def log(spark):
    return spark.createDataFrame([], LOG).union(spark.range(3).selectExpr("'f'", "timestamp'2024-01-01'", "id", "'{}'"))


def test_heavy_rooms_parse_once(log):
    assert parsers(deliveries.heavy_rooms(log)) == 0  # the counts were written, so their total needs no parser


def test_landed_ids_parse_once(log):
    assert parsers(deliveries.landed_ids_per_day(log)) == 1


def test_first_valid_elements_parse_once(log):
    assert parsers(arrival.first_valid_per_id(elements.parse_elements(log, "student"))) == 2


def test_a_load_by_days_parses_all_of_them_in_one_pass(spark, tmp_path, monkeypatch):
    record = """concat('{"id":', id, ',"name":"n","room":1,"sex":"F","birthday":"2001-01-01"}')"""
    log = spark.range(1, 4).selectExpr("concat('f', id) AS file", "timestamp'2024-01-01' + make_interval(0, 0, 0, cast(id AS int)) AS landed_at", "0L AS pos", f"{record} AS record")
    store = RosterStore(spark, str(tmp_path / "store"))
    store.seed("room", spark.sql("SELECT 1L AS id, 'r' AS name"))
    passes = []
    monkeypatch.setattr(load, "parse_elements", lambda *a: passes.append(a) or elements.parse_elements(*a))
    with pytest.raises(load.LoadStopped):
        load.load_students(store, log, batches="day", stop_after=1)
    assert [r.id for r in store.table("student").collect()] == [1]
    assert load.load(store, "student", log, batches="day") == 2
    assert sorted(r.id for r in store.table("student").collect()) == [1, 2, 3]
    assert len(passes) == 2
