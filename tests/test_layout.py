"""Layouts that save shuffles and reads, and change no rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from roster_engine.operators import reports
from roster_engine.plans import layout, load, withdraw
from roster_engine.plans.store import RosterStore
from roster_engine.sources.tables import read_rooms, read_students


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_occupancy_and_joins_by_room_need_no_shuffle(spark, sf0001, tmp_path):
    rooms, students = read_rooms(spark, sf0001), read_students(spark, sf0001)
    laid_rooms = layout.room_layout(rooms, "layout_test_room", str(tmp_path / "room"), buckets=4)
    laid_students = layout.optimize_layout(students, "layout_test_student", str(tmp_path / "student"), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (reports.left_join_rooms_students, reports.room_occupancy):
            before, after = report(rooms, students), report(laid_rooms, laid_students)
            assert "hashpartitioning" in _plan(before)
            assert "hashpartitioning" not in _plan(after)
            assert sorted(map(tuple, before.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE layout_test_room")
        spark.sql("DROP TABLE layout_test_student")
    assert students.exceptAll(laid_students).isEmpty() and students.count() == laid_students.count()


def test_a_small_load_reads_few_stored_ids(spark, tmp_path):
    store = RosterStore(spark, str(tmp_path / "store"))
    store.seed("room", spark.sql("SELECT 1L AS id, 'One' AS name"))
    born = F.lit("2004-03-01").cast("timestamp_ntz").alias("birthday")
    keys = (F.col("id") * 20_000).alias("id")
    store.seed("student", spark.range(10_000).select(born, keys, F.lit("S").alias("name"), F.lit(1).cast("long").alias("room"), F.lit("F").alias("sex")))
    store.index_keys("student")
    few = store.stored_ids("student", spark.sql("SELECT 20000L AS id UNION ALL SELECT 199980001L"))
    assert "PartitionFilters: [block" in _plan(few)
    assert few.count() < 200

    record = "concat('{\"id\": ', id, ', \"name\": \"N\", \"birthday\": \"2004-03-01\", \"room\": 1, \"sex\": \"M\"}')"
    log = spark.range(19_999, 20_003).selectExpr("'f' AS file", "timestamp'2024-01-01' AS landed_at", "id AS pos", f"{record} AS record")
    for _ in range(2):
        load.load_students(store, log)
    again = log.withColumn("file", F.lit("g"))
    load.load_students(store, again)
    rows = store.table("student").filter("id BETWEEN 19999 AND 20002").collect()
    assert sorted((r.id, r.name) for r in rows) == [(19_999, "N"), (20_000, "S"), (20_001, "N"), (20_002, "N")]
    assert store.stored_ids("student", spark.sql("SELECT 20000L AS id")).filter("id BETWEEN 19999 AND 20002").count() == 4

    assert withdraw.withdraw_student_files(store, log, ["f"]).count() == 3
    load.load_students(store, log.withColumn("file", F.lit("h")))
    assert store.table("student").filter("id BETWEEN 19999 AND 20002").count() == 4
