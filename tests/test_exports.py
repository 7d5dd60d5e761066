"""Export round trips: documents parse with standard parsers and keep rows, order, NULL and Unicode."""

from __future__ import annotations

import json
import os
import tempfile
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from roster_engine.plans import export, reporting
from roster_engine.sources.tables import read_rooms, read_students


def _single_file(path: str) -> str:
    assert os.path.isfile(path)
    return path


def _tricky(spark):
    # made up for the test: markup characters, quotes, Unicode and a NULL
    return spark.createDataFrame(
        [(2, 'Café <4> & "co"', None), (1, "Ж华 ", 20.5), (3, "", 0.07)],
        "id long, name string, average_age double",
    ).withColumn("average_age", F.col("average_age").cast("decimal(10,2)"))


def test_json_document_round_trip(spark):
    out = tempfile.mkdtemp(prefix="json-", dir="/tmp") + "/doc.json"
    export.export_result(_tricky(spark), ["id"], "json", out)
    text = open(_single_file(out), encoding="utf-8").read()
    assert "\\u" not in text
    doc = json.loads(text)
    assert [r["id"] for r in doc] == [1, 2, 3]
    assert doc[1]["average_age"] is None and doc[0]["average_age"] == 20.5
    assert doc[1]["name"] == 'Café <4> & "co"'
    assert list(doc[0].keys()) == ["id", "name", "average_age"]


def test_xml_document_round_trip(spark):
    out = tempfile.mkdtemp(prefix="xml-", dir="/tmp") + "/doc.xml"
    export.export_result(_tricky(spark), ["id"], "xml", out)
    root = ET.parse(_single_file(out)).getroot()
    assert root.tag == "data"
    rows = [{c.tag: (c.text or "").strip() for c in r} for r in root.findall("row")]
    assert [r["id"] for r in rows] == ["1", "2", "3"]
    assert rows[0]["average_age"] == "20.50" and rows[1]["average_age"] == "None"
    assert rows[1]["name"] == 'Café <4> & "co"'


def test_empty_result_keeps_shell(spark):
    empty = _tricky(spark).filter("id < 0")
    base = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    export.export_result(empty, ["id"], "json", base + "/e.json")
    export.export_result(empty, ["id"], "xml", base + "/e.xml")
    assert json.loads(open(_single_file(base + "/e.json")).read()) == []
    root = ET.parse(_single_file(base + "/e.xml")).getroot()
    assert root.tag == "data" and len(root) == 0


def test_a_document_written_by_many_tasks_replaces_the_last_one(spark, tmp_path):
    out = tmp_path / "doc.json"
    out.write_text("old", encoding="utf-8")
    rows = spark.range(5000).repartition(7).selectExpr("id", "repeat('x', 50) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export.export_result(rows, [F.desc("id")], "json", str(out))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["id"] for r in json.loads(out.read_text())] == list(range(4999, -1, -1))
    assert [x.name for x in tmp_path.iterdir() if not x.name.startswith(".")] == ["doc.json"]


def test_export_reports_files_match_returned_rows(spark, sf0001):
    base = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    rooms, students = read_rooms(spark, sf0001), read_students(spark, sf0001)
    rows = reporting.export_reports(rooms, students, "json", base + "/out", base + "/staged").collect()
    for n in range(1, 5):
        doc = json.loads(open(_single_file(f"{base}/out/output_{n}.json"), encoding="utf-8").read())
        mine = [json.loads(r.row) for r in sorted(rows, key=lambda r: r.position) if r.report == n]
        assert doc == mine
    assert len([r for r in rows if r.report == 1]) == rooms.count()


def test_unknown_format_is_rejected(spark, sf0001):
    import pytest

    with pytest.raises(ValueError):
        reporting.export_reports(read_rooms(spark, sf0001), read_students(spark, sf0001), "csv", "/tmp/x", "/tmp/y")


def test_many_tasks_read_a_combined_document(spark, tmp_path):
    # made up for the test: names that hold the tags of the document
    rows = spark.range(1, 301).selectExpr("IF(id < 200, 2, 4) AS query", "IF(id < 200, id, id - 199) AS position", "concat('</Row><Query_3> ', id) AS name")
    xml = rows.select("query", "position", export.xml_row(rows.select("name"), "Row").alias("xml"))
    export.write_combined_lines(export.combined_xml_lines(xml, 4), f"{tmp_path}/all.xml")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        back = export.read_xml_combined(spark, f"{tmp_path}/all.xml", {q: ["name"] for q in range(1, 5)})
        found = back.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.task for r in found}) > 1
    assert sorted((r.query, r.position, r.value) for r in found) == sorted((r.query, r.position, r.name) for r in rows.collect())
