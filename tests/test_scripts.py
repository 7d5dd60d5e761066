"""SQL scripts over the stored tables, run statement by statement."""

import pytest
from pyspark.sql import functions as F

from roster_engine import jobs
from roster_engine.plans import reporting, scripts
from roster_engine.sources.tables import read_rooms, read_students


@pytest.fixture()
def tables(spark, sf0001):
    return read_rooms(spark, sf0001), read_students(spark, sf0001)


@pytest.fixture()
def script(tmp_path):
    def written(text):
        (tmp_path / "script.sql").write_text(text, encoding="utf-8")
        return str(tmp_path / "script.sql")

    return written


def test_splits_outside_quotes_and_comments():
    script = "SELECT ';' AS a; /* one; two */ SELECT 2 -- three; four\n; SELECT/* x */3;;"
    assert scripts.split_statements(script) == ["SELECT ';' AS a", "SELECT 2", "SELECT 3"]
    assert scripts.split_statements("SELECT 'a;b' AS x; -- note; here\n\n SELECT 2;;") == ["SELECT 'a;b' AS x", "SELECT 2"]


def test_splits_with_escapes_hints_and_nested_comments():
    parts = [r"SELECT 'it\'s; x', r'C:\'", 'SELECT /*+ BROADCAST(a) */ `x;y`, "p;q" FROM a', "SELECT 1  + 2"]
    script = f"{parts[0]};{parts[1]};SELECT 1 /* a; /* b; */ c; */ + 2; -- last; 'one\n /* open; "
    assert [" ".join(s.split()) for s in scripts.split_statements(script)] == [" ".join(p.split()) for p in parts]


def test_default_script_gives_the_four_reports(spark, tables):
    got = {}
    for r in scripts.run_report_script(*tables).collect():
        got.setdefault((r.query, r.position), {})[r.column] = r.value
    want = {}
    for n, df, order in reporting.report_batch(*tables):
        for i, row in enumerate(df.select(*[F.col(c).cast("string") for c in df.columns]).collect(), 1):
            want[n, i] = row.asDict()
    assert got == want


def test_results_keep_their_order_number_and_text(tables, script):
    path = script("""/* nothing; */ SELECT id AS x, id AS y FROM range(3) ORDER BY id DESC;;
        SELECT 1 AS none WHERE false; -- SELECT 2;
        SELECT CAST(20.5 AS DECIMAL(10, 2)) AS d, NULL AS n, ' a;b ' AS t; ;""")
    got = [tuple(r) for r in scripts.run_report_script(*tables, path).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, i + 1, c, str(2 - i)) for i in range(3) for c in "xy"] + [(3, 1, "d", "20.50"), (3, 1, "n", None), (3, 1, "t", " a;b ")], key=str
    )


def test_the_first_failing_query_is_named_and_ends_the_run(spark, tables, script):
    path = script("SELECT 1 AS a; SELECT raise_error('no more') AS b; SELECT * FROM no_such_table")
    with pytest.raises(scripts.ScriptFailed, match=r"query 2 failed \(SELECT raise_error.*no more"):
        scripts.run_report_script(*tables, path)


def test_setup_script_fills_its_table_once(spark, tables, sf0001):
    first = jobs.run_setup_script(spark, sf0001)
    rooms = {r.id: r.name for r in tables[0].collect()}
    want = sorted((s.id, s.name, s.birthday, s.sex, s.room, rooms.get(s.room)) for s in tables[1].collect())
    assert sorted(tuple(r) for r in first.collect()) == want


def test_a_failed_setup_script_leaves_no_table(spark, tables, script):
    spark.sql("CREATE DATABASE IF NOT EXISTS scripts_test")
    spark.catalog.setCurrentDatabase("scripts_test")
    try:
        kept = script("CREATE TABLE IF NOT EXISTS kept USING parquet AS SELECT count(*) AS n FROM student; INSERT INTO kept SELECT 1 WHERE 2 NOT IN (SELECT 2)")
        for _ in range(2):
            scripts.run_setup_script(*tables, kept)
        assert spark.table("kept").count() == 1
        path = script("CREATE TABLE made USING parquet AS SELECT * FROM room; CREATE VIEW seen AS SELECT * FROM kept; INSERT INTO kept SELECT * FROM nowhere; DROP TABLE kept")
        with pytest.raises(scripts.ScriptFailed, match="statement 3 failed.*nowhere"):
            scripts.run_setup_script(*tables, path)
        assert [t.name for t in spark.catalog.listTables("scripts_test") if not t.isTemporary] == ["kept"]
    finally:
        spark.catalog.setCurrentDatabase("default")
        spark.sql("DROP DATABASE scripts_test CASCADE")
