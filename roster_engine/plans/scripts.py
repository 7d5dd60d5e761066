"""SQL scripts over the stored tables, run statement by statement.

A script sees the views ``room``, ``student`` and ``student_age`` (``room, id,
sex, years, units`` on the report date).  It runs in a session of its own, so
the caller's temporary views stay as they are, with the caller's settings and
current database.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.functions.ages import DEFAULT_AS_OF
from roster_engine.operators.ordering import number_as_sorted
from roster_engine.operators.reports import member_ages

ROOM_REPORTS = str(Path(__file__).with_name("room_reports.sql"))
STUDENT_ROOM = str(Path(__file__).with_name("student_room.sql"))

CELLS = "query int, position long, column string, value string"
_PART = re.compile(
    r"""(?<!\w)[rR](?:'[^']*'|"[^"]*") | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | /\*\+.*?\*/ | (?P<line>--[^\n]*) | (?P<block>/\*) | (?P<end>;)""",
    re.DOTALL | re.VERBOSE,
)
_BLOCK_EDGE = re.compile(r"/\*|\*/")


class ScriptFailed(RuntimeError):
    """A statement of a script failed; the message tells which, and those after it didn't run."""


def split_statements(script: str) -> list[str]:
    """Split a SQL script on ``;`` outside text, quoted names and comments.

    Comments are left out, hints are kept, and blank statements are dropped.
    """
    out, statement, at = [], "", 0
    while part := _PART.search(script, at):
        statement += script[at : part.start()]
        at = part.end()
        if part["block"]:
            depth = 1
            while depth and (edge := _BLOCK_EDGE.search(script, at)):
                depth += 1 if edge[0] == "/*" else -1
                at = edge.end()
            at = at if not depth else len(script)
            statement += " "
        elif part["end"]:
            out.append(statement)
            statement = ""
        elif not part["line"]:
            statement += part[0]
    return [s.strip() for s in [*out, statement + script[at:]] if s.strip()]


def read_script(spark: SparkSession, path: str) -> str:
    """The text of a script in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def _script_session(spark: SparkSession, views: dict[str, DataFrame]) -> Iterator[SparkSession]:
    session, tag = spark.newSession(), uuid.uuid4().hex[:12]
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    try:
        for name, df in views.items():
            df.createGlobalTempView(f"{name}_{tag}")
            session.sql(f"CREATE TEMPORARY VIEW {name} AS SELECT * FROM global_temp.{name}_{tag}")
        yield session
    finally:
        for name in views:
            spark.catalog.dropGlobalTempView(f"{name}_{tag}")


def _views(rooms: DataFrame, students: DataFrame, as_of) -> dict[str, DataFrame]:
    return {"room": rooms, "student": students, "student_age": member_ages(students, as_of)}


@contextmanager
def _named(kind: str, number: int, statement: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        reason = str(error).strip().split("\n")[0]
        raise ScriptFailed(f"{kind} {number} failed ({' '.join(statement.split())[:80]}): {reason}") from error


def run_report_script(rooms: DataFrame, students: DataFrame, path: str = ROOM_REPORTS, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run a file of queries in order; returns ``query, position, column, value``, one row per cell.

    Queries are numbered from 1 and rows from 1 in the query's own order.  Each
    query is done before the next one begins, and the first that fails raises
    ``ScriptFailed``.  Values are text, as a cast gives it.
    """
    spark = rooms.sparkSession
    out = spark.createDataFrame([], CELLS)
    with _script_session(spark, _views(rooms, students, as_of)) as session:
        for number, statement in enumerate(split_statements(read_script(spark, path)), 1):
            with _named("query", number, statement):
                result = session.sql(statement)
                names = result.columns
                columns = [f"c{i}" for i in range(len(names))]
                rows = number_as_sorted(result.toDF(*columns).select(*[F.col(c).cast("string").alias(c) for c in columns]))
            cells = F.array(*[F.struct(F.lit(n).alias("column"), F.col(c).alias("value")) for n, c in zip(names, columns)])
            cells = rows.select(F.lit(number).alias("query"), "position", F.inline(cells)) if names else None
            out = out.unionByName(cells) if cells is not None else out
    return out


def _tables(session: SparkSession, script: str) -> set[tuple[str, str]]:
    """Tables and views of the current database and of those that the script names."""
    current = session.catalog.currentDatabase()
    names = {current} | {d.name for d in session.catalog.listDatabases() if re.search(rf"\b{re.escape(d.name)}\b", script)}
    return {(d, t.name) for d in names for t in session.catalog.listTables(d) if not t.isTemporary}


def run_setup_script(rooms: DataFrame, students: DataFrame, path: str = STUDENT_ROOM, as_of=DEFAULT_AS_OF) -> None:
    """Run a file of statements in order for their effect on the catalog.

    Each statement sees what those before it did.  The first that fails raises
    ``ScriptFailed``, and the tables that this run created are dropped again.
    """
    spark = rooms.sparkSession
    script = read_script(spark, path)
    with _script_session(spark, _views(rooms, students, as_of)) as session:
        before = _tables(session, script)
        try:
            for number, statement in enumerate(split_statements(script), 1):
                with _named("statement", number, statement):
                    session.sql(statement)
        except ScriptFailed:
            # Other jobs may create tables meanwhile, but hardly ones that this script names.
            for database, table in _tables(session, script) - before:
                if re.search(rf"\b{re.escape(table)}\b", script, re.IGNORECASE):
                    kind = "VIEW" if session.catalog.getTable(f"`{database}`.`{table}`").tableType == "VIEW" else "TABLE"
                    session.sql(f"DROP {kind} `{database}`.`{table}`")
            raise
