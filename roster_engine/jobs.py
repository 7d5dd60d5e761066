"""Named queries, each a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder of Parquet tables (see ``sources.tables``).  Jobs
that write (loads, exports, layouts, streams) stage their tables in a fresh
folder under the session's ``spark.checkpoint.dir`` and return a DataFrame
read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.functions.fields import utc_day
from roster_engine.operators import ages as age_ops
from roster_engine.operators import reports
from roster_engine.operators import arrival, audits, deliveries, elements, ordering, people, sketches
from roster_engine.plans import export, layout, pipeline, related, reporting, scripts, withdraw
from roster_engine.streaming import landing as landing_stream
from roster_engine.plans import load as loading
from roster_engine.plans.store import RosterStore
from roster_engine.session import new_run_dir
from roster_engine.sources.tables import read_room_log, read_student_log
from roster_engine.sources.tables import read_rooms, read_students, read_table, table_path


# --- Reports on the stored tables -------------------------------------------

def room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every room with its student count, by id."""
    return reports.room_occupancy(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def youngest_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rooms with the lowest mean whole-year age on 2024-03-01."""
    return reports.youngest_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def widest_age_gap_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five occupied rooms with the widest fractional age spread on 2024-03-01."""
    return reports.widest_age_gap_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def mixed_sex_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms whose students carry more than one distinct sex value."""
    return reports.mixed_sex_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def room_average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole-year age and member count of every room."""
    return reports.room_average_age(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def room_age_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional age spread of every occupied room."""
    return reports.room_age_gap(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def empty_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms without students."""
    return reports.empty_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def largest_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rooms with the most students."""
    return reports.largest_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def room_sex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per room and sex value."""
    return reports.room_sex_counts(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def room_distinct_sexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sex values per room."""
    return reports.room_distinct_sexes(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def room_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy, mean age, age spread and distinct sexes of every room."""
    return reports.room_profile(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def left_join_rooms_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every room with each of its students, empty rooms kept."""
    return reports.left_join_rooms_students(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def youngest_rooms_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The youngest-rooms ranking on the first of every month of 2024."""
    return reports.youngest_rooms_monthly(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


# --- Student ages -------------------------------------------------------------

def calendar_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's calendar age on 2024-03-01."""
    return age_ops.student_calendar_age(read_students(spark, tables_dir))


def age_as_of_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's whole-year age today."""
    return age_ops.age_as_of_run_date(read_students(spark, tables_dir))


def fractional_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's fractional age on 2024-03-01."""
    return age_ops.student_fractional_age(read_students(spark, tables_dir))


def future_births(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students born after 2024-03-01."""
    return age_ops.future_births(read_students(spark, tables_dir))


def birthdays_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose birthday is 2024-03-01."""
    return age_ops.birthdays_on_date(read_students(spark, tables_dir))


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per whole-year age on 2024-03-01."""
    return age_ops.age_distribution(read_students(spark, tables_dir))


def room_age_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and youngest students of every occupied room."""
    return age_ops.room_age_extremes(read_students(spark, tables_dir))


# --- Loads into a fresh store ------------------------------------------------------

def seeded_store(spark: SparkSession, tables_dir: str, label: str) -> RosterStore:
    """A new store under the checkpoint folder on top of the given room and student tables, which stay as they are."""
    store = RosterStore(spark, new_run_dir(spark, label), base=tables_dir)
    store.ensure_tables()
    return store


def loaded_store(spark: SparkSession, tables_dir: str, label: str, students: bool = True) -> RosterStore:
    """A seeded store after loading the room deliveries and, optionally, the student ones."""
    store = seeded_store(spark, tables_dir, label)
    loading.load_rooms(store, read_room_log(spark, tables_dir))
    if students:
        loading.load_students(store, read_student_log(spark, tables_dir))
    return store


def load_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rooms after loading every room delivery."""
    return loaded_store(spark, tables_dir, "load-rooms", students=False).table("room")


def load_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored students after loading rooms, then every student delivery."""
    return loaded_store(spark, tables_dir, "load-students").table("student")


def load_students_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing student load; on rejection the stored table is returned unchanged."""
    store = loaded_store(spark, tables_dir, "load-strict", students=False)
    try:
        loading.load_students_strict(store, read_student_log(spark, tables_dir))
    except loading.LoadRejected:
        pass
    return store.table("student")


def student_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student elements the load rejects, with their first rule."""
    return loaded_store(spark, tables_dir, "student-quarantine").quarantine("student")


def room_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room elements the load rejects, with their first rule."""
    return loaded_store(spark, tables_dir, "room-quarantine", students=False).quarantine("room")


def reload_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students after loading the same deliveries twice."""
    store = loaded_store(spark, tables_dir, "reload")
    loading.load_students(store, read_student_log(spark, tables_dir))
    return store.table("student")


def restart_load_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students after a day-by-day load stopped half-way and started again."""
    store = loaded_store(spark, tables_dir, "restart", students=False)
    log = read_student_log(spark, tables_dir)
    try:
        loading.load_students(store, log, batches="day", stop_after=3)
    except loading.LoadStopped:
        pass
    loading.load_students(store, log, batches="day")
    return store.table("student")


def load_day_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students added by daily loads in which those of unknown rooms wait; this backfill takes a month of days at a time."""
    store = seeded_store(spark, tables_dir, "load-days")
    logs = read_room_log(spark, tables_dir), read_student_log(spark, tables_dir)
    month_end = F.last_day(utc_day(F.col("landed_at"))).alias("day")
    for row in logs[0].select(month_end).union(logs[1].select(month_end)).distinct().orderBy("day").collect():
        loading.load_days(store, *logs, through=row.day)
    return loading.days_loaded(store)


def withdraw_student_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students that change when the first file that added any is taken back."""
    store = loaded_store(spark, tables_dir, "withdraw")
    first = store.outcomes("student").filter("outcome = 'loaded'").agg(F.min(F.struct("landed_at", "file")).alias("first")).first().first
    return withdraw.withdraw_student_files(store, read_student_log(spark, tables_dir), [first.file] if first else [])


def load_related_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of each region, nation, customer and order when they load into empty tables that refer to each other."""
    store = related.RelatedStore(spark, new_run_dir(spark, "related"))
    return store.load({t.name: read_table(spark, tables_dir, t.name) for t in related.SALES})


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each student's values that was stored or has landed."""
    rooms = loaded_store(spark, tables_dir, "history", students=False).table("room")
    parsed = loading.parse_once(read_student_log(spark, tables_dir), "student")
    return people.student_history(parsed, read_students(spark, tables_dir), rooms)


def students_under_several_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose birth date and name are stored under another id too."""
    return people.students_under_several_ids(read_students(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming students a load would add: first valid arrival, new id, known room."""
    store = loaded_store(spark, tables_dir, "insert-if-absent", students=False)
    outcomes = loading.classify(store, "student", read_student_log(spark, tables_dir))
    return outcomes.filter(F.col("outcome") == "loaded").select("birthday", "id", "name", "room", "sex")


def append_and_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored student table after appending the new students, scanned whole."""
    store = loaded_store(spark, tables_dir, "append-and-scan", students=False)
    outcomes = loading.classify(store, "student", read_student_log(spark, tables_dir))
    new_rows = outcomes.filter(F.col("outcome") == "loaded").select("birthday", "id", "name", "room", "sex")
    new_rows.write.mode("append").parquet(store.table_path("student"))
    return store.table("student")


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming students rejected because their room is unknown."""
    store = loaded_store(spark, tables_dir, "check-fk", students=False)
    outcomes = loading.classify(store, "student", read_student_log(spark, tables_dir))
    return outcomes.filter(F.col("rule") == "foreign_key").select("file", "landed_at", "pos", "id", "room")


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming student id, its earliest valid element."""
    parsed = elements.parse_elements(read_student_log(spark, tables_dir), "student", copies=True)
    return arrival.first_valid_per_id(parsed)


def parse_student_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields and an ok flag for every student element of a parsing delivery."""
    return elements.parsed_records(read_student_log(spark, tables_dir), "student")


def parse_room_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed id and name and an ok flag for every room element of a parsing delivery."""
    return elements.parsed_records(read_room_log(spark, tables_dir), "room")


def reports_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room occupancy on the tables after loading rooms and students."""
    store = loaded_store(spark, tables_dir, "reports-after-load")
    return reports.room_occupancy(store.table("room"), store.table("student"))


# --- Element audits -----------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming student elements missing a required field."""
    return audits.check_not_null(elements.parse_elements(read_student_log(spark, tables_dir), "student", copies=True))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming student elements with a name or sex longer than allowed."""
    return audits.check_length(elements.parse_elements(read_student_log(spark, tables_dir), "student", copies=True))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming student elements whose values cannot take the column types."""
    return audits.coerce_types(elements.parse_elements(read_student_log(spark, tables_dir), "student", copies=True))


def ingest_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each incoming student element breaks, foreign keys included."""
    store = loaded_store(spark, tables_dir, "ingest-violations", students=False)
    parsed = loading.parse_once(read_student_log(spark, tables_dir), "student")
    return audits.ingest_violations(parsed, loading.classify_parsed(store, "student", parsed))


def stored_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the declared constraints in the stored tables."""
    return audits.stored_constraint_audit(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def conflicting_student_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student ids arriving with different values."""
    parsed = elements.parse_elements(read_student_log(spark, tables_dir), "student")
    return audits.conflicting_student_records(parsed, read_students(spark, tables_dir))


def extra_fields_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared fields in incoming elements, counted per source."""
    return audits.extra_fields_seen(read_room_log(spark, tables_dir), "room").unionByName(
        audits.extra_fields_seen(read_student_log(spark, tables_dir), "student")
    )


def room_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored room ids arriving with another name."""
    parsed = elements.parse_elements(read_room_log(spark, tables_dir), "room")
    return audits.room_name_conflicts(parsed, read_rooms(spark, tables_dir))


# --- Feed monitoring -----------------------------------------------------------------

def _both_logs(spark, tables_dir, fn):
    return fn(read_room_log(spark, tables_dir), "room").unionByName(fn(read_student_log(spark, tables_dir), "student"))


def malformed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with unparseable elements, refused whole."""
    return _both_logs(spark, tables_dir, deliveries.malformed_deliveries)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than once."""
    return _both_logs(spark, tables_dir, deliveries.redelivered_files)


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries landing more than a day after their batch date."""
    return _both_logs(spark, tables_dir, deliveries.late_deliveries)


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student delivery: elements loaded, skipped and rejected."""
    store = loaded_store(spark, tables_dir, "delivery-summary")
    return deliveries.delivery_summary(read_student_log(spark, tables_dir), store.outcomes("student"))


def replay_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student deliveries in landing order with rows added and the table size after each."""
    store = seeded_store(spark, tables_dir, "replay")
    stored = store.table("student").count()
    loading.load_rooms(store, read_room_log(spark, tables_dir))
    loading.load_students(store, read_student_log(spark, tables_dir))
    summary = deliveries.delivery_summary(read_student_log(spark, tables_dir), store.outcomes("student"))
    order = [F.col("landed_at"), F.col("file")]
    numbered = ordering.number_rows(summary.select("file", "landed_at", F.col("loaded").alias("added")), order, "step")
    totals = ordering.running_total(numbered, ["step"], "added", "cumulative")
    return totals.select("step", "file", "landed_at", "added", (F.col("cumulative") + F.lit(stored)).alias("students"))


def daily_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, elements and late files landing per UTC day, read as streams."""
    run = new_run_dir(spark, "daily-counts")
    for source in ("room", "student"):
        stream = landing_stream.read_landing_stream(spark, table_path(tables_dir, f"{source}_json"))
        query = landing_stream.start_daily_counts(stream, source, f"{run}/counts", f"{run}/checkpoints/{source}")
        query.awaitTermination()
    return landing_stream.daily_counts_table(spark, f"{run}/counts").select(
        "source", "day", "deliveries", "elements", "late_files"
    )


# --- Sketches --------------------------------------------------------------------------

def approx_room_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of room occupancy."""
    return sketches.room_size_quantiles(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def approx_median_age_per_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median fractional age per occupied room."""
    return sketches.median_age_per_room(read_students(spark, tables_dir))


def approx_distinct_ids_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct incoming student ids per landing day."""
    return deliveries.landed_ids_per_day(read_student_log(spark, tables_dir))


def heavy_rooms_in_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms named by at least 1% of incoming student elements."""
    return deliveries.heavy_rooms(read_student_log(spark, tables_dir))


def occupancy_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: occupancy before and after loading the pending deliveries."""
    before = reports.room_counts(read_students(spark, tables_dir)).select(
        F.col("room").alias("b_room"), F.col("count").alias("before")
    )
    store = loaded_store(spark, tables_dir, "occupancy-delta")
    after = reports.room_occupancy(store.table("room"), store.table("student"))
    joined = after.join(before, after.id == before.b_room, "left")
    return joined.select(
        "id", F.coalesce("before", F.lit(0)).alias("before"), F.col("count").alias("after"),
        (F.col("count") - F.coalesce("before", F.lit(0))).alias("added"),
    )


# --- Tables and layout -------------------------------------------------------------------

def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the catalog database and tables over a store holding the stored rows."""
    store = RosterStore(spark, new_run_dir(spark, "create-tables"))
    store.seed("room", read_rooms(spark, tables_dir))
    store.seed("student", read_students(spark, tables_dir))
    database = "roster_" + store.root.rsplit("-", 1)[-1]
    layout.create_tables(spark, database, store.root)
    layout.create_tables(spark, database, store.root)
    return layout.describe_tables(spark, database)


def optimize_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table rewritten in files by ranges of room and birthday."""
    run = new_run_dir(spark, "layout")
    table = "student_layout_" + run.rsplit("-", 1)[-1]
    return layout.optimize_layout(read_students(spark, tables_dir), table, f"{run}/student")


# --- Exports ------------------------------------------------------------------------------

def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports written as output_1..output_4 JSON documents; rows as written."""
    run = new_run_dir(spark, "export-reports")
    written = reporting.export_reports(
        read_rooms(spark, tables_dir), read_students(spark, tables_dir), "json", f"{run}/out", f"{run}/staged"
    )
    return written.select("report", "position", "row")


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room average ages written as one JSON document and read back."""
    run = new_run_dir(spark, "export-json")
    df = reports.room_average_age(read_rooms(spark, tables_dir), read_students(spark, tables_dir))
    export.export_result(df, [F.col("id")], "json", f"{run}/room_average_age.json")
    schema = "id BIGINT, name STRING, members BIGINT, average_age DOUBLE"
    from pyspark.sql.types import _parse_datatype_string

    back = export.read_json_document(spark, f"{run}/room_average_age.json", _parse_datatype_string(schema))
    return back.select("position", "id", "name", "members", "average_age")


def export_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student written as JSON lines over many files, read back."""
    run = new_run_dir(spark, "export-json-lines")
    export.write_json_lines(read_students(spark, tables_dir), f"{run}/students")
    from roster_engine.sources.tables import STUDENT_SCHEMA

    return spark.read.schema(STUDENT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(
        f"{run}/students"
    )


def export_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven youngest rooms written as one XML document and read back."""
    run = new_run_dir(spark, "export-xml")
    df = reports.youngest_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir), k=7)
    export.export_result(df, [F.asc_nulls_last("average_age"), F.col("id")], "xml", f"{run}/youngest.xml")
    return export.read_xml_document(spark, f"{run}/youngest.xml", ["id", "name", "average_age"]).select(
        "position", "id", "name", "average_age"
    )


def export_xml_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports in one XML document, read back cell by cell."""
    run = new_run_dir(spark, "export-xml-combined")
    columns = reporting.export_xml_combined(
        read_rooms(spark, tables_dir), read_students(spark, tables_dir), f"{run}/results.xml", f"{run}/staged"
    )
    return export.read_xml_combined(spark, f"{run}/results.xml", columns)


def export_empty_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A result without rows exported in both formats, checked for its document shell."""
    run = new_run_dir(spark, "export-empty")
    df = reports.mixed_sex_rooms(read_rooms(spark, tables_dir), read_students(spark, tables_dir)).filter(F.col("id") < 0)
    out = []
    for fmt in ("json", "xml"):
        path = f"{run}/empty.{fmt}"
        export.export_result(df, [F.col("id")], fmt, path)
        out.append(export.document_check(spark, path, fmt))
    return out[0].unionByName(out[1])


def export_loaded_rooms_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The room table after the room load, written as one XML document and read back."""
    store = loaded_store(spark, tables_dir, "export-rooms-xml", students=False)
    path = f"{store.root}/rooms.xml"
    export.export_result(store.table("room"), [F.col("id")], "xml", path)
    return export.read_xml_document(spark, path, ["id", "name"]).select("position", "id", "name")


def roster_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run: tables, loads, layout, the four reports exported as JSON."""
    store = seeded_store(spark, tables_dir, "roster-run")
    written = pipeline.roster_run(
        store, read_room_log(spark, tables_dir), read_student_log(spark, tables_dir), "json", f"{store.root}/out"
    )
    return written.select("report", "position", "row")


# --- Scripts --------------------------------------------------------------------------------

def run_report_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The room reports as a script of queries gives them, one row per cell."""
    return scripts.run_report_script(read_rooms(spark, tables_dir), read_students(spark, tables_dir))


def run_setup_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table that a setup script creates and fills in a database of its own; the script runs twice."""
    run = new_run_dir(spark, "setup-script")
    database, current = "roster_" + run.rsplit("-", 1)[-1], spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run}'")
    spark.catalog.setCurrentDatabase(database)
    try:
        for _ in range(2):
            scripts.run_setup_script(read_rooms(spark, tables_dir), read_students(spark, tables_dir))
    finally:
        spark.catalog.setCurrentDatabase(current)
    return spark.table(f"{database}.student_room")


# --- Streams ---------------------------------------------------------------------------------

def stream_room_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room deliveries loaded as a stream; the final room table."""
    store = seeded_store(spark, tables_dir, "stream-rooms")
    stream = landing_stream.read_landing_stream(spark, table_path(tables_dir, "room_json"))
    for _ in range(2):
        landing_stream.run_load_stream(store, "room", stream, f"{store.root}/checkpoints/room")
    return store.table("room")


def stream_student_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student deliveries loaded as a stream after the room load; the final student table."""
    store = seeded_store(spark, tables_dir, "stream-students")
    loading.load_rooms(store, read_room_log(spark, tables_dir))
    stream = landing_stream.read_landing_stream(spark, table_path(tables_dir, "student_json"))
    for _ in range(2):
        landing_stream.run_load_stream(store, "student", stream, f"{store.root}/checkpoints/student")
    return store.table("student")


def streaming_room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room occupancy kept current while student deliveries stream in."""
    store = seeded_store(spark, tables_dir, "stream-occupancy")
    loading.load_rooms(store, read_room_log(spark, tables_dir))
    landing_stream.seed_occupancy(store)
    stream = landing_stream.read_landing_stream(spark, table_path(tables_dir, "student_json"))
    landing_stream.run_load_stream(
        store, "student", stream, f"{store.root}/checkpoints/occupancy",
        on_batch=lambda key: landing_stream.record_occupancy_delta(store, key),
    )
    return landing_stream.current_occupancy(store)
