"""The whole roster run, from landing logs or from files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame

from roster_engine.functions.ages import DEFAULT_AS_OF
from roster_engine.plans import layout, load, reporting
from roster_engine.plans.store import RosterStore
from roster_engine.session import written
from roster_engine.sources.landing import read_json_array_files


def roster_run(store: RosterStore, room_log: DataFrame, student_log: DataFrame, fmt: str, out_dir: str,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Create tables, load rooms then students (with quarantine), lay out both
    tables, run the four reports and export them.  Safe to rerun: the
    loads claim nothing twice and the exports overwrite."""
    if fmt not in reporting.FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected 'json' or 'xml'")
    store.ensure_tables()
    load.load_rooms(store, room_log)
    load.load_students(store, student_log)
    tag = re.sub(r"\W", "_", store.root.rsplit("-", 1)[-1])
    rooms = layout.room_layout(store.table("room"), f"room_layout_{tag}", f"{store.root}/room_layout")
    students = layout.optimize_layout(store.table("student"), f"student_layout_{tag}", f"{store.root}/student_layout")
    return reporting.export_reports(rooms, students, fmt, out_dir, f"{store.root}/report_staging", as_of)


def run_from_files(store: RosterStore, rooms_path: str, students_path: str, fmt: str, out_dir: str, as_of=DEFAULT_AS_OF,
                   file: Column | None = None, landed_at: Column | None = None) -> DataFrame:
    """The whole run from folders of room and student JSON array files.

    Files load in order of landing time, then name; ``file`` and ``landed_at``
    may tell these, as in ``read_json_array_files``.  New files may join the
    folders between runs, and a run without new files changes nothing.
    """
    # A load reads its log several times, and taking the arrays apart is most of the work.
    rooms, students = (written(read_json_array_files(store.spark, path, file, landed_at), "landed") for path in (rooms_path, students_path))
    return roster_run(store, rooms, students, fmt, out_dir, as_of)
