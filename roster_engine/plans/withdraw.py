"""Taking faulty student files back out of a loaded store.

A load never updates a student, so a corrected file alone changes nothing.  A
withdrawal makes the student table what it would be had the files never landed.
Only the ids that they won are resolved again, among the other deliveries taken
so far.  The table then gets a new version, and later loads skip the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.operators.arrival import resolve_students
from roster_engine.operators.elements import DELIVERY, ELEMENT
from roster_engine.plans.load import OUTCOME_SCHEMA, parse_once
from roster_engine.plans.store import SCHEMAS, RosterStore

VALUES = ("birthday", "name", "room", "sex")
CHANGES = "id long, change string, birthday timestamp_ntz, name string, room long, sex string"


def withdraw_student_files(store: RosterStore, log: DataFrame, files: list[str]) -> DataFrame:
    """Withdraw every delivery of ``files``; returns ``id, change`` and the new values of each student that changes.

    ``change`` is ``removed`` or ``replaced``.  ``log`` is the landing log that
    the store was loaded from.  Rows that no load added stay.  A file withdrawn
    before, or one that never landed, changes nothing, and a withdrawal that was
    stopped may be repeated.
    """
    spark = store.spark
    named = spark.createDataFrame([(f,) for f in sorted(set(files))], "file string")
    lost = store.outcomes("student").filter(F.col("outcome") == "loaded").join(named, "file", "left_semi").select("id").distinct()
    if lost.isEmpty():
        store.record_withdrawn("student", named)
        return spark.createDataFrame([], CHANGES)

    batch = "withdraw-" + hashlib.sha256("\n".join(sorted(set(files))).encode()).hexdigest()[:12]
    gone = store.withdrawn("student").unionByName(named)
    rest = log.join(store.taken_deliveries("student"), DELIVERY, "left_semi").join(gone, "file", "left_anti")
    parsed = parse_once(rest, "student").join(lost, "id", "left_semi")
    again = resolve_students(parsed, store.table("student").select("id").limit(0), store.table("room").select("id"))
    # Elements rejected before are on record already.
    known = store.outcomes("student").filter(F.col("outcome") == "rejected").select(*ELEMENT)
    rejected = again.filter(F.col("outcome") == "rejected").join(known, ELEMENT, "left_anti")
    outcomes = again.filter(F.col("outcome") == "loaded").unionByName(rejected)
    outcomes.select(*OUTCOME_SCHEMA.fieldNames()).write.mode("overwrite").parquet(store.batch_path("student", batch))
    won = spark.read.schema(OUTCOME_SCHEMA).parquet(store.batch_path("student", batch)).filter(F.col("outcome") == "loaded")

    own = store.own_rows("student")
    old = own.join(lost, "id", "left_semi").select("id", F.struct(*VALUES).alias("old"))
    both = old.join(won.select("id", F.struct(*VALUES).alias("new")), "id", "left").filter(~F.col("old").eqNullSafe(F.col("new")))
    changed = both.select("id", F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("change"), "new.*")
    path = f"{store.root}/withdrawals/{batch}"
    changed.write.mode("append").parquet(path)
    changes = spark.read.schema(CHANGES).parquet(path)
    columns = SCHEMAS["student"].fieldNames()
    kept = own.join(changes, "id", "left_anti").select(*columns)
    replaced = changes.filter(F.col("change") == "replaced").select(*columns)
    had_keys = store.has_keys("student")
    kept.unionByName(replaced).write.parquet(store.next_table_path("student"))
    if had_keys:
        store.index_keys("student")

    store.record("student", batch, "staged")
    store.record("student", batch, "done")
    store.record_withdrawn("student", named)
    return changes
