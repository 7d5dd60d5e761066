"""The roster load: constrained, first-arrival-wins, exactly-once.

A load takes a landing log, claims the deliveries not yet taken and applies
them in batches.  Each batch goes through four recorded steps:

1. ``intent``  -- the batch's deliveries are written to the ledger;
2. ``staged``  -- its elements are classified against the stored table as it
   stands (loaded / rejected with rule) and written to the staging area;
3. append      -- staged loaded rows whose id is not yet stored are appended;
4. ``done``.

A stopped or failed load resumes unfinished batches from their recorded
step: staged outcomes are never recomputed, and the append skips ids already
present, so no element is applied twice and no quarantine row repeats.
Loading the same deliveries again finds nothing to claim.  Staging also cuts
the lineage, so the classification and the write see the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_engine.functions.fields import utc_day
from roster_engine.operators.arrival import resolve_rooms, resolve_students, resolve_waiting
from roster_engine.operators.elements import DELIVERY, parse_elements
from roster_engine.plans.store import SCHEMAS, RosterStore
from roster_engine.session import new_run_dir, written

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("pos", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("birthday", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("room", T.LongType()),
        T.StructField("sex", T.StringType()),
    ]
)


class LoadStopped(RuntimeError):
    """Raised when a load is asked to stop after a number of batches."""


class LoadRejected(ValueError):
    """Raised by a strict load when any element or delivery breaks a rule."""


def parse_once(log: DataFrame, kind: str) -> DataFrame:
    """Parsed elements, computed once and written (the resolution reads
    them from several branches; without this each branch would re-parse).
    Copies of an element stay, as its outcome is the same and comes once."""
    return written(parse_elements(log, kind, True), "parsed")


def classify(store: RosterStore, kind: str, log: DataFrame, hold: bool = False) -> DataFrame:
    """Outcomes of the log's elements against the store as it stands now."""
    return classify_parsed(store, kind, parse_once(log, kind), hold)


def classify_parsed(store: RosterStore, kind: str, parsed: DataFrame, hold: bool = False) -> DataFrame:
    """Outcomes of elements parsed before."""
    offered = parsed.select("id")
    if hold:
        offered = offered.union(store.waiting().select("id"))
    stored_ids = store.stored_ids(kind, offered)
    if kind == "room":
        return resolve_rooms(parsed, stored_ids)
    if hold:
        return resolve_waiting(parsed, store.waiting(), stored_ids, store.room_days())
    return resolve_students(parsed, stored_ids, store.table("room").select("id"))


def _run_batch(store, kind, log, batch, deliveries, states, validate, hold=False, parsed=None) -> None:
    if "intent" not in states:
        store.record(kind, batch, "intent", deliveries)
        deliveries = store.claimed(kind, batch)  # to find them in the log again would take another pass
    if "staged" not in states:
        if parsed is None:
            parsed = parse_once(log.join(deliveries, DELIVERY, "left_semi"), kind)
        outcomes = classify_parsed(store, kind, parsed, hold).select(*OUTCOME_SCHEMA.fieldNames())
        outcomes.write.mode("overwrite").parquet(store.batch_path(kind, batch))
        store.record(kind, batch, "staged")
    staged = store.spark.read.schema(OUTCOME_SCHEMA).parquet(store.batch_path(kind, batch))
    if validate is not None:
        try:
            validate(staged)
        except LoadRejected:
            store.record(kind, batch, "aborted")
            raise
    columns = SCHEMAS[kind].fieldNames()
    new_rows = staged.filter(F.col("outcome") == "loaded").select(*columns)
    present = store.stored_ids(kind, new_rows).select(F.col("id").alias("present_id"))
    new_rows.join(present, new_rows.id == present.present_id, "left_anti").write.mode("append").parquet(
        store.table_path(kind)
    )
    store.add_keys(kind, new_rows)
    store.record(kind, batch, "done")


def _reject_any(staged: DataFrame) -> None:
    first = (
        staged.filter(F.col("outcome") == "rejected")
        .orderBy("landed_at", "file", "pos")
        .select("rule", "file", "pos")
        .limit(1)
        .collect()
    )
    if first:
        r = first[0]
        raise LoadRejected(f"rule {r.rule} broken by element {r.pos} of {r.file}; nothing was written")


def _parsed_by_day(log: DataFrame, kind: str, days: list) -> dict:
    """The parsed elements that landed on each of the days, written in one pass, so that a day's batch reads no other day."""
    spark, path = log.sparkSession, new_run_dir(log.sparkSession, "days")
    day = utc_day(F.col("landed_at"))
    parsed = parse_elements(log.filter(day.isin(days)), kind, True)
    parsed.withColumn("day", day).repartition("day", "file").write.partitionBy("day").parquet(path)
    return {d: spark.read.schema(parsed.schema).parquet(f"{path}/day={d.isoformat()}") for d in days}


def _any_awake(store: RosterStore) -> bool:
    rooms = store.table("room").select(F.col("id").alias("room"))
    return not store.waiting().join(rooms, "room", "left_semi").isEmpty()


def load(
    store: RosterStore,
    kind: str,
    log: DataFrame,
    batches: str = "all",
    stop_after: int | None = None,
    strict: bool = False,
    batch_prefix: str | None = None,
    hold: bool = False,
) -> int:
    """Apply every delivery of ``log`` not yet taken; return the number of batches run.

    ``batches``: ``"all"`` applies pending deliveries as one batch (the
    efficient default); ``"day"`` applies them one UTC landing day at a time,
    in order, so that a long backfill commits progressively.  ``stop_after``
    stops (raising ``LoadStopped``) once that many batches are done.
    ``strict`` validates each staged batch and raises ``LoadRejected``
    before anything is appended if any element is rejected.  ``hold`` keeps
    students of unknown rooms waiting instead of rejecting them, and loads
    those whose room has come since; the store's other student loads should do
    the same.
    """
    store.ensure_tables()
    validate = _reject_any if strict else None
    prefix = batch_prefix or uuid.uuid4().hex[:10]
    done = 0

    def step(batch, deliveries, states, parsed=None):
        nonlocal done
        if stop_after is not None and done >= stop_after:
            raise LoadStopped(f"stopped after {done} batches")
        _run_batch(store, kind, log, batch, deliveries, states, validate, hold, parsed)
        done += 1

    # Resume batches a previous run left unfinished.
    for batch, states in sorted(store.unfinished(kind).items()):
        step(batch, store.claimed(kind, batch), states)

    pending = log.select(*DELIVERY).distinct().join(store.taken_deliveries(kind), DELIVERY, "left_anti")
    pending = pending.join(store.withdrawn(kind), "file", "left_anti")
    if batches == "all":
        if not pending.isEmpty() or (hold and _any_awake(store)):
            step(f"{prefix}-all", pending, set())
    elif batches == "day":
        days = [r.day for r in pending.select(utc_day(F.col("landed_at")).alias("day")).distinct().orderBy("day").collect()]
        now = days if stop_after is None else days[: max(stop_after - done, 0)]
        parsed = _parsed_by_day(log.join(pending, DELIVERY, "left_semi"), kind, now) if now else {}
        for day in now:
            step(f"{prefix}-{day.isoformat()}", parsed[day].select(*DELIVERY).distinct(), set(), parsed[day])
        if len(now) < len(days):
            raise LoadStopped(f"stopped after {done} batches")
    else:
        raise ValueError(f"unknown batch plan {batches!r}")
    return done


def load_rooms(store: RosterStore, room_log: DataFrame, **options) -> DataFrame:
    """Load room deliveries; returns the stored room table."""
    load(store, "room", room_log, **options)
    return store.table("room")


def load_students(store: RosterStore, student_log: DataFrame, **options) -> DataFrame:
    """Load student deliveries (after rooms); returns the stored student table."""
    load(store, "student", student_log, **options)
    return store.table("student")


def load_days(store: RosterStore, room_log: DataFrame, student_log: DataFrame, through=None) -> None:
    """Load all deliveries that landed up to the UTC day ``through`` and were not taken yet, rooms first.

    Students whose room is unknown wait, and a later call loads them once it is
    there.  Calls may come daily or, as in a backfill, after many days at once:
    the result is the same.  Repeating a call adds nothing.
    """
    def landed(log: DataFrame) -> DataFrame:
        return log if through is None else log.filter(utc_day(F.col("landed_at")) <= F.lit(through))

    load(store, "room", landed(room_log))
    load(store, "student", landed(student_log), hold=True)


def days_loaded(store: RosterStore) -> DataFrame:
    """Every student that ``load_days`` added, with ``landed_day`` and ``loaded_day``, which is later if it waited."""
    loaded = store.outcomes("student").filter(F.col("outcome") == "loaded").withColumn("landed_day", utc_day(F.col("landed_at")))
    rooms = store.room_days().select(F.col("id").alias("room"), "since")
    return loaded.join(rooms, "room").select(
        "id", "birthday", "name", "room", "sex", "landed_day", F.greatest("landed_day", "since").alias("loaded_day")
    )


def load_students_strict(store: RosterStore, student_log: DataFrame) -> DataFrame:
    """All-or-nothing student load: raises ``LoadRejected`` and writes nothing if
    any element breaks a rule."""
    load(store, "student", student_log, strict=True)
    return store.table("student")


def apply_batch(store: RosterStore, kind: str, rows: DataFrame, batch: str) -> bool:
    """Apply one externally numbered batch of landing rows (a streaming micro-batch).

    Replaying the same ``batch`` key resumes it from its recorded step, so a
    micro-batch retried after a failure takes effect once.  Deliveries taken
    by earlier batches are left out.  Returns whether the batch has staged
    elements, which it lacks if all its deliveries were taken before.
    """
    store.ensure_tables()
    states = store.states_of(kind, batch)
    if "done" in states or "aborted" in states:
        return "staged" in states
    if "intent" in states:
        deliveries = store.claimed(kind, batch)
    else:
        deliveries = rows.select(*DELIVERY).distinct().join(store.taken_deliveries(kind), DELIVERY, "left_anti")
        deliveries = deliveries.join(store.withdrawn(kind), "file", "left_anti")
        if deliveries.isEmpty():
            return False
    _run_batch(store, kind, rows, batch, deliveries, states, None)
    return True
