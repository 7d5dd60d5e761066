"""First-arrival resolution: which valid elements load, which are skipped,
and which are refused for an unknown room.

Elements are ordered by ``(landed_at, file, pos)``.  For a valid element:

* its id is already stored            -> skipped (the stored row wins);
* an earlier element loaded its id    -> skipped (the first arrival wins);
* otherwise, its room is unknown      -> rejected, rule ``foreign_key``;
* otherwise                           -> loaded.

So, per new id, the earliest element *with a known room* loads; the
elements before it are foreign-key rejections and those after it are
skipped.  The winner is found with ``min(struct(order, values))`` per id --
a partial aggregation, so an id (or room) repeated across a third of all
elements is combined map-side rather than collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.fields import utc_day
from roster_engine.operators.elements import ELEMENT

ORDER = ["landed_at", "file", "pos"]

OUTCOME_COLUMNS = [
    "file", "landed_at", "pos", "outcome", "rule", "record",
    "birthday", "id", "name", "room", "sex",
]


def order_key():
    return F.struct(*[F.col(c) for c in ORDER])


def _rejected_by_rules(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rule").isNotNull()).dropDuplicates(ELEMENT).select(
        *ELEMENT,
        F.lit("rejected").alias("outcome"),
        "rule",
        "record",
        F.lit(None).cast("timestamp_ntz").alias("birthday"),
        F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("long").alias("room"),
        F.lit(None).cast("string").alias("sex"),
    )


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rule").isNull())


def resolve_rooms(parsed: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Outcomes of room elements: loaded rows and rejected ones (skips omitted)."""
    stored = stored_ids.select(F.col("id").alias("stored_id"))
    valid = _valid(parsed).select(*ORDER, "id", F.col("name_cut").alias("name"))
    new = valid.join(stored, valid.id == stored.stored_id, "left_anti")
    first = new.groupBy("id").agg(F.min(F.struct(*ORDER, "name")).alias("w"))
    loaded = first.select(
        "w.file", "w.landed_at", "w.pos",
        F.lit("loaded").alias("outcome"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("record"),
        F.lit(None).cast("timestamp_ntz").alias("birthday"),
        "id", "w.name",
        F.lit(None).cast("long").alias("room"),
        F.lit(None).cast("string").alias("sex"),
    )
    return _rejected_by_rules(parsed).unionByName(loaded)


def resolve_students(parsed: DataFrame, stored_ids: DataFrame, known_rooms: DataFrame) -> DataFrame:
    """Outcomes of student elements: loaded rows, rule and foreign-key rejections.

    ``stored_ids`` has column ``id`` (students already stored); ``known_rooms``
    has column ``id`` (rooms stored after the room load).  Skipped elements
    are omitted: per delivery, skipped = elements - loaded - rejected.
    """
    stored = stored_ids.select(F.col("id").alias("stored_id"))
    rooms = known_rooms.select(F.col("id").alias("known_room"), F.lit(True).alias("room_known")).distinct()
    valid = _valid(parsed).select(
        *ORDER, "record", "birthday", "id", F.col("name_cut").alias("name"), "room", F.col("sex_cut").alias("sex")
    )
    new = valid.join(stored, valid.id == stored.stored_id, "left_anti")
    flagged = new.join(rooms, new.room == rooms.known_room, "left").withColumn(
        "room_known", F.coalesce(F.col("room_known"), F.lit(False))
    )
    winners = (
        flagged.filter("room_known")
        .groupBy("id")
        .agg(F.min(F.struct(*ORDER, "birthday", "name", "room", "sex")).alias("w"))
    )
    loaded = winners.select(
        "w.file", "w.landed_at", "w.pos",
        F.lit("loaded").alias("outcome"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("record"),
        "w.birthday", "id", "w.name", "w.room", "w.sex",
    )
    first_keys = winners.select(F.col("id").alias("w_id"), F.struct("w.landed_at", "w.file", "w.pos").alias("first"))
    orphans = flagged.filter(~F.col("room_known"))
    fk = orphans.join(first_keys, orphans.id == first_keys.w_id, "left").filter(
        F.col("first").isNull() | (order_key() < F.col("first"))
    )
    fk_rows = fk.dropDuplicates(ELEMENT).select(
        *ELEMENT,
        F.lit("rejected").alias("outcome"),
        F.lit("foreign_key").alias("rule"),
        "record", "birthday", "id", "name", "room", "sex",
    )
    return _rejected_by_rules(parsed).unionByName(loaded).unionByName(fk_rows)


def resolve_waiting(parsed: DataFrame, waiting: DataFrame, stored_ids: DataFrame, rooms: DataFrame) -> DataFrame:
    """Outcomes of student elements if those of an unknown room wait for it.

    ``waiting`` has elements held back by earlier batches, with the columns of
    the outcomes.  ``rooms`` has ``id`` and ``since``, the day its room was
    loaded, NULL if it was there before.  An element counts from the day when
    both it and its room are there.  Of an id's elements, the earliest by that day
    and then by arrival loads, so a batch may span many days.  New elements
    of rooms still unknown get the outcome ``waiting``.
    """
    values = [*ORDER, "record", "birthday", "id", "name", "room", "sex"]
    valid = _valid(parsed).withColumns({"name": F.col("name_cut"), "sex": F.col("sex_cut")}).select(*values, F.lit(True).alias("fresh"))
    offered = valid.unionByName(waiting.select(*values, F.lit(False).alias("fresh")))
    known = rooms.select(F.col("id").alias("known_room"), "since")
    new = offered.join(stored_ids.select(F.col("id").alias("stored_id")), F.col("id") == F.col("stored_id"), "left_anti")
    flagged = new.join(known, new.room == known.known_room, "left")
    day = F.greatest(utc_day(F.col("landed_at")), F.col("since")).alias("day")
    winner = F.min(F.struct(day, *ORDER, "birthday", "name", "room", "sex")).alias("w")
    won = flagged.filter("known_room IS NOT NULL").groupBy("id").agg(winner)
    loaded = won.select(
        "w.file", "w.landed_at", "w.pos", F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("record"), "w.birthday", "id", "w.name", "w.room", "w.sex",
    )
    held = flagged.filter("known_room IS NULL AND fresh").dropDuplicates(ELEMENT).select(
        *ELEMENT, F.lit("waiting").alias("outcome"), F.lit(None).cast("string").alias("rule"), "record", "birthday", "id", "name", "room", "sex",
    )
    return _rejected_by_rules(parsed).unionByName(loaded).unionByName(held)


def first_valid_per_id(parsed: DataFrame) -> DataFrame:
    """Per id, the earliest valid student element (stored rows and rooms ignored)."""
    valid = _valid(parsed)
    w = valid.groupBy("id").agg(
        F.min(
            F.struct(*ORDER, "birthday", F.col("name_cut").alias("name"), "room", F.col("sex_cut").alias("sex"))
        ).alias("w")
    )
    return w.select("id", "w.birthday", "w.name", "w.room", "w.sex", "w.file", "w.pos")
