"""Monitoring of the landing feeds: malformed, repeated, late and daily deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.fields import batch_date, is_alone, utc_day, whole_number, with_computed, with_fields, with_framed
from roster_engine.operators.elements import DELIVERY, ELEMENT, distinct_elements, with_object_flag
from roster_engine.session import written


def malformed_deliveries(log: DataFrame, source: str) -> DataFrame:
    """``source, file, landed_at, elements, bad_pos``: deliveries refused whole."""
    flagged = with_object_flag(distinct_elements(log))
    sizes = flagged.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(~F.col("is_object"), 1)).alias("broken"),
        F.min(F.when(~F.col("is_object"), F.col("pos"))).alias("bad_pos"),
    )
    return sizes.filter("broken > 0").select(
        F.lit(source).alias("source"), "file", "landed_at", "elements", "bad_pos"
    )


def redelivered_files(log: DataFrame, source: str) -> DataFrame:
    """``source, file, deliveries, first_landed, last_landed`` for files landing more than once."""
    return (
        log.select(*DELIVERY).distinct()
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter("deliveries > 1")
        .select(F.lit(source).alias("source"), "file", "deliveries", "first_landed", "last_landed")
    )


def late_deliveries(log: DataFrame, source: str, days: int = 1) -> DataFrame:
    """Deliveries whose UTC landing day is more than ``days`` after the path's batch date."""
    d = log.select(*DELIVERY).distinct().select(
        "file", "landed_at", batch_date(F.col("file")).alias("batch_date"), utc_day(F.col("landed_at")).alias("day")
    )
    return d.select(
        F.lit(source).alias("source"), "file", "landed_at", "batch_date",
        F.datediff("day", "batch_date").cast("int").alias("days_late"),
    ).filter(F.col("days_late") > days)


def daily_landing_counts(log: DataFrame, source: str, days: int = 1) -> DataFrame:
    """``source, day, deliveries, elements, late_files`` per UTC landing day."""
    per_delivery = (
        log.select(*ELEMENT).distinct()
        .groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("elements"))
    )
    return (
        per_delivery.select(
            "elements",
            utc_day(F.col("landed_at")).alias("day"),
            (F.datediff(utc_day(F.col("landed_at")), batch_date(F.col("file"))) > days).alias("late"),
        )
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("elements").alias("elements"),
            F.count(F.when(F.col("late"), 1)).alias("late_files"),
        )
        .select(F.lit(source).alias("source"), "day", "deliveries", "elements", "late_files")
    )


def delivery_summary(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per delivery: elements, loaded, skipped (known keys) and rejected."""
    sizes = log.select(*ELEMENT).distinct().groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("elements"))
    counts = outcomes.groupBy(*DELIVERY).agg(
        F.count(F.when(F.col("outcome") == "loaded", 1)).alias("loaded"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
    )
    return sizes.join(counts, DELIVERY, "left").select(
        "file", "landed_at", "elements",
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        (F.col("elements") - F.coalesce("loaded", F.lit(0)) - F.coalesce("rejected", F.lit(0))).alias("skipped"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def _whole_numbers(log: DataFrame, field: str) -> DataFrame:
    """The elements whose ``field`` is a whole number, with it as a column."""
    whole = with_framed(log).filter(is_alone(F.col("framed")))
    return with_computed(with_fields(whole, [field]), whole_number(field).alias(field)).filter(F.col(field).isNotNull())


def landed_ids_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, ids``: approximate distinct whole-number ids per UTC landing day (HyperLogLog++)."""
    ids = _whole_numbers(log, "id").select(utc_day(F.col("landed_at")).alias("day"), "id")
    return ids.groupBy("day").agg(F.approx_count_distinct("id", rsd).alias("ids"))


def heavy_rooms(log: DataFrame, share: float = 0.01) -> DataFrame:
    """``room, share``: rooms named by at least ``share`` of elements with a whole-number room.

    Counts are exact and partial-aggregated, and written once; the total is a scalar subquery over them.
    """
    counts = written(_whole_numbers(distinct_elements(log), "room").groupBy("room").agg(F.count(F.lit(1)).alias("n")), "room-counts")
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * share).select(
        F.col("room").cast("long").alias("room"), (F.col("n") / total).cast("double").alias("share")
    )


# Reference SQL (DuckDB, UTC) over views ``room_json`` and ``student_json``.
REDELIVERED_FILES_SQL = """
SELECT source, file, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM (SELECT 'room' AS source, file, landed_at FROM room_json
      UNION ALL SELECT 'student', file, landed_at FROM student_json) d
GROUP BY source, file HAVING count(DISTINCT landed_at) > 1
"""

LATE_DELIVERIES_SQL = """
SELECT source, file, landed_at, batch_date, CAST(date_diff('day', batch_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM (
    SELECT DISTINCT source, file, landed_at,
           CAST(regexp_extract(file, '/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) AS batch_date
    FROM (SELECT 'room' AS source, file, landed_at FROM room_json
          UNION ALL SELECT 'student', file, landed_at FROM student_json) u
) d
WHERE date_diff('day', batch_date, CAST(landed_at AS DATE)) > 1
"""
