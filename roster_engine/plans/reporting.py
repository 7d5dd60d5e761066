"""The reporting entry point: run the four room reports and export them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.ages import DEFAULT_AS_OF
from roster_engine.operators import reports
from roster_engine.plans import export

FORMATS = ("json", "xml")


def report_batch(rooms: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF):
    """The four reports in order, each with the order its rows are written in."""
    return [
        (1, reports.room_occupancy(rooms, students), [F.col("id")]),
        (2, reports.youngest_rooms(rooms, students, as_of), [F.asc_nulls_last("average_age"), F.col("id")]),
        (3, reports.widest_age_gap_rooms(rooms, students, as_of), [F.desc("age_difference"), F.col("id")]),
        (4, reports.mixed_sex_rooms(rooms, students), [F.col("id")]),
    ]


def stage_reports(batch, staging_path: str, row_tag: str = "row") -> DataFrame:
    """Number every report's rows, render them as JSON and XML, and stage them once."""
    parts = []
    for n, df, order in batch:
        rows = export.positioned(df, order)
        measure = F.col(df.columns[2]) if len(df.columns) > 2 else F.lit(None)
        parts.append(
            rows.select(
                F.lit(n).alias("report"), "position", "id", "name", measure.cast("decimal(12,2)").alias("measure"),
                export.json_row(df).alias("row"), export.xml_row(df, row_tag).alias("xml"),
            )
        )
    staged = parts[0]
    for p in parts[1:]:
        staged = staged.unionByName(p)
    staged.write.mode("overwrite").parquet(staging_path)
    return staged.sparkSession.read.parquet(staging_path)


def export_reports(
    rooms: DataFrame, students: DataFrame, fmt: str, out_dir: str, staging_path: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Write report N to ``out_dir/output_N.<fmt>``, in place of an earlier one.

    Returns ``report, position, id, name, measure`` (the report's number, if it
    has one) and ``row`` (the row as JSON).
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected 'json' or 'xml'")
    staged = stage_reports(report_batch(rooms, students, as_of), staging_path)
    for n in range(1, 5):
        rows = staged.filter(F.col("report") == n)
        target = f"{out_dir.rstrip('/')}/output_{n}.{fmt}"
        if fmt == "json":
            export.write_json_document(rows.select("position", F.col("row").alias("json")), target)
        else:
            export.write_xml_document(rows.select("position", "xml"), target)
    return staged.select(F.col("report").cast("int").alias("report"), "position", "id", "name", "measure", "row")


def export_xml_combined(rooms: DataFrame, students: DataFrame, path: str, staging_path: str, as_of=DEFAULT_AS_OF):
    """All four reports in one document ``Results/Query_N/Row``; returns the columns per query."""
    batch = report_batch(rooms, students, as_of)
    staged = stage_reports(batch, staging_path, row_tag="Row")
    lines = export.combined_xml_lines(staged.select(F.col("report").alias("query"), "position", "xml"), len(batch))
    export.write_combined_lines(lines, path)
    return {n: df.columns for n, df, _ in batch}
