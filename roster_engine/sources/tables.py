"""Reading the roster tables from a folder of Parquet tables.

A tables folder holds one Parquet table per name (``room.parquet``,
``student.parquet``, ``room_json.parquet``, ``student_json.parquet``).
Reads are lazy and column-pruned: a report that needs two columns scans two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOM_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("birthday", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("room", T.LongType()),
        T.StructField("sex", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("pos", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "room").select("id", "name")


def read_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student").select("birthday", "id", "name", "room", "sex")


def read_room_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "room_json").select("file", "landed_at", "pos", "record")


def read_student_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_json").select("file", "landed_at", "pos", "record")
