"""Catalog tables and the access layout of the stored student table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.operators.ordering import number_rows

ROOM_DDL = "id BIGINT, name STRING"
STUDENT_DDL = "birthday TIMESTAMP_NTZ, id BIGINT, name STRING, room BIGINT, sex STRING"


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the room and student tables where absent.

    Tables are external Parquet tables at ``location/room`` and
    ``location/student``; existing tables and rows are left untouched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.room ({ROOM_DDL}) USING parquet LOCATION '{location}/room'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.student ({STUDENT_DDL}) USING parquet LOCATION '{location}/student'"
    )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, position, column_name, data_type`` of the room and student tables."""
    parts = []
    for table in ("room", "student"):
        cols = spark.sql(f"DESCRIBE TABLE {database}.{table}").filter(~F.col("col_name").startswith("#"))
        cols = cols.filter(F.col("col_name") != "").withColumn("_seq", F.monotonically_increasing_id())
        parts.append(
            number_rows(cols, ["_seq"], "position", partitions=1).select(
                F.lit(table).alias("table_name"), F.col("position").cast("int").alias("position"),
                F.col("col_name").alias("column_name"), "data_type",
            )
        )
    return parts[0].unionByName(parts[1])


def bucketed(df: DataFrame, table: str, path: str, *order: str, buckets: int | None = None) -> DataFrame:
    """Rewrite rows as a catalog table in buckets by the first column of ``order``, sorted by all of them.

    Aggregates by that column, and joins with a table of equally many buckets,
    need no shuffle.  A bucket takes several files where one value has very many
    rows, so no task writes them all.  Values stay as they are.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.hint("rebalance", buckets, order[0])
    rows.write.mode("overwrite").bucketBy(buckets, order[0]).sortBy(*order).option("path", path).saveAsTable(table)
    return spark.table(table).select(*df.columns)


def optimize_layout(students: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Rewrite students as a catalog table laid out for access by room, birthday and sex."""
    return bucketed(students.select("birthday", "id", "name", "room", "sex"), table, path, "room", "birthday", "sex", buckets=buckets)


def room_layout(rooms: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Rewrite rooms as a catalog table that joins students of ``optimize_layout`` without a shuffle."""
    return bucketed(rooms.select("id", "name"), table, path, "id", buckets=buckets)
