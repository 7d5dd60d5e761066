"""Copy roster tables to and from a relational database over JDBC.

Writes go out in parallel, one connection per partition; reads are split
into ranges of a numeric key so that every executor reads one slice.  The
database itself is outside this library: pass its JDBC URL and driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write ``df`` into ``table`` (batched inserts from every partition)."""
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def read_table_in_ranges(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column`` between ``lower`` and ``upper``.

    Rows outside the bounds still arrive (the first and last ranges are
    open-ended), so the result is the whole table whatever the bounds.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )
