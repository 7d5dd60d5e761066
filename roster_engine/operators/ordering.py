"""Distributed row numbering and running totals.

A global ``row_number()`` or running sum without a partition key moves every
row into one task.  These helpers range-partition the rows instead, number
(or sum) them within each partition, and add the totals of earlier
partitions: the per-partition totals are one row per partition, a size bound
that does not grow with the data, so they are safely broadcast.

The partitioned rows are written once and read back for both uses.  Spark
chooses range bounds from a sample, so partitioning twice could give totals
that belong to other partitions than the rows they are added to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.session import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row in ``order`` (which must be total)."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    return number_as_sorted(df.repartitionByRange(n, *order).sortWithinPartitions(*order), name)


def number_as_sorted(df: DataFrame, name: str = "position") -> DataFrame:
    """Adds ``name``: 1-based position of each row in the order that ``df`` was sorted in."""
    tagged = written(df.withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_mid", "_part", "_local", "_offset")
    )


def running_total(df: DataFrame, order: list[Column | str], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows up to and including this one in ``order``."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = written(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    sizes = ranged.groupBy("_part").agg(F.sum(value).alias("_s"))
    offsets = sizes.select(
        "_part", (F.sum("_s").over(Window.orderBy("_part")) - F.col("_s")).alias("_offset")
    )
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, F.col("_offset") + F.sum(value).over(local))
        .drop("_part", "_offset")
    )
