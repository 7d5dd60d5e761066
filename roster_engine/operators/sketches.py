"""Approximate summaries: quantiles of room sizes and median ages per room.

Both use Spark's mergeable quantile sketch (``percentile_approx``), which is
partially aggregated per task and merged, so a room holding a third of all
students is summarised without gathering its rows.  With accuracy ``a`` the
rank error is at most ``n / a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.ages import DEFAULT_AS_OF, age_units, midnight, units_to_years
from roster_engine.operators.reports import room_counts

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def room_size_quantiles(rooms: DataFrame, students: DataFrame, qs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``q, value``: approximate quantiles of occupancy over all rooms (empty ones count 0)."""
    counts = room_counts(students)
    sizes = rooms.join(counts, rooms.id == counts.room, "left").select(F.coalesce("count", F.lit(0)).alias("size"))
    sketch = sizes.agg(F.percentile_approx("size", list(qs), accuracy).alias("v"))
    return sketch.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("long").alias("value"))


def median_age_per_room(students: DataFrame, as_of=DEFAULT_AS_OF, accuracy: int = 10000) -> DataFrame:
    """``room, median_age``: approximate median fractional age of each occupied room."""
    units = age_units(midnight(as_of), F.col("birthday"))
    return (
        students.select("room", units.alias("units"))
        .groupBy("room")
        .agg(F.percentile_approx("units", 0.5, accuracy).alias("m"))
        .select("room", units_to_years(F.col("m")).alias("median_age"))
    )
