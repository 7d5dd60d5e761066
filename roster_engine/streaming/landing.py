"""Streaming loads of landing logs.

A landing log arrives as Parquet files in a folder; each new file is read as
part of a micro-batch with the declared landing schema.  Every micro-batch
goes through the same recorded batch step as a batch load
(``plans.load.apply_batch``), keyed by the stream's batch id: Spark replays
an unfinished micro-batch with the same id and data after a restart, and the
recorded step makes the replay take effect once.  Files must land in landing
order and hold whole deliveries, as a landing system writes them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roster_engine.functions.fields import batch_date, utc_day
from roster_engine.operators.elements import DELIVERY, ELEMENT
from roster_engine.plans.load import OUTCOME_SCHEMA, apply_batch
from roster_engine.plans.store import RosterStore
from roster_engine.sources.tables import LANDING_SCHEMA


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing-log rows, oldest file first; ``path`` is a folder of Parquet files or a single one."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern matches a single file too, which a plain stream path must not be.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _tag(checkpoint: str) -> str:
    return "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:8]


def start_load_stream(store: RosterStore, kind: str, stream: DataFrame, checkpoint: str,
                      available_now: bool = True, on_batch=None) -> StreamingQuery:
    """Load each micro-batch of ``stream`` into the store's ``kind`` table."""
    tag = _tag(checkpoint)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        key = f"{tag}-{batch_id:010d}"
        if apply_batch(store, kind, batch_df, key) and on_batch is not None:
            on_batch(key)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_load_stream(store: RosterStore, kind: str, stream: DataFrame, checkpoint: str, on_batch=None) -> None:
    """Process everything available now and stop (one run; rerun to resume)."""
    query = start_load_stream(store, kind, stream, checkpoint, available_now=True, on_batch=on_batch)
    query.awaitTermination()


# --- Occupancy kept current per micro-batch --------------------------------------

def occupancy_deltas_path(store: RosterStore) -> str:
    return f"{store.root}/occupancy_deltas"


def seed_occupancy(store: RosterStore) -> None:
    """Counts of the stored students, as the starting point of the stream."""
    base = store.table("student").groupBy("room").agg(F.count(F.lit(1)).alias("count"))
    base.write.mode("overwrite").parquet(f"{occupancy_deltas_path(store)}/batch=base")


def record_occupancy_delta(store: RosterStore, batch: str) -> None:
    """Rows loaded by one batch, counted per room (rewritten whole on replay)."""
    staged = store.spark.read.schema(OUTCOME_SCHEMA).parquet(store.batch_path("student", batch))
    added = staged.filter(F.col("outcome") == "loaded").groupBy("room").agg(F.count(F.lit(1)).alias("count"))
    added.write.mode("overwrite").parquet(f"{occupancy_deltas_path(store)}/batch={batch}")


def current_occupancy(store: RosterStore) -> DataFrame:
    """``id, name, count``: occupancy of every stored room from the recorded deltas."""
    deltas = store.spark.read.parquet(occupancy_deltas_path(store))
    totals = deltas.groupBy("room").agg(F.sum("count").alias("count"))
    rooms = store.table("room")
    return (
        rooms.join(totals, rooms.id == totals.room, "left")
        .select(rooms.id, rooms.name, F.coalesce(totals["count"], F.lit(0)).cast("long").alias("count"))
        .orderBy("id")
    )


# --- Daily landing counts -------------------------------------------------------

def start_daily_counts(stream: DataFrame, source: str, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per micro-batch, count new distinct elements per delivery into ``out_path``.

    Distinct elements are kept in streaming state without a watermark, so a
    copy listed again however late is still recognised and every row counts.
    """
    unique = stream.dropDuplicates(ELEMENT)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        per_delivery = batch_df.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("elements"))
        per_delivery.withColumn("source", F.lit(source)).write.mode("overwrite").parquet(
            f"{out_path}/source={source}/batch={batch_id:010d}"
        )

    return (
        unique.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def daily_counts_table(spark: SparkSession, out_path: str, late_days: int = 1) -> DataFrame:
    """``source, day, deliveries, elements, late_files`` from the recorded counts."""
    rows = spark.read.parquet(out_path)
    per_delivery = rows.groupBy("source", *DELIVERY).agg(F.sum("elements").alias("elements"))
    return (
        per_delivery.select(
            "source", "elements",
            utc_day(F.col("landed_at")).alias("day"),
            (F.datediff(utc_day(F.col("landed_at")), batch_date(F.col("file"))) > late_days).alias("late"),
        )
        .groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("elements").alias("elements"),
            F.count(F.when(F.col("late"), 1)).alias("late_files"),
        )
    )
