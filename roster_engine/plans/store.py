"""The roster store: stored tables plus the load's staging area and ledger.

Layout under one root folder (a shared, durable location)::

    room/                       stored rooms (Parquet)
    student/                    stored students (Parquet)
    student.v<n>-<id>/          the whole table after a withdrawal; the latest complete one counts
    staging/<kind>/batch=<key>/ classified elements of one load batch
    ledger/<kind>/              one row per batch step: intent, staged, done, aborted
    withdrawn/<kind>/           files taken back; loads skip them
    keys/<table>/block=<n>/     optional: the stored ids by range, so that small loads read few of them

Stored tables are plain Parquet folders that loads only ever append to.
The store can also register them as catalog tables (``create_tables``).
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_engine.functions.fields import utc_day
from roster_engine.sources.tables import ROOM_SCHEMA, STUDENT_SCHEMA, read_table

SCHEMAS = {"room": ROOM_SCHEMA, "student": STUDENT_SCHEMA}

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _block(key: Column) -> Column:
    return F.shiftright(key, 20).cast("int")


def _version(path: str) -> int:
    found = re.search(r"\.v(\d+)-\w+$", path)
    return int(found[1]) if found else 1


@dataclass
class RosterStore:
    """``base``: a tables folder whose rows the store starts from; it is only read, never copied or changed."""

    spark: SparkSession
    root: str
    base: str | None = None

    # --- paths ---------------------------------------------------------------
    def table_path(self, kind: str) -> str:
        """The folder that loads append to: the table's latest version."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.root}/{kind}.v*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        names = [x.getPath().getParent().getName() for x in found or []]
        return f"{self.root}/{max(names, key=_version, default=kind)}"

    def next_table_path(self, kind: str) -> str:
        """A folder for the table's next version, which counts once a write to it is complete."""
        return f"{self.root}/{kind}.v{_version(self.table_path(kind)) + 1}-{uuid.uuid4().hex[:8]}"

    def staging_path(self, kind: str) -> str:
        return f"{self.root}/staging/{kind}"

    def batch_path(self, kind: str, batch: str) -> str:
        return f"{self.staging_path(kind)}/batch={batch}"

    def ledger_path(self, kind: str) -> str:
        return f"{self.root}/ledger/{kind}"

    # --- tables --------------------------------------------------------------
    def ensure_tables(self) -> None:
        """Create empty stored tables and ledgers where absent; never truncates."""
        for kind, schema in SCHEMAS.items():
            if not path_exists(self.spark, self.table_path(kind)):
                self.spark.createDataFrame([], schema).write.mode("append").parquet(self.table_path(kind))
            if not path_exists(self.spark, self.ledger_path(kind)):
                self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.ledger_path(kind))

    def seed(self, kind: str, rows: DataFrame) -> None:
        """Append existing rows (for example a snapshot of the stored table)."""
        self.ensure_tables()
        rows.select(*SCHEMAS[kind].fieldNames()).write.mode("append").parquet(self.table_path(kind))

    def table(self, kind: str) -> DataFrame:
        """The stored table, listed afresh on every call."""
        own = self.own_rows(kind)
        if self.base is None:
            return own
        given = read_table(self.spark, self.base, kind).select(*SCHEMAS[kind].fieldNames())
        return given.unionByName(own)

    def own_rows(self, kind: str) -> DataFrame:
        """The stored rows but those of ``base``."""
        return self.spark.read.schema(SCHEMAS[kind]).parquet(self.table_path(kind))

    # --- stored ids -----------------------------------------------------------------
    def keys_path(self, kind: str) -> str:
        return f"{self.root}/keys/{self.table_path(kind).rsplit('/', 1)[-1]}"

    def has_keys(self, kind: str) -> bool:
        return path_exists(self.spark, f"{self.keys_path(kind)}/_SUCCESS")

    def index_keys(self, kind: str) -> None:
        """Keep the stored ids by range from now on.  Worth its one pass over the table for stores that load little at a time."""
        self._add_keys(kind, self.table(kind).select("id"))

    def add_keys(self, kind: str, ids: DataFrame) -> None:
        """Adds new ids to the index, if there is one; those in it stay as they are."""
        if self.has_keys(kind):
            self._add_keys(kind, ids.join(self.stored_ids(kind, ids), "id", "left_anti"))

    def _add_keys(self, kind: str, ids: DataFrame) -> None:
        rows = ids.select("id", _block(F.col("id")).alias("block"))
        rows.repartition("block").sortWithinPartitions("block", "id").write.mode("append").partitionBy("block").parquet(self.keys_path(kind))

    def stored_ids(self, kind: str, among: DataFrame) -> DataFrame:
        """``id`` of stored rows: all whose id is in ``among``, and any others that come with them."""
        if not self.has_keys(kind):
            return self.table(kind).select("id")
        # Ids have 32 bits, so there are 4096 blocks at most.
        blocks = [r.block for r in among.select(_block(F.col("id")).alias("block")).distinct().collect()]
        keys = self.spark.read.schema("id long, block int").parquet(self.keys_path(kind))
        return keys.filter(F.col("block").isin(blocks)).select("id")

    # --- withdrawn files --------------------------------------------------------
    def withdrawn(self, kind: str) -> DataFrame:
        """``file``: the files taken back."""
        path = f"{self.root}/withdrawn/{kind}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.schema("file string").parquet(path)

    def record_withdrawn(self, kind: str, files: DataFrame) -> None:
        files.join(self.withdrawn(kind), "file", "left_anti").write.mode("append").parquet(f"{self.root}/withdrawn/{kind}")

    # --- ledger --------------------------------------------------------------
    def ledger(self, kind: str) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path(kind))

    def record(self, kind: str, batch: str, state: str, deliveries: DataFrame | None = None) -> None:
        if deliveries is None:
            rows = self.spark.range(1).select(
                F.lit(batch).alias("batch"),
                F.lit(state).alias("state"),
                F.lit(None).cast("string").alias("file"),
                F.lit(None).cast("timestamp").alias("landed_at"),
            )
        else:
            rows = deliveries.select(
                F.lit(batch).alias("batch"), F.lit(state).alias("state"), "file", "landed_at"
            )
        rows.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(
            self.ledger_path(kind)
        )

    def states_of(self, kind: str, batch: str) -> set[str]:
        """The recorded states of one batch: four at most."""
        rows = self.ledger(kind).filter(F.col("batch") == batch).select("state").distinct().collect()
        return {r.state for r in rows}

    def unfinished(self, kind: str) -> dict[str, set[str]]:
        """Batch key -> recorded states, for batches neither done nor aborted."""
        out: dict[str, set[str]] = {}
        led = self.ledger(kind)
        ended = led.filter(F.col("state").isin("done", "aborted")).select("batch")
        for r in led.join(ended, "batch", "left_anti").select("batch", "state").distinct().collect():
            out.setdefault(r.batch, set()).add(r.state)
        return out

    def claimed(self, kind: str, batch: str) -> DataFrame:
        """The deliveries of one batch."""
        intent = (F.col("batch") == batch) & (F.col("state") == "intent")
        return self.ledger(kind).filter(intent).select("file", "landed_at")

    def taken_deliveries(self, kind: str) -> DataFrame:
        """Deliveries claimed by a batch that was not aborted."""
        led = self.ledger(kind)
        aborted = led.filter(F.col("state") == "aborted").select("batch")
        return (
            led.filter(F.col("state") == "intent")
            .join(aborted, "batch", "left_anti")
            .select("file", "landed_at")
        )

    # --- staged outcomes ---------------------------------------------------------
    def outcomes(self, kind: str) -> DataFrame:
        """Classified elements of every staged batch that was not aborted, but for those of withdrawn files."""
        from roster_engine.plans.load import OUTCOME_SCHEMA

        schema = T.StructType(OUTCOME_SCHEMA.fields + [T.StructField("batch", T.StringType())])
        if not path_exists(self.spark, self.staging_path(kind)):
            return self.spark.createDataFrame([], schema)
        staged = self.spark.read.schema(schema).option("basePath", self.staging_path(kind)).parquet(
            self.staging_path(kind)
        )
        led = self.ledger(kind)
        good = led.filter(F.col("state") == "staged").select("batch").join(
            led.filter(F.col("state") == "aborted").select("batch"), "batch", "left_anti"
        ).distinct()
        return staged.join(good, "batch", "left_semi").join(self.withdrawn(kind), "file", "left_anti").select(schema.fieldNames())

    def waiting(self) -> DataFrame:
        """Outcomes of the student elements that wait for their room and whose id is not stored."""
        held = self.outcomes("student").filter(F.col("outcome") == "waiting")
        stored = self.table("student").select("id").join(held.select("id"), "id", "left_semi")
        return held.join(stored, "id", "left_anti")

    def room_days(self) -> DataFrame:
        """``id, since``: every stored room and the day when the load of its delivery added it, NULL if it was there before."""
        loaded = self.outcomes("room").filter(F.col("outcome") == "loaded").select("id", utc_day(F.col("landed_at")).alias("since"))
        return self.table("room").select("id").join(loaded, "id", "left")

    def quarantine(self, kind: str) -> DataFrame:
        """Every rejected element with the first rule it breaks."""
        return self.outcomes(kind).filter(F.col("outcome") == "rejected").select(
            "file", "landed_at", "pos", "rule", "record"
        )
