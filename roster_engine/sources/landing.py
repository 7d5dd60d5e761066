"""Landing logs from JSON array files.

A landed file is one JSON array; a load needs it as a landing log
``(file, landed_at, pos, record)``: one row per element, its text as given.
An array can't be split before it is read, so one task reads a file, and its
elements go on in batches.  A file that is cut off, or isn't an array, gets a
last empty element.  No element may be empty, so its delivery is refused whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.functions.json_text import array_elements

ELEMENTS_PER_BATCH = 10_000


def _elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            name, landed, text = (batch.column(c)[at] for c in ("file", "landed_at", "value"))
            for rows in batched(enumerate(array_elements(text.as_py())), ELEMENTS_PER_BATCH):
                pos, records = zip(*rows)
                columns = [pa.repeat(name, len(rows)), pa.repeat(landed, len(rows)), pa.array(pos, pa.int64()), pa.array(records, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "landed_at", "pos", "record"])


def read_json_array_files(spark: SparkSession, path: str, file: Column | None = None, landed_at: Column | None = None) -> DataFrame:
    """The landing log of every JSON array file under ``path``.

    A file goes by its path and its time of modification.  Where folders tell
    more, as in ``landed_at=.../file=.../``, ``file`` and ``landed_at`` may be
    expressions over these columns.
    """
    files = spark.read.text(path, wholetext=True).select(
        "value",
        (F.col("_metadata.file_path") if file is None else file).alias("file"),
        (F.col("_metadata.file_modification_time") if landed_at is None else landed_at).cast("timestamp").alias("landed_at"),
    )
    return files.mapInArrow(_elements, "file string, landed_at timestamp, pos long, record string")
