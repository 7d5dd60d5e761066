"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roster_engine.session import new_run_dir

_recorded: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


def _folder(spark: SparkSession, name: str) -> str:
    path = new_run_dir(spark, name)
    if (made := _recorded.get()) is not None:
        made.append(path)
    return path


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows once and reads them back, which also cuts their lineage."""
    return _written(df, _folder(df.sparkSession, name))


def staged_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stages what ``make`` returns and removes the tables that it staged on the way."""
    path = _folder(spark, name)
    with removed_afterwards(spark):
        return _written(make(), path)


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Removes what is staged inside the block when it ends, so results must be written inside it too."""
    made: list[str] = []
    token = _recorded.set(made)
    try:
        yield
    finally:
        _recorded.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
