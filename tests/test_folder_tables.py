"""Streams read a table whole, be it one file or a folder of files."""

import pytest

from roster_engine.sources.tables import read_student_log, table_path
from roster_engine.streaming.landing import read_landing_stream


@pytest.mark.parametrize("files", [0, 3])
def test_stream_reads_every_row(spark, sf0001, tmp_path, files):
    path = table_path(sf0001, "student_json")
    if files:
        path = str(tmp_path / "student_json.parquet")
        read_student_log(spark, sf0001).repartition(files).write.parquet(path)
    name = f"whole_table_{files}"
    query = read_landing_stream(spark, path).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == read_student_log(spark, sf0001).count()
