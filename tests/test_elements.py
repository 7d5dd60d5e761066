"""Which element texts count as complete JSON; the broken ones are made up for the test."""

import pytest
from pyspark.sql import functions as F

from roster_engine.functions.fields import is_json_object, parse_element

CASES = {
    '{"id":1}': True,
    ' {"id": 1, "m": {"a": [1, 2]}} ': True,
    '{"id":1}}': False,
    '{"id":1}"': False,
    '{"id":1} xyz': False,
    '{"id":1},{"id":2}': False,
    '{"id":1}],[2': False,
    '{"id":1': False,
    "[1]": False,
    "7": False,
    "": False,
}


@pytest.mark.parametrize("text", CASES)
def test_only_whole_objects_are_complete(spark, text):
    row = spark.createDataFrame([(text,)], "r string").select(F.coalesce(is_json_object(F.col("r"), parse_element(F.col("r"))), F.lit(False)))
    assert row.first()[0] is CASES[text]
