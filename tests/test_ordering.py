"""Row numbers and running totals over more rows than one range sample holds."""

from pyspark.sql import functions as F

from roster_engine.operators.ordering import number_rows, running_total

ROWS = 120_000


def test_positions_are_one_to_n_in_order(spark):
    rows = spark.range(0, ROWS, 1, 7).select(((F.col("id") * 7919) % ROWS).alias("k"))
    wrong = number_rows(rows, ["k"], partitions=9).where("position <> k + 1")
    assert wrong.count() == 0


def test_running_total_follows_the_order(spark):
    rows = spark.range(0, ROWS, 1, 7).select(((F.col("id") * 7919) % ROWS).alias("k"), F.lit(2).alias("v"))
    out = running_total(rows, ["k"], "v", "total", partitions=9)
    assert out.count() == ROWS
    assert out.where("total <> 2 * (k + 1)").count() == 0
