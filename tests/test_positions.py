"""Global positions with other columns in the frame, over many partitions."""

from pyspark.sql import functions as F

from tidemark.operators.positions import with_positions


def test_positions_are_one_to_n(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("other"), "id")
    found = with_positions(rows, ["key"], num_partitions=13)
    row = found.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(row) == (300_000, 300_000, 1, 300_000)
