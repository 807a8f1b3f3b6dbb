"""Positions over several slices."""

from pyspark.sql import functions as F

from rollcall.operators.ordered import positions


def test_positions_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = spark.range(400_000).select(F.xxhash64("id").alias("h"), "id").repartition(16, "id")
        wrong = positions(ids.withColumn("id", -F.col("id")), ["id"]).where(F.col("position") != F.col("id") + 399_999)
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
