"""Feed quality: outcomes per day and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.frames import frame_outcomes


def frame_quality_daily(frames: DataFrame) -> DataFrame:
    """Per UTC day and outcome: distinct frames and landed rows (copies included)."""
    o = frame_outcomes(frames)
    category = F.when(F.col("status") == "rejected", F.col("reason")).otherwise(F.col("status"))
    return (o.groupBy(F.to_date("received_at").alias("day"), category.alias("category"))
            .agg(F.count_distinct("seq").alias("frames"), F.count(F.lit(1)).alias("deliveries")))


def duplicate_deliveries(frames: DataFrame) -> DataFrame:
    """Frames landed more than once: ``(seq, received_at, copies)``."""
    return (frames.groupBy("seq").agg(F.min("received_at").alias("received_at"),
                                      F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
