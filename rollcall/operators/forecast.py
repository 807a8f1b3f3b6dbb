"""Short-term forecast of the players-online gauge from its hourly history.

The expected count of a label set at an hour of day is its latest level plus
what that hour usually differs from the day's mean. The level is a mean in which
an hour counts half as much as one ``half_life_hours`` later; the hourly
differences come from the whole history. Hours without a row count as zero. The
model is a grouped aggregation and a join; nothing leaves the cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import ts_lit, utc_instant


def seasonal_forecast(history: DataFrame, start: str | datetime, end: str | datetime, horizon_hours: int = 24,
                      half_life_hours: float = 12.0, label_cols: tuple[str, ...] = ("faction", "server")) -> DataFrame:
    """``(tick, faction, server, forecast)`` for the ``horizon_hours`` ticks after ``end``.

    ``history`` has the non-zero counts of the whole hours from ``start`` to ``end``.
    """
    last = ts_lit(end)
    hours = int((utc_instant(end) - utc_instant(start)).total_seconds() // 3600) + 1
    h = history.where((F.col("tick") >= ts_lit(start)) & (F.col("tick") <= last))
    decay = 0.5 ** (1 / half_life_hours)
    age = (F.unix_micros(last) - F.unix_micros("tick")) / 3.6e9
    level = h.groupBy(*label_cols).agg(
        (F.sum("online") / hours).alias("mean"),
        (F.sum(F.col("online") * F.pow(F.lit(decay), age)) * ((1 - decay) / (1 - decay ** hours))).alias("level"))
    by_hour = h.groupBy(*label_cols, F.hour("tick").alias("hour")).agg(F.sum("online").alias("sum"))
    ticks = F.sequence(last + F.expr("INTERVAL 1 HOUR"), last + F.expr(f"INTERVAL {int(horizon_hours)} HOURS"),
                       F.expr("INTERVAL 1 HOUR"))
    future = level.select(*label_cols, "mean", "level", F.explode(ticks).alias("tick")).withColumn("hour", F.hour("tick"))
    usual = F.coalesce("sum", F.lit(0)) * 24.0 / hours - F.col("mean")
    return (future.join(by_hour, [*label_cols, "hour"], "left")
            .select("tick", *label_cols, F.greatest(F.lit(0.0), F.col("level") + usual).alias("forecast")))
