"""A typed event table that grows by parts and is kept by UTC day.

Reports that read it skip the JSON decoding of the raw frames, and read only
the days they ask for.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import ts_lit, utc_instant
from rollcall.operators.frames import EVENT_COLUMNS, valid_events
from rollcall.session import checkpointed
from rollcall.sources import schemas, state_store

TABLE = "typed_events"


def exists(spark: SparkSession, store: str) -> bool:
    """Whether any part was landed in folder ``store``."""
    return bool(state_store.complete(spark, state_store.table_dir(store, TABLE), "part"))


def read(spark: SparkSession, store: str, until: str | datetime | None = None) -> DataFrame:
    """Events of real characters, one row each, with their ``day`` and ``part``; only days up to ``until`` are read."""
    path = state_store.table_dir(store, TABLE)
    landed = [f"{path}/part={n}" for n in state_store.complete(spark, path, "part")]
    events = spark.read.schema(schemas.TYPED_EVENTS).option("basePath", path).parquet(*landed)
    if until is None:
        return events
    return events.where((F.col("day") <= F.lit(utc_instant(until).date())) & (F.col("received_at") <= ts_lit(until)))


def land(frames: DataFrame, store: str, part: int) -> DataFrame:
    """Decode ``frames`` and add their events to ``store`` as part ``part``; returns the part's rows.

    A part that is there already stays as it is. Frames whose copies came with
    another part are left out, so each event is stored once.
    """
    spark, path = frames.sparkSession, state_store.table_dir(store, TABLE)
    if part not in state_store.complete(spark, path, "part"):
        new = checkpointed(valid_events(frames).withColumn("day", F.to_date("received_at")))
        if exists(spark, store):
            days = [d for (d,) in new.select("day").distinct().collect()]
            before = read(spark, store).where(F.col("day").isin(days)).select("day", "seq")
            new = new.join(before, ["day", "seq"], "left_anti")
        # a day goes to as many files as its size asks for
        new.select(*EVENT_COLUMNS, "day").hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/part={int(part)}")
    return read(spark, store).where(F.col("part") == int(part))
