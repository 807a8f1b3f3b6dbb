"""Read the landed inputs and cache tables of one folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Every read uses the explicit schema
from :mod:`rollcall.sources.schemas`, so a damaged or drifting file fails
loudly instead of being re-inferred.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import ts_lit
from rollcall.operators.frames import EVENT_COLUMNS, event_rows
from rollcall.session import configure
from rollcall.sources import event_store, schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))


def read_frames(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw frames ``(seq, received_at, value)`` from Parquet or JSON lines."""
    return spark.read.schema(schemas.FRAMES).format(fmt).load(path)


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw lookup responses ``(response_seq, fetched_at, request_ids, body)``."""
    return spark.read.schema(schemas.RESPONSES).format(fmt).load(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).frames``."""

    def __init__(self, spark: SparkSession, root: str):
        # Day and hour boundaries are UTC and JSON keys must not repeat:
        # make sure the session is set up that way before reading.
        configure(spark)
        self.spark = spark
        self.root = root

    def events(self, until: str | datetime | None = None) -> DataFrame:
        """Events of real characters received up to ``until``; frames landed twice may give two rows.

        They come from the typed event store in the folder's ``event_store``
        where one was landed (see :mod:`rollcall.sources.event_store`), otherwise
        the raw frames are decoded.
        """
        store = f"{self.root.rstrip('/')}/event_store"
        if event_store.exists(self.spark, store):
            return event_store.read(self.spark, store, until).select(*EVENT_COLUMNS)
        return event_rows(self.frames if until is None else self.frames.where(F.col("received_at") <= ts_lit(until)))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.BY_NAME:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
