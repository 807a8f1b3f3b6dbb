"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64


def join_hot(rows: DataFrame, facts: DataFrame, key: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts`` (one row per ``key``), where many rows may have the same key.

    The rows of a key are dealt over up to 64 tasks by a hash of ``spread``. Each
    fact is copied only to those tasks that have rows of its key.
    """
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("tinyint"))
    places = rows.select(key, "_salt").distinct().join(facts, key)
    return rows.join(places, [key, "_salt"]).drop("_salt")
