"""State tables stored in buckets by key.

A batch of changes joins such a table without a shuffle of the stored rows, and
adds files with its own rows only. The bucket layout is declared again in each
session, so that a folder can be used with any catalog.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import checkpointed

BUCKETS = 64


def declare(spark: SparkSession, path: str, columns: str, key: str, buckets: int = BUCKETS) -> str:
    """Name of the table in folder ``path``, which is made where it is missing.

    ``columns`` is a DDL list. A folder keeps its ``key`` and number of ``buckets`` for good.
    """
    name = "clustered_" + hashlib.sha256(path.encode()).hexdigest()[:24]
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) INTO {int(buckets)} BUCKETS LOCATION '{place}'")
    return name


def append(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to the table, by column name."""
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def absent(rows: DataFrame, table: str, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` the table does not hold yet; only they are shuffled."""
    return rows.join(rows.sparkSession.table(table).select(key).hint("shuffle_merge"), key, "left_anti")


def append_absent(rows: DataFrame, table: str, key: str) -> DataFrame:
    """Add the ``rows`` (one per ``key``) with a new key and return them. A repeated call adds nothing."""
    new = checkpointed(absent(rows, table, key))
    append(new, table)
    return new
