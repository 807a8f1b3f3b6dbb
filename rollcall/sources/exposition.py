"""Text sink for the gauge exposition: one file, one line per row, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_exposition(lines: DataFrame, path: str, replace: bool = False) -> str:
    """Write ``(family_no, line_no, line)`` rows as one newline-terminated text file.

    The exposition is one line per gauge label set, so it is small next to
    the inputs; it is sorted and written by a single task because the format
    is a single ordered document. The folder must not exist yet unless
    ``replace`` is set for an uncommitted earlier attempt of the same write.
    """
    (lines.repartition(1).sortWithinPartitions("family_no", "line_no").select("line")
     .write.mode("overwrite" if replace else "errorifexists").option("lineSep", "\n").text(path))
    return path


def write_daily_text(lines: DataFrame, path: str) -> None:
    """Write ``(day, line_no, line)`` rows as one newline-terminated text file per day, in the new folder ``path``."""
    (lines.repartition("day").sortWithinPartitions("day", "line_no").select("day", "line")
     .write.partitionBy("day").option("lineSep", "\n").text(path))


def read_exposition(spark, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
