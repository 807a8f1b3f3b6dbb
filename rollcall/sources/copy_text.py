"""Load files for PostgreSQL: rows as lines of COPY's text format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

# Characters that would end a field or a row, or start an escape, and what stands for them.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def copy_line(df: DataFrame) -> Column:
    """The row as a line for ``COPY ... FROM``: fields parted by tabs, null as ``\\N``.

    Timestamps are UTC with six decimals. NUL characters, which the database
    can't hold, are left out.
    """
    def field(name: str) -> Column:
        value, kind = F.col(name), df.schema[name].dataType
        if isinstance(kind, TimestampType):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(kind, StringType):
            value = F.replace(value, F.lit("\0"), F.lit(""))
            for char, escape in ESCAPES.items():  # the backslash comes first
                value = F.replace(value, F.lit(char), F.lit(escape))
        return F.coalesce(value.cast("string"), F.lit("\\N"))

    return F.concat_ws("\t", *map(field, df.columns))


def write_load_files(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as load files in the new folder ``path``, one per task; returns ``(id, line)`` by first column."""
    lines = df.select(F.col(df.columns[0]).cast("bigint").alias("id"), copy_line(df).alias("line"))
    lines.select("line").write.option("lineSep", "\n").text(path)
    return lines
