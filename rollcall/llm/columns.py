"""Column expressions for texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\u000b\f\r"


def words_of(text: Column) -> Column:
    """Runs without ASCII white space, as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def lines_of(text: Column) -> Column:
    """Lines, cut at each newline, that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")


def tail(values: Column, start: int) -> Column:
    """The elements of an array from place ``start`` (1 is the first) on."""
    return F.slice(values, start, F.greatest(F.size(values), F.lit(0)))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
