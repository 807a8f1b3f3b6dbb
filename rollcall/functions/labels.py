"""Label escaping for the text exposition format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_label(value: Column) -> Column:
    """Escape a label value: backslash, double quote and newline; null renders empty."""
    v = F.coalesce(value, F.lit(""))
    v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def sample_line(metric: str, labels: list[tuple[str, Column]], count: Column) -> Column:
    """``metric{a="x",b="y"} N`` with escaped label values."""
    parts: list[Column] = [F.lit(metric + "{")]
    for i, (name, col) in enumerate(labels):
        parts.append(F.lit(("," if i else "") + f'{name}="'))
        parts.append(escape_label(col))
        parts.append(F.lit('"'))
    parts.append(F.lit("} "))
    parts.append(count.cast("string"))
    return F.concat(*parts)
