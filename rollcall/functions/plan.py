"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass ``df``'s columns through a generator so they are computed once.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into the condition; for decoders that means
    re-parsing the JSON text inside the filter once per reference. Filters on
    a generator's output are never pushed below it, so routing the decoded
    columns through ``inline(array(struct(...)))`` keeps each expression
    evaluated exactly once per row, whatever filters follow.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
