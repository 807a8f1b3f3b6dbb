"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def small_batches(spark: SparkSession, texts: int = 1000) -> None:
    """Have Spark hand only so many texts to Python at a time, so that workers stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(texts))


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``max_bytes``.

    A single longer text stays whole, in a piece of its own.
    """
    for batch in batches:
        size = np.array(batch.column(text).cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False), dtype=object)
        piece = np.cumsum(np.fromiter(map(len, size), np.int64, len(size))) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            # the last key of this batch may go on in the next one
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
