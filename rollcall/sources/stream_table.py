"""Keyed tables that streams keep up to date, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources import state_store

COMPACT_EVERY = 20


class StreamTable:
    """A keyed table stored as one delta per micro-batch and, now and then, a full copy.

    A micro-batch writes only the rows that it changed. Each ``every`` batches
    the last full copy and the deltas since are merged into a new one, so a
    reader merges the table with at most ``every`` deltas. ``merge`` reduces
    rows of several versions of a key to one; it must be associative and
    idempotent (first or last write by order columns kept in the rows).

    Batch ids count up from 0. A replayed batch finds its delta and copy
    already written. A copy and its deltas are removed once two newer copies
    exist, which no replay reads, and only if this object wrote them: what an
    earlier run of a restarted stream left stays.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame],
                 initial: DataFrame | None = None, every: int = COMPACT_EVERY):
        self.spark, self.path, self.merge = spark, path, merge
        self.initial, self.every = initial, every
        self._written: list[tuple[int, str]] = []

    def add(self, delta: DataFrame, batch_id: int) -> None:
        """Store the rows that batch ``batch_id`` changed."""
        self._write(delta, "deltas", batch_id)
        if (batch_id + 1) % self.every == 0:
            self._write(self._merged(batch_id - self.every, batch_id), "full", batch_id)
            self._retire(batch_id - self.every)

    def after(self, batch_id: int) -> DataFrame:
        """The table after batch ``batch_id`` (-1: before the first)."""
        return self._merged((batch_id + 1) // self.every * self.every - 1, batch_id)

    def latest(self) -> DataFrame:
        """The table after the last batch stored."""
        return self.after(state_store.last_batch(self.spark, f"{self.path}/deltas"))

    def _merged(self, full: int, batch_id: int) -> DataFrame:
        """Full copy ``full`` (-1: the initial rows) merged with the deltas up to ``batch_id``."""
        base = self.initial if full < 0 else self.spark.read.parquet(f"{self.path}/full/batch_id={full}")
        if full == batch_id:
            return base
        deltas = self.spark.read.parquet(
            *[f"{self.path}/deltas/batch_id={i}" for i in range(full + 1, batch_id + 1)])
        return self.merge(deltas if base is None else base.unionByName(deltas))

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        if state_store.write_batch(df, f"{self.path}/{kind}", batch_id):
            self._written.append((batch_id, f"{self.path}/{kind}/batch_id={batch_id}"))

    def _retire(self, before: int) -> None:
        """Remove this object's deltas up to batch ``before`` and its full copies older than that."""
        old = [(i, p) for i, p in self._written if i < before or (i == before and "/deltas/" in p)]
        for entry in old:
            state_store.remove(self.spark, entry[1])
            self._written.remove(entry)
