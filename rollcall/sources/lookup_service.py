"""Profile lookups through a function that the caller supplies, such as a client of the lookup service."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Takes the character ids of a lookup, and for each the note that came with it or None; returns the response body.
Fetch = Callable[[list[int], list[str | None]], str]


def answers(batches: DataFrame, fetch: Fetch) -> DataFrame:
    """Call ``fetch`` once for each batch; returns ``(shard, batch_no, request_ids, body, reset)``.

    ``batches`` has ``(shard, batch_no, pos, character_id)`` and, if wanted, a
    string column ``note`` that the function gets along with the ids. A
    ``ConnectionResetError`` drops the batch (``reset``); any other error fails the
    job. Store the result before using it twice: the calls are made again
    whenever it is computed again, also where Spark repeats a failed task.
    """
    note = F.col("note") if "note" in batches.columns else F.lit(None).cast("string").alias("note")
    asked = (batches.select("shard", "batch_no", "pos", "character_id", note).groupBy("shard", "batch_no")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "character_id", "note"))).alias("asked"))
             .select("shard", "batch_no", F.col("asked.character_id").alias("ids"), F.col("asked.note").alias("notes")))

    def call(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows_part in rows:
            bodies, resets = [], []
            for row in rows_part.select(["ids", "notes"]).to_pylist():
                try:
                    bodies.append(fetch(row["ids"], row["notes"]))
                    resets.append(False)
                except ConnectionResetError:
                    bodies.append(None)
                    resets.append(True)
            yield pa.RecordBatch.from_arrays(
                [*(rows_part.column(c) for c in ("shard", "batch_no", "request_ids")), pa.array(bodies, pa.string()),
                 pa.array(resets, pa.bool_())], ["shard", "batch_no", "request_ids", "body", "reset"])

    return asked.withColumn("request_ids", F.array_join(F.col("ids").cast("array<string>"), ",")).mapInArrow(
        call, "shard int, batch_no bigint, request_ids string, body string, reset boolean")
