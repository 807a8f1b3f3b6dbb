"""Drop lines that many documents share, all but one copy of each."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import slices, small_batches
from rollcall.llm.columns import unused
from rollcall.session import checkpointed

WHITE = b" \t\n\x0b\f\r"
SEGMENT = 1 << 17        # bytes of a filter that are merged together
MOST_BYTES = 1 << 25     # the largest filter; beyond it more unrepeated lines are compared, with equal results
PROBES = 3
SALTS = 64


def line_key(line: bytes, least: int) -> bytes | None:
    """The line without outer white space and in lower case (A-Z), or None if it has under ``least`` characters."""
    key = line.strip(WHITE)
    if len(key) < least or (len(key) < 4 * least and not key.isascii() and len(key.decode()) < least):
        return None
    return key.lower()


def _keys(text: str | None, least: int) -> set[bytes]:
    """The distinct keys of a text's lines."""
    return {key for line in (text or "").encode().split(b"\n") if (key := line_key(line, least)) is not None}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _places(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    """The bits of each hash, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(n_bytes * 8) for i in range(PROBES)])


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(0)


def _add(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, (places >> np.uint64(3)).ravel(), (1 << (places & np.uint64(7)).ravel()).astype(np.uint8))


def _repeat_filter(docs: DataFrame, least: int) -> np.ndarray:
    """A Bloom filter of all keys that stand in two documents or more.

    Every task fills one filter with the keys it has seen and one with those it
    has seen again. Merged, a key counts as seen twice if either side says so or
    both have seen it once. The filters are merged in segments.
    """
    spark = docs.sparkSession
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_bytes = min(MOST_BYTES, max(SEGMENT, 1 << (size // 64).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8)
        for batch in slices(batches, "text"):
            keys = [key for text in batch.column("text").to_pylist() for key in _keys(text, least)]
            hashes, counts = np.unique(_hashes(keys), return_counts=True)
            places = _places(hashes, n_bytes)
            _add(twice, places[:, (counts > 1) | _has(once, places)])
            _add(once, places)
        for number in range(n_bytes // SEGMENT):
            part = slice(number * SEGMENT, (number + 1) * SEGMENT)
            if once[part].any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *(
                    pa.array([bits[part].tobytes()], pa.binary()) for bits in (once, twice))], ["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[c], np.uint8) for c in ("once", "twice"))
                if row["segment"] in merged:
                    a, b = merged[row["segment"]]
                    once, twice = a | once, b | twice | (a & once)
                merged[row["segment"]] = once, twice
        yield pa.RecordBatch.from_arrays(
            [pa.array(merged, pa.int32()), pa.array([twice.tobytes() for _, twice in merged.values()], pa.binary())],
            ["segment", "twice"])

    parts = docs.select("text").mapInArrow(fill, "segment int, once binary, twice binary")
    twice = np.zeros(n_bytes, np.uint8)
    for row in parts.repartition("segment").mapInArrow(merge, "segment int, twice binary").toLocalIterator():
        twice[row.segment * SEGMENT:(row.segment + 1) * SEGMENT] = np.frombuffer(row.twice, np.uint8)
    return twice


def without_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that ``least_docs`` documents share, plus n_lines and n_dropped.

    Lines end at a newline. They compare without outer ASCII white space and with
    A-Z in lower case, and need ``least_chars`` characters. The document with
    the largest doc_id keeps its lines. ``n_lines`` counts the lines before,
    ``n_dropped`` those that went. Other columns stay.

    Two Bloom filters find the lines that may stand in several documents; only
    these are shuffled, as 16-byte digests, to count their documents exactly.
    The filters take 1/64 of the text's size, 32 MB at most.

    A null text is one empty line and becomes ''. Every row counts as a document,
    also repeated ones; a null doc_id is smaller than all others.
    """
    small_batches(docs.sparkSession)
    repeats = docs.sparkSession.sparkContext.broadcast(_repeat_filter(docs, least_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeats.value
        for batch in slices(batches, "text"):
            found = [list(_keys(text, least_chars)) for text in batch.column("text").to_pylist()]
            keys = [key for of_text in found for key in of_text]
            row = np.repeat(np.arange(len(found)), [len(of_text) for of_text in found])
            kept = np.flatnonzero(_has(bits, _places(_hashes(keys), len(bits))))
            row = pa.array(row[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(keys[i]) for i in kept], pa.binary()), batch.column("id").take(row),
                 batch.column("text_hash").take(row)], ["line", "id", "text_hash"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    seen = checkpointed(rows.mapInArrow(suspects, "line binary, id long, text_hash long"))
    # a line may stand in a third of all documents: its rows are dealt over SALTS parts
    seen = seen.withColumn("salt", F.pmod(F.xxhash64("id", "text_hash"), F.lit(SALTS)))
    parts = seen.groupBy("line", "salt").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    shared = (parts.groupBy("line").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
              .where(F.col("n") >= least_docs).select("line", "last"))
    shared = parts.select("line", "salt").join(shared, "line")
    names = {c: unused(docs, c) for c in ("id", "text_hash", "lines", "cut")}
    cuts = (seen.join(shared, ["line", "salt"]).where(~F.col("id").eqNullSafe(F.col("last"))).groupBy("id", "text_hash")
            .agg(F.collect_set("line").alias("lines")).withColumnsRenamed(names))

    @F.arrow_udf("text string, n_dropped long")
    def cut(text: pa.Array, lines: pa.Array) -> pa.Array:
        return pa.array([_cut(t, set(gone), least_chars) if gone else {"text": t or "", "n_dropped": 0}
                         for t, gone in zip(text.to_pylist(), lines.to_pylist())],
                        pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))

    same = F.col("doc_id").cast("long").eqNullSafe(F.col(names["id"])) & (F.xxhash64("text") == F.col(names["text_hash"]))
    joined = docs.join(cuts, same, "left").withColumn(names["cut"], cut.asNondeterministic()("text", names["lines"]))
    text = F.coalesce("text", F.lit(""))
    return joined.select(
        *[F.col(f"{names['cut']}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns
          if c not in ("n_lines", "n_dropped")],
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.col(f"{names['cut']}.n_dropped").alias("n_dropped"))


def _cut(text: str, gone: set[bytes], least: int) -> dict:
    lines = text.encode().split(b"\n")
    kept = [line for line in lines if (key := line_key(line, least)) is None or _digest(key) not in gone]
    return {"text": b"\n".join(kept).decode(), "n_dropped": len(lines) - len(kept)}
