"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import small_batches, whole_groups
from rollcall.llm.columns import unused
from rollcall.llm.components import components
from rollcall.session import checkpointed

SEGMENTS = 4  # of 16 bits each
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text; 0 without words.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    run of ``shingle_words`` words votes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-1:] if len(words) < shingle_words else ends[shingle_words - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist())),
                         np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def row_key() -> Column:
    """A number for each pair of doc_id and text; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint) with the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(found.view(np.int64))],
                ["doc_id", "row_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text").mapInArrow(
        run, "doc_id long, row_key long, fingerprint long")


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_distance`` or fewer differing bits.

    Pigeonring search: put four 16-bit segments on a ring. If all of them
    together differ in at most three bits, some segment starts a chain in which
    the first one, two and three segments differ in at most 0, 1 and 2 bits.
    So the first segment agrees, and so does one half of the second; these 24
    bits are the bucket. The longer chains are checked before the full Hamming
    distance. Within a bucket only a spanning set of links is returned, not all
    pairs. ``prints`` holds distinct values in ``fingerprint``.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {SEGMENTS - 1}")
    value = F.col("fingerprint")

    def bits(start: int, width: int):
        return F.shiftrightunsigned(value, start % 64).bitwiseAND(F.lit((1 << width) - 1))

    buckets = [F.lit((i << 1 | half) << 24).bitwiseOR(F.shiftleft(bits(16 * i, 16), 8))
               .bitwiseOR(bits(16 * (i + 1) + 8 * half, 8)) for i in range(SEGMENTS) for half in (0, 1)]
    keyed = prints.select(F.explode(F.array(*[b.cast("long") for b in buckets])).alias("bucket"), "fingerprint")
    dealt = keyed.repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            a, b = _spanning_links(table["bucket"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64),
                                   max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _spanning_links(bucket: np.ndarray, value: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each row with the later ones of its bucket and keep one link per row to its group's root."""
    n = len(bucket)
    left = np.searchsorted(bucket, bucket, side="right") - np.arange(n) - 1  # later rows of the bucket
    start = (bucket >> 25).astype(np.uint64) * np.uint64(16)
    turn = (np.uint64(64) - start) % np.uint64(64)
    ring = (value >> start) | np.where(turn > 0, value << turn, np.uint64(0))  # the bucket's first segment is lowest
    root = np.arange(n)
    rows, lag = np.flatnonzero(left >= 1), 1
    while rows.size:
        a, b = rows, rows + lag
        differs = ring[a] ^ ring[b]
        near = np.ones(len(a), bool)
        for chain in range(2, SEGMENTS + 1):
            mask = np.uint64((1 << 16 * chain) - 1)
            near &= np.bitwise_count(differs & mask) <= chain * max_distance // SEGMENTS
        a, b = a[near], b[near]
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (nearer := root[root]).tobytes() != root.tobytes():
                root = nearer
        lag += 1
        rows = rows[left[rows] >= lag]
    linked = np.flatnonzero(root != np.arange(n))
    return value[linked], value[root[linked]]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """doc_id, fingerprint, component_id, row_key and first_key for every row of ``docs`` (doc_id, text, ...).

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest doc_id reachable over links, the own
    one included. Copies share one fingerprint, which is compared once however
    many they are. Texts that are null or have no word get fingerprint 0 and
    link like others. Rows with equal or null doc_id are kept; null ids are
    ignored when the smallest is taken. ``fingerprint`` is a signed long.
    ``first_key`` is the ``row_key`` of the group's first row: the one with the
    smallest doc_id, and among texts with that id the one with the smallest key.
    """
    small_batches(docs.sparkSession)
    printed = checkpointed(fingerprints(docs, shingle_words))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    prints = printed.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = components(close_pairs(prints.select("fingerprint"), max_distance))
    classes = (prints.join(roots, prints.fingerprint == roots.node, "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = classes.groupBy("root").agg(F.min("first").alias("first"))
    classes = classes.drop("first").join(smallest, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("first_key"))
    return printed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "row_key", "first_key")


def first_of_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The first row of each near-duplicate group of ``docs``, with all its columns.

    Rows that agree in doc_id and text count as one. A group whose ids are null,
    or also used by another group, keeps its row like any other.
    """
    key = unused(docs, "row_key")
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_distance)
    kept = found.select(F.col("first_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
