"""Passages that several documents share, by sparse suffix arrays."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import slices, small_batches, whole_groups
from rollcall.llm.columns import unused
from rollcall.llm.hot_keys import join_hot
from rollcall.session import new_run_dir
from rollcall.sources.state_store import remove

GRAM = 8      # words whose hash decides which positions are minimisers
WINDOW = 42   # one position in every so many consecutive ones is a minimiser, at least
LARGE = 2000  # suffixes with the same beginning that one task compares; more go by whole windows
WORD = re.compile(rb"[^ \t-\r]+")
CONTEXTS = "head long, large boolean, context binary, doc_id long, start int, before binary, after binary"
RUNS = "array<struct<i: int, n: int, first: long>>"  # shared windows: the first one's number, how many, smallest document


def _mixed(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code of the ``size`` words from each place on."""
    odd = np.random.default_rng(7).integers(1, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    n = max(0, len(words) - size + 1)
    code = np.zeros(n, np.uint64)
    for i, m in enumerate(odd):
        code += words[i:i + n] * m
    code ^= code >> np.uint64(31)
    code *= np.uint64(0x9E3779B97F4A7C15)
    return code ^ (code >> np.uint64(32))


def _minimisers(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int):
    """The minimisers of texts laid end to end: text number, place, first window and end of the windows each stands for.

    A window is ``least`` words of one text; its minimiser is the first of the
    smallest codes among its first ``WINDOW`` positions.
    """
    gram = _mixed(words, GRAM)
    place = np.arange(len(gram))
    width = 1
    while 2 * width <= WINDOW:  # the best of twice as many positions in each round
        left, right = place[:len(place) - width], place[width:]
        place = np.where(gram[left] <= gram[right], left, right)
        width *= 2
    left, right = place[:len(place) - (WINDOW - width)], place[WINDOW - width:]
    place = np.where(gram[left] <= gram[right], left, right)
    text = np.repeat(np.arange(len(begins)), np.maximum(0, ends - begins - least + 1))
    start = np.arange(len(text)) - np.searchsorted(text, text) + begins[text]
    place = place[start]
    new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(place, prepend=-1))
    last = np.append(new[1:], len(text)) - 1
    return text[new], place[new], start[new], start[last] + 1 if len(new) else start[new]


def shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Word ranges of ``docs`` (doc_id, text) that also occur in another document.

    Returns (doc_id, start, end, first_doc_id, repeated): ``end`` is exclusive,
    words are runs without ASCII white space and compare by exact spelling.
    ``first_doc_id`` is the smallest id that a match of the range was found in;
    ``repeated`` is true where that is another document, so the range can go
    without losing the text. Ranges with equal ``repeated`` don't overlap.

    1. Every window of ``min_words`` has a minimiser, the smallest hash of 8
       words among its first 42 positions, at the same place in each copy.
    2. Only the suffixes that start at minimisers are kept, and of these only
       those whose first words stand in several documents.
    3. Equal suffixes become one. Those with the same first words are sorted;
       neighbours are compared word by word to the right, and within a run of long
       enough matches to the left, so that each match of ``min_words`` is found
       and no hash decides on it.

    First words that over 2,000 documents share are left to an aggregate: each
    window around their suffixes is reduced by its digest to the smallest document
    that has it, with equal results. Null, empty and short texts have no passages;
    rows with a null doc_id are left out; repeated rows with one doc_id count as one document.
    """
    if min_words < WINDOW + GRAM:
        raise ValueError(f"min_words must be at least {WINDOW + GRAM}")
    small_batches(docs.sparkSession)
    head = min_words - WINDOW + 1
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(words) for words in texts])
            begins = ends - [len(words) for words in texts]
            words = np.fromiter((crc32(w) for words in texts for w in words), np.uint64, ends[-1])
            if len(words) < min_words:
                continue
            text, place, start, end = _minimisers(words, begins, ends, min_words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_mixed(words, head)[place].view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                 *(pa.array((x - begins[text]).astype(np.int32)) for x in (place, start, end))],
                ["head", "doc_id", "place", "start", "end"])

    out = new_run_dir(docs.sparkSession, "passages")
    kept = _stored(docs.mapInArrow(suffixes, "head long, doc_id long, place int, start int, end int"), f"{out}/kept")
    heads = (kept.groupBy("head").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
             .where("first < last").select("head", (F.col("n") > LARGE).alias("large")))
    wanted = join_hot(kept, heads, "head", "doc_id").groupBy("doc_id").agg(
        F.collect_set(F.struct("head", "large", "place", "start", "end")).alias("suffixes"))
    found = _stored(docs.join(wanted, "doc_id").mapInArrow(_contexts(min_words), CONTEXTS), f"{out}/found")
    remove(docs.sparkSession, f"{out}/kept")
    distinct = found.groupBy("head", "large", "context", "before", "after").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    matches = (distinct.where("not large").repartition("head").sortWithinPartitions("head", "after")
               .mapInArrow(_compared(min_words), f"context binary, runs {RUNS}"))
    windows = distinct.where("large").mapInArrow(_windows(min_words), "window binary, context binary, i int, first long, last long")
    shared = (windows.groupBy("window").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .where("first < last").select("window", "first"))
    matches = matches.unionByName(join_hot(windows.drop("first"), shared, "window", "context").groupBy("context").agg(
        F.collect_list(F.struct("i", F.lit(1).alias("n"), "first")).alias("runs")))
    places = join_hot(found.select("context", "doc_id", "start"), matches, "context", "doc_id").select(
        "doc_id", "start", F.explode("runs").alias("run"))
    start = F.col("start") + F.col("run.i")
    return _merged(places.select("doc_id", start.alias("start"), (start + F.col("run.n") + (min_words - 1)).alias("end"),
                                 F.col("run.first").alias("first_doc_id")))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _contexts(min_words: int):
    """The words before and after each chosen minimiser that its windows take in, each followed by a space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            rows = []
            for doc_id, text, chosen in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "suffixes"))):
                words = (text or "").encode().split()
                for s in chosen:
                    if s["end"] - 1 + min_words <= len(words):  # else it belongs to another row with this doc_id
                        parts = words[s["start"]:s["place"]], words[s["place"]:s["end"] - 1 + min_words]
                        before, after = (b" ".join([*p, b""]) for p in parts)
                        context = hashlib.blake2b(before + b"\n" + after, digest_size=16).digest()
                        rows.append((s["head"], s["large"], context, doc_id, s["start"], before, after))
            types = pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)],
                                             ["head", "large", "context", "doc_id", "start", "before", "after"])

    return run


def _matches(suffixes: list[tuple[bytes, bytes, int, int]], min_words: int) -> Iterator[list[dict]]:
    """Runs of shared windows around each suffix (before, after, first, last); they come sorted by ``after``.

    ``first`` and ``last`` are the smallest and the largest document with the
    suffix. A match that takes in ``b`` words before the suffix needs ``min_words -
    b`` from there on, so it lies in a run of neighbours with that many words in
    common; ``breaks`` holds where the present run of each length began.
    """
    documents: dict[tuple, list[int]] = {}  # the smallest and the largest document of each distinct window
    found, earlier, breaks = [], [], [0] * WINDOW
    for number, (before, after, first, last) in enumerate(suffixes):
        before, after = before.split(), after.split()
        common = next((i for i, (x, y) in enumerate(zip(earlier, after)) if x != y), min(len(earlier), len(after)))
        broken = min(WINDOW, max(0, min_words - common))
        breaks[:broken] = [number] * broken
        earlier, windows = after, []
        for i in range(len(before) + len(after) - min_words + 1):
            ids = documents.setdefault((breaks[len(before) - i], *before[i:]), [first, last])
            ids[0], ids[1] = min(ids[0], first), max(ids[1], last)
            windows.append(ids)
        found.append(windows)
    for windows in found:
        runs = []
        for (shared, first), run in groupby(enumerate(windows), lambda w: (w[1][0] < w[1][1], w[1][0])):
            if shared:
                run = list(run)
                runs.append({"i": run[0][0], "n": len(run), "first": first})
        yield runs


def _compared(min_words: int):
    """Shared windows around suffixes that come sorted by their first words."""
    kind = pa.list_(pa.struct([("i", pa.int32()), ("n", pa.int32()), ("first", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "head"):
            rows = zip(*(table[c].to_pylist() for c in ("head", "before", "after", "first", "last")))
            runs = [r for _, group in groupby(rows, lambda row: row[0]) for r in _matches([row[1:] for row in group], min_words)]
            matches = pa.table({"context": table["context"], "runs": pa.array(runs, kind)})
            yield from matches.filter(pa.array([bool(r) for r in runs])).to_batches()

    return run


def _windows(min_words: int):
    """The digest of every window around the suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, number = [], []
            for before, after in zip(batch.column("before").to_pylist(), batch.column("after").to_pylist()):
                words = (before + after).split()
                number.append(len(words) - min_words + 1)
                digests += [hashlib.blake2b(b" ".join(words[i:i + min_words]), digest_size=16).digest() for i in range(number[-1])]
            row = np.repeat(np.arange(len(number)), number)
            i = np.arange(len(row)) - np.searchsorted(row, row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), batch.column("context").take(pa.array(row)), pa.array(i.astype(np.int32)),
                 *(batch.column(c).take(pa.array(row)) for c in ("first", "last"))], ["window", "context", "i", "first", "last"])

    return run


def _merged(matches: DataFrame) -> DataFrame:
    """Join overlapping and touching ranges of a document."""
    matches = matches.withColumn("repeated", F.col("first_doc_id") < F.col("doc_id"))
    order = Window.partitionBy("doc_id", "repeated").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("new", (F.coalesce(reach, F.lit(-1)) < F.col("start")).cast("int"))
            .withColumn("run", F.sum("new").over(order))
            .groupBy("doc_id", "repeated", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "start", "end", "first_doc_id", "repeated"))


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the ``repeated`` ranges of ``passages``; texts that lose all words go.

    The white space before a removed word goes with it. Other columns, and the
    text of documents without such ranges, stay as they are.
    """
    name = unused(docs, "cuts")
    cuts = (passages.where("repeated").groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name)))

    @F.arrow_udf("string")
    def cut(text: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not c else _cut(t, c) for t, c in zip(text.to_pylist(), cuts.to_pylist())],
                        pa.string())

    joined = docs.join(cuts, "doc_id", "left")
    return (joined.withColumn("text", cut.asNondeterministic()("text", name))
            .where(F.col(name).isNull() | (F.length("text") > 0)).select(*docs.columns))


def _cut(text: str, cuts: list[dict]) -> str:
    data = text.encode()
    ends = [0, *(m.end() for m in WORD.finditer(data))]
    left, at = [], 0
    for c in cuts:
        start, end = (ends[min(c[k], len(ends) - 1)] for k in ("start", "end"))
        left.append(data[at:start])
        at = max(at, end)
    left.append(data[at:])
    out = b"".join(left)
    return out.decode() if out.split() else ""
