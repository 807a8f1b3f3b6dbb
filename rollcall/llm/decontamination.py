"""Find benchmark passages in documents by Wu-Manber multi-pattern search."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import small_batches
from rollcall.llm.columns import unused
from rollcall.session import checkpointed

FOUND = "struct<n_words:bigint, hits:array<struct<start:bigint,end:bigint>>, items:array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()),
                         ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         ("items", pa.list_(pa.string()))])
SPACE = 32
BLOCK_BYTES = 8
SHIFT_BITS = 20
SLICE_BYTES = 4_000_000
#: Word bytes stay (digits, a-z, everything beyond ASCII), A-Z are lower-cased, the rest separates words.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE
                 for b in range(256)], np.uint8)


class Folded(NamedTuple):
    """Texts as one byte string: ``\\0 word word \\0 word \\0``, one space around every word."""

    data: np.ndarray    # with 8 spare bytes at the end
    words: np.ndarray   # words that began at or before each byte
    bounds: np.ndarray  # the word count before each text, and the total


class Patterns(NamedTuple):
    """Search tables for windows whose lengths lie within a factor of two."""

    least: int             # bytes of the shortest window; the tables look at so many of each
    block: int
    shift: np.ndarray      # by hashed block: how far the search may move on
    suffix: np.ndarray     # sorted blocks that end the first ``least`` bytes
    start: np.ndarray      # in the folded items, in the order of ``suffix``
    length: np.ndarray
    n_words: np.ndarray
    item: np.ndarray


def fold(texts: list[bytes]) -> Folded:
    joined = np.frombuffer(b"\0 " + b" \0 ".join(texts) + b" \0", np.uint8)
    ends = np.cumsum([0, *(len(t) + 3 for t in texts)])  # the place of each \0
    data = FOLD[joined]
    data[ends] = 0
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != SPACE) | (data[:-1] != SPACE)
    data = np.concatenate((data[keep], np.zeros(8, np.uint8)))
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] > SPACE) & (data[:-1] <= SPACE)
    words = np.cumsum(begins, dtype=np.int64)
    return Folded(data, words, words[np.flatnonzero(data[:-8] == 0)])


def _blocks(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each place as one integer."""
    view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return view[at] & np.uint64((1 << 8 * width) - 1)


def _hashed(block: np.ndarray) -> np.ndarray:
    return (block * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SHIFT_BITS)


def search_tables(items: Folded, window_words: int) -> list[Patterns]:
    """Tables over every window of ``window_words`` words; an item of fewer words is one window."""
    first_byte = np.flatnonzero(np.diff(items.words, prepend=0))
    after = np.concatenate((first_byte[1:], [0]))
    spaces = np.flatnonzero(items.data[:-8] == 0)
    start, end, count, owner = [], [], [], []
    for item, (a, b) in enumerate(zip(items.bounds[:-1].tolist(), items.bounds[1:].tolist())):
        n = b - a
        if n:
            after[b - 1] = spaces[item + 1]
            size = min(n, window_words)
            lead = np.arange(a, b - size + 1)
            start.append(first_byte[lead] - 1)
            end.append(after[lead + size - 1])
            count.append(np.full(len(lead), size))
            owner.append(np.full(len(lead), item))
    if not start:
        return []
    start, end, count, owner = map(np.concatenate, (start, end, count, owner))
    length = end - start  # from the space before the first word to the one after the last
    kind = np.floor(np.log2(length))
    return [_tables(items.data, start[of], length[of], count[of], owner[of])
            for of in (kind == k for k in np.unique(kind))]


def _tables(data: np.ndarray, start: np.ndarray, length: np.ndarray, n_words: np.ndarray,
            item: np.ndarray) -> Patterns:
    least = int(length.min())
    width = min(BLOCK_BYTES, least)
    reach = least - width
    shift = np.full(1 << SHIFT_BITS, reach + 1, np.int32)
    for at in range(reach + 1):  # later blocks allow smaller moves and replace earlier entries
        shift[_hashed(_blocks(data, start + at, width))] = reach - at
    suffix = _blocks(data, start + reach, width)
    order = np.argsort(suffix, kind="stable")
    return Patterns(least, width, shift, suffix[order], start[order], length[order], n_words[order], item[order])


def occurrences(texts: Folded, items: Folded, tables: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(place of the space before the occurrence, row of ``tables``) of every window found."""
    reach, end = tables.least - tables.block, len(texts.data) - 8 - tables.block
    lanes = np.arange(reach, end + 1, 1024)  # many cursors, each over its own stretch
    stop = np.minimum(lanes + 1024, end + 1)
    found = []
    while lanes.size:
        move = tables.shift[_hashed(_blocks(texts.data, lanes, tables.block))]
        found.append(lanes[move == 0])
        lanes = lanes + np.maximum(move, 1)
        on = lanes < stop
        lanes, stop = lanes[on], stop[on]
    at = np.concatenate(found) if found else np.zeros(0, np.int64)
    block = _blocks(texts.data, at, tables.block)
    low, high = (np.searchsorted(tables.suffix, block, side) for side in ("left", "right"))
    size = high - low
    place = np.repeat(at - reach, size)
    row = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
    head = min(tables.block, tables.least)
    same = _blocks(texts.data, place, head) == _blocks(items.data, tables.start[row], head)
    place, row = place[same], row[same]
    text, item = texts.data.tobytes(), items.data.tobytes()
    same = np.fromiter((text[p:p + n] == item[s:s + n] for p, s, n in zip(
        place.tolist(), tables.start[row].tolist(), tables.length[row].tolist())), bool, len(place))
    return place[same], row[same]


def _search(texts: list[bytes], before: list[dict | None], items: Folded, names: list[str],
            tables: list[Patterns]) -> list[dict]:
    folded = fold(texts)
    edge = np.zeros(folded.words[-1] + 1, np.int64)
    owners: list[set[str]] = [set(b["items"]) if b else set() for b in before]
    for of in tables:
        place, row = occurrences(folded, items, of)
        first = folded.words[place]
        np.add.at(edge, first, 1)
        np.add.at(edge, first + of.n_words[row], -1)
        doc = np.searchsorted(folded.bounds, first, side="right") - 1
        for d, i in set(zip(doc.tolist(), of.item[row].tolist())):
            owners[d].add(names[i])
    covered = np.cumsum(edge) > 0
    out = []
    for d, (a, b) in enumerate(zip(folded.bounds[:-1].tolist(), folded.bounds[1:].tolist())):
        hits = before[d]["hits"] if before[d] else []
        if owners[d]:
            own = np.concatenate(([False], covered[a:b], [False]))
            for hit in hits:
                own[hit["start"] + 1:hit["end"] + 1] = True
            turns = np.flatnonzero(own[1:] != own[:-1]).tolist()
            hits = [{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])]
        out.append({"n_words": b - a, "hits": hits, "items": sorted(owners[d])})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                  block_bytes: int = 1_000_000, into: str = "found") -> DataFrame:
    """``docs`` with a column ``found`` (or as ``into`` names it): the benchmark passages in each whole text.

    A-Z are lower-cased; words are runs of digits, letters and all characters
    beyond ASCII. A window is ``window_words`` consecutive words of a
    ``benchmark`` text (item_id, text), or the whole text if it has fewer.
    ``found.n_words`` counts the document's words, ``found.hits`` has the merged
    word ranges (start, end exclusive) covered by windows, and ``found.items``
    the ids, as sorted strings, of the items they belong to.

    The items are searched for in blocks of about ``block_bytes``. Each block
    but the last has a run of its own over all texts, which stores what it
    found by the text's digest, so that the driver and each task hold one block
    at a time; the run of the last block adds the stored finds. Null and empty
    texts have no words; a null item_id reads as ''. All other columns and
    repeated rows pass through; an empty benchmark finds nothing.
    """
    small_batches(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    nothing = F.lit(None).cast(FOUND)
    stored = []
    for k in range(blocks):
        rows = items.where(block == k).orderBy("item", "text").collect()
        folded = fold([r.text.encode() for r in rows])
        tables = docs.sparkSession.sparkContext.broadcast(
            (folded, [r.item for r in rows], search_tables(folded, window_words)))
        search = _finder(tables)
        if k < blocks - 1:
            found = docs.select("text", search(F.col("text"), nothing).alias("found")).where(F.size("found.items") > 0)
            stored.append(checkpointed(found.select(_digest("text"), "found").dropDuplicates(["digest"])))
            tables.destroy()
    if not stored:
        return docs.withColumn(into, search(F.col("text"), nothing))
    earlier = reduce(DataFrame.unionByName, stored).groupBy("digest").agg(F.struct(
        F.lit(0).cast("long").alias("n_words"), F.flatten(F.collect_list("found.hits")).alias("hits"),
        F.flatten(F.collect_list("found.items")).alias("items")).alias("earlier"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), _digest("text"))
    name = unused(docs, "found")
    found = keyed.join(earlier, "digest", "left").select(
        "doc.*", search(F.col("doc.text"), F.col("earlier")).alias(name))
    return found.select(*[c for c in docs.columns if c.lower() != into.lower()], F.col(name).alias(into))


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary"))).alias("digest")


def _finder(shared: Broadcast):
    """The search for one block: a function of the text and of what earlier blocks found in it."""
    @F.arrow_udf(FOUND)
    def search(text: pa.Array, found: pa.Array) -> pa.Array:
        items, names, tables = shared.value
        texts, before = text.cast(pa.binary()).fill_null(b"").to_pylist(), found.to_pylist()
        piece = np.cumsum(list(map(len, texts)) or [0]) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
        out = []
        for a, b in zip(edges, edges[1:]):
            out += _search(texts[a:b], before[a:b], items, names, tables)
        return pa.array(out, FOUND_ARROW)

    return search.asNondeterministic()  # else Spark repeats the search for each filter on its result
