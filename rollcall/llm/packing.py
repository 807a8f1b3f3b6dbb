"""Pack tokenised documents into sequences of fixed length."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rollcall.llm.batches import slices, small_batches

#: Unicode white space. A text is encoded in parts that the tokenizer's own split
#: never joins: it cuts before white space that follows other characters, and
#: between letters and a full stop or comma.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART = re.compile(rf" ?[^\W\d_]+(?=[.,])|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: The characters by which byte-level vocabularies write bytes: printable ones stand for themselves.
PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: b for b in PLAIN} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PLAIN)}


class Encoded(dict):
    """Ids (native 32-bit integers as bytes) of text parts, each encoded once while it is remembered."""

    def __init__(self, tokenizer: str, most: int = 500_000):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if part.removeprefix(" ").isalpha():  # a single word needs no further split
            word = part.encode().decode("latin-1").translate(BYTE_NAMES)
            ids = array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        if len(part) < 100:
            if len(self) >= self.most:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PART.findall(text)))


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoded:
    """The encoder of a worker process, which later tasks go on using."""
    return Encoded(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` ids.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Returns (doc_id, start, length, doc_tokens, ids): ``start`` counts the
    document's ids before the piece, ``ids`` has little-endian unsigned 32-bit
    integers. ``tokenizer_path`` is read on the driver and names the JSON file of
    a byte-level BPE with the split pattern that its ``use_regex`` stands for.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    names = [f.name for f in T._parse_datatype_string(schema)]
    last = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(shared.value)
        for batch in slices(batches, "text"):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoded.ids(text or "") + last
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    out.append((doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(bin, offset) of each length: the first bin with room takes it.

    A tournament tree over the bins holds the larger room of each pair, so the
    first bin with enough room is found on one way down from the root.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def packed(pieces: DataFrame, groups: int | Column, capacity: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset, by first-fit decreasing in random groups.

    ``length`` of each piece must be 1 to ``capacity``. Pieces are dealt over
    ``groups`` groups by a hash of their row, and every group is packed on its
    own, longest first (ties in the order of the other columns). Offsets in a
    sequence leave no gaps. All columns are kept; existing sequence_id and
    offset columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group")
    names = pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    group = F.pmod(F.xxhash64(*names, F.lit("pack")), F.lit(groups))

    def run(table: pa.Table) -> pa.Table:
        group = table["_group"][0].as_py()
        table = table.drop_columns("_group")
        plain = [n for n in names if n != "length" and not pa.types.is_nested(table.schema.field(n).type)]
        table = table.sort_by([("length", "descending"), *((n, "ascending") for n in plain)])
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        return (table.append_column("sequence_id", pa.array([group << 32 | b for b in bins], pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(run, schema)
