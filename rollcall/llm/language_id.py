"""Language of texts, also of mixed ones, word by word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import slices, small_batches

UNKNOWN = "und"
FEATURES = 1 << 15
#: First code points of Unicode ranges and the script of the letters in each.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "Syriac"), (0x0750, "Arabic"), (0x0780, "Thaana"), (0x07C0, "other"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"),
    (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1780, "Khmer"), (0x1800, "Mongolian"),
    (0x18B0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x2C60, "Latin"),
    (0x2C80, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"),
    (0x31F0, "Kana"), (0x3200, "other"), (0x3400, "Han"), (0xA000, "other"), (0xA640, "Cyrillic"),
    (0xA6A0, "other"), (0xA720, "Latin"), (0xA800, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
    (0xFE00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "other"),
    (0x20000, "Han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


class Model(NamedTuple):
    languages: list[str]
    weight: np.ndarray   # [feature, language] log probability
    written: np.ndarray  # [script, language] whether the language uses the script


class Words(NamedTuple):
    """The words of several texts, one after the other."""

    start: np.ndarray    # first letter of each word among all letters
    script: np.ndarray
    feature: np.ndarray  # of each letter: the three characters around it
    bounds: np.ndarray   # the word count before each text, and the total


class _Letters:
    """Letter and script of every code point, built once in each worker."""

    script: np.ndarray | None = None

    @classmethod
    def table(cls) -> np.ndarray:
        if cls.script is None:
            first = np.array([a for a, _ in SCRIPT_RANGES])
            kind = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
            points = np.arange(0x110000)
            script = kind[np.searchsorted(first, points, side="right") - 1].astype(np.int8)
            script[[not chr(p).isalpha() for p in range(0x110000)]] = -1
            cls.script = script
        return cls.script


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters in the lower-cased texts."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\0" + "\0".join(lowered) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _Letters.table()[points]
    letter = script >= 0
    folded = np.where(letter, points, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    key = (folded[at - 1] * np.uint64(0x1F123BB5) + folded[at]) * np.uint64(0x2545F4914F6CDD1D) + folded[at + 1]
    feature = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int64)
    begins = ~letter[at - 1]
    start = np.flatnonzero(begins)
    edges = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    bounds = np.searchsorted(at[start], edges)
    return Words(start, script[at[start]], feature, bounds)


def train(docs: DataFrame, documents_per_language: int = 2000, smoothing: float = 0.5) -> Model:
    """Character statistics of each language from ``docs`` (doc_id, text, lang).

    At most about ``documents_per_language`` texts of each language are read,
    chosen by a hash of the id; a language has as many texts in the model as
    another one. Rows without text or language are left out.
    """
    small_batches(docs.sparkSession)
    docs = docs.where("lang is not null and text is not null")
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language comes to the driver, which needs their names for the model anyway.
    share = F.lit(0.0)
    for lang, n in docs.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, documents_per_language / n).otherwise(share)
    sample = docs.where(dice < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", 1_000_000):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs.tolist()):
                words = words_of(texts[langs == lang].tolist())
                total = sums.setdefault(lang, np.zeros(FEATURES + len(SCRIPTS), np.int64))
                total[:FEATURES] += np.bincount(words.feature, minlength=FEATURES)
                total[FEATURES:] += np.bincount(words.script, minlength=len(SCRIPTS))
        for lang, total in sums.items():
            there = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(there)), pa.array(there), pa.array(total[there])], ["lang", "feature", "n"])

    counted = (sample.mapInArrow(count, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    names = counted["lang"].to_pylist()
    languages = sorted(set(names))
    n = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    n[counted["feature"].to_numpy(), [languages.index(x) for x in names]] = counted["n"].to_numpy()
    letters, scripts = n[:FEATURES] + smoothing, n[FEATURES:]
    return Model(languages, np.log(letters / letters.sum(axis=0)).astype(np.float32),
                 scripts > 0.01 * scripts.sum(axis=0))


def viterbi(score: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when every switch costs ``penalty``."""
    n, k = score.shape
    back, best = np.zeros((n, k), np.int32), score[0].tolist()
    stay = np.arange(k)
    for t in range(1, n):
        top = max(best)
        leader, switched = best.index(top), top - penalty
        back[t] = np.where(np.array(best) >= switched, stay, leader)
        best = [s + (b if b >= switched else switched) for s, b in zip(score[t].tolist(), best)]
    path = np.empty(n, np.int32)
    path[-1] = int(np.argmax(best))
    for t in range(n - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def label_words(words: Words, model: Model, penalty: float) -> np.ndarray:
    """Index of the language of every word."""
    score = np.add.reduceat(model.weight[words.feature], words.start, axis=0).astype(np.float64)
    written = model.written[words.script]
    written |= ~written.any(axis=1, keepdims=True)  # a script that no language uses narrows nothing
    score[~written] -= 1e4
    n_docs, size = len(words.bounds) - 1, np.diff(words.bounds)
    doc = np.repeat(np.arange(n_docs), size)
    total = np.concatenate((np.zeros((1, score.shape[1])), np.cumsum(score, axis=0)))
    main = np.argmax(total[words.bounds[1:]] - total[words.bounds[:-1]], axis=1)
    label = main[doc]
    # One language for a whole text is the best path unless some stretch favours
    # another one by more than half the penalty: two such stretches side by side
    # pay for the switch between them. Only such texts need the full search.
    mixed = np.zeros(n_docs, bool)
    own = score[np.arange(len(doc)), label]
    for k in range(score.shape[1]):
        lead = np.cumsum(score[:, k] - own)
        before = lead - (score[:, k] - own)
        span = float(np.ptp(lead)) + float(np.ptp(before)) + 1.0
        lowest = np.minimum.accumulate(before - doc * (2 * span))
        mixed[doc[lead - doc * (2 * span) - lowest > penalty / 2 - 1e-3]] = True
    for d in np.flatnonzero(mixed).tolist():
        a, b = words.bounds[d], words.bounds[d + 1]
        label[a:b] = viterbi(score[a:b], penalty)
    return label


RESULT = "struct<lang:string, score:double, spans:array<struct<start:int,end:int,lang:string>>>"
RESULT_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])


def _identify(texts: list[str], model: Model, penalty: float) -> list[dict]:
    words = words_of(texts)
    none = {"lang": UNKNOWN, "score": 0.0, "spans": []}
    if not len(words.start) or not model.languages:
        return [none] * len(texts)
    label = label_words(words, model, penalty)
    letters = np.diff(np.append(words.start, len(words.feature)))
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if a == b:
            out.append(none)
            continue
        own = label[a:b]
        share = np.bincount(own, letters[a:b])
        turns = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), b - a]
        spans = [{"start": s, "end": e, "lang": model.languages[own[s]]} for s, e in zip(turns, turns[1:])]
        out.append({"lang": model.languages[int(np.argmax(share))], "score": float(share.max() / share.sum()),
                    "spans": spans})
    return out


def language(docs: DataFrame, model: Model, penalty: float = 20.0) -> Column:
    """Column with the language of ``text``: lang, score and spans.

    Every word is scored for the languages written in its script; the labels
    are the best path when each change of language costs ``penalty``. ``spans``
    are ranges of words (runs of letters) in one language, ``lang`` is the
    language with most letters (the first by name among equals) and ``score``
    its share of them. A text that is null or has no letter gets 'und', score 0
    and no spans, and so does every text if the model has no language.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def identify(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text.fill_null("")], ["text"])
        out = []
        for piece in slices(iter([batch]), "text", 1_000_000):
            out += _identify(piece.column("text").to_pylist(), shared.value, penalty)
        return pa.array(out, RESULT_ARROW)

    # Spark would otherwise repeat the work for each filter on the result
    return identify.asNondeterministic()(F.col("text"))
