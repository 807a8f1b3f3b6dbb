"""Score texts with a gated recurrent language model trained on the corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import slices, small_batches
from rollcall.session import checkpointed

EMBEDDING, HIDDEN = 16, 24
CLASSES = 48       # of frequent words; one more class holds all other words
FREQUENT = 2000    # words with output weights of their own
REMEMBERED = 300_000  # most frequent words whose counts every task holds
WINDOW = 32        # tokens between truncations of the gradient
LANES = 512        # stretches of text that a trainer reads side by side, at most
UPDATES = 32       # windows that each lane has at least
END = b""          # the token after each text; no word is empty


class Vocabulary(NamedTuple):
    """Frequent tokens in classes; the last number stands for every other word."""

    number: dict[bytes, int]
    kind: np.ndarray    # class of each number
    bounds: np.ndarray  # first number of each class, and the total
    count: np.ndarray   # training tokens of each number


def tokens(text: str | None) -> list[bytes]:
    """Words (runs without ASCII white space, A-Z lower-cased), then the end token."""
    return [*(text or "").encode().lower().split(), END]


def vocabulary(frequent: list[tuple[bytes, int]], total: int) -> Vocabulary:
    """Classes with about equal sums of square roots of counts."""
    count = np.array([n for _, n in frequent] + [total - sum(n for _, n in frequent) + 1], np.float64)
    mass = np.cumsum(np.sqrt(count[:-1]))
    kind = np.unique((mass / mass[-1] * (CLASSES - 1e-6)).astype(int), return_inverse=True)[1] if len(mass) else mass
    kind = np.append(kind, kind[-1] + 1 if len(kind) else 0).astype(np.int64)
    bounds = np.append(np.flatnonzero(np.diff(kind, prepend=-1)), len(kind))
    return Vocabulary({w: i for i, (w, _) in enumerate(frequent)}, kind, bounds, count)


def initial(vocab: Vocabulary) -> dict[str, np.ndarray]:
    """Weights that predict plain word frequencies; training starts from there."""
    random = np.random.default_rng(5)
    in_class = np.add.reduceat(vocab.count, vocab.bounds[:-1])
    weights = {
        "embed": random.normal(0, 0.3, (len(vocab.kind), EMBEDDING)),
        "gates": random.normal(0, 0.25, (EMBEDDING, 3 * HIDDEN)),
        "state": random.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
        "classes": np.vstack((np.zeros((HIDDEN, len(in_class))), np.log(in_class / in_class.sum()))),
        "words": np.column_stack((np.zeros((len(vocab.kind), HIDDEN)), np.log(vocab.count / in_class[vocab.kind]))),
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _step(fed: np.ndarray, h: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One gated recurrent step: new state, reset gate, update gate, candidate, and the state's part of it."""
    carried = h @ state
    both = _sigmoid(fed[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
    reset, update = both[:, :HIDDEN], both[:, HIDDEN:]
    candidate = np.tanh(fed[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
    return candidate + update * (h - candidate), reset, update, candidate, carried[:, 2 * HIDDEN:]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _predict(h: np.ndarray, target: np.ndarray, vocab: Vocabulary, weights: dict[str, np.ndarray],
             slope: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target after its state: that of its class times that within the class.

    With ``slope``, adds the gradients of the weights to it and returns that of ``h``.
    """
    h = np.column_stack((h, np.ones(len(h), np.float32)))
    kind, rows = vocab.kind[target], np.arange(len(h))
    log = _log_softmax(h @ weights["classes"])
    out = log[rows, kind]
    back = None
    if slope is not None:
        error = np.exp(log)
        error[rows, kind] -= 1
        slope["classes"] += h.T @ error
        back = error @ weights["classes"].T
    order = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[order], np.arange(len(vocab.bounds)))
    for c, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        low, high = vocab.bounds[c], vocab.bounds[c + 1]
        if a == b or high - low == 1:
            continue
        of = order[a:b]
        log = _log_softmax(h[of] @ weights["words"][low:high].T)
        own = np.arange(b - a), target[of] - low
        out[of] += log[own]
        if slope is not None:
            error = np.exp(log)
            error[own] -= 1
            slope["words"][low:high] += error.T @ h[of]
            back[of] += error @ weights["words"][low:high]
    return out, None if back is None else back[:, :HIDDEN]


def fit(numbers: np.ndarray, vocab: Vocabulary, weights: dict[str, np.ndarray], rate: float = 0.1
        ) -> dict[str, np.ndarray]:
    """Train on one stream of token numbers by truncated backpropagation through time.

    The stream is cut into lanes that are read side by side, ``WINDOW`` tokens
    at a time; the state is carried from window to window, its gradient is not.
    """
    weights = {k: v.copy() for k, v in weights.items()}
    end = vocab.number.get(END, len(vocab.kind) - 1)
    lanes = max(1, min(LANES, len(numbers) // (WINDOW * UPDATES)))
    numbers = np.concatenate(([end], numbers))
    length = (len(numbers) - 1) // lanes
    fed = np.stack([numbers[i * length:(i + 1) * length + 1] for i in range(lanes)], axis=1)
    squares = {k: np.full_like(v, 1e-3) for k, v in weights.items()}
    h = np.zeros((lanes, HIDDEN), np.float32)
    for start in range(0, length, WINDOW):
        window = fed[start:start + WINDOW + 1]
        read, n = window[:-1].ravel(), len(window) - 1
        embedded = weights["embed"][read]
        inputs = (embedded @ weights["gates"]).reshape(n, lanes, -1)
        carried_on = (window[:-1] != end)[:, :, None].astype(np.float32)  # each text starts afresh
        steps, slope = [], {k: np.zeros_like(v) for k, v in weights.items()}
        for t in range(n):
            before = h * carried_on[t]
            h, *inner = _step(inputs[t], before, weights["state"])
            steps.append((h, before, *inner))
        _, back = _predict(np.concatenate([s[0] for s in steps]), window[1:].ravel(), vocab, weights, slope)
        back = back.reshape(n, lanes, HIDDEN)
        of_fed = np.empty((n, lanes, 3 * HIDDEN), np.float32)  # reset gate, update gate, candidate
        of_state = np.empty_like(of_fed)
        later, turned = np.zeros_like(h), weights["state"].T.copy()
        for t in range(n - 1, -1, -1):
            _, before, reset, update, candidate, carried = steps[t]
            down = back[t] + later
            of_candidate = down * (1 - update) * (1 - candidate * candidate)
            of_fed[t, :, :HIDDEN] = of_candidate * carried * reset * (1 - reset)
            of_fed[t, :, HIDDEN:2 * HIDDEN] = down * (before - candidate) * update * (1 - update)
            of_fed[t, :, 2 * HIDDEN:] = of_candidate
            of_state[t] = of_fed[t]
            of_state[t, :, 2 * HIDDEN:] *= reset
            later = (down * update + of_state[t] @ turned) * carried_on[t]
        of_fed = of_fed.reshape(len(read), -1)
        slope["gates"] = embedded.T @ of_fed
        slope["state"] = np.concatenate([s[1] for s in steps]).T @ of_state.reshape(len(read), -1)
        order = np.argsort(read, kind="stable")
        firsts = np.flatnonzero(np.diff(read[order], prepend=-1))
        slope["embed"][read[order][firsts]] = np.add.reduceat((of_fed @ weights["gates"].T)[order], firsts)
        for k, v in weights.items():
            g = slope[k] / lanes
            squares[k] += g * g
            v -= rate * g / np.sqrt(squares[k])
    return weights


def log_likelihood(texts: list[np.ndarray], vocab: Vocabulary, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Natural log probability of whole texts (arrays of numbers), read side by side in windows."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    size = np.array([len(texts[i]) for i in order])
    fed = (weights["embed"] @ weights["gates"])
    previous = np.full(len(texts), vocab.number.get(END, len(vocab.kind) - 1))
    h = np.zeros((len(texts), HIDDEN), np.float32)
    total = np.zeros(len(texts))
    for start in range(0, int(size[0]) if len(size) else 0, WINDOW):
        on = int(np.searchsorted(-size, -start, side="left"))  # texts that go on
        steps = min(WINDOW, int(size[0]) - start)
        said = np.zeros((steps, on), np.int64)
        for row, i in enumerate(order[:on].tolist()):
            piece = texts[i][start:start + steps]
            said[:len(piece), row] = piece
        read = np.concatenate((previous[None, :on], said[:-1]))
        h, states = h[:on], np.empty((steps, on, HIDDEN), np.float32)
        for t in range(steps):
            h = states[t] = _step(fed[read[t]], h, weights["state"])[0]
        previous = said[-1]
        inside = np.arange(start, start + steps)[:, None] < size[:on]
        found, _ = _predict(states[inside], said[inside], vocab, weights)
        total[:on] += np.bincount(np.nonzero(inside)[1], found, on)
    out = np.empty(len(texts))
    out[order] = total
    return out


def _numbers(text: str | None, vocab: Vocabulary) -> np.ndarray:
    rare, get = len(vocab.kind) - 1, vocab.number.get
    return np.array([get(w, rare) for w in tokens(text)], np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         ["word", "n"])
        seen.clear()
        return out

    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            seen.update(tokens(text))
        if len(seen) > 500_000:
            yield flush()
    yield flush()


def _train(docs: DataFrame, vocab: Vocabulary, share: int, rounds: int) -> dict[str, np.ndarray]:
    """Each partition trains on its texts from common weights; the averages start the next round."""
    weights = initial(vocab)
    shapes = {k: v.shape for k, v in weights.items()}
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(share)) == 0).select("text")
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((vocab, weights))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocab, weights = shared.value
            read = 0
            for batch in slices(batches, "text", 8_000_000):
                numbers = np.concatenate([_numbers(t, vocab) for t in batch.column("text").to_pylist()])
                weights = fit(numbers, vocab, weights)
                read += len(numbers)
            if read:
                flat = np.concatenate([v.ravel() for v in weights.values()]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * read),
                                                  pa.array(np.full(len(flat), read))], ["place", "value", "n"])

        found = (sample.mapInArrow(train, "place long, value double, n long").groupBy("place")
                 .agg((F.sum("value") / F.sum("n")).alias("value")).toArrow())
        if found.num_rows:
            flat = found.sort_by("place")["value"].to_numpy().astype(np.float32)
            cuts = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
            weights = {k: v.reshape(shapes[k]) for k, v in zip(shapes, np.split(flat, cuts))}
    return weights


def scored(docs: DataFrame, training: str = "training", share: int = 1, rounds: int = 1) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` (doc_id, text and the boolean ``training``).

    Returns one row per row: doc_id, ``training``, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score and score. ``base_score`` comes
    from smoothed word frequencies. ``score`` comes from a gated recurrent
    network whose softmax is factored into word classes; a rare word has the
    probability of the class of rare words times its share of their counts.

    Word counts cover all training documents, and the network learns from all of
    them: partitions train side by side and their weights are averaged. A
    ``share`` above 1 has it learn from every ``share``-th only, by a hash of the id.
    Counts of the most frequent words travel to the tasks (a fixed number); the
    others are joined. Texts that are null or blank have the end token alone.
    Without training documents all scores are 0.
    """
    small_batches(docs.sparkSession, 10_000)  # a long text costs less beside many others
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    train = docs.where("training")
    counts = checkpointed(train.select("text").mapInArrow(_count, "word binary, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = _threshold(counts)
    top = counts.where(F.col("n") >= often).toArrow()
    known = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    frequent = sorted(known.items(), key=lambda x: (-x[1], x[0]))[:FREQUENT]
    vocab = vocabulary(frequent, total)
    weights = _train(train, vocab, share, rounds)
    shared = docs.sparkSession.sparkContext.broadcast((known, vocab, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vocab, weights = shared.value
        logs = {w: float(np.log10(n + 0.5)) for w, n in known.items()}
        for batch in slices(batches, "text", 16_000_000):
            yield from _score(batch, logs, vocab, weights)

    rows = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, SCORED)
    rows = rows.join(counts.where(F.col("n") < often), "word", "left")
    joined = F.when(F.col("times") > 0, F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0)
    sums = rows.groupBy("row").agg(
        F.max("doc").alias("doc"), F.sum(joined).alias("joined"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("found"))
    rare = total - sum(n for _, n in frequent) + 0.5 * (kinds - len(frequent) + 1)
    return sums.select(
        "doc.doc_id", "doc.training", "doc.n_tokens", (F.col("doc.n_known") + F.col("found")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("doc.counted") + F.col("joined") - F.col("doc.n_tokens") * float(np.log10(total + 0.5 * (kinds + 1)))
         ).alias("base_score"),
        (F.col("doc.model") + F.col("joined") - F.col("doc.n_rare") * float(np.log10(rare))).alias("score"))


#: A row for each text (with ``doc``) and one for each of its words whose count is still to be joined. Rows of texts
#: have a ``word`` of their own, a newline and their number, so that the join deals them evenly.
SCORED = ("row long, word binary, times long, doc struct<doc_id:bigint,training:boolean,n_tokens:bigint,n_known:bigint,"
          "counted:double,model:double,n_rare:bigint>")


def _threshold(counts: DataFrame) -> int:
    """The smallest power of 2 ** (1/8) that at most ``REMEMBERED`` counts reach."""
    size = F.floor(F.log2("n") * 8)
    left = REMEMBERED
    least = None
    for step, words in sorted(counts.groupBy(size).count().collect(), reverse=True):
        left -= words
        if left < 0:
            break
        least = step
    return 1 << 62 if least is None else int(np.ceil(2 ** (least / 8) - 1e-9))


def _score(batch: pa.RecordBatch, logs: dict[bytes, float], vocab: Vocabulary, weights: dict[str, np.ndarray]
           ) -> Iterator[pa.RecordBatch]:
    numbers, docs, rows, words, times = [], [], [], [], []
    rare = len(vocab.kind) - 1
    for row, doc_id, training, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "training", "text"))):
        said = tokens(text)
        own = np.array([vocab.number.get(w, rare) for w in said], np.int64)
        log = list(map(logs.get, said))
        missing = Counter(w for w, x in zip(said, log) if x is None)
        value = np.array([x or 0.0 for x in log])
        numbers.append(own)
        docs.append({"doc_id": doc_id, "training": training, "n_tokens": len(said),
                     "n_known": len(said) - missing.total(), "counted": float(value.sum()),
                     "model": float(value[own == rare].sum()), "n_rare": int((own == rare).sum())})
        rows += [row] * len(missing)
        words += missing.keys()
        times += missing.values()
    for doc, found in zip(docs, log_likelihood(numbers, vocab, weights).tolist()):
        doc["model"] += found / float(np.log(10))
    kinds = pa.struct([("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()),
                       ("n_known", pa.int64()), ("counted", pa.float64()), ("model", pa.float64()),
                       ("n_rare", pa.int64())])
    n, k = len(docs), len(words)
    yield pa.RecordBatch.from_arrays(
        [batch.column("row"), pa.array([b"\n%d" % row for row in batch.column("row").to_pylist()], pa.binary()), pa.array([0] * n, pa.int64()), pa.array(docs, kinds)],
        ["row", "word", "times", "doc"])
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int64()), pa.nulls(k, kinds)],
        ["row", "word", "times", "doc"])
