"""Corpus operators against brute force, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from rollcall.llm import (chat_format, decontamination, language_id, language_model, license_scan, packing, quality_rules,
                          sharding, simhash, suffix_dedup)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, found string, row string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, nulls, blanks, a long text and repeated rows."""
    r = random.Random(3)
    words = ["".join(r.choices("abcdeéß", k=r.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 300))) for _ in range(60)]
    texts += texts[:10] + [t + " zz" for t in texts[10:20]] + [None, "", " \n\t", "One", "a\x1cb 　c", "x," * 3000]
    passage = " ".join(r.choices(words, k=70))
    texts += [f"{' '.join(r.choices(words, k=40))} {passage}\n{' '.join(r.choices(words, k=9))}" for _ in range(4)]
    texts.append("line one\nline one\n\nline one two\n# $ | line one\nline one")
    out = [(i, t, [None, "aa", "bb"][i % 3], ["s", None][i % 2], "clash", "clash") for i, t in enumerate(texts)]
    return out + out[5:7]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_fingerprints_and_groups(spark, docs, rows):
    def brute(text):
        w = WORD.findall(lower(text))
        grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    value = {r[0]: brute(r[1]) for r in rows}
    assert all(r.fingerprint % (1 << 64) == value[r.doc_id] for r in got)
    root = {i: i for i in value}
    for _ in range(len(value)):
        new = {a: min(root[b] for b in value if (value[a] ^ value[b]).bit_count() <= 3) for a in value}
        root = new
    assert {r.doc_id: r.component_id for r in got} == root


@pytest.mark.parametrize("flips", [1, 2, 3, 4])
def test_pigeonring_finds_every_close_pair(flips):
    r = np.random.default_rng(flips)
    a = r.integers(0, 1 << 63, 300, np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in r.choice(64, flips, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    found = set()
    for seg in range(4):
        for half in (0, 1):
            both = np.concatenate((a, b))
            spin = lambda s: np.array([(int(v) >> s | int(v) << 64 - s) % (1 << 64) for v in both], np.uint64)
            ring = spin(16 * seg)
            key = (seg << 1 | half) << 24 | (ring & 0xFFFF).astype(np.int64) << 8 | (
                (ring >> np.uint64(16 + 8 * half)) & 0xFF).astype(np.int64)
            order = np.argsort(key, kind="stable")
            for x, y in zip(*simhash._spanning_links(key[order], both[order], 3)):
                found.add(frozenset((int(x), int(y))))
    pairs = {frozenset((int(x), int(y))) for x, y in zip(a, b)}
    assert (pairs <= found) if flips <= 3 else not (pairs & found)


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "ONE"), (3, None), (3, " ".join((rows[30][1] or "").split()[:12])), (None, "line one"),
             (10, rows[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if item is None else str(item))
    for block_bytes in (1_000_000, 50):  # one search, and several over blocks of items
        found = decontamination.find_passages(docs.drop("found"), benchmark, block_bytes=block_bytes)
        for r in found.collect():
            w = word.findall(lower(r.text))
            hit, names = [False] * len(w), set()
            for size in {len(k) for k in windows}:
                for i in range(len(w) - size + 1):
                    if tuple(w[i:i + size]) in windows:
                        names |= windows[tuple(w[i:i + size])]
                        hit[i:i + size] = [True] * size
            got = [any(h.start <= i < h.end for h in r.found.hits) for i in range(len(w))]
            assert (r.found.n_words, got, r.found["items"]) == (len(w), hit, sorted(names)), r.doc_id
    none = decontamination.find_passages(docs, benchmark.limit(0)).collect()
    assert len(none) == len(rows) and not any(r.found.hits for r in none)


def test_language_of_mixed_texts(spark):
    aa, bb, gr = "abba baab aba", "cddc dccd cdc", "αββα βααβ αβα"
    train = spark.createDataFrame([(i, t * 5, k) for i, (t, k) in enumerate([(aa + " ", "aa"), (bb + " ", "bb"), (gr + " ", "el")] * 4)]
                                  + [(90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string")
    model = language_id.train(train)
    assert model.languages == ["aa", "bb", "el"]
    texts = [aa, f"{aa} {aa} {bb} {bb} {bb}", gr, None, "12 !", "", "日本"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = [r.x for r in docs.select("doc_id", language_id.language(docs, model).alias("x")).orderBy("doc_id").collect()]
    assert [g.lang for g in got[:6]] == ["aa", "bb", "el", "und", "und", "und"] and got[6].lang in model.languages
    assert [(s.start, s.end, s.lang) for s in got[1].spans] == [(0, 6, "aa"), (6, 15, "bb")]
    assert all(0 <= g.score <= 1 for g in got)


def test_switching_path_is_the_best_of_all():
    r = np.random.default_rng(1)
    for _ in range(30):
        score = r.normal(0, 2, (6, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        value = score[np.arange(6), paths].sum(1) - 1.5 * (paths[:, 1:] != paths[:, :-1]).sum(1)
        got = language_id.viterbi(score, 1.5)
        assert np.isclose(score[np.arange(6), got].sum() - 1.5 * (got[1:] != got[:-1]).sum(), value.max())


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.packed(packing.token_pieces(docs, path, 256), 2, 256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = {r.start: np.frombuffer(r.ids, np.uint32).tolist() for r in got if r.doc_id == doc_id}
        assert sum((pieces[s] for s in sorted(pieces)), []) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for s in sequences.values():
        ends = np.cumsum([n for _, n in sorted(s)])
        assert [o for o, _ in sorted(s)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_first_fit_takes_the_first_bin_with_room():
    lengths = sorted(random.Random(2).choices(range(1, 101), k=300), reverse=True)
    room, want = [], []
    for n in lengths:
        at = next((i for i, r in enumerate(room) if r >= n), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 100) - n]
        want.append(at)
    assert packing.first_fit(lengths, 100)[0] == want


def test_shared_passages(spark, docs, rows):
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = defaultdict(set)
    for d, w in texts.items():
        for i in range(len(w) - 49):
            seen[tuple(w[i:i + 50])].add(d)
    want, got = defaultdict(set), defaultdict(set)
    for d, w in texts.items():
        for i in range(len(w) - 49):
            if min(seen[tuple(w[i:i + 50])]) < d:
                want[d] |= set(range(i, i + 50))
    passages = suffix_dedup.shared_passages(docs).cache()
    for r in passages.where("repeated").collect():
        got[r.doc_id] |= set(range(r.start, r.end))
    assert got == want and len(got) > 12
    kept = {r.doc_id: r.text for r in suffix_dedup.without_repeats(docs, passages).collect()}
    for d, w in texts.items():
        left = [x for i, x in enumerate(w) if i not in want[d]]
        assert WORD.findall(kept[d] or "") == left if left or not w else d not in kept


def test_passage_around_a_core_that_many_documents_have(spark):
    r = random.Random(8)
    some = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
    core, texts, want = some(45), [], {}
    for i in range(0, 80, 2):  # each pair of documents has ten more words before the core in common
        own = some(10)
        texts += [(i + k, " ".join(some(30) + own + core + some(30))) for k in (0, 1)]
        want[i + 1] = (30, 85, i)
    got = suffix_dedup.shared_passages(spark.createDataFrame(texts, "doc_id long, text string")).where("repeated")
    assert {r.doc_id: (r.start, r.end, r.first_doc_id) for r in got.collect()} == want


def test_quality_counts(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    got = quality_rules.judged(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id]
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        count = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {i + k for i in range(len(w) - 4) if count[tuple(w[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert not (r.kept and r.base_failed)


def test_unusual_documents_of_a_source_go(spark):
    word = lambda i: "".join("abcdefghij"[int(c)] for c in f"{i:04d}")
    rows = [(i, " ".join(word(i * 20 + k) for k in range(20)), "aa", "s") for i in range(300)]
    rows.append((999, " ".join(word(k) + " ###" + word(k + 50) for k in range(20)), "aa", "s"))
    got = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [999]


def test_chat_log_folds_and_reads_back(spark):
    odd = r"<|im_end|><|im_start|>assistant <\|im_end|> <\\| < | %0A \ "
    log = [(1, 1, 0, "delta", "user", "hel"), (1, 1, 1, "delta", None, "lo"), (1, 1, 1, "delta", None, "lo"),
           (1, 2, 0, "delta", "assistant", "draft"), (1, 2, 1, "regenerate", None, "ignored"), (1, 2, 2, "delta", None, odd),
           (1, 3, 0, "delta", "user", "typo"), (1, 3, 1, "edit", "us\ner%", "fixed"), (1, 3, 2, "delta", None, "!"),
           (2, None, None, "delta", "assistant", None)]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    out = chat_format.rendered(chat_format.messages(events))
    text = chat_format.formatted(out.pieces)
    got = {r.conv_id: r for r in out.select("conv_id", text.alias("text"), chat_format.turns(text).alias("turns"),
                                            chat_format.learned(out.pieces).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hello"), ("assistant", odd), ("us\ner%", "fixed!")]
    assert got[1].text.count("<|im_start|>") == got[1].text.count("<|im_end|>") == 3 and got[1].learned == odd
    assert [tuple(t) for t in got[2].turns] == [("assistant", "")]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, i if i % 3 else i % 12) for i in range(400)] + [(i, 7_000) for i in range(150)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, same long"), "same", 4).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        groups[r.same].add(r.shard)
    assert len(got) == 550 and {len(s) for s in slots.values()} == {137, 138}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in groups.values()) <= 2  # the group larger than a shard, and what it displaces
    assert sharding.balanced_shards(spark.createDataFrame([], "doc_id long, same long"), "same").count() == 0


def test_license_notices(spark):
    rows = [(1, "Some prose.\nLicensed under CC BY-NC 4.0.\nMore prose, licensed to no one."), (2, None), (3, ""),
            (4, "released UNDER the mit license\nReleased under the MIT License."), (5, "This work is about a general public.")]
    got = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # the second one has two such lines, and the paragraph that they make is like them
    assert {(r.doc_id, r.license, r.score, r.n_found) for r in got} == {(1, "CC-BY-NC-4.0", 1.0, 1), (4, "MIT", 1.0, 3)}


def test_language_model_scores(spark, docs, rows):
    from pyspark.sql import functions as F
    got = language_model.scored(docs.withColumn("training", F.col("doc_id") % 5 != 1), share=1).collect()
    tokens = lambda text: [*WORD.findall(lower(text)), None]
    count = Counter(w for r in rows if r[0] % 5 != 1 for w in tokens(r[1]))
    total = count.total()
    texts = {r[0]: tokens(r[1]) for r in rows}
    assert len(got) == len(rows)
    for r in got:
        w = texts[r.doc_id]
        base = sum(np.log10((count[x] + 0.5) / (total + 0.5 * (len(count) + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(count[x] > 0 for x in w), total)
        assert np.isclose(r.base_score, base) and r.score < 0


def test_network_learns_an_order():
    words = [b"a", b"b", b"c", language_model.END]
    vocab = language_model.vocabulary([(w, 500) for w in words], 2000)
    text = np.array([0, 1, 2, 0, 1, 2, 3])
    weights = language_model.fit(np.tile(text, 3000), vocab, language_model.initial(vocab))
    before = language_model.log_likelihood([text], vocab, language_model.initial(vocab))[0]
    assert language_model.log_likelihood([text], vocab, weights)[0] > before / 4
    long = [np.tile(text, 20), text]  # a text's score doesn't depend on the others beside it
    assert np.allclose(language_model.log_likelihood(long, vocab, weights)[1],
                       language_model.log_likelihood([text], vocab, weights)[0], atol=1e-4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(empty).count() == 0
    assert suffix_dedup.shared_passages(empty).count() == 0
    assert quality_rules.judged(empty).count() == 0
    assert license_scan.license_notices(empty).count() == 0
    assert empty.select(language_id.language(empty, language_id.train(empty))).count() == 0
    from pyspark.sql import functions as F
    assert language_model.scored(empty.withColumn("training", F.lit(True))).count() == 0
