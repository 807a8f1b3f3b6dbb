"""Shared passages in texts made up for the test, with few words so that many windows nearly match."""

import random

import pytest

from rollcall.llm import suffix_dedup


def brute(rows, size=50):
    seen = {}
    for doc_id, text in rows:
        w = text.encode().split()
        for i in range(len(w) - size + 1):
            seen.setdefault(tuple(w[i:i + size]), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        w = text.encode().split()
        for i in range(len(w) - size + 1):
            first = min(seen[tuple(w[i:i + size])])
            if len(seen[tuple(w[i:i + size])]) > 1:
                out.setdefault((doc_id, first < doc_id), set()).update(range(i, i + size))
    return out


def found(passages):
    out = {}
    for r in passages.collect():
        places = out.setdefault((r.doc_id, r.repeated), set())
        assert not places & set(range(r.start, r.end))
        places |= set(range(r.start, r.end))
    return out


@pytest.mark.parametrize("large", [2000, 3])
def test_equals_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(suffix_dedup, "LARGE", large)
    r = random.Random(8)
    words = ["a", "b\x01", "b", "b\x1cc", "ä"]
    pool = [[r.choice(words) for _ in range(r.choice([20, 45, 60]))] for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [r.choice(pool) if r.random() < 0.7 else r.choices(words, k=r.randint(1, 30)) for _ in range(r.randint(1, 5))]
        rows.append((r.randint(-9, 90) * 3 + i % 3, r.choice([" ", "\n\t"]).join(w for p in parts for w in p)))
    rows = list({i: (i, text) for i, text in rows}.values()) + [(500 + i, "same " * 90) for i in range(3)]
    want = brute(rows)
    assert found(suffix_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))) == want
    assert len(want) > 60


def test_words_with_equal_checksums_differ(spark):
    r = random.Random(1)
    text = ["".join(r.choices("abcdef", k=6)) for _ in range(60)]
    rows = [(i, " ".join([*text[:30], word, *text[30:]])) for i, word in enumerate(["gnyijstj", "etislvlf"])]
    assert suffix_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []
