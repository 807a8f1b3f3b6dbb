"""Each adaptive rule alone rejects a document that is unlike its source."""

import pytest

from rollcall.llm import quality_rules


def words(start, n):
    return ["".join("abcdefghij"[int(c)] for c in f"{i:05d}") for i in range(start, start + n)]


def lines(words, n):
    return "\n".join(" ".join(words[i:i + n]) for i in range(0, len(words), n))


own = words(50_000, 100)
ODD = {
    "symbol_share": lines([w + "#" for w in own], 10),
    "dup_line_share": "\n".join(f"{' '.join(own[i:i + 16])}\nread more about it" for i in range(0, 96, 16)),
    "repeat_share": lines(own[:90] + own[5:14], 99),
    "mean_word": lines([w * 2 for w in own], 10),
}


@pytest.mark.parametrize("measure", ODD)
def test_one_rule_alone_rejects(spark, measure):
    rows = [(i, lines(words(i * 100, 100), 10), "aa", "s") for i in range(300)] + [(999, ODD[measure], "aa", "s")]
    got = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    out = got.where("not kept").collect()
    assert [r.doc_id for r in out] == [999] and not out[0].base_failed
    assert [m for m in quality_rules.MEASURES if out[0][m] > out[0][f"max_{m}"]] == [measure]
