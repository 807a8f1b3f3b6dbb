"""Pipeline stages on odd rows made up for the tests: null and repeated ids, clashing columns, empty tables."""

import random

import pytest

from rollcall.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row_key string, cuts string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), "f", "k", "c") for i, t, lang in rows], SCHEMA)


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture()
def root(spark, scratch):
    spark.createDataFrame([(1, prose(1, 12)), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def test_one_row_of_each_group_stays(spark, root):
    a, b, c, d = (prose(s, 80) for s in (10, 11, 12, 13))
    # id 5 is used by two different texts; the copy of one of them has a smaller id
    docs = table(spark, [(3, a, "x"), (5, a, "x"), (5, b, "x"), (5, b, "x"), (None, c, "x"), (None, c, None), (None, d, "x")])
    got = queries.keep_one_of_near_duplicates(spark, docs, root)
    assert got.columns == docs.columns
    assert texts(got) == sorted([(3, a), (5, b), (None, c), (None, d)], key=str)


def test_passages_are_cut_from_the_text_they_lie_in(spark, root):
    shared, clean = prose(20, 60), prose(21, 200)
    docs = table(spark, [(7, f"{prose(22, 5)} {shared}", "x"), (7, clean, "x"), (8, f"{shared} {prose(23, 5)}", "x"),
                         (None, f"{prose(24, 5)} {shared} {prose(25, 5)}", "x"), (None, prose(26, 90), "x"), (9, None, "x")])
    got = queries.cut_repeated_passages(spark, docs, root)
    rows = got.collect()
    assert got.columns == docs.columns and len(rows) == 6
    assert sum(shared in (r.text or "") for r in rows) == 1
    assert {clean, prose(26, 90), None} <= {r.text for r in rows}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_contaminated_documents_go(spark, root):
    docs = table(spark, [(1, f"so {prose(1, 12)}", "x"), (1, "clean", "x"), (None, None, None), (2, "", "x")])
    got = queries.drop_contaminated(spark, docs, root)
    assert got.dtypes == docs.dtypes
    assert texts(got) == sorted([(1, "clean"), (None, None), (2, "")], key=str)
    assert {r.found for r in got.collect()} == {"f"}


def test_documents_without_language_go(spark, root):
    docs = table(spark, [(1, "abba baab", "aa"), (None, "abba", None), (2, None, "aa"), (3, "12 !", None)])
    got = queries.keep_known_language(spark, docs, root)
    assert got.dtypes == docs.dtypes
    assert {(r.doc_id, r.lang) for r in got.collect()} == {(1, "aa"), (None, "aa")}


@pytest.mark.parametrize("stage", [queries.keep_known_language, queries.keep_one_of_near_duplicates,
                                   queries.cut_repeated_passages, queries.drop_contaminated, queries.pack])
def test_empty_table(spark, root, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), root).count() == 0
