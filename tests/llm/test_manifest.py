"""Manifests against a plain Merkle tree, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rollcall.llm import manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def levels_of(row):
    out = [row]
    while len(out[-1]) > 1:
        out.append([h("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(levels, at):
    for row in levels[:-1]:
        run = row[at // 16 * 16:at // 16 * 16 + 16]
        yield run[:at % 16], run[at % 16 + 1:]
        at //= 16


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "": 16, "ä": 17, "a": 5000, "b": 256, "z": 257},
                                   {f"s{i}": i % 3 + 1 for i in range(300)}])
def test_proofs_and_changes(spark, sizes):
    rows = [(part, i, h(f"{part}{i}"), h("new") if i % 7 == 3 else h(f"{part}{i}") if i % 7 == 4 else None, "clash")
            for part, n in sizes.items() for i in range(n)]
    got = manifest.proofs(spark.createDataFrame(rows, "part string, id long, leaf string, changed string, tree string")).collect()
    assert len(got) == len(rows)
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: levels_of([h(f"{p}{i}") for i in range(sizes[p])]) for p in parts}
    top = levels_of([trees[p][-1][0] for p in parts])
    changed = {(r[0], r[1]): r[3] or r[2] for r in rows}
    for r in got:
        path = [*siblings(trees[r.part], r.id), *siblings(top, parts.index(r.part))]
        digest = changed[r.part, r.id]
        for left, right in path:
            digest = h("".join([*left, digest, *right]))
        assert (r.subroot, r.root) == (trees[r.part][-1][0], top[-1][0])
        assert r.proof_sha256 == h("".join(x for left, right in path for x in left + right))
        assert (r.folded_root, r.verified) == (digest, digest == r.root)
        assert r.verified == (r.id % 7 != 3)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "part int, id long, leaf string, changed string"
    rows = [(1, None, h("a"), None), (1, None, h("a"), None), (None, 4, h("b"), None)]
    got = manifest.proofs(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.proofs(spark.createDataFrame([], schema)).collect() == []


def test_row_digest(spark):
    df = spark.createDataFrame([(7, None, "é\n")], "a long, b string, c string")
    assert df.select(manifest.row_digest(["a", "b", F.col("c")])).first()[0] == h("1:7-3:é\n")
