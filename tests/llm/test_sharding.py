"""Documents with copies stay together, also where nearly all documents have one."""

import random
from collections import defaultdict

from rollcall.llm import sharding


def placed(spark, rows, shards):
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, same long"), "same", shards).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        groups[r.same].add(r.shard)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    return sum(len(s) > 1 for s in groups.values())


def test_no_pair_is_cut_where_every_document_has_a_copy(spark):
    assert placed(spark, [(i, i // 2) for i in range(160_000)], 8) == 0


def test_documents_without_copies_even_the_shards_out(spark):
    assert placed(spark, [(i, i // 7) for i in range(7_000)] + [(i, -i) for i in range(1, 60)], 8) == 0


def test_fewer_groups_than_shards_are_cut(spark):
    """Sizes from 2 to a third of all rows, hardly any document without links."""
    draw = random.Random(5)
    sizes = [3_000, 1_100, 1_000, *(int(2 / (1 - draw.random()) ** 0.9) % 700 + 2 for _ in range(500))]
    rows = [(i, g) for g, n in enumerate(sizes) for i in range(n)] + [(1, -1), (None, -2)]
    draw.shuffle(rows)
    assert placed(spark, rows, 8) < 8


def test_clashing_columns_pass_through(spark):
    docs = spark.createDataFrame([(i, i % 3, "a", i, i, -i, "x") for i in range(20)],
                                 "doc_id long, same long, votes string, size long, slot long, `group` long, upto string")
    got = sharding.balanced_shards(docs, "same", 3)
    assert got.columns == ["doc_id", "same", "votes", "size", "group", "upto", "shard", "slot"]
    assert sorted((r["doc_id"], r["votes"], r["size"], r["group"]) for r in got.collect()) == [
        (i, "a", i, -i) for i in range(20)]
