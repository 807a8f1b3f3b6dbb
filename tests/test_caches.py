"""Cache upserts, freshness, stale ids and lookup batches."""

import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from rollcall.operators import caches
from rollcall.plans import reports

from tests import model
from tests.tables import frames_rows, response_rows, table_rows, utc_ts

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
MONTH_END = pd.Timestamp("2026-03-30 00:00:00", tz="UTC")


def _records(root):
    return model.normalize(response_rows(root))[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upserts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    recs = _records(root)
    cur = {r["id"]: (r["name"], r["faction_id"], r["world_id"]) for r in table_rows(root, "character_names")}
    expect = model.upsert_first(cur, recs, "character_id", ("name", "faction_id", "world_id"))
    got = {r.id: (r.name, r.faction_id, r.world_id) for r in reports.upsert_characters(spark, root).collect()}
    assert got == expect

    cur = {r["id"]: (r["alias"], r["name"], r["faction_id"], r["world_id"]) for r in table_rows(root, "outfit_names")}
    orows = [dict(id=r["outfit_id"], alias=r["outfit_alias"], name=r["outfit_name"], faction_id=r["faction_id"],
                  world_id=r["world_id"]) for r in recs]
    expect = model.upsert_first(cur, orows, "id", ("alias", "name", "faction_id", "world_id"))
    got = {r.id: (r.alias, r.name, r.faction_id, r.world_id) for r in reports.upsert_outfits(spark, root).collect()}
    assert got == expect

    cur = {r["character_id"]: (r["outfit_id"], utc_ts(r["updated"])) for r in table_rows(root, "character_outfit")}
    mrows = [dict(character_id=r["character_id"], outfit_id=r["outfit_id"], updated=utc_ts(r["fetched_at"]))
             for r in recs]
    expect = model.upsert_last(cur, mrows, "character_id", ("outfit_id", "updated"))
    got = {r.character_id: (r.outfit_id, utc_ts(r.updated)) for r in reports.upsert_memberships(spark, root).collect()}
    assert got == expect


def test_fresh_boundary(spark):
    # made-up membership rows around the 48-hour boundary
    as_of = datetime(2026, 3, 10, tzinfo=timezone.utc)
    rows = [(1, 10, as_of - timedelta(hours=48)), (2, 10, as_of - timedelta(hours=47, minutes=59)),
            (3, 0, None), (4, 5, as_of)]
    m = spark.createDataFrame(rows, "character_id long, outfit_id long, updated timestamp")
    assert sorted(r.character_id for r in caches.fresh_memberships(m, as_of).collect()) == [2, 4]


@pytest.mark.parametrize("n,flush,expect", [(39, True, [39]), (40, True, [40]), (41, True, [40, 1]),
                                            (39, False, []), (40, False, [40]), (41, False, [40]),
                                            (0, True, [])])
def test_batch_sizes(spark, n, flush, expect):
    stale = spark.createDataFrame([(1000 - i, i * 7) for i in range(n)], "character_id long, first_seq long")
    b = caches.lookup_batches(stale, 40, flush=flush).collect()
    sizes = {}
    for r in b:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert [sizes[k] for k in sorted(sizes)] == expect
    order = sorted(b, key=lambda r: (r.batch_no, r.pos))
    assert [r.character_id for r in order] == [1000 - i for i in range(len(order))]


def test_batches_many_slices(spark):
    stale = spark.createDataFrame([(i, (i * 7919) % 100003) for i in range(5000)], "character_id long, first_seq long")
    got = sorted(caches.lookup_batches(stale).collect(), key=lambda r: (r.batch_no, r.pos))
    expect = [c for c, _ in sorted([(i, (i * 7919) % 100003) for i in range(5000)], key=lambda x: x[1])]
    assert [r.character_id for r in got] == expect
    assert all(r.pos == k % 40 and r.batch_no == k // 40 for k, r in enumerate(got))


def test_stale_and_resolve(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    events = model.valid_events(model.decode_frames(frames_rows(root)))
    first = {}
    for seq, at, cid, *_ in events:
        first.setdefault(cid, seq)
    recs = _records(root)
    mem = {r["character_id"]: utc_ts(r["updated"]) for r in table_rows(root, "character_outfit")}
    for r in recs:
        mem[r["character_id"]] = utc_ts(r["fetched_at"])
    cutoff = MONTH_END - pd.Timedelta(hours=48)
    stale = sorted(c for c in first if mem.get(c) is None or not mem[c] > cutoff)
    assert sorted(r.character_id for r in reports.stale_ids(spark, root).collect()) == stale
    batches = reports.lookup_batches(spark, root).collect()
    order = [c for c in sorted(stale, key=lambda c: first[c])]
    assert [r.character_id for r in sorted(batches, key=lambda r: (r.batch_no, r.pos))] == order
    latest = {}
    for r in recs:
        if utc_ts(r["fetched_at"]) <= MONTH_END:
            latest[r["character_id"]] = r
    got = {r.character_id: (r.name, r.outfit_id, r.source_seq) for r in reports.resolve_profiles(spark, root).collect()}
    assert got == {c: (latest[c]["name"], latest[c]["outfit_id"], latest[c]["response_seq"])
                   for c in stale if c in latest}


def test_cache_age(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.age_days: r.characters for r in reports.cache_age_report(spark, root).collect()}
    fresh_at_end = reports.upsert_memberships(spark, root).where(
        "updated > timestamp'2026-03-28 00:00:00'").count()
    assert sum(v for k, v in got.items() if k is not None and k < 2) == fresh_at_end
    assert sum(got.values()) == reports.upsert_memberships(spark, root).count()


def test_profile_resolution_delay(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    events = model.valid_events(model.decode_frames(frames_rows(root)))
    first = {}
    for seq, at, cid, *_ in events:
        t = utc_ts(at)
        first[cid] = min(first.get(cid, t), t)
    cached = {r["id"] for r in table_rows(root, "character_names")}
    fetched = {}
    for r in _records(root):
        t = utc_ts(r["fetched_at"])
        fetched[r["character_id"]] = min(fetched.get(r["character_id"], t), t)
    got = {r.character_id: (utc_ts(r.labelled_at), r.delay_s) for r in
           reports.profile_resolution_delay(spark, root).collect()}
    assert set(got) == set(first)
    for c, f in first.items():
        at = f if c in cached else (max(f, fetched[c]) if c in fetched else None)
        assert got[c][0] == at
        if at is not None:
            assert abs(got[c][1] - (at - f).total_seconds()) < 1e-6


def test_batches_with_shards(spark):
    rows = [(7000 + i, (i * 37) % 1009) for i in range(700)]
    stale = spark.createDataFrame(rows, "character_id long, first_seq long")
    got = caches.lookup_batches(stale, 40, shards=3).collect()
    assert sorted(r.character_id for r in got) == sorted(c for c, _ in rows)
    first = dict(rows)
    for shard in {r.shard for r in got}:
        mine = sorted((r for r in got if r.shard == shard), key=lambda r: (r.batch_no, r.pos))
        assert [r.character_id for r in mine] == sorted((r.character_id for r in mine), key=lambda c: first[c])
        sizes = {}
        for r in mine:
            sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
        assert all(v == 40 for k, v in sizes.items() if k < max(sizes))
