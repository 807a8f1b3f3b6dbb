"""Refresh schedule, membership history, moves, drift, merges and roster sizes."""

import json
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from rollcall.plans import reports

from tests import model
from tests.tables import frames_rows, response_rows, utc_ts

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_refresh_matches_walk(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    times = defaultdict(list)
    for seq, at, cid, *_ in model.valid_events(model.decode_frames(frames_rows(root))):
        times[cid].append(utc_ts(at))
    expect = sorted((c, t) for c, ts in times.items() for t in model.refresh_schedule(ts))
    got = sorted((r.character_id, utc_ts(r.refresh_at)) for r in reports.refresh_schedule(spark, root).collect())
    assert got == expect


def test_cache_expiry_tradeoff(spark, data_dir):
    """Every expiry time against a walk through the events, on given and on odd tables."""
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        records, times = defaultdict(list), defaultdict(list)
        for r in model.normalize(response_rows(root))[0]:
            records[r["character_id"]].append((utc_ts(r["fetched_at"]), r["outfit_id"]))
        for seq, at, cid, *_ in model.valid_events(model.decode_frames(frames_rows(root))):
            times[cid].append(utc_ts(at))

        def outfit(cid, t):
            return next((o for at, o in records[cid] if at >= t), records[cid][-1][1])

        got = {r.ttl_hours: tuple(r)[1:] for r in reports.cache_expiry_tradeoff(spark, root).collect()}
        assert list(sorted(got)) == [6, 12, 24, 48, 96, 168]
        for ttl, found in got.items():
            lookups = outdated = 0
            for cid, ts in times.items():
                due = model.refresh_schedule(sorted(ts), timedelta(hours=ttl))
                lookups += len(due)
                if records[cid]:
                    outdated += sum(outfit(cid, t) != outfit(cid, max(d for d in due if d <= t)) for t in ts)
            assert found == (lookups, -(-lookups // 40), sum(map(len, times.values())), outdated)


def _by_char(recs):
    out = defaultdict(list)
    for r in recs:
        out[r["character_id"]].append(r)
    return out


def test_membership_history_and_changes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    recs = model.normalize(response_rows(root))[0]
    versions = []
    for cid, rs in _by_char(recs).items():
        cur = []
        for r in rs:
            if not cur or cur[-1]["outfit_id"] != r["outfit_id"]:
                cur.append(r)
        for i, v in enumerate(cur):
            nxt = utc_ts(cur[i + 1]["fetched_at"]) if i + 1 < len(cur) else None
            prev = cur[i - 1]["outfit_id"] if i else None
            versions.append((cid, v["outfit_id"], v["response_seq"], v["pos"], utc_ts(v["fetched_at"]), nxt, prev))
    got = sorted((r.character_id, r.outfit_id, r.from_seq, r.from_pos, utc_ts(r.valid_from), utc_ts(r.valid_to))
                 for r in reports.membership_history(spark, root).collect())
    assert got == sorted(v[:6] for v in versions)
    changes = defaultdict(lambda: [0, 0])
    for cid, o, s, p, frm, to, prev in versions:
        if prev is None:
            continue
        if o != 0:
            changes[(frm.date(), o)][0] += 1
        if prev != 0:
            changes[(frm.date(), prev)][1] += 1
    got = {(r.day, r.outfit_id): [r.joins, r.leaves] for r in reports.membership_changes_daily(spark, root).collect()}
    assert got == dict(changes)


def test_character_moves(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    recs = [r for r in model.normalize(response_rows(root))[0] if r["world_id"] != 0]
    expect = []
    for cid, rs in _by_char(recs).items():
        for a, b in zip(rs, rs[1:]):
            for f in ("name", "faction_id", "world_id"):
                if a[f] != b[f]:
                    expect.append((cid, b["response_seq"], b["pos"], f, str(a[f]), str(b[f])))
    got = sorted(tuple(r) for r in reports.character_moves(spark, root).collect())
    assert got == sorted(expect)


def _outfit_record(cid, oid, merged, alias="A", name="N", count="3"):
    return {"character_id": str(cid), "faction_id": "1", "world_id": "2",
            "outfit": {"outfit_id": str(oid), "outfit_id_merged": str(merged), "leader_character_id": "1",
                       "member_count": count, "alias": alias, "name": name, "time_created": "1400000000"}}


def test_label_drift_and_roster_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    recs = model.normalize(response_rows(root))[0]
    latest = {}
    for r in recs:
        if r["outfit_id"] != 0:
            latest[r["outfit_id"]] = r
    drift = {r.id: (r.latest_alias, r.latest_name) for r in reports.outfit_label_drift(spark, root).collect()}
    cached = {r.id: (r.alias, r.name) for r in reports.upsert_outfits(spark, root).collect()}
    for oid, r in latest.items():
        differs = cached[oid] != (r["outfit_alias"], r["outfit_name"])
        assert (oid in drift) == differs
    sizes = {r.outfit_id: (r.reported, r.observed) for r in reports.outfit_roster_size(spark, root).collect()}
    members = defaultdict(int)
    for r in reports.upsert_memberships(spark, root).collect():
        members[r.outfit_id] += 1
    assert sizes == {o: (r["member_count"], members.get(o, 0)) for o, r in latest.items()}
