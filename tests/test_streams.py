"""Streams over seq-ordered landed files, stopped and restarted, equal the batch results."""

import json
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from rollcall.plans import reports
from rollcall.sources import schemas
from rollcall.sources.streams import read_stream
from rollcall.sources.tables import Tables
from rollcall.streaming import streams

from tests import model
from tests.tables import frames_df, frames_rows, response_rows, table_rows, utc_ts, write_tables


def land(src_root: str, table: str, order: str, dest: str, parts: int, first: int = 0, last: int | None = None):
    """Write ``table`` as ``parts`` seq-ordered files (only parts first..last-1), oldest first."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet")).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    n = t.num_rows
    last = parts if last is None else last
    for i in range(first, last):
        chunk = t.slice(n * i // parts, n * (i + 1) // parts - n * i // parts)
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


def _two_phase(spark, src, scratch, table="frames", order="seq", parts=6, max_files=2):
    landing = os.path.join(scratch, "landing")
    land(src, table, order, landing, parts, 0, parts // 2)
    first = lambda: read_stream(spark, landing, table, "*.parquet", max_files)
    return landing, first


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_presence_and_quarantine_streams(spark, src, scratch):
    landing, stream = _two_phase(spark, src, scratch)
    out = os.path.join(scratch, "out")
    streams.run_presence_stream(spark, stream(), out, restarts=0)
    streams.run_rejected_stream(spark, stream(), os.path.join(scratch, "q"), restarts=0)
    land(src, "frames", "seq", landing, 6, 3, 6)
    final = streams.run_presence_stream(spark, stream(), out, restarts=1)
    got = {r.character_id: r.is_online for r in final.collect()}
    online = {r.character_id for r in reports.presence_snapshot(spark, src).collect()}
    assert {c for c, on in got.items() if on} == online
    q = streams.run_rejected_stream(spark, stream(), os.path.join(scratch, "q"), restarts=1)
    expect = sorted((r.seq, r.reason) for r in reports.rejected_frames(spark, src).collect())
    assert sorted((r.seq, r.reason) for r in q.collect()) == expect


def test_session_stream_emits_closed_sessions_once(spark, src, scratch):
    landing, stream = _two_phase(spark, src, scratch)
    out = os.path.join(scratch, "s")
    streams.run_session_stream(spark, stream(), out, restarts=0)
    land(src, "frames", "seq", landing, 6, 3, 6)
    got = streams.run_session_stream(spark, stream(), out, restarts=1).collect()
    expect = reports.character_sessions(spark, src).where("ended_at is not null").collect()
    key = lambda r: (r.character_id, r.start_seq, utc_ts(r.started_at), utc_ts(r.ended_at))
    assert sorted(map(key, got)) == sorted(map(key, expect))


def test_session_stream_with_one_dominant_character(spark, scratch):
    """A character with nine tenths of the events, over several files with repeated frames and a restart.

    The frames are made up for this test.
    """
    start = datetime(2026, 3, 2)
    rows = []
    for seq in range(3000):
        who = 7 if seq % 10 else 100 + seq % 70
        name = "PlayerLogin" if seq * 7919 % 5 < 3 else "PlayerLogout"
        value = json.dumps({"payload": {"character_id": str(who), "event_name": name, "world_id": "1"}})
        rows += [(seq, start + timedelta(seconds=20 * seq), value)] * (2 if seq % 500 in (0, 499) else 1)
    src = write_tables(spark, os.path.join(scratch, "src"), {"frames": frames_df(spark, rows).coalesce(1)})
    landing, stream = _two_phase(spark, src, scratch)
    out = os.path.join(scratch, "s")
    streams.run_session_stream(spark, stream(), out, restarts=0)
    land(src, "frames", "seq", landing, 6, 3, 6)
    got = streams.run_session_stream(spark, stream(), out, restarts=1)
    expect = [s for s in model.sessions(model.valid_events(model.decode_frames(rows))) if s[3] is not None]
    assert sorted((r.character_id, r.start_seq, r.started_at, r.ended_at) for r in got.collect()) == sorted(expect)


def test_enrichment_stream_against_a_walk(spark, src, scratch):
    """Lookups of 40 ids per micro-batch, over several files and a restart."""
    landing, stream = _two_phase(spark, src, scratch)
    out, t = os.path.join(scratch, "e"), Tables(spark, src)
    streams.run_enrichment_stream(spark, stream(), t, out, restarts=0)
    land(src, "frames", "seq", landing, 6, 3, 6)
    view = streams.run_enrichment_stream(spark, stream(), t, out, restarts=1)

    rows = sorted(frames_rows(src), key=lambda r: r[0])
    records, _ = model.normalize(response_rows(src))
    by_id = {}
    for r in records:
        by_id.setdefault(r["character_id"], []).append(r)
    chars = {r["id"]: (r["name"], r["faction_id"], r["world_id"]) for r in table_rows(src, "character_names")}
    members = {r["character_id"]: (r["outfit_id"], r["updated"]) for r in table_rows(src, "character_outfit")}
    outfits = {r["id"]: (r["alias"], r["name"]) for r in table_rows(src, "outfit_names")}
    lookups, n = [], len(rows)
    for batch_id, (first, last) in enumerate([(0, 2), (2, 3), (3, 5), (5, 6)]):  # files of each micro-batch
        events = model.valid_events(model.decode_frames(rows[n * first // 6:n * last // 6]))
        now = max(utc_ts(e[1]) for e in events)
        queue = list(dict.fromkeys(e[2] for e in events))
        updated = {c: utc_ts(m[1]) for c, m in members.items()}
        queue = [c for c in queue if updated.get(c) is None or updated[c] <= now - timedelta(hours=48)]
        for i in range(0, len(queue), 40):
            found = [[r for r in by_id.get(c, []) if utc_ts(r["fetched_at"]) <= now][-1:] for c in queue[i:i + 40]]
            lookups.append((batch_id, i // 40, len(found), sum(map(len, found))))
            for r in sum(found, []):
                chars.setdefault(r["character_id"], (r["name"], r["faction_id"], r["world_id"]))
                outfits.setdefault(r["outfit_id"], (r["outfit_alias"], r["outfit_name"]))
                members[r["character_id"]] = (r["outfit_id"], r["fetched_at"])
    stored = spark.read.parquet(os.path.join(out, "lookups"))
    assert sorted((r.batch_id, r.batch_no, r.asked, r.returned) for r in stored.collect()) == lookups
    got = {r.character_id: (r.name, r.faction_id, r.world_id, r.outfit_id, utc_ts(r.updated),
                            r.outfit_alias, r.outfit_name) for r in view.collect()}
    expect = {}
    for c in chars.keys() | members.keys():
        outfit, at = members.get(c, (None, None))
        expect[c] = (*chars.get(c, (None,) * 3), outfit, utc_ts(at), *outfits.get(outfit, (None, None)))
    assert got == expect


def test_gauge_and_tracker_streams(spark, src, scratch):
    landing, stream = _two_phase(spark, src, scratch)
    rlanding = land(src, "responses", "response_seq", os.path.join(scratch, "rl"), 4, 0, 2)
    rstream = lambda: read_stream(spark, rlanding, "responses", "*.parquet", 1)
    t = Tables(spark, src)
    g_out, t_out = os.path.join(scratch, "g"), os.path.join(scratch, "t")
    streams.run_online_gauge_stream(spark, stream(), t, g_out, restarts=0)
    streams.run_tracker_stream(spark, stream(), rstream(), t, t_out, restarts=0)
    land(src, "frames", "seq", landing, 6, 3, 6)
    land(src, "responses", "response_seq", rlanding, 4, 2, 4)
    gauge = streams.run_online_gauge_stream(spark, stream(), t, g_out, restarts=1)
    online = reports.presence_reset(spark, src)
    chars = reports.upsert_characters(spark, src)
    from rollcall.operators import gauges
    expect = gauges.online_players_gauge(gauges.online_roster(online, chars, t.faction_names, t.world_names))
    assert sorted(tuple(r) for r in gauge.collect()) == sorted(tuple(r) for r in expect.collect())
    lines = streams.run_tracker_stream(spark, stream(), rstream(), t, t_out, restarts=1)
    from rollcall.plans import jobs
    batch = jobs.tracker_batch(spark, src, os.path.join(scratch, "b"))
    outfit = batch.where("family = 'outfit_members_online'").drop("family")
    players = batch.where("family = 'online_players'").select("faction", "server", "online")
    expect_lines = gauges.exposition_lines(outfit, players)
    assert sorted(tuple(r) for r in lines.collect()) == sorted(tuple(r) for r in expect_lines.collect())
    quarantine = spark.read.parquet(os.path.join(t_out, "state", "quarantine"))
    assert sorted(r.seq for r in quarantine.collect()) == sorted(r.seq for r in reports.rejected_frames(spark, src).collect())


def test_tracker_quarantines_copies_in_two_batches_once(spark, src, scratch):
    # made-up frames that don't decode, each landed twice; the files split one pair
    at = datetime(2026, 3, 2)
    rows = [(i // 2, at + timedelta(seconds=i // 2), f"not json {i // 2}") for i in range(6)]
    small = write_tables(spark, os.path.join(scratch, "src"), {"frames": frames_df(spark, rows).coalesce(1)})
    landing = land(small, "frames", "seq", os.path.join(scratch, "landing"), 2)
    responses = land(src, "responses", "response_seq", os.path.join(scratch, "responses"), 4, 0, 1)
    out = os.path.join(scratch, "t")
    streams.run_tracker_stream(spark, read_stream(spark, landing, "frames", "*.parquet", 1),
                               read_stream(spark, responses, "responses", "*.parquet", 1), Tables(spark, src), out)
    quarantine = spark.read.parquet(os.path.join(out, "state", "quarantine"))
    assert sorted((r.seq, r.batch_id) for r in quarantine.collect()) == [(0, 0), (1, 0), (2, 1)]


def test_login_rate_windows_bounds(spark, src, scratch):
    import pandas as pd
    landing, stream = _two_phase(spark, src, scratch, parts=4, max_files=1)
    land(src, "frames", "seq", landing, 4, 2, 4)
    got = {(utc_ts(r.window_start), r.world_id): r.logins
           for r in streams.run_login_rate_stream(spark, stream(), os.path.join(scratch, "w")).collect()}
    full, ontime = {}, {}
    latest = None
    for seq, at, cid, name, wid, stamp in model.valid_events(model.decode_frames(frames_rows(src))):
        if name != "PlayerLogin" or stamp is None or not (stamp.isascii() and stamp.isdigit()):
            continue
        t = pd.Timestamp(int(stamp), unit="s", tz="UTC")
        key = (t.floor("5min"), wid)
        full[key] = full.get(key, 0) + 1
        if latest is None or t >= latest - pd.Timedelta(minutes=10):
            ontime[key] = ontime.get(key, 0) + 1
        latest = t if latest is None else max(latest, t)
    for key, n in ontime.items():
        assert key in got and n <= got[key], key
    for key, n in got.items():
        assert n <= full[key], key


def test_open_windows_are_revised(spark, scratch):
    # made-up logins of one window, in two files
    at = datetime(2026, 3, 2)
    value = '{"payload":{"character_id":"%d","event_name":"PlayerLogin","world_id":"1","timestamp":"1772409601"}}'
    rows = [(i, at + timedelta(seconds=i), value % (i + 1)) for i in range(6)]
    src = write_tables(spark, os.path.join(scratch, "src"), {"frames": frames_df(spark, rows).coalesce(1)})
    landing = land(src, "frames", "seq", os.path.join(scratch, "landing"), 2)
    out = os.path.join(scratch, "w")
    final = streams.run_login_rate_stream(spark, read_stream(spark, landing, "frames", "*.parquet", 1), out).collect()
    assert [r.logins for r in final] == [6]
    revisions = spark.read.parquet(os.path.join(out, "revisions")).orderBy("batch_id").collect()
    assert [r.logins for r in revisions] == [3, 6]


def test_resumed_streams_forget_players_from_before_a_new_restart(spark, src, scratch):
    # made-up logins of one player each; the tracker restarts at seq 1 while the streams are stopped
    at = datetime(2026, 3, 2)
    players = [r["id"] for r in table_rows(src, "character_names") if r["world_id"] and r["faction_id"] in (1, 2, 3)][:4]
    value = '{"payload":{"character_id":"%d","event_name":"PlayerLogin","world_id":"1"}}'
    rows = [(i, at + timedelta(seconds=i), value % p) for i, p in enumerate(players)]
    feed = write_tables(spark, os.path.join(scratch, "src"), {"frames": frames_df(spark, rows).coalesce(1)})
    t = Tables(spark, src)
    folders = {}
    for name, marks in (("before", []), ("after", [(1, at, "made up")])):
        folders[name] = os.path.join(scratch, name)
        write_tables(spark, folders[name], {
            "resets": spark.createDataFrame(marks, schemas.RESETS), "responses": t.responses.limit(0),
            **{n: getattr(t, n) for n in ("character_names", "character_outfit", "outfit_names", "faction_names", "world_names")}})
    landing = os.path.join(scratch, "landing")
    responses = read_stream(spark, folders["before"] + "/responses.parquet", "responses", "*.parquet")
    counts = []
    for name, first in (("before", 0), ("after", 1)):
        land(feed, "frames", "seq", landing, 2, first, first + 1)
        stream, tables = read_stream(spark, landing, "frames", "*.parquet"), Tables(spark, folders[name])
        gauge = streams.run_online_gauge_stream(spark, stream, tables, os.path.join(scratch, "g"))
        text = streams.run_tracker_stream(spark, stream, responses, tables, os.path.join(scratch, "t"))
        samples = [r.line for r in text.collect() if r.line.startswith("online_players{")]
        counts.append((sum(r.online for r in gauge.collect()), sum(int(line.split()[-1]) for line in samples)))
    assert counts == [(2, 2), (3, 3)]


@pytest.fixture(scope="module")
def part_files(spark, data_dir, tmp_path_factory):
    """The smallest table set with every table as a directory of part files."""
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    return write_tables(spark, str(tmp_path_factory.mktemp("parts")), {
        name: getattr(t, name).repartition(3) for name in (
            "frames", "responses", "resets", "character_names", "character_outfit", "outfit_names",
            "faction_names", "world_names")})


@pytest.mark.parametrize("stream", [
    streams.login_rate_windows,
    streams.online_gauge_stream,
    streams.presence_stream,
    streams.rejected_frames_stream,
    streams.session_stream,
    streams.tracker_stream,
    streams.enrichment_stream,
])
def test_stream_reads_tables_of_part_files(spark, data_dir, part_files, stream):
    got = stream(spark, part_files).collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, stream(spark, os.path.join(data_dir, "sf0.001")).collect()))
