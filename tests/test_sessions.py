"""Sessions, playtime and peak concurrency against sequential walks."""

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from rollcall.operators import frames as fr
from rollcall.operators import sessions as ss
from rollcall.plans import reports

from tests import model
from tests.tables import frames_df, frames_rows, utc_ts

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
HORIZON = pd.Timestamp("2026-03-30 00:00:00", tz="UTC")


def _events(root):
    return model.valid_events(model.decode_frames(frames_rows(root)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_match_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expect = {(c, s): (utc_ts(a), utc_ts(e)) for c, s, a, e in model.sessions(_events(root))}
    got = {(r.character_id, r.start_seq): (utc_ts(r.started_at), utc_ts(r.ended_at))
           for r in reports.character_sessions(spark, root).collect()}
    assert got == expect


def test_playtime_split_at_midnight(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    expect = defaultdict(float)
    for c, s, a, e in model.sessions(_events(root)):
        a, e = pd.Timestamp(a), pd.Timestamp(e) if e is not None else HORIZON
        cur = a
        while cur < e:
            nxt = min(e, (cur.normalize() + pd.Timedelta(days=1)))
            expect[(c, cur.date())] += (nxt - cur).total_seconds()
            cur = nxt
    got = {(r.character_id, r.day): r.seconds for r in reports.playtime_daily(spark, root).collect()}
    assert set(got) == {k for k, v in expect.items() if v > 0}
    for k, v in got.items():
        assert abs(v - expect[k]) < 1e-6


def test_peak_concurrency(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    online, best = set(), {}
    for seq, at, cid, name, wid, stamp in _events(root):
        if name not in ("PlayerLogin", "PlayerLogout"):
            continue
        (online.add if name == "PlayerLogin" else online.discard)(cid)
        day = pd.Timestamp(at).date()
        if day not in best or len(online) > best[day][0]:
            best[day] = (len(online), utc_ts(at))
    got = {r.day: (r.peak_online, utc_ts(r.peak_at)) for r in reports.peak_concurrency_daily(spark, root).collect()}
    assert got == best


def test_hot_character_spread_over_buckets(spark):
    # one made-up character logging in and out across many hours
    rows = []
    for i in range(200):
        name = "PlayerLogin" if i % 3 != 2 else "PlayerLogout"
        rows.append((i, T0 + timedelta(minutes=17 * i),
                     '{"payload":{"character_id":"1","world_id":"1","event_name":"%s"}}' % name))
    rows.append((500, T0 + timedelta(minutes=17 * 500), '{"payload":{"character_id":"1","world_id":"1","event_name":"PlayerLogin"}}'))
    rows += [rows[10], rows[11]]
    df = frames_df(spark, rows)
    got = sorted((r.start_seq, utc_ts(r.ended_at)) for r in ss.character_sessions(fr.event_rows(df)).collect())
    ev = [(s, t, 1, v.split('"event_name":"')[1].split('"')[0], 1, None) for s, t, v in rows]
    expect = sorted((s, utc_ts(e)) for c, s, a, e in model.sessions(ev))
    assert got == expect
