"""Strict frame decoding against a brute-force decoder, on whole tables and edge cases."""

import os
from datetime import datetime, timezone

import pytest

from rollcall.operators import frames as fr
from rollcall.sources.tables import Tables

from tests import model
from tests.tables import frames_df, frames_rows

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _decoded_map(spark, df):
    rows = fr.decode_events(df).collect()
    return {r.seq: (r.character_id, r.event_name, r.world_id, r.event_time_text) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    frames = Tables(spark, root).frames
    expect = model.decode_frames(frames_rows(root))
    got_ok = _decoded_map(spark, frames)
    got_bad = {r.seq: (r.reason, r.value) for r in fr.rejected_frames(frames).collect()}
    assert set(got_ok) | set(got_bad) == set(expect)
    assert not set(got_ok) & set(got_bad)
    for seq, (at, reason, cid, name, wid, stamp) in expect.items():
        if reason is None:
            assert got_ok[seq] == (cid, name, wid, stamp), seq
        else:
            assert got_bad[seq][0] == reason, (seq, got_bad[seq])


def test_each_seq_once_and_value_copied(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    frames = Tables(spark, root).frames
    rej = fr.rejected_frames(frames)
    assert rej.count() == rej.select("seq").distinct().count()
    raw = {seq: v for seq, _, v in frames_rows(root)}
    for r in rej.collect():
        assert raw[r.seq] == r.value
    ev = fr.valid_events(frames)
    assert ev.count() == ev.select("seq").distinct().count()
    assert ev.where("character_id = 0").count() == 0


EDGE = [
    # (value, expected reason or decoded tuple) -- made-up frames for the test
    ('{"payload":{"character_id":"+5","event_name":"PlayerLogin","timestamp":"1","world_id":"1"}}',
     (5, "PlayerLogin", 1, "1")),
    ('{"payload":{"character_id":"-5","event_name":"PlayerLogin","world_id":"007"}}', (-5, "PlayerLogin", 7, None)),
    ('{"payload":{"character_id":"9223372036854775807","world_id":"1"}}', (9223372036854775807, "", 1, None)),
    ('{"payload":{"character_id":"9223372036854775808","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":" 5","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":"5\\n","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":"5.0","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":"","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":"0x1F","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":5,"world_id":"1"}}', "bad_type"),
    ('{"payload":{"character_id":"5","world_id":"1","timestamp":17}}', "bad_type"),
    ('{"payload":{"character_id":"5","world_id":"1","event_name":true}}', "bad_type"),
    ('{"payload":{"Character_ID":"5","world_id":"1"}}', "bad_character_id"),
    ('{"payload":{"character_id":"5"}}', "bad_world_id"),
    ('{"payload":{"character_id":"5","world_id":""}}', "bad_world_id"),
    ('{"payload":{"character_id":"5","world_id":"x"}}', "bad_world_id"),
    ('{"payload":{"character_id":"5","character_id":"5","world_id":"1"}}', "bad_json"),
    ('{"payload":{"character_id":"5","world_id":"1"},"kind":"a","kind":"b"}', "bad_json"),
    ('{"payload":', "bad_json"),
    ("", "bad_json"),
    ('{"payload":null}', (0, "", 0, None)),
    ('{"kind":"heartbeat"}', (0, "", 0, None)),
    ('{"payload":"x"}', "bad_type"),
    ('[{"payload":{}}]', "bad_type"),
    ('"text"', "bad_type"),
    ('{"payload":{}}', "bad_character_id"),
    ('{"payload":{"character_id":"0","world_id":"1","event_name":"PlayerLogin"}}', (0, "PlayerLogin", 1, None)),
    ('{"payload":{"character_id":"5","world_id":"1","event_name":null,"timestamp":null}}', (5, "", 1, None)),
    ('{"payload":{"character_id":"5","world_id":"1","event_name":" playerlogin "}}', (5, " playerlogin ", 1, None)),
    ('{"payload":{"character_id":"5","world_id":"1","extra":{"deep":[1,2,{"a":1}]}}}', (5, "", 1, None)),
    ('  {"payload":{"character_id":"5","world_id":"1"}}', (5, "", 1, None)),
]


def test_edge_cases(spark):
    rows = [(i, T0, v) for i, (v, _) in enumerate(EDGE)]
    df = frames_df(spark, rows)
    ok = _decoded_map(spark, df)
    bad = {r.seq: r.reason for r in fr.rejected_frames(df).collect()}
    for i, (value, expect) in enumerate(EDGE):
        if isinstance(expect, str):
            assert bad.get(i) == expect, value
        else:
            assert ok.get(i) == expect, value
        # the brute-force model agrees with the table above
        m = model.decode_frame(value)
        assert (m[0] == expect) if isinstance(expect, str) else (m[1:] == expect), value


def test_status_partition_of_frames(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = fr.frame_outcomes(Tables(spark, root).frames)
    counts = {r.status: r.n for r in out.groupBy("status").agg({"*": "count"}).withColumnRenamed(
        "count(1)", "n").collect()}
    assert sum(counts.values()) == len(frames_rows(root))
    assert set(counts) <= {"event", "no_event", "rejected"}


def test_subscription_filter(spark):
    # made-up frames for the test
    rows = [(1, T0, '{"payload":{"character_id":"1","world_id":"2","event_name":"PlayerLogin"}}'),
            (2, T0, '{"payload":{"character_id":"2","world_id":"3","event_name":"PlayerLogin"}}'),
            (3, T0, '{"payload":{"character_id":"3","world_id":"8","event_name":"PlayerLogout"}}'),
            (4, T0, '{"payload":{"character_id":"4","world_id":"8","event_name":"playerlogout"}}'),
            (5, T0, '{"payload":{"character_id":"5","world_id":"2","event_name":"RankUp"}}')]
    ev = fr.valid_events(frames_df(spark, rows))
    got = sorted(r.seq for r in fr.subscription_filter(ev, worlds=[2, 8]).collect())
    assert got == [1, 3]
    assert sorted(r.seq for r in fr.subscription_filter(ev, names=[], worlds="all").collect()) == [1, 2, 3, 4, 5]
    assert [r.seq for r in fr.subscription_filter(ev, names="all", characters=[5]).collect()] == [5]
    ids = ev.sparkSession.createDataFrame([(3,), (5,)], "character_id long")
    assert sorted(r.seq for r in fr.subscription_filter(ev, names="all", characters=ids).collect()) == [3, 5]
