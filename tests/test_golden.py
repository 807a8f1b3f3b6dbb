"""A small hand-derived scenario through the whole tracker.

All frames and profiles below are made up for the test.
"""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from rollcall.operators import caches, gauges
from rollcall.plans import jobs, reports
from rollcall.sources import schemas
from rollcall.sources.dimensions import seed_dimensions

from tests.tables import write_tables

T = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _frame(cid, name="PlayerLogin", world="17"):
    return json.dumps({"payload": {"character_id": cid, "event_name": name, "timestamp": "1700000000",
                                   "world_id": world}})


def _rec(cid, name, faction, world, outfit=None, leader=True):
    r = {"character_id": str(cid), "name": {"first": name}, "faction_id": str(faction)}
    if world is not None:
        r["world_id"] = str(world)
    if outfit:
        oid, alias, oname = outfit
        o = {"outfit_id": str(oid), "outfit_id_merged": str(oid), "member_count": "10", "alias": alias,
             "name": oname, "time_created": "1400000000"}
        if leader:
            o["leader_character_id"] = "1"
        r["outfit"] = o
    return r


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    frames = [_frame("101"), _frame("101"), _frame("102"), _frame("103"), _frame("103", "PlayerLogout"),
              _frame("104", "PlayerLogout"), '{"type":"heartbeat"}', '{"payload":', _frame("0"),
              _frame("105"), _frame("106"), _frame("107"), _frame("108"), _frame("abc"), _frame("102", "Other"),
              _frame("109"), _frame("110")]
    frame_rows = [(i + 1, T + timedelta(minutes=i), v) for i, v in enumerate(frames)]
    r1 = [_rec(101, "Ann", 1, 17, (900, "AAA", "Alpha")), _rec(102, "Bob", 2, 10, (900, "ZZZ", "Renamed")),
          _rec(103, "Cy", 1, 17, (900, "AAA", "Alpha")), _rec(105, "Di", 3, 13),
          _rec(106, "Ed", 1, None, (900, "AAA", "Alpha")), _rec(107, "Flo", 4, 17, (901, "BBB", "Beta")),
          _rec(109, "Gus", 3, 13, (902, "CCC", "Gamma"), leader=False)]
    r2 = [_rec(110, "Hal", 1, 17, (903, "AAA", "Alpha")), _rec(105, "Dee", 2, 1, (904, "DDD", "Delta"))]
    responses = [(1, T, "101,102,103,105,106,107,109", json.dumps({"character_list": r1, "returned": 7})),
                 (2, T + timedelta(days=1), "110,105", json.dumps({"character_list": r2, "returned": 2}))]
    factions, worlds = seed_dimensions(spark)
    empty = lambda name: spark.createDataFrame([], schemas.BY_NAME[name])
    write_tables(spark, root, {
        "frames": spark.createDataFrame(frame_rows, schemas.FRAMES),
        "responses": spark.createDataFrame(responses, schemas.RESPONSES),
        "resets": spark.createDataFrame([(0, T - timedelta(days=1), "start")], schemas.RESETS),
        "faction_names": factions, "world_names": worlds,
        "character_names": empty("character_names"), "character_outfit": empty("character_outfit"),
        "outfit_names": empty("outfit_names"), "online_players": empty("online_players"),
    })
    return root


def test_presence_and_caches(spark, golden):
    assert sorted(r.character_id for r in reports.presence_reset(spark, golden).collect()) == \
        [101, 102, 105, 106, 107, 108, 109, 110]
    chars = {r.id: (r.name, r.faction_id, r.world_id) for r in reports.upsert_characters(spark, golden).collect()}
    assert len(chars) == 8 and chars[105] == ("Di", 3, 13) and chars[106] == ("", 1, 0)
    outfits = {r.id: (r.alias, r.name, r.faction_id, r.world_id) for r in reports.upsert_outfits(spark, golden).collect()}
    assert outfits == {0: ("", "", 3, 13), 900: ("AAA", "Alpha", 1, 17), 901: ("BBB", "Beta", 4, 17),
                       903: ("AAA", "Alpha", 1, 17), 904: ("DDD", "Delta", 2, 1)}
    members = {r.character_id: r.outfit_id for r in reports.upsert_memberships(spark, golden).collect()}
    assert members == {101: 900, 102: 900, 103: 900, 106: 900, 105: 904, 107: 901, 109: 0, 110: 903}


def test_stale_ids_at_the_expiry_boundary(spark, golden):
    from rollcall.operators import frames, profiles
    from rollcall.sources.tables import Tables
    t = Tables(spark, golden)
    pending = caches.pending_ids(frames.event_rows(t.frames))
    members = caches.upsert_memberships(t.character_outfit, profiles.normalize_profiles(t.responses))
    at = lambda s: sorted(r.character_id for r in caches.stale_ids(pending, members, s).collect())
    assert at("2024-01-02 23:59:59") == [104, 108]
    assert at("2024-01-03 00:00:00") == [101, 102, 103, 104, 106, 107, 108, 109]


def test_exposition(spark, golden, tmp_path):
    out = str(tmp_path)
    batch = jobs.tracker_batch(spark, golden, os.path.join(out, "t"))
    outfit = batch.where("family = 'outfit_members_online'").drop("family")
    players = batch.where("family = 'online_players'").select("faction", "server", "online")
    lines = [r.line for r in gauges.exposition_lines(outfit, players).orderBy("family_no", "line_no").collect()]
    assert lines == [
        "# HELP outfit_members_online Number of members currently online from an outfit.",
        "# TYPE outfit_members_online gauge",
        'outfit_members_online{alias="AAA",name="Alpha",faction="VS",server="Emerald"} 4',
        'outfit_members_online{alias="DDD",name="Delta",faction="NC",server="Connery"} 1',
        "# HELP online_players Number of players online.",
        "# TYPE online_players gauge",
        'online_players{faction="NC",server="Miller"} 1',
        'online_players{faction="TR",server="Cobalt"} 2',
        'online_players{faction="VS",server="Emerald"} 2',
    ]
