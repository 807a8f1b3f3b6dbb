"""Profile response decoding against a brute-force decoder."""

import json
import os
from datetime import datetime, timezone

import pytest

from rollcall.operators import profiles as pr
from rollcall.sources.tables import Tables

from tests import model
from tests.tables import response_rows, responses_df

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    responses = Tables(spark, root).responses
    records, usable = model.normalize(response_rows(root))
    got = {(r.response_seq, r.pos): r for r in pr.normalize_profiles(responses).collect()}
    assert len(got) == len(records)
    for rec in records:
        g = got[(rec["response_seq"], rec["pos"])]
        for k in ("character_id", "name", "faction_id", "world_id", "outfit_id", "outfit_alias",
                  "outfit_name", "outfit_merged_id", "leader_id", "member_count"):
            assert getattr(g, k) == rec[k], (k, rec)
    yields = {r.response_seq: r.usable for r in pr.lookup_yield(responses).collect()}
    assert yields == usable


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoders_match_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    responses = Tables(spark, root).responses
    bodies = {}
    for rseq, at, body in response_rows(root):
        bodies[rseq] = body
    chars = {(r.response_seq, r.pos): r for r in pr.decode_characters(responses).collect()}
    outfits = {(r.response_seq, r.pos): r for r in pr.decode_outfits(responses).collect()}
    exploded = {(r.response_seq, r.pos): r.record for r in pr.explode_profiles(responses).collect()}
    n = 0
    for rseq, body in bodies.items():
        err, recs = model.body_records(body)
        try:
            whole = model.parse(body)
            listed = whole.get("character_list") if isinstance(whole, dict) else None
        except model.Bad:
            listed = None
        listed = listed if isinstance(listed, list) else []
        for pos, rec in enumerate(listed):
            n += 1
            assert json.loads(exploded[(rseq, pos)]) == rec
            c = model.decode_character(rec)
            g = chars[(rseq, pos)]
            assert (g.status, g.character_id, g.faction_id, g.world_id, g.name) == c, rec
            o = model.decode_outfit(rec)
            go = outfits[(rseq, pos)]
            assert (go.status, go.outfit_id, go.merged_id, go.leader_id, go.member_count,
                    go.alias, go.name) == o[:7], rec
    assert n == len(exploded) == len(chars) == len(outfits)


def test_issues_and_voiding(spark):
    ok_rec = {"character_id": "1", "name": {"first": "A"}, "faction_id": "1", "world_id": "2"}
    # made-up lookup responses for the test
    bodies = [
        json.dumps({"character_list": [ok_rec], "returned": 1}),
        json.dumps({"character_list": [ok_rec, {"character_id": "2", "faction_id": "1", "world_id": "2",
                                                  "outfit": {"outfit_id": "9", "leader_character_id": "1",
                                                             "member_count": "x"}}]}),
        json.dumps({"error": "x"}),
        '{"character_list":[',
        json.dumps({"character_list": [], "returned": 0}),
        json.dumps({"character_list": "no", "returned": 1}),
        json.dumps({"character_list": [ok_rec], "returned": "1"}),
        json.dumps({"character_list": [{"character_id": "3", "faction_id": "1"},
                                       {"character_id": "4", "faction_id": "2", "world_id": "1",
                                        "outfit": {"outfit_id": "7", "alias": "Q"}}]}),
        json.dumps([ok_rec]),
    ]
    df = responses_df(spark, [(i, T0, "1,2", b) for i, b in enumerate(bodies)])
    issues = sorted((r.response_seq, r.pos, r.issue, r.field) for r in pr.profile_issues(df).collect())
    assert (1, 1, "error", "outfit.member_count") in issues
    assert (3, None, "error", "body") in issues
    assert (5, None, "error", "character_list") in issues
    assert (6, None, "error", "returned") in issues
    assert (8, None, "error", "body") in issues
    assert (7, 0, "no_world", "world_id") in issues
    assert (7, 1, "no_leader", "leader_character_id") in issues
    assert not [i for i in issues if i[0] in (0, 2, 4)]
    usable = {r.response_seq: r.usable for r in pr.lookup_yield(df).collect()}
    assert usable == {0: True, 1: False, 2: True, 3: False, 4: True, 5: False, 6: False, 7: True, 8: False}
    recs = {(r.response_seq, r.pos): r for r in pr.normalize_profiles(df).collect()}
    assert set(recs) == {(0, 0), (7, 0), (7, 1)}
    assert (recs[(7, 0)].name, recs[(7, 0)].world_id) == ("", 0)
    assert (recs[(7, 1)].outfit_id, recs[(7, 1)].outfit_alias) == (0, "Q")


def test_lookup_yield_counts(spark):
    # a made-up lookup response, landed twice
    body = json.dumps({"character_list": [
        {"character_id": "1", "faction_id": "1", "world_id": "2"},
        {"character_id": "3", "faction_id": "1", "world_id": "2"}]})
    df = responses_df(spark, [(1, T0, " 1, 2 ,2,,3 ", body), (1, T0, " 1, 2 ,2,,3 ", body)])
    (r,) = pr.lookup_yield(df).collect()
    assert (r.requested, r.returned, r.missing, r.usable) == (3, 2, 1, True)


def test_odd_but_valid_records(spark):
    """Made-up responses: an outfit time beyond any timestamp, a numeric member that is ignored, a bad count."""
    outfit = {"outfit_id": "5", "outfit_id_merged": "0", "leader_character_id": "9", "member_count": "3", "alias": "A",
              "name": "N", "time_created": str(-2 ** 63), "member_since_date": 7, "time_created_date": None}
    good = {"character_list": [{"character_id": "1", "name": {"first": "x"}, "faction_id": "1", "world_id": "1",
                                "outfit": outfit}], "returned": 1}
    bad = {"character_list": [{"character_id": "2", "name": {"first": "y"}, "faction_id": "1"}], "returned": "1"}
    df = spark.createDataFrame([(1, T0, "1", json.dumps(good)), (2, T0, "2", json.dumps(bad))],
                               "response_seq long, fetched_at timestamp, request_ids string, body string")
    row = pr.decode_outfits(df).where("response_seq = 1").first()
    assert row.status == "ok" and row.time_created is None
    assert [r.character_id for r in pr.normalize_profiles(df).collect()] == [1]
    issues = {(r.response_seq, r.pos is None, r.issue) for r in pr.profile_issues(df).collect()}
    assert issues == {(2, True, "error"), (2, False, "no_world")}
