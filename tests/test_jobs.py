"""Jobs write their tables and agree with the read-only reports."""

import os

import pytest

from rollcall.plans import jobs, reports
from rollcall.sources import state_store

from tests.tables import table_rows


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_frames_ingest(spark, src, scratch):
    out = jobs.frames_ingest(spark, src, scratch)
    assert out.count() == out.select("seq").distinct().count() == len({r["seq"] for r in table_rows(src, "frames")})
    assert os.path.isdir(os.path.join(scratch, "events")) and os.path.isdir(os.path.join(scratch, "quarantine"))
    rej = {r.seq: r.reason for r in reports.rejected_frames(spark, src).collect()}
    got = {r.seq: r.reason for r in out.where("status = 'rejected'").collect()}
    assert got == rej
    assert out.where("status = 'event'").count() == reports.valid_events(spark, src).count()


def test_responses_and_cache_jobs(spark, src, scratch):
    recs = jobs.responses_ingest(spark, src, os.path.join(scratch, "r"))
    assert recs.count() == reports.normalize_profiles(spark, src).count()
    view = jobs.cache_refresh_job(spark, src, os.path.join(scratch, "c"))
    chars = {r.id: r for r in reports.upsert_characters(spark, src).collect()}
    members = {r.character_id: r for r in reports.upsert_memberships(spark, src).collect()}
    outfits = {r.id: r for r in reports.upsert_outfits(spark, src).collect()}
    rows = {r.character_id: r for r in view.collect()}
    assert set(rows) == set(chars) | set(members)
    for cid, r in rows.items():
        c, m = chars.get(cid), members.get(cid)
        assert r.name == (c.name if c else None)
        assert r.outfit_id == (m.outfit_id if m else None)
        o = outfits.get(r.outfit_id)
        assert r.outfit_alias == (o.alias if o else None)
    for t in ("character_names", "outfit_names", "character_outfit", "profile_issues"):
        assert os.path.isdir(state_store.table_dir(os.path.join(scratch, "c"), t))


def test_presence_job_and_resume(spark, src, scratch):
    online = jobs.presence_job(spark, src, os.path.join(scratch, "p"))
    assert sorted(r.character_id for r in online.collect()) == sorted(
        r.character_id for r in reports.presence_reset(spark, src).collect())
    resumed = jobs.restart_resume(spark, src, os.path.join(scratch, "rr"))
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(
        tuple(r) for r in reports.restart_resume_roster(spark, src).collect())


def test_metrics_scrape_writes_text(spark, src, scratch):
    lines = jobs.metrics_scrape(spark, src, scratch)
    text_dir = os.path.join(scratch, "metrics.txt")
    parts = [f for f in os.listdir(text_dir) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(text_dir, parts[0]), encoding="utf-8") as fh:
        text = fh.read()
    expect = [r.line for r in lines.orderBy("family_no", "line_no").collect()]
    assert text == "".join(line + "\n" for line in expect)
    n_outfit = reports.outfit_members_online(spark, src).count()
    assert expect[0].startswith("# HELP outfit_members_online") and expect[n_outfit + 2].startswith("# HELP online_players")


def test_tracker_batch_matches_reports(spark, src, scratch):
    got = jobs.tracker_batch(spark, src, scratch)
    from rollcall.operators import gauges
    from rollcall.sources.tables import Tables
    t = Tables(spark, src)
    online = reports.presence_reset(spark, src)
    p = gauges.online_players_gauge(gauges.online_roster(online, reports.upsert_characters(spark, src),
                                                         t.faction_names, t.world_names))
    o = gauges.outfit_members_online(gauges.online_outfit_roster(
        online, reports.upsert_memberships(spark, src), reports.upsert_outfits(spark, src),
        t.faction_names, t.world_names))
    expect = jobs.gauge_rows(o, p)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    assert os.path.isdir(os.path.join(scratch, "quarantine"))
    assert os.path.isdir(os.path.join(scratch, "online_players"))


def test_presence_job_replaces_its_table(spark, src, data_dir, scratch):
    jobs.presence_job(spark, src, scratch)
    second = jobs.presence_job(spark, os.path.join(data_dir, "sf0.001"), scratch)
    want = {r[0] for r in reports.presence_reset(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert {r[0] for r in second.collect()} == want
    assert {r[0] for r in state_store.read_current(spark, scratch, "online_players").collect()} == want


def test_upserts_store_their_table(spark, src, scratch):
    merged = reports.upsert_characters(spark, src, scratch)
    assert merged.count() == state_store.read_state(spark, scratch, "character_names").count() > 0
