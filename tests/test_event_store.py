"""The typed event store and the reports that read it."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.plans import jobs, reports
from rollcall.sources import event_store
from rollcall.sources.tables import Tables, read_table

from tests import model
from tests.tables import frames_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def walked(root):
    events = model.valid_events(model.decode_frames(frames_rows(root)))
    out, seen = defaultdict(lambda: [0, 0, set(), 0]), set()
    for seq, at, cid, name, world, _ in events:
        row = out[at.date(), world]
        row[0] += name == "PlayerLogin"
        row[1] += name == "PlayerLogout"
        row[2].add(cid)
        row[3] += cid not in seen
        seen.add(cid)
    return sorted(((*k, a, b, len(c), n) for k, (a, b, c, n) in out.items()), key=repr)


def test_daily_report_in_any_order_and_twice(spark, src, scratch):
    want = walked(src)
    assert rows(jobs.daily_report_job(spark, src, f"{scratch}/a")) == want
    feed = Tables(spark, src).frames
    cut = feed.select(F.percentile("seq", 0.4)).first()[0]
    # frames around the cut come with both parts, the later part is landed first and then again
    late, early = feed.where(F.col("seq") > cut - 9), feed.where(F.col("seq") <= cut + 9)
    for part, frames in ((7, late), (2, early), (7, late)):
        report = jobs.update_daily_report(frames, f"{scratch}/b", part)
    assert rows(report) == want
    assert event_store.read(spark, f"{scratch}/b").count() == reports.valid_events(spark, src).count()


def test_reports_read_the_store(spark, src, scratch):
    for name in ("resets", "character_outfit", "responses"):
        read_table(spark, src, name).write.parquet(f"{scratch}/{name}.parquet")  # no frames: they are not needed
    event_store.land(Tables(spark, src).frames, f"{scratch}/event_store", 0)
    for report in (reports.presence_as_of, reports.presence_reset, reports.character_sessions,
                   reports.login_cohort_retention, reports.stale_ids, reports.cache_expiry_tradeoff):
        assert rows(report(spark, scratch)) == rows(report(spark, src))


def test_only_asked_days_are_read(spark, src, scratch):
    event_store.land(Tables(spark, src).frames, scratch, 0)
    early = event_store.read(spark, scratch, until="2026-03-05 12:00:00")
    days = {f.split("day=")[1].split("/")[0] for f in early.where("day >= '2026-03-04'").inputFiles()}
    plan = early._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-03-05" in plan
    assert days and early.agg(F.max("received_at") <= F.lit("2026-03-05 12:00:00").cast("timestamp")).first()[0]
