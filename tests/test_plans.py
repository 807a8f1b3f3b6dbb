"""Physical plan checks: no cartesian products or Python UDFs in the batch
reports, filters and column pruning reaching the scan, one JSON parse per row."""

import os

import pytest

from rollcall.plans import reports

REPORTS = [
    "decode_events", "rejected_frames", "valid_events", "presence_snapshot", "presence_reset",
    "presence_as_of", "character_sessions", "peak_concurrency_daily", "normalize_profiles", "profile_issues",
    "upsert_characters", "upsert_outfits", "upsert_memberships", "stale_ids", "lookup_batches",
    "resolve_profiles", "online_players_gauge", "outfit_members_online", "gauge_reconciliation",
    "top_outfits_online", "login_cohort_retention", "daily_active_characters", "membership_history",
    "character_moves", "event_lateness", "frame_quality_daily",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_python(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


def test_filter_and_pruning_reach_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(reports.fresh_memberships(spark, root))
    assert "PushedFilters: [IsNotNull(updated), GreaterThan(updated," in plan
    plan = _plan(reports.duplicate_deliveries(spark, root))
    assert "ReadSchema: struct<seq:bigint,received_at:timestamp>" in plan


def test_frames_parsed_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("decode_events", "rejected_frames", "valid_events", "presence_snapshot"):
        plan = _plan(getattr(reports, name)(spark, root))
        assert plan.count("parseJson") == 1, name


def _window_partitions(plan: str) -> list[tuple[str, str]]:
    """(partition spec, order spec) of every Window operator in a plan string."""
    out = []
    for line in plan.split("\n"):
        i = line.find("Window [")
        if i < 0 or "windowspecdefinition" not in line:
            continue
        groups, depth, start = [], 0, None
        for j, ch in enumerate(line[i + len("Window "):], start=i + len("Window ")):
            if ch == "[":
                if depth == 0:
                    start = j + 1
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(line[start:j])
        if len(groups) >= 3:
            out.append((groups[1], groups[2]))
    return out


@pytest.mark.parametrize("name", ["character_sessions", "membership_history", "character_moves",
                                  "peak_concurrency_daily", "gauge_series"])
def test_windows_partitioned(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    windows = _window_partitions(_plan(df))
    assert windows, name
    for part, order in windows:
        # the only global window allowed runs over one row per time bucket
        assert part.strip() or order.strip().startswith("_b"), (name, part, order)
