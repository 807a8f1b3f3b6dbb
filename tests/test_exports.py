"""Load files and OpenMetrics texts, read back as their consumers would."""

import os
import re
from collections import defaultdict
from datetime import datetime, timezone
from glob import glob

import pytest

from rollcall.plans import jobs, reports
from rollcall.sources import copy_text, state_store

from tests.tables import utc_ts

UNESCAPED = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}


def fields(line):
    return [None if f == "\\N" else re.sub(r"\\(.)", lambda m: UNESCAPED[m[1]], f) for f in line.split("\t")]


def texts(folder):
    out = []
    for path in glob(f"{folder}/part-*"):
        with open(path, encoding="utf-8", newline="") as f:
            text = f.read()
        assert text == "" or text.endswith("\n")
        out += text.split("\n")[:-1]
    return out


def test_copy_lines_give_back_odd_texts(spark, scratch):
    made_up = ["", " a ", "\\N", "\\", "a\tb\nc\rd", "\\t", "x\0y", "Ä\u2028\x0b", None]
    at = datetime(2026, 3, 2, 1, 2, 3, 45, tzinfo=timezone.utc)
    df = spark.createDataFrame([(i, t, at if i else None) for i, t in enumerate(made_up)], "id int, name string, updated timestamp")
    copy_text.write_load_files(df, f"{scratch}/load")
    got = {int(i): (name, at) for i, name, at in map(fields, texts(f"{scratch}/load"))}
    assert got == {i: (t and t.replace("\0", ""), "2026-03-02 01:02:03.000045" if i else None) for i, t in enumerate(made_up)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_state_export_gives_the_tables_back(spark, data_dir, scratch, folder):
    lines = jobs.state_export(spark, os.path.join(data_dir, folder), scratch).collect()
    assert len({(r.table_name, r.id) for r in lines}) == len(lines)
    for name in ("character_names", "outfit_names", "character_outfit", "online_players"):
        own = [r.line for r in lines if r.table_name == name]
        assert sorted(own) == sorted(texts(f"{scratch}/load/{name}"))
        table = state_store.read_state(spark, f"{scratch}/state", name).collect()
        want = [[None if v is None else utc_ts(v).strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime)
                 else str(v).replace("\0", "") for v in row] for row in table]
        assert sorted(map(fields, own), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_files(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    lines = jobs.metrics_backfill(spark, root, scratch).collect()
    by_day = defaultdict(dict)
    for r in lines:
        by_day[str(r.day)][r.line_no] = r.line
    assert sorted(by_day) == [f"2026-03-{d:02}" for d in range(2, 31)]
    want = defaultdict(lambda: defaultdict(int))
    for family, labels, series in (("outfit_members_online", ("alias", "name", "faction", "server"), reports.outfit_gauge_series),
                                   ("online_players", ("faction", "server"), reports.gauge_series)):
        for r in series(spark, root).collect():
            tick = utc_ts(r.tick)
            want[str(tick.date())][family, tuple(r[k] or "" for k in labels), int(tick.timestamp())] += r.online
    for day, found in by_day.items():
        assert sorted(found) == list(range(1, len(found) + 1))
        text = []
        for family, labels, words in (("outfit_members_online", ("alias", "name", "faction", "server"),
                                       "Number of members currently online from an outfit."),
                                      ("online_players", ("faction", "server"), "Number of players online.")):
            text += [f"# HELP {family} {words}", f"# TYPE {family} gauge"]
            for (_, values, at), n in sorted((k, n) for k, n in want[day].items() if k[0] == family):
                escaped = [v.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n") for v in values]
                text.append(f"{family}{{{','.join(f'{k}=\"{v}\"' for k, v in zip(labels, escaped))}}} {n} {at}")
        text.append("# EOF")
        assert [found[i] for i in sorted(found)] == text
        assert len(glob(f"{scratch}/openmetrics/day={day}/part-*")) == 1 and texts(f"{scratch}/openmetrics/day={day}") == text
