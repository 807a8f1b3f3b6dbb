"""A stream's keyed table equals the last write per key, through full copies, replays and restarts."""

import os

from pyspark.sql import functions as F

from rollcall.sources.stream_table import StreamTable


def _last(rows):
    return rows.groupBy("k").agg(F.max_by(F.struct("at", "v"), "at").alias("x")).select("k", "x.*")


def test_deltas_full_copies_replay_and_restart(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "k long, at long, v string")
    open_table = lambda: StreamTable(spark, os.path.join(scratch, "t"), _last, rows((0, -1, "first"), (9, -1, "kept")), every=3)
    table, want = open_table(), {0: "first", 9: "kept"}
    for batch_id in range(11):
        if batch_id == 7:
            table = open_table()
        delta = rows((batch_id % 4, batch_id, f"v{batch_id}"))
        table.add(delta, batch_id)
        want[batch_id % 4] = f"v{batch_id}"
        table.add(rows((50, batch_id, "a replay changes nothing")), batch_id)
        assert {r.k: r.v for r in table.after(batch_id).collect()} == want
        before = {r.k: r.v for r in table.after(batch_id - 1).collect()}
        assert f"v{batch_id}" not in before.values()
    assert {r.k: r.v for r in table.latest().collect()} == want
    kept = sorted(os.listdir(os.path.join(scratch, "t", "full")))
    assert kept == ["batch_id=2", "batch_id=5", "batch_id=8"]
    deltas = {int(d.split("=")[1]) for d in os.listdir(os.path.join(scratch, "t", "deltas"))}
    assert {0, 1, 2}.isdisjoint(deltas) and set(range(6, 11)) <= deltas
