"""Who is online: last-event-wins reduction of login and logout events.

A character is online when its login or logout with the largest ``seq``
(arrival order) is a login. The reduction is a ``max_by`` aggregate, so it
runs with map-side partial aggregation (a hot character collapses to one row
per task before the shuffle) and is insensitive to landed copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import ts_lit
from rollcall.operators.frames import event_rows, presence_rows

MIN_SEQ = -(2 ** 63)


def presence_state(events: DataFrame) -> DataFrame:
    """Per character with a login or logout: ``(character_id, seq, is_online)``."""
    return (presence_rows(events).groupBy("character_id")
            .agg(F.max("seq").alias("seq"), F.max_by("is_login", "seq").alias("is_online")))


def online_set(state: DataFrame) -> DataFrame:
    return state.where("is_online").select("character_id")


def presence_snapshot(events: DataFrame) -> DataFrame:
    """Characters online after all ``events`` (a valid-events DataFrame)."""
    return online_set(presence_state(events))


def last_reset_seq(resets: DataFrame, as_of: str | datetime | None = None):
    """Scalar column: the largest reset seq (started at or before ``as_of``)."""
    r = resets if as_of is None else resets.where(F.col("started_at") <= ts_lit(as_of))
    return F.coalesce(r.select(F.max("seq")).scalar(), F.lit(MIN_SEQ))


def since_last_reset(frames: DataFrame, resets: DataFrame) -> DataFrame:
    """Frames or events of the current run: ``seq`` at or after the last reset's seq."""
    return frames.where(F.col("seq") >= last_reset_seq(resets))


def presence_reset(frames: DataFrame, resets: DataFrame) -> DataFrame:
    """Presence since the last tracker restart; earlier events are discarded."""
    return presence_snapshot(event_rows(since_last_reset(frames, resets)))


def presence_as_of(frames: DataFrame, resets: DataFrame, t: str | datetime) -> DataFrame:
    """Who was online at instant ``t``, honouring the last restart before it."""
    upto = frames.where(F.col("received_at") <= ts_lit(t))
    upto = upto.where(F.col("seq") >= last_reset_seq(resets, t))
    return presence_snapshot(event_rows(upto))


def presence_apply(online: DataFrame, events: DataFrame) -> DataFrame:
    """Apply new events to an existing online set; the last event per id wins."""
    state = presence_state(events)
    untouched = online.select("character_id").join(state.select("character_id"), "character_id", "left_anti")
    return untouched.unionByName(online_set(state))
