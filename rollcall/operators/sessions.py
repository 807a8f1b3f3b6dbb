"""Presence sessions and the reports built on them.

A session runs from a login that finds the character offline to the next
logout that finds it online, in arrival (``seq``) order; repeated logins and
unmatched logouts change nothing. Transitions are found by comparing each
event with the previous one of the same character, and each session start is
paired with the next transition, using the hot-key-safe neighbour helper.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import seconds_between, ts_lit
from rollcall.operators.frames import LOGIN, presence_rows
from rollcall.operators.ordered import neighbour_in_key, running_total, time_bucket
from rollcall.session import checkpointed

# Time slot splitting one character's ordered history across tasks: with
# one-minute slots a character producing a third of a month's feed is spread
# over ~43,000 window partitions.
BUCKET = "1 minute"


def transitions(events: DataFrame, key: list[str] | None = None, bucket: str = BUCKET) -> DataFrame:
    """Login/logout events that change state, with ``opens`` (True) or closes.

    ``events`` are decoded events (copies allowed). ``key`` defaults to
    ``['character_id']``; add a run id to restart state per run.
    """
    key = key or ["character_id"]
    ev = (presence_rows(events)
          .select(*key, "seq", "received_at", "is_login")
          .withColumn("_b", time_bucket(F.col("received_at"), bucket)))
    prev = neighbour_in_key(ev, key, "seq", "_b", ["is_login"], "prev_", drop_copies=True)
    opens = F.col("is_login") & ~F.coalesce(F.col("prev_is_login"), F.lit(False))
    closes = ~F.col("is_login") & F.coalesce(F.col("prev_is_login"), F.lit(False))
    return (prev.where(opens | closes)
            .select(*key, "seq", "received_at", "_b", F.col("is_login").alias("opens")))


def state_deltas(events: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Every distinct login/logout event with the change it makes to the online count."""
    ev = (presence_rows(events)
          .select("character_id", "seq", "received_at", "is_login")
          .withColumn("_b", time_bucket(F.col("received_at"), bucket)))
    prev = neighbour_in_key(ev, ["character_id"], "seq", "_b", ["is_login"], "prev_", drop_copies=True)
    was_online = F.coalesce(F.col("prev_is_login"), F.lit(False))
    delta = (F.when(F.col("is_login") & ~was_online, F.lit(1))
             .when(~F.col("is_login") & was_online, F.lit(-1)).otherwise(F.lit(0)))
    return prev.select("character_id", "seq", "received_at", "_b", delta.alias("delta"))


def sessions(events: DataFrame, key: list[str] | None = None, bucket: str = BUCKET) -> DataFrame:
    """One row per session: key, start_seq, started_at, ended_at (null if open)."""
    key = key or ["character_id"]
    tr = transitions(events, key, bucket)
    paired = neighbour_in_key(tr, key, "seq", "_b", ["received_at"], "next_", following=True)
    return paired.where("opens").select(
        *key, F.col("seq").alias("start_seq"), F.col("received_at").alias("started_at"),
        F.col("next_received_at").alias("ended_at"))


def with_duration(s: DataFrame) -> DataFrame:
    return s.select("character_id", "start_seq", "started_at", "ended_at",
                    seconds_between(F.col("ended_at"), F.col("started_at")).alias("duration_s"))


def character_sessions(events: DataFrame) -> DataFrame:
    return with_duration(sessions(events))


def continue_sessions(events: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sessions of the characters in ``events``, taking up the ones left open earlier.

    ``before`` has a row per character seen earlier: its last event (``last_seq``)
    and its open session (``start_seq``, ``started_at``; null if offline). An open
    session re-enters as the login that began it, so the sessions come from the
    same windows as in batch. Returns the sessions and the new rows of ``before``.
    """
    last = before.select("character_id", "last_seq")
    new = checkpointed(presence_rows(events).select("character_id", "seq", "received_at", "event_name")
                       .join(last, "character_id", "left")
                       .where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))).drop("last_seq"))
    seen = new.groupBy("character_id").agg(F.max("seq").alias("last_seq"))
    logins = (before.where(F.col("start_seq").isNotNull()).join(seen, "character_id", "left_semi")
              .select("character_id", F.col("start_seq").alias("seq"), F.col("started_at").alias("received_at"),
                      F.lit(LOGIN).alias("event_name")))
    found = checkpointed(sessions(new.unionByName(logins)))
    still_open = found.where(F.col("ended_at").isNull()).select("character_id", "start_seq", "started_at")
    return found, seen.join(still_open, "character_id", "left")


def closed_at(sessions_df: DataFrame, horizon: str | datetime) -> DataFrame:
    """Sessions with open ones ended at ``horizon``: adds ``until``."""
    return sessions_df.withColumn("until", F.coalesce(F.col("ended_at"), ts_lit(horizon)))


def playtime_daily(sessions_df: DataFrame, horizon: str | datetime) -> DataFrame:
    """Seconds online per character and UTC day; sessions are split at midnight."""
    s = closed_at(sessions_df, horizon)
    days = s.select("character_id", "started_at", "until",
                    F.explode(F.sequence(F.to_date("started_at"), F.to_date("until"))).alias("day"))
    day_start = F.col("day").cast("timestamp")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp")
    lo = F.greatest(F.col("started_at"), day_start)
    hi = F.least(F.col("until"), day_end)
    part = days.select("character_id", "day", seconds_between(hi, lo).alias("s")).where(F.col("s") > 0)
    return part.groupBy("character_id", "day").agg(F.sum("s").alias("seconds"))


def peak_concurrency_daily(events: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Per UTC day: the largest online count after any event, and when it was first reached."""
    d = state_deltas(events, bucket)
    run = running_total(d, "delta", "seq", "_b", "online")
    best = (run.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.max(F.struct(F.col("online"), (-F.col("seq")).alias("neg_seq"),
                                F.col("received_at"))).alias("m")))
    return best.select("day", F.col("m.online").cast("bigint").alias("peak_online"),
                       F.col("m.received_at").alias("peak_at"))


def outfit_online_hours(sessions_df: DataFrame, memberships: DataFrame, horizon: str | datetime) -> DataFrame:
    """Member online hours and active members per outfit, by cached membership."""
    s = closed_at(sessions_df, horizon)
    m = memberships.where(F.col("outfit_id").isNotNull() & (F.col("outfit_id") != 0)).select(
        "character_id", "outfit_id")
    j = s.join(m, "character_id")
    return j.groupBy("outfit_id").agg(
        (F.sum(seconds_between(F.col("until"), F.col("started_at"))) / F.lit(3600.0)).alias("member_hours"),
        F.count_distinct("character_id").alias("active_members"))


def session_length_quantiles(sessions_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of closed session seconds per UTC start day."""
    closed = sessions_df.where(F.col("ended_at").isNotNull()).withColumn(
        "d", seconds_between(F.col("ended_at"), F.col("started_at")))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    out = closed.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select("day", "sessions", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                      F.col("q")[2].alias("p99_s"))
