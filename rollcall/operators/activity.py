"""Activity reports over decoded events: daily actives, login rhythm,
retention cohorts, flapping accounts, silent sessions and heavy hitters.

Inputs are decoded event rows; copies of a frame are removed where a report
counts events (``distinct seq``) and ignored where it counts characters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import epoch_seconds_to_ts, seconds_between, ts_lit
from rollcall.operators.frames import LOGIN, LOGOUT, one_per_seq

DIGITS = r"\A[0-9]+\z"


def logins(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == LOGIN)


def daily_active_characters(events: DataFrame) -> DataFrame:
    """Distinct characters logging in per UTC day and event world."""
    return (logins(events).groupBy(F.to_date("received_at").alias("day"), "world_id")
            .agg(F.count_distinct("character_id").alias("characters")))


def approx_daily_active(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct active characters per UTC day."""
    return (events.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("character_id", rsd).alias("characters")))


def login_hour_profile(events: DataFrame) -> DataFrame:
    """Logins per event world, ISO weekday (1 = Monday) and UTC hour."""
    weekday = ((F.dayofweek("received_at") + 5) % 7 + 1).cast("int")
    return (one_per_seq(logins(events))
            .groupBy("world_id", weekday.alias("weekday"), F.hour("received_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("logins")))


def login_cohort_retention(events: DataFrame) -> DataFrame:
    """Of the characters first logging in on a day, how many log in each later day."""
    active = logins(events).select("character_id", F.to_date("received_at").alias("day")).distinct()
    cohort = active.groupBy("character_id").agg(F.min("day").alias("cohort_day"))
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_day = (active.join(cohort, "character_id")
               .groupBy("cohort_day", F.datediff("day", "cohort_day").cast("int").alias("day_offset"))
               .agg(F.count(F.lit(1)).alias("characters")))
    return per_day.join(sizes, "cohort_day").select("cohort_day", "day_offset", "characters", "cohort_size")


def flapping_characters(events: DataFrame, threshold: int = 20) -> DataFrame:
    """Characters with at least ``threshold`` logins within one UTC hour."""
    return (one_per_seq(logins(events))
            .groupBy("character_id", F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("logins"))
            .where(F.col("logins") >= threshold))


def missed_logout_sweep(online: DataFrame, events: DataFrame, as_of: str | datetime,
                        silence_hours: float = 12) -> DataFrame:
    """Online characters whose latest event is older than ``silence_hours`` at ``as_of``."""
    last = events.groupBy("character_id").agg(F.max("received_at").alias("last_seen"))
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(silence_hours * 3600)} SECONDS")
    return (online.select("character_id").join(last, "character_id")
            .where(F.col("last_seen") < cutoff)
            .select("character_id", "last_seen",
                    (seconds_between(ts_lit(as_of), F.col("last_seen")) / F.lit(3600.0)).alias("hours_silent")))


def login_heavy_hitters(events: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Characters with at least ``support`` of all logins, counted in one aggregation.

    Counts are exact per character (partial aggregation collapses a hot
    character map-side), and the report threshold sits between the required
    support and ``support - error``, so every heavy hitter is reported and no
    character under ``support - error`` is.
    """
    counts = (one_per_seq(logins(events)).groupBy("character_id")
              .agg(F.count(F.lit(1)).alias("logins")))
    total = counts.select(F.sum("logins")).scalar()
    return counts.where(F.col("logins") >= F.lit(support - error / 2) * total)


def event_time(events: DataFrame) -> DataFrame:
    """Events whose payload timestamp is plain epoch seconds, with ``event_time``."""
    ok = F.col("event_time_text").rlike(DIGITS)
    return (events.where(ok)
            .withColumn("event_time", epoch_seconds_to_ts(F.col("event_time_text").try_cast("bigint")))
            .where(F.col("event_time").isNotNull()))


def event_lateness(events: DataFrame, late_after_s: float = 60) -> DataFrame:
    """Per event world: events with an event time, how many arrive late, worst lateness."""
    # In seconds as numbers: an event may carry a time that no timestamp can hold.
    sent = F.col("event_time_text").cast("double") * 1e6
    e = one_per_seq(events).where(F.col("event_time_text").rlike(DIGITS)).withColumn(
        "lateness", (F.unix_micros("received_at") - sent) / 1e6)
    return e.groupBy("world_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lateness") > late_after_s, True)).alias("late"),
        F.max("lateness").alias("max_lateness_s"))


def outfit_activity_daily(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Distinct active members per UTC day and outfit, by each character's cached outfit.

    A character counts for the outfit its membership row names (outfit 0 and
    characters without a row are left out) on every day it sends any event.
    """
    active = events.select("character_id", F.to_date("received_at").alias("day")).distinct()
    members = memberships.where(F.col("outfit_id").isNotNull() & (F.col("outfit_id") != 0)).select(
        "character_id", "outfit_id")
    return (active.join(members, "character_id").groupBy("day", "outfit_id")
            .agg(F.count(F.lit(1)).alias("active_members")))


def first_events(events: DataFrame) -> DataFrame:
    """Each character's event with the smallest ``seq``: its day and world."""
    return (events.groupBy("character_id").agg(F.min(F.struct("seq", "day", "world_id")).alias("e"))
            .select("character_id", "e.*"))


def daily_servers(events: DataFrame, firsts: DataFrame) -> DataFrame:
    """Logins, logouts, active characters and newcomers per ``day`` and event world.

    ``events`` holds one row per event with its ``day``; ``firsts`` is
    ``first_events`` of the whole feed, for characters new on these days.
    """
    def named(name: str) -> Column:
        return F.count_if(F.col("event_name") == name)

    new = firsts.groupBy("day", "world_id").agg(F.count(F.lit(1)).alias("newcomers"))
    active = events.groupBy("day", "world_id").agg(named(LOGIN).alias("logins"), named(LOGOUT).alias("logouts"),
                                                   F.count_distinct("character_id").alias("characters"))
    return active.join(new, ["day", "world_id"], "left").select(
        "day", "world_id", "logins", "logouts", "characters", F.coalesce("newcomers", F.lit(0)).cast("bigint").alias("newcomers"))
