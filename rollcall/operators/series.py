"""Hourly history of both gauges using only data known at each tick.

At tick ``t`` a player counts when (a) its presence, replayed from the last
tracker restart at or before ``t``, is online at ``t`` and (b) the caches as they
stood at ``t`` label it. Instead of recomputing a snapshot per tick, the job builds
intervals: sessions per tracker run (closed by the next restart at the latest)
and the time each cached row was the valid one. Their overlaps become +1/-1
steps at the first tick inside and after each overlap, and a running sum per
label set gives the counts. Every stage is a keyed join or aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.time import ceil_hour, ts_lit
from rollcall.operators.caches import outfit_rows
from rollcall.operators.sessions import sessions

BEFORE_RUNS = -(2 ** 63)  # the run of events before the first restart
SLOTS = 10_000


def tracker_runs(resets: DataFrame) -> DataFrame:
    """(run, next_run, cut_at): each tracker run's first seq, and the next one's with its start."""
    marks = resets.groupBy("seq").agg(F.min("started_at").alias("started_at"))
    first = resets.sparkSession.range(1).select(F.lit(BEFORE_RUNS).alias("seq"), F.lit(None).cast("timestamp").alias("started_at"))
    order = Window.orderBy("seq")  # one row per process start
    return first.unionByName(marks).select(
        F.col("seq").alias("run"), F.lead("seq").over(order).alias("next_run"), F.lead("started_at").over(order).alias("cut_at"))


def with_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """``events`` with the tracker run they belong to, by a join on slots of ``seq``.

    A run has a row for each slot that it touches, so the table joined holds at
    most ``SLOTS`` rows more than there are runs.
    """
    low, high = events.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    width = (high - low) // SLOTS + 1

    def slot(seq: Column) -> Column:
        return F.floor((F.least(F.greatest(seq, F.lit(low)), F.lit(high)) - low) / width)

    last = F.coalesce(F.col("next_run") - 1, F.lit(high))
    slots = runs.where(F.col("next_run").isNull() | (F.col("next_run") > low)).select(
        "run", "next_run", F.explode(F.sequence(slot(F.col("run")), slot(last))).alias("_slot"))
    inside = (F.col("seq") >= F.col("run")) & (F.col("next_run").isNull() | (F.col("seq") < F.col("next_run")))
    return (events.withColumn("_slot", slot(F.col("seq"))).join(slots, "_slot").where(inside)
            .drop("_slot", "next_run"))


def presence_intervals(events: DataFrame, resets: DataFrame) -> DataFrame:
    """Online intervals ``[online_from, online_until)`` per character and tracker run.

    ``events`` are decoded event rows (see ``frames.event_rows``).
    """
    runs = tracker_runs(resets)
    s = sessions(with_run(events, runs), key=["character_id", "run"])
    # least() skips nulls: an open session ends at the next restart, if any.
    return s.join(runs, "run").select("character_id", F.col("started_at").alias("online_from"),
                                      F.least(F.col("ended_at"), F.col("cut_at")).alias("online_until"))


def cached_over_time(current: DataFrame, profiles: DataFrame, key: str, last_wins: bool = False) -> DataFrame:
    """The rows of a cache with the whole hours ``[since, until)`` at which each was the valid one.

    ``current`` is the cache before any landed profile, ``profiles`` has the same
    columns plus ``response_seq``, ``pos`` and ``fetched_at``. A first-write-wins
    key keeps its row for all time, or takes the earliest-ordered profile landed
    so far; with ``last_wins`` it takes the latest-ordered one. Profiles are first
    reduced to one per key and hour, so a key has at most one row per tick.
    """
    order = F.struct("response_seq", "pos")
    pick, best = (F.max_by, F.max) if last_wins else (F.min_by, F.min)
    hourly = (profiles.groupBy(key, ceil_hour(F.col("fetched_at")).alias("since"))
              .agg(pick(F.struct(*[c for c in current.columns if c != key]), order).alias("_row"), best(order).alias("_o")))
    if last_wins:
        until = hourly.groupBy(key).agg(F.min("since").alias("until"))
        kept = current.join(until, key, "left")
    else:
        hourly = hourly.join(current.select(key), key, "left_anti")
        kept = current.withColumn("until", F.lit(None).cast("timestamp"))
    by_time = Window.partitionBy(key).orderBy("since")
    valid = hourly.withColumn("_best", best("_o").over(by_time)).where(F.col("_o") == F.col("_best"))
    landed = valid.select(key, "_row.*", "since", F.lead("since").over(by_time).alias("until"))
    return kept.withColumn("since", F.lit(None).cast("timestamp")).unionByName(landed)


def _overlaps(online: DataFrame, cached: DataFrame, key: str) -> DataFrame:
    """``cached`` rows of online players with the time both hold (nulls leave a side open)."""
    since = F.greatest("online_from", "since")
    until = F.least("online_until", "until")
    return (online.join(cached, key).withColumns({"since": since, "until": until})
            .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))


def hourly_counts(segments: DataFrame, keys: list[str], start: str | datetime, end: str | datetime) -> DataFrame:
    """``(tick, *keys, online)``: segments that hold at each whole hour from ``start`` to ``end``, if any."""
    first, last = ts_lit(start), ts_lit(end)
    steps = segments.select(*keys, F.explode(F.array(
        F.struct(ceil_hour(F.col("since")).alias("tick"), F.lit(1).alias("d")),
        F.struct(ceil_hour(F.col("until")).alias("tick"), F.lit(-1).alias("d")))).alias("s"))
    steps = (steps.select(*keys, F.greatest("s.tick", F.when(F.col("s.tick").isNotNull(), first)).alias("tick"), "s.d")
             .where(F.col("tick") <= last).groupBy(*keys, "tick").agg(F.sum("d").alias("d")))
    by_time = Window.partitionBy(*keys).orderBy("tick")
    runs = steps.select(*keys, "tick", F.sum("d").over(by_time).alias("online"), F.lead("tick").over(by_time).alias("next"))
    hour = F.expr("INTERVAL 1 HOUR")
    ticks = F.sequence(F.col("tick"), F.coalesce(F.col("next") - hour, last), hour)
    return runs.where(F.col("online") > 0).select(F.explode(ticks).alias("tick"), *keys, "online")


def _named(df: DataFrame, factions: DataFrame, worlds: DataFrame) -> DataFrame:
    """``df`` with the faction tag and server name of its ids; rows with unknown ids drop out."""
    f = factions.select(F.col("id").alias("faction_id"), F.col("tag").alias("faction"))
    w = worlds.select(F.col("id").alias("world_id"), F.col("name").alias("server"))
    return df.join(f, "faction_id").join(w, "world_id")


def gauge_series(events: DataFrame, resets: DataFrame, characters: DataFrame, profiles: DataFrame,
                 factions: DataFrame, worlds: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Players online: ``(tick, faction, server, online)`` per whole hour from ``start`` to ``end``.

    ``events`` are decoded event rows of the frames, ``profiles`` typed
    records of usable lookup responses.
    """
    labels = cached_over_time(characters.select(F.col("id").alias("character_id"), "faction_id", "world_id"),
                              profiles, "character_id")
    segments = _overlaps(presence_intervals(events, resets), labels, "character_id")
    counts = hourly_counts(segments, ["faction_id", "world_id"], start, end)
    return (_named(counts, factions, worlds).groupBy("tick", "faction", "server")
            .agg(F.sum("online").alias("online")))


def outfit_gauge_series(events: DataFrame, resets: DataFrame, memberships: DataFrame, outfits: DataFrame,
                        profiles: DataFrame, factions: DataFrame, worlds: DataFrame,
                        start: str | datetime, end: str | datetime) -> DataFrame:
    """Outfit members online: ``(tick, alias, name, faction, server, online)`` per whole hour.

    Members are counted per outfit before the outfits' labels are joined, so a
    large outfit is one row per tick by then.
    """
    member_of = cached_over_time(memberships.select("character_id", "outfit_id"), profiles, "character_id", last_wins=True)
    segments = _overlaps(presence_intervals(events, resets), member_of.where(F.col("outfit_id") != 0), "character_id")
    counts = hourly_counts(segments, ["outfit_id"], start, end)
    labels = cached_over_time(
        outfits.select(F.col("id").alias("outfit_id"), "alias", "name", "faction_id", "world_id"),
        outfit_rows(profiles).withColumnRenamed("id", "outfit_id"), "outfit_id")
    known = ((F.col("since").isNull() | (F.col("since") <= F.col("tick")))
             & (F.col("until").isNull() | (F.col("until") > F.col("tick"))))
    return (_named(counts.join(labels, "outfit_id").where(known), factions, worlds)
            .groupBy("tick", "alias", "name", "faction", "server").agg(F.sum("online").alias("online")))


def gauge_daily_peak(series_df: DataFrame) -> DataFrame:
    """Per UTC day and label set: the highest hourly count and the first tick reaching it."""
    best = series_df.groupBy(F.to_date("tick").alias("day"), "faction", "server").agg(
        F.max(F.struct(F.col("online"), (-F.unix_micros("tick")).alias("_neg"), F.col("tick"))).alias("m"))
    return best.select("day", "faction", "server", F.col("m.online").alias("peak_online"),
                       F.col("m.tick").alias("peak_tick"))
