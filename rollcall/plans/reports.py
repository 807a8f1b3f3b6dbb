"""Read-only reports over one folder of landed tables.

Each function takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` and returns a DataFrame; nothing is collected. Reporting
instants default to the bundled feed month (reported at its end); pass
others as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import (activity, caches, feed_quality, frames, gauges, history,
                                presence, profiles, series, sessions)
from rollcall.session import checkpointed, new_run_dir
from rollcall.sources.state_store import save_and_reload
from rollcall.sources.tables import Tables

def _events(t: Tables) -> DataFrame:
    """Decoded events of the folder's frames, checkpointed once.

    Reports that read the events along several branches (sessions, their
    neighbours and summaries) then scan the stored typed rows instead of
    parsing every frame again per branch; the checkpoint also cuts lineage.
    """
    return checkpointed(t.events())


def _presence_events(t: Tables) -> DataFrame:
    """Like ``_events``, but only logins and logouts with what session reports read of them."""
    return checkpointed(frames.presence_rows(t.events()).select(
        "character_id", "seq", "received_at", "event_name"))


def _parsed_responses(t: Tables) -> DataFrame:
    """The folder's responses, each parsed once and checkpointed."""
    return checkpointed(profiles.parsed_responses(t.responses))


def _profiles(t: Tables) -> DataFrame:
    """Typed records of the folder's usable responses, checkpointed once."""
    return checkpointed(profiles.normalize_profiles(t.responses))


# Reporting instants of the feed month: the cache check at its start, the
# report at its end, and a mid-month point-in-time view.
MONTH_START = "2026-03-02 00:00:00"
MONTH_END = "2026-03-30 00:00:00"
MID_MONTH = "2026-03-16 12:00:00"
FIRST_TICK = "2026-03-02 01:00:00"


# ---------------------------------------------------------------- frames

def decode_events(spark: SparkSession, root: str) -> DataFrame:
    return frames.decode_events(Tables(spark, root).frames)


def rejected_frames(spark: SparkSession, root: str) -> DataFrame:
    return frames.rejected_frames(Tables(spark, root).frames)


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    return frames.valid_events(Tables(spark, root).frames)


def subscription_filter(spark: SparkSession, root: str, names=(frames.LOGIN, frames.LOGOUT),
                        characters="all", worlds=(2, 8)) -> DataFrame:
    ev = frames.valid_events(Tables(spark, root).frames)
    return frames.subscription_filter(ev, names, characters, worlds).select(
        "seq", "character_id", "event_name", "world_id")


def frame_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed_quality.frame_quality_daily(Tables(spark, root).frames)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return feed_quality.duplicate_deliveries(Tables(spark, root).frames)


def event_lateness(spark: SparkSession, root: str) -> DataFrame:
    return activity.event_lateness(Tables(spark, root).events())


# ---------------------------------------------------------------- presence

def presence_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return presence.presence_snapshot(Tables(spark, root).events())


def presence_apply(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return presence.presence_apply(t.online_players, t.events())


def presence_reset(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return presence.presence_snapshot(presence.since_last_reset(t.events(), t.resets))


def presence_as_of(spark: SparkSession, root: str, at: str = MID_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return presence.presence_snapshot(t.events(until=at).where(F.col("seq") >= presence.last_reset_seq(t.resets, at)))


def character_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.character_sessions(_presence_events(Tables(spark, root)))


def playtime_daily(spark: SparkSession, root: str, horizon: str = MONTH_END) -> DataFrame:
    s = sessions.character_sessions(_presence_events(Tables(spark, root)))
    return sessions.playtime_daily(s, horizon)


def peak_concurrency_daily(spark: SparkSession, root: str) -> DataFrame:
    return sessions.peak_concurrency_daily(_presence_events(Tables(spark, root)))


def outfit_online_hours(spark: SparkSession, root: str, horizon: str = MONTH_END) -> DataFrame:
    t = Tables(spark, root)
    s = sessions.character_sessions(_presence_events(t))
    return sessions.outfit_online_hours(s, t.character_outfit, horizon)


def session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = sessions.character_sessions(_presence_events(Tables(spark, root)))
    return sessions.session_length_quantiles(s)


# ---------------------------------------------------------------- activity

def daily_active_characters(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_characters(Tables(spark, root).events())


def approx_daily_active(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_active(Tables(spark, root).events())


def login_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.login_hour_profile(Tables(spark, root).events())


def login_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.login_cohort_retention(_events(Tables(spark, root)))


def flapping_characters(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    return activity.flapping_characters(Tables(spark, root).events(), threshold)


def login_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return activity.login_heavy_hitters(Tables(spark, root).events())


def missed_logout_sweep(spark: SparkSession, root: str, as_of: str = MONTH_END,
                        silence_hours: float = 12) -> DataFrame:
    t = Tables(spark, root)
    events = _events(t)
    online = presence.presence_snapshot(events.where(F.col("seq") >= presence.last_reset_seq(t.resets)))
    return activity.missed_logout_sweep(online, events, as_of, silence_hours)


# ---------------------------------------------------------------- profiles

def explode_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.explode_profiles(Tables(spark, root).responses)


def decode_characters(spark: SparkSession, root: str) -> DataFrame:
    return profiles.decode_characters(Tables(spark, root).responses)


def decode_outfits(spark: SparkSession, root: str) -> DataFrame:
    return profiles.decode_outfits(Tables(spark, root).responses)


def profile_issues(spark: SparkSession, root: str) -> DataFrame:
    return profiles.issues_of(_parsed_responses(Tables(spark, root)))


def normalize_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.normalize_profiles(Tables(spark, root).responses)


def lookup_yield(spark: SparkSession, root: str) -> DataFrame:
    return profiles.yield_of(_parsed_responses(Tables(spark, root)))


# ---------------------------------------------------------------- caches

def upsert_characters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed profiles into the character cache, write it below ``out`` and return it read back."""
    t = Tables(spark, root)
    merged = caches.upsert_characters(t.character_names, profiles.normalize_profiles(t.responses))
    return save_and_reload(merged, out or new_run_dir(spark, "upsert_characters"), "character_names")


def upsert_outfits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed profiles into the outfit cache, write it below ``out`` and return it read back."""
    t = Tables(spark, root)
    merged = caches.upsert_outfits(t.outfit_names, profiles.normalize_profiles(t.responses))
    return save_and_reload(merged, out or new_run_dir(spark, "upsert_outfits"), "outfit_names")


def upsert_memberships(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed profiles into the membership cache, write it below ``out`` and return it read back."""
    t = Tables(spark, root)
    merged = caches.upsert_memberships(t.character_outfit, profiles.normalize_profiles(t.responses))
    return save_and_reload(merged, out or new_run_dir(spark, "upsert_memberships"), "character_outfit")


def fresh_memberships(spark: SparkSession, root: str, as_of: str = MONTH_START,
                      ttl_hours: int = caches.TTL_HOURS) -> DataFrame:
    return caches.fresh_memberships(Tables(spark, root).character_outfit, as_of, ttl_hours)


def pending_ids(spark: SparkSession, root: str) -> DataFrame:
    return caches.pending_ids(Tables(spark, root).events())


def _stale(t: Tables, as_of: str, ttl_hours: int) -> DataFrame:
    memberships = caches.upsert_memberships(t.character_outfit, profiles.normalize_profiles(t.responses))
    return caches.stale_ids(caches.pending_ids(t.events()), memberships, as_of, ttl_hours)


def stale_ids(spark: SparkSession, root: str, as_of: str = MONTH_END,
              ttl_hours: int = caches.TTL_HOURS) -> DataFrame:
    return _stale(Tables(spark, root), as_of, ttl_hours).select("character_id")


def lookup_batches(spark: SparkSession, root: str, as_of: str = MONTH_END, size: int = caches.LOOKUP_BATCH_SIZE,
                   shards: int = 1, flush: bool = True) -> DataFrame:
    return caches.lookup_batches(_stale(Tables(spark, root), as_of, caches.TTL_HOURS), size, shards, flush)


def resolve_profiles(spark: SparkSession, root: str, as_of: str = MONTH_END) -> DataFrame:
    t = Tables(spark, root)
    batches = caches.lookup_batches(_stale(t, as_of, caches.TTL_HOURS))
    return caches.resolve_profiles(batches, profiles.normalize_profiles(t.responses), as_of)


def cache_age_report(spark: SparkSession, root: str, as_of: str = MONTH_END) -> DataFrame:
    t = Tables(spark, root)
    memberships = caches.upsert_memberships(t.character_outfit, profiles.normalize_profiles(t.responses))
    return caches.cache_age_report(memberships, as_of)


# ---------------------------------------------------------------- gauges

def online_roster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gauges.online_roster(t.online_players, t.character_names, t.faction_names, t.world_names)


def online_outfit_roster(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gauges.online_outfit_roster(t.online_players, t.character_outfit, t.outfit_names,
                                       t.faction_names, t.world_names)


def online_players_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Players online per faction and server from the current state tables."""
    return gauges.online_players_gauge(online_roster(spark, root))


def outfit_members_online(spark: SparkSession, root: str) -> DataFrame:
    return gauges.outfit_members_online(online_outfit_roster(spark, root))


def top_outfits_online(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return gauges.top_outfits_online(outfit_members_online(spark, root), n)


def faction_balance(spark: SparkSession, root: str) -> DataFrame:
    return gauges.faction_balance(online_players_gauge(spark, root))


def gauge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gauges.gauge_reconciliation(online_players_gauge(spark, root),
                                       outfit_members_online(spark, root), t.world_names)


def unresolved_online(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gauges.unresolved_online(t.online_players, t.character_names, t.faction_names, t.world_names)


def restart_resume_roster(spark: SparkSession, root: str) -> DataFrame:
    """Labelled roster after a restart, computed without writing (see jobs.restart_resume)."""
    t = Tables(spark, root)
    online = presence.presence_snapshot(presence.since_last_reset(t.events(), t.resets))
    chars = caches.upsert_characters(t.character_names, profiles.normalize_profiles(t.responses))
    return gauges.online_roster(online, chars, t.faction_names, t.world_names).select(
        "character_id", "faction", "server")


def gauge_series(spark: SparkSession, root: str, start: str = FIRST_TICK, end: str = MONTH_END) -> DataFrame:
    t = Tables(spark, root)
    return series.gauge_series(_presence_events(t), t.resets, t.character_names, profiles.normalize_profiles(t.responses),
                               t.faction_names, t.world_names, start, end)


def outfit_gauge_series(spark: SparkSession, root: str, start: str = FIRST_TICK, end: str = MONTH_END) -> DataFrame:
    """Hourly history of the outfit members online, by the memberships and outfit names known at each hour."""
    t = Tables(spark, root)
    return series.outfit_gauge_series(_presence_events(t), t.resets, t.character_outfit, t.outfit_names, _profiles(t),
                                      t.faction_names, t.world_names, start, end)


# ---------------------------------------------------------------- history

def refresh_schedule(spark: SparkSession, root: str, ttl_hours: int = caches.TTL_HOURS) -> DataFrame:
    return history.refresh_schedule(Tables(spark, root).events(), ttl_hours)


def cache_expiry_tradeoff(spark: SparkSession, root: str, ttls: tuple[int, ...] = (6, 12, 24, 48, 96, 168)) -> DataFrame:
    """For several cache expiry times: lookups the month would have cost, and events that met an outdated outfit."""
    t = Tables(spark, root)
    return history.cache_expiry_tradeoff(t.events(), profiles.normalize_profiles(t.responses), list(ttls))


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    return history.membership_history(_profiles(Tables(spark, root)))


def membership_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    return history.membership_changes_daily(_profiles(Tables(spark, root)))


def character_moves(spark: SparkSession, root: str) -> DataFrame:
    return history.character_moves(_profiles(Tables(spark, root)))


def outfit_label_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    p = _profiles(t)
    return history.outfit_label_drift(caches.upsert_outfits(t.outfit_names, p), p)


def outfit_merge_resolution(spark: SparkSession, root: str) -> DataFrame:
    return history.outfit_merge_resolution(_profiles(Tables(spark, root)))


def outfit_roster_size(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    p = _profiles(t)
    return history.outfit_roster_size(p, caches.upsert_memberships(t.character_outfit, p))


# ---------------------------------------------------------------- forecast

def online_count_forecast(spark: SparkSession, root: str, horizon_hours: int = 24,
                          start: str = FIRST_TICK, end: str = MONTH_END) -> DataFrame:
    """Forecast of players online per faction and server for the hours after ``end``.

    Learns from the hourly gauge history (``gauge_series``): the seasonal
    profile of each label set by hour of day, and its latest level.
    """
    from rollcall.operators import forecast
    t = Tables(spark, root)
    history = series.gauge_series(_presence_events(t), t.resets, t.character_names,
                                  profiles.normalize_profiles(t.responses), t.faction_names, t.world_names,
                                  start, end)
    return forecast.seasonal_forecast(history, start, end, horizon_hours)


def profile_resolution_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per character seen in the feed: when it first got a cached profile, and the delay."""
    t = Tables(spark, root)
    return caches.profile_resolution_delay(t.events(), profiles.normalize_profiles(t.responses),
                                           t.character_names)


def outfit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active members per day and outfit, using the refreshed membership cache."""
    t = Tables(spark, root)
    memberships = caches.upsert_memberships(t.character_outfit, profiles.normalize_profiles(t.responses))
    return activity.outfit_activity_daily(t.events(), memberships)


def gauge_daily_peak(spark: SparkSession, root: str, start: str = FIRST_TICK, end: str = MONTH_END) -> DataFrame:
    """Daily peak of the hourly players-online gauge per faction and server."""
    return series.gauge_daily_peak(gauge_series(spark, root, start, end))
