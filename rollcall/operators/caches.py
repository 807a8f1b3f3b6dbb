"""Profile caches: first-write-wins characters and outfits, last-write-wins
memberships, the two-day freshness rule and the lookup queue.

Upserts reduce the incoming profile records to one row per key with
``min_by``/``max_by`` over ``(response_seq, pos)`` — declarative aggregates
with map-side partial aggregation, so a character looked up all month or the
'no outfit' id 0 do not pile up in one task — then merge with the current
table by an anti join and a union.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import ts_lit
from rollcall.operators.ordered import positions

TTL_HOURS = 48
LOOKUP_BATCH_SIZE = 40

def _order():
    """Profile record order: landed response, then position in it."""
    return F.struct("response_seq", "pos")


def first_characters(profiles: DataFrame) -> DataFrame:
    """Each character as its earliest profile record has it."""
    return (profiles.groupBy("character_id")
            .agg(F.min_by(F.struct("name", "faction_id", "world_id"), _order()).alias("p"))
            .select(F.col("character_id").alias("id"), "p.name", "p.faction_id", "p.world_id"))


def upsert_characters(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Insert-if-absent: new ids take their earliest resolved profile for good."""
    new = first_characters(profiles).join(current.select("id"), "id", "left_anti")
    return current.select("id", "name", "faction_id", "world_id").unionByName(new)


def outfit_rows(profiles: DataFrame) -> DataFrame:
    """Outfit rows of profile records; faction and world are the member's."""
    return profiles.select("response_seq", "pos", "fetched_at", F.col("outfit_id").alias("id"),
                           F.col("outfit_alias").alias("alias"), F.col("outfit_name").alias("name"),
                           "faction_id", "world_id")


def first_outfits(profiles: DataFrame) -> DataFrame:
    """Each outfit as the earliest profile record of a member has it."""
    return (outfit_rows(profiles).groupBy("id")
            .agg(F.min_by(F.struct("alias", "name", "faction_id", "world_id"), _order()).alias("o"))
            .select("id", "o.alias", "o.name", "o.faction_id", "o.world_id"))


def upsert_outfits(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Insert-if-absent by outfit id (0 included); the first member sets faction and world."""
    new = first_outfits(profiles).join(current.select("id"), "id", "left_anti")
    return current.select("id", "alias", "name", "faction_id", "world_id").unionByName(new)


def membership_records(profiles: DataFrame) -> DataFrame:
    """The latest membership of each character, with its place in the feed."""
    return (profiles.groupBy("character_id")
            .agg(F.max_by(F.struct("outfit_id", F.col("fetched_at").alias("updated"), "response_seq", "pos"),
                          _order()).alias("m")).select("character_id", "m.*"))


def current_memberships(records: DataFrame) -> DataFrame:
    """The last of all stored membership records of each character; those without a place came first."""
    return (records.groupBy("character_id").agg(F.max_by(F.struct("outfit_id", "updated"), _order()).alias("m"))
            .select("character_id", "m.*"))


def latest_memberships(profiles: DataFrame) -> DataFrame:
    return (profiles.groupBy("character_id")
            .agg(F.max_by(F.struct("outfit_id", F.col("fetched_at").alias("updated")), _order()).alias("m"))
            .select("character_id", "m.outfit_id", "m.updated"))


def upsert_memberships(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Last-write-wins: each resolved character takes its latest outfit and fetch time."""
    incoming = latest_memberships(profiles)
    kept = current.select("character_id", "outfit_id", "updated").join(
        incoming.select("character_id"), "character_id", "left_anti")
    return kept.unionByName(incoming)


def fresh_memberships(memberships: DataFrame, as_of: str | datetime | Column,
                      ttl_hours: int = TTL_HOURS) -> DataFrame:
    """Rows written strictly after ``as_of - ttl``; null ``updated`` is stale."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(ttl_hours)} HOURS")
    return memberships.where(F.col("updated") > cutoff)


def pending_ids(events: DataFrame) -> DataFrame:
    """Distinct ids of events of any name with the seq they were first seen at."""
    return events.groupBy("character_id").agg(F.min("seq").alias("first_seq"))


def stale_ids(pending: DataFrame, memberships: DataFrame, as_of: str | datetime | Column,
              ttl_hours: int = TTL_HOURS) -> DataFrame:
    """Pending ids with no fresh membership row: they need a lookup."""
    fresh = fresh_memberships(memberships, as_of, ttl_hours).select("character_id")
    return pending.join(fresh, "character_id", "left_anti")


def lookup_batches(stale: DataFrame, size: int = LOOKUP_BATCH_SIZE, shards: int = 1,
                   flush: bool = True) -> DataFrame:
    """Batches of ``size`` ids in first-seen order: ``(shard, batch_no, pos, character_id)``.

    ``stale`` needs ``character_id`` and ``first_seq``. With several shards ids
    are spread by ``pmod(hash(id), shards)`` and numbered per shard. Without
    ``flush`` the last partial batch of each shard is held back, as a queue
    that only fires on a full batch would.
    """
    shard = (F.pmod(F.xxhash64("character_id"), F.lit(shards)) if shards > 1 else F.lit(0)).cast("int")
    ranked = positions(stale.select("character_id", "first_seq").withColumn("shard", shard),
                       order=["first_seq", "character_id"], group=["shard"], out="k")
    out = ranked.select("shard", (F.col("k") / size).cast("bigint").alias("batch_no"),
                        (F.col("k") % size).cast("int").alias("pos"), "character_id")
    if not flush:
        full = (out.groupBy("shard", "batch_no").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") == size).select("shard", "batch_no"))
        out = out.join(full, ["shard", "batch_no"], "left_semi")
    return out


def latest_records(profiles: DataFrame, as_of: str | datetime | Column | None = None) -> DataFrame:
    """Each character's profile record with the largest (response_seq, pos)."""
    src = profiles if as_of is None else profiles.where(F.col("fetched_at") <= ts_lit(as_of))
    cols = [c for c in profiles.columns if c != "character_id"]
    return (src.groupBy("character_id").agg(F.max_by(F.struct(*cols), _order()).alias("p"))
            .select("character_id", "p.*"))


def latest_profiles(profiles: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    cols = ["name", "faction_id", "world_id", "outfit_id", "outfit_alias", "outfit_name"]
    return (latest_records(profiles.select("character_id", *cols, "response_seq", "pos", "fetched_at"), as_of)
            .select("character_id", *cols, F.col("response_seq").alias("source_seq")))


def resolve_profiles(batches: DataFrame, profiles: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Lookup join of batched ids to their latest landed profile; unknown ids drop out."""
    return batches.join(latest_profiles(profiles, as_of), "character_id", "inner").select(
        "shard", "batch_no", "pos", "character_id", "name", "faction_id", "world_id",
        "outfit_id", "outfit_alias", "outfit_name", "source_seq")


def cache_age_report(memberships: DataFrame, as_of: str | datetime) -> DataFrame:
    """Membership rows per whole-day age at ``as_of`` (null age for null ``updated``)."""
    age_s = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("updated"))
    age = F.floor(age_s / F.lit(86_400_000_000)).cast("bigint")
    return memberships.select(age.alias("age_days")).groupBy("age_days").agg(
        F.count(F.lit(1)).alias("characters"))


def profile_resolution_delay(events: DataFrame, profiles: DataFrame, characters: DataFrame) -> DataFrame:
    """How long each character seen in the feed went without a cached profile.

    A character counts in the players gauge only once the character cache
    holds it. Characters already cached are labelled from their first event;
    others from the first usable lookup record of them, or never. Columns:
    character_id, first_seen, labelled_at (null if never), delay_s.
    """
    seen = events.groupBy("character_id").agg(F.min("received_at").alias("first_seen"))
    fetched = profiles.groupBy("character_id").agg(F.min("fetched_at").alias("_fetched"))
    cached = characters.select(F.col("id").alias("character_id"), F.lit(True).alias("_cached"))
    j = seen.join(cached, "character_id", "left").join(fetched, "character_id", "left")
    labelled = (F.when(F.col("_cached"), F.col("first_seen"))
                .when(F.col("_fetched").isNotNull(), F.greatest("first_seen", "_fetched")))
    return j.select("character_id", "first_seen", labelled.alias("labelled_at")).withColumn(
        "delay_s", (F.unix_micros("labelled_at") - F.unix_micros("first_seen")) / F.lit(1_000_000.0))
