"""Jobs that land tables: ingestion, presence rebuild, cache refresh, the
exposition scrape, restart-resume and the whole tracker in batch.

Each job takes ``(spark, root)`` (the folder of landed inputs and earlier-run
caches) and an optional ``out`` folder; by default it writes below a fresh
run folder under ``spark.checkpoint.dir``. Jobs return what they wrote, read
back from storage, so downstream work starts from the stored tables rather
than the lineage that built them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import activity, caches, frames, gauges, presence, profiles, series
from rollcall.plans import reports
from rollcall.session import checkpointed, new_run_dir
from rollcall.sources import clustered, copy_text, event_store, state_store
from rollcall.sources.exposition import write_daily_text, write_exposition
from rollcall.sources.tables import Tables

CACHE_TABLES = ("character_names", "outfit_names", "character_outfit")


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or new_run_dir(spark, job)


def frames_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land frames as a typed event table (by UTC day) and a quarantine table.

    One row per distinct seq in the returned view: status 'event',
    'no_event' or 'rejected' with its reason.
    """
    out = _out(spark, out, "frames_ingest")
    landed = decoded_frames(Tables(spark, root).frames)
    events = frames.one_per_seq(landed.where(F.col("status") != "rejected").drop("value", "reason"))
    (events.withColumn("day", F.to_date("received_at"))
     .write.mode("errorifexists").partitionBy("day").parquet(state_store.table_dir(out, "events")))
    state_store.write_table(frames.one_per_seq(landed.where(F.col("status") == "rejected")
                                               .select("seq", "received_at", "value", "reason")), out, "quarantine")
    ev = spark.read.parquet(state_store.table_dir(out, "events")).select(
        "seq", "received_at", "status", F.lit(None).cast("string").alias("reason"), "character_id",
        "event_name", "event_time_text", "world_id")
    q = spark.read.parquet(state_store.table_dir(out, "quarantine")).select(
        "seq", "received_at", F.lit("rejected").alias("status"), "reason",
        F.lit(None).cast("bigint").alias("character_id"), F.lit(None).cast("string").alias("event_name"),
        F.lit(None).cast("string").alias("event_time_text"), F.lit(None).cast("bigint").alias("world_id"))
    return ev.unionByName(q)


def update_daily_report(frames_df: DataFrame, store: str, part: int) -> DataFrame:
    """Land ``frames_df`` in the event store as ``part`` and bring the daily server report up to date.

    Only the days that the part touches are computed again: those of its events,
    and those on which a character counted as new that this part shows to be
    older. They are stored as a new version of these days; returns the report.
    """
    spark = frames_df.sparkSession
    events = event_store.land(frames_df, store, part)
    firsts = state_store.table_dir(store, "first_events")
    if part not in state_store.complete(spark, firsts, "part"):
        state_store.write_table(activity.first_events(events), firsts, f"part={int(part)}")
    seen = spark.read.parquet(firsts)
    own = seen.where(F.col("part") == int(part)).select("character_id", F.col("seq").alias("own_seq"))
    moved = seen.join(own, "character_id").where(F.col("seq") > F.col("own_seq")).select("day")
    days = [d for (d,) in events.select("day").union(moved).distinct().collect()]
    touched = F.col("day").isin(days)
    report = activity.daily_servers(event_store.read(spark, store).where(touched), activity.first_events(seen).where(touched))
    path = state_store.table_dir(store, "daily_report")
    version = max(state_store.complete(spark, path, "version"), default=0) + 1
    state_store.write_table(report, path, f"version={version}")
    stored = spark.read.parquet(path)
    return stored.join(stored.groupBy("day").agg(F.max("version").alias("version")), ["day", "version"]).drop("version")


def daily_report_job(spark: SparkSession, root: str, out: str | None = None, parts: int = 4) -> DataFrame:
    """Land the feed in ``parts`` consecutive ranges of ``seq`` and keep the daily server report up to date."""
    out = _out(spark, out, "daily_report")
    landed = Tables(spark, root).frames
    low, high = landed.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    width = (high - low) // parts + 1
    for part in range(parts):
        start = low + part * width
        report = update_daily_report(landed.where(F.col("seq").between(start, start + width - 1)), out, part)
    return report


def responses_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land responses as typed profile records of usable responses plus an issues table."""
    out = _out(spark, out, "responses_ingest")
    parsed = checkpointed(profiles.parsed_responses(Tables(spark, root).responses))
    state_store.write_table(profiles.issues_of(parsed), out, "profile_issues")
    state_store.write_table(profiles.records_of(parsed), out, "profiles")
    return state_store.read_state(spark, out, "profiles")


def presence_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the online set since the last restart and write it as online_players.

    Running the job again with the same ``out`` replaces the table's contents.
    """
    out = _out(spark, out, "presence_job")
    t = Tables(spark, root)
    return state_store.replace_table(presence.presence_reset(t.frames, t.resets), out, "online_players")


def refresh_caches(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Apply every landed response to the earlier-run caches and store the three caches.

    Profile issues are recorded and responses with errors are voided. The
    typed records are stored once and the three upserts read that table.
    """
    t = Tables(spark, root)
    return apply_responses(t.responses, {name: getattr(t, name) for name in CACHE_TABLES}, out)


def apply_responses(responses: DataFrame, before: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Store the caches that follow from ``before`` and ``responses``, with the records and issues these hold."""
    spark = responses.sparkSession
    parsed = checkpointed(profiles.parsed_responses(responses))
    state_store.write_table(profiles.issues_of(parsed), out, "profile_issues")
    state_store.write_table(profiles.records_of(parsed), out, "profiles")
    records = spark.read.parquet(state_store.table_dir(out, "profiles"))
    state_store.write_table(caches.upsert_characters(before["character_names"], records), out, "character_names")
    state_store.write_table(caches.upsert_outfits(before["outfit_names"], records), out, "outfit_names")
    state_store.write_table(caches.upsert_memberships(before["character_outfit"], records), out, "character_outfit")
    return {name: state_store.read_state(spark, out, name) for name in CACHE_TABLES}


def character_view(chars: DataFrame, outfits: DataFrame, memberships: DataFrame) -> DataFrame:
    """Characters with their cached profile and current outfit labels."""
    ids = chars.select(F.col("id").alias("character_id")).unionByName(
        memberships.select("character_id")).distinct()
    c = chars.select(F.col("id").alias("character_id"), "name", "faction_id", "world_id")
    o = outfits.select(F.col("id").alias("outfit_id"), F.col("alias").alias("outfit_alias"),
                       F.col("name").alias("outfit_name"))
    return (ids.join(c, "character_id", "left").join(memberships, "character_id", "left")
            .join(o, "outfit_id", "left")
            .select("character_id", "name", "faction_id", "world_id", "outfit_id", "updated",
                    "outfit_alias", "outfit_name"))


def cache_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh the caches from all landed responses and publish the character view."""
    out = _out(spark, out, "cache_refresh_job")
    c = refresh_caches(spark, root, out)
    return character_view(c["character_names"], c["outfit_names"], c["character_outfit"])


def clustered_caches(spark: SparkSession, out: str, buckets: int = clustered.BUCKETS) -> dict[str, str]:
    """Names of the bucketed cache tables below ``out``; characters and memberships share their buckets."""
    return {name: clustered.declare(spark, state_store.table_dir(out, name), columns, key, buckets)
            for name, key, columns in (
                ("character_names", "id", "id long, name string, faction_id int, world_id int"),
                ("outfit_names", "id", "id long, alias string, name string, faction_id int, world_id int"),
                ("character_outfit", "character_id",
                 "character_id long, outfit_id long, updated timestamp, response_seq long, pos int"))}


def grow_caches(found: DataFrame, tables: dict[str, str]) -> None:
    """Add a batch of profile records to the bucketed caches, which writes the batch's rows only."""
    found = checkpointed(found)
    clustered.append_absent(caches.first_characters(found), tables["character_names"], "id")
    clustered.append_absent(caches.first_outfits(found), tables["outfit_names"], "id")
    clustered.append(caches.membership_records(found), tables["character_outfit"])


def cache_growth_job(spark: SparkSession, root: str, out: str | None = None,
                     buckets: int = clustered.BUCKETS) -> DataFrame:
    """Bring bucketed caches up to date with all landed responses and publish the character view.

    A new ``out`` starts from the stored caches below ``root``. A later run with
    the same ``out`` adds what has landed since; the stored rows stay where they are.
    """
    tables, t = clustered_caches(spark, _out(spark, out, "cache_growth_job"), buckets), Tables(spark, root)
    clustered.append_absent(t.character_names, tables["character_names"], "id")
    clustered.append_absent(t.outfit_names, tables["outfit_names"], "id")
    seeds = t.character_outfit.withColumns({"response_seq": F.lit(None).cast("long"), "pos": F.lit(None).cast("int")})
    clustered.append(clustered.absent(seeds, tables["character_outfit"], "character_id"), tables["character_outfit"])
    grow_caches(profiles.normalize_profiles(t.responses), tables)
    return character_view(spark.table(tables["character_names"]), spark.table(tables["outfit_names"]),
                          caches.current_memberships(spark.table(tables["character_outfit"])))


def gauges_from_state(online: DataFrame, chars: DataFrame, memberships: DataFrame, outfits: DataFrame,
                      factions: DataFrame, worlds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outfit gauge, players gauge) from one consistent set of state tables."""
    players = gauges.online_players_gauge(gauges.online_roster(online, chars, factions, worlds))
    outfit = gauges.outfit_members_online(
        gauges.online_outfit_roster(online, memberships, outfits, factions, worlds))
    return outfit, players


def metrics_scrape(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Render the current state tables as the two gauge families; write the text file."""
    out = _out(spark, out, "metrics_scrape")
    t = Tables(spark, root)
    outfit, players = gauges_from_state(t.online_players, t.character_names, t.character_outfit,
                                        t.outfit_names, t.faction_names, t.world_names)
    lines = gauges.exposition_lines(outfit, players)
    state_store.write_table(lines, out, "exposition_lines")
    stored = spark.read.parquet(state_store.table_dir(out, "exposition_lines"))
    write_exposition(stored, state_store.table_dir(out, "metrics.txt"))
    return stored


def resume_roster(spark: SparkSession, root: str, state: str) -> DataFrame:
    """After a stop: reload caches from ``state``, replay frames since the last restart."""
    t = Tables(spark, root)
    chars = state_store.read_state(spark, state, "character_names")
    online = presence.presence_reset(t.frames, t.resets)
    return gauges.online_roster(online, chars, t.faction_names, t.world_names).select(
        "character_id", "faction", "server")


def restart_resume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep caches across a restart, clear presence at it, replay later frames.

    The caches are refreshed and stored first (the state a stopped tracker
    leaves behind); the resumed run reloads them from storage.
    """
    out = _out(spark, out, "restart_resume")
    refresh_caches(spark, root, out)
    return resume_roster(spark, root, out)


def decoded_frames(frames_df: DataFrame) -> DataFrame:
    """Every landed frame decoded once and checkpointed; the text is kept only for rejects."""
    o = frames.frame_outcomes(frames_df, keep_value=True)
    return checkpointed(o.withColumn("value", F.when(F.col("status") == "rejected", F.col("value"))))


def tracker_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole tracker over landed history; returns both gauges as rows.

    Decodes the frames once, quarantines rejected frames, records profile
    issues and voids bad responses, writes the refreshed caches and the
    online set, then computes both gauges from the stored tables. Columns:
    family, alias, name, faction, server, online.
    """
    out = _out(spark, out, "tracker_batch")
    t = Tables(spark, root)
    decoded = decoded_frames(t.frames)
    state_store.write_table(frames.one_per_seq(decoded.where(F.col("status") == "rejected")
                                               .select("seq", "value", "reason")), out, "quarantine")
    c = refresh_caches(spark, root, out)
    live = decoded.where((F.col("status") == "event") & (F.col("seq") >= presence.last_reset_seq(t.resets)))
    state_store.write_table(presence.presence_snapshot(live.select(*frames.EVENT_COLUMNS)), out, "online_players")
    online = state_store.read_state(spark, out, "online_players")
    outfit, players = gauges_from_state(online, c["character_names"], c["character_outfit"],
                                        c["outfit_names"], t.faction_names, t.world_names)
    return gauge_rows(outfit, players)


def gauge_rows(outfit: DataFrame, players: DataFrame) -> DataFrame:
    """Both gauges in one table keyed by family and labels."""
    p = players.select(F.lit(gauges.PLAYERS_FAMILY).alias("family"), F.lit(None).cast("string").alias("alias"),
                       F.lit(None).cast("string").alias("name"), "faction", "server", "online")
    o = outfit.select(F.lit(gauges.OUTFIT_FAMILY).alias("family"), "alias", "name", "faction", "server", "online")
    return o.unionByName(p)


def state_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the tracker's state and write load files of its four tables for a PostgreSQL database.

    ``COPY <table> FROM`` takes each file below ``load/<table>``. Returns the
    lines as ``(table_name, id, line)``.
    """
    out = _out(spark, out, "state_export")
    tracker_batch(spark, root, f"{out}/state")
    lines = None
    for name in (*CACHE_TABLES, "online_players"):
        table = copy_text.write_load_files(state_store.read_state(spark, f"{out}/state", name), f"{out}/load/{name}")
        table = table.select(F.lit(name).alias("table_name"), "id", "line")
        lines = table if lines is None else lines.unionByName(table)
    return lines


def metrics_backfill(spark: SparkSession, root: str, out: str | None = None, start: str = reports.FIRST_TICK,
                     end: str = reports.MONTH_END) -> DataFrame:
    """Write the hourly history of both gauges as OpenMetrics text, one file a day below ``openmetrics/day=...``.

    Returns the lines as ``(day, line_no, line)``.
    """
    out = _out(spark, out, "metrics_backfill")
    t = Tables(spark, root)
    events = checkpointed(frames.presence_rows(t.events()).select("character_id", "seq", "received_at", "event_name"))
    records = checkpointed(profiles.normalize_profiles(t.responses))
    outfits = series.outfit_gauge_series(events, t.resets, t.character_outfit, t.outfit_names, records,
                                         t.faction_names, t.world_names, start, end)
    players = series.gauge_series(events, t.resets, t.character_names, records, t.faction_names, t.world_names, start, end)
    lines = gauges.openmetrics_lines(outfits, players, start, end)
    state_store.write_table(lines, out, "lines")
    stored = spark.read.parquet(state_store.table_dir(out, "lines"))
    write_daily_text(stored, f"{out}/openmetrics")
    return stored
