"""Structured Streaming jobs over landed frame and response files.

Every job is restartable: it runs with an ``availableNow`` trigger against a
checkpoint, and its sink is either the exactly-once file sink or a
``foreachBatch`` writer keyed by batch id (a replayed micro-batch finds its own
output and changes nothing). State kept outside Spark's state store is a
``StreamTable``: per-batch deltas carrying their order columns, merged into a
full copy now and then, so the tables are the same whatever the batch
boundaries were.

The ``(spark, root)`` functions stream the tables of folder ``root``, run to
the end of the available input, restart once from the checkpoint (as after
a stop) and return the final result read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.operators import caches, frames, gauges, presence, profiles, sessions
from rollcall.operators.activity import event_time, logins
from rollcall.plans.jobs import character_view, decoded_frames, gauges_from_state
from rollcall.session import checkpointed, new_run_dir
from rollcall.sources import state_store
from rollcall.sources.exposition import write_exposition
from rollcall.sources.stream_table import StreamTable
from rollcall.sources.streams import read_stream
from rollcall.sources.tables import Tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MIN_ORDER = -(2 ** 63)


def _streaming_session(spark: SparkSession) -> None:
    """Keyed state may hold one row per character ever seen: keep it in RocksDB."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_to_end(build: Callable[[], DataStreamWriter], checkpoint: str, restarts: int = 1) -> None:
    """Run a query over all available input, then restart it ``restarts`` times."""
    for _ in range(1 + restarts):
        q = build().option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()


def _batch(spark: SparkSession, path: str, bid: int) -> DataFrame:
    """What micro-batch ``bid`` stored under ``path``."""
    return spark.read.parquet(f"{path}/batch_id={bid}")


def _last_batch(spark: SparkSession, path: str) -> DataFrame:
    return _batch(spark, path, state_store.last_batch(spark, path))


# ---------------------------------------------------------------- presence

def presence_updates(frame_stream: DataFrame) -> DataFrame:
    """Streaming last-event-wins per character: ``(character_id, seq, is_online)``."""
    return presence.presence_state(frames.event_rows(frame_stream)).select(
        "character_id", "seq", "is_online")


def reduce_presence(deltas: DataFrame) -> DataFrame:
    return (deltas.groupBy("character_id")
            .agg(F.max("seq").alias("seq"), F.max_by("is_online", "seq").alias("is_online")))


def run_presence_stream(spark: SparkSession, frame_stream: DataFrame, out: str, restarts: int = 1) -> DataFrame:
    _streaming_session(spark)
    updates = presence_updates(frame_stream)
    table = StreamTable(spark, f"{out}/presence", reduce_presence)

    def build():
        return updates.writeStream.outputMode("update").foreachBatch(table.add)

    run_to_end(build, f"{out}/checkpoint", restarts)
    return table.latest()


def presence_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Presence kept current from the frame stream; final state per character."""
    out = out or new_run_dir(spark, "presence_stream")
    return run_presence_stream(spark, read_stream(spark, root, "frames"), out)


# ---------------------------------------------------------------- quarantine

def run_rejected_stream(spark: SparkSession, frame_stream: DataFrame, out: str, restarts: int = 1) -> DataFrame:
    _streaming_session(spark)
    rejected = (frames.frame_outcomes(frame_stream, keep_value=True)
                .where(F.col("status") == "rejected")
                .select("seq", "value", "reason").dropDuplicates(["seq"]))
    path = f"{out}/quarantine"

    def build():
        return rejected.writeStream.outputMode("append").format("parquet").option("path", path)

    run_to_end(build, f"{out}/checkpoint", restarts)
    return spark.read.parquet(path)


def rejected_frames_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append-only quarantine of undecodable frames, one row per seq."""
    out = out or new_run_dir(spark, "rejected_frames_stream")
    return run_rejected_stream(spark, read_stream(spark, root, "frames"), out)


# ---------------------------------------------------------------- sessions

OPEN_SESSIONS = "character_id long, last_seq long, start_seq long, started_at timestamp"


def _latest_open(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("character_id")
            .agg(F.max_by(F.struct("last_seq", "start_seq", "started_at"), "last_seq").alias("x"))
            .select("character_id", "x.*"))


def run_session_stream(spark: SparkSession, frame_stream: DataFrame, out: str, restarts: int = 1) -> DataFrame:
    """Closed sessions, each stored by the micro-batch that brings its logout."""
    table = StreamTable(spark, f"{out}/open_sessions", _latest_open, spark.createDataFrame([], OPEN_SESSIONS))
    path = f"{out}/sessions"

    def step(batch: DataFrame, bid: int) -> None:
        found, state = sessions.continue_sessions(frames.event_rows(batch), table.after(bid - 1))
        closed = found.where(F.col("ended_at").isNotNull())
        state_store.write_batch(sessions.with_duration(closed), path, bid)
        table.add(state, bid)

    run_to_end(lambda: frame_stream.writeStream.foreachBatch(step), f"{out}/checkpoint", restarts)
    return spark.read.parquet(path).drop("batch_id")


def session_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sessions emitted as they close, from the frame stream read in seq order."""
    out = out or new_run_dir(spark, "session_stream")
    return run_session_stream(spark, read_stream(spark, root, "frames"), out)


# ---------------------------------------------------------------- login rate

def run_login_rate_stream(spark: SparkSession, frame_stream: DataFrame, out: str, restarts: int = 1,
                          window: str = "5 minutes", watermark: str = "10 minutes") -> DataFrame:
    """Logins per event-time window and world under a watermark, revised while a window is open.

    Every micro-batch stores the counts that it changed in ``out/revisions``; the
    last one of a window and world stands. Events later than the watermark may
    be left out.
    """
    _streaming_session(spark)
    ev = event_time(logins(frames.event_rows(frame_stream)))
    counts = (ev.withWatermark("event_time", watermark).dropDuplicates(["seq", "event_time"])
              .groupBy(F.window("event_time", window).alias("w"), "world_id").agg(F.count(F.lit(1)).alias("logins"))
              .select(F.col("w.start").alias("window_start"), "world_id", "logins"))
    path = f"{out}/revisions"

    def build():
        return counts.writeStream.outputMode("update").foreachBatch(
            lambda revised, bid: state_store.write_batch(revised, path, bid))

    run_to_end(build, f"{out}/checkpoint", restarts)
    return (spark.read.parquet(path).groupBy("window_start", "world_id")
            .agg(F.max_by("logins", "batch_id").alias("logins")))


def login_rate_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Logins per five-minute event-time window and world, with a ten-minute watermark."""
    out = out or new_run_dir(spark, "login_rate_windows")
    return run_login_rate_stream(spark, read_stream(spark, root, "frames"), out)


# ---------------------------------------------------------------- gauges

def run_online_gauge_stream(spark: SparkSession, frame_stream: DataFrame, t: Tables, out: str,
                            restarts: int = 1) -> DataFrame:
    """Players gauge republished per micro-batch from presence since the last restart.

    A restart marker that is newer than what an earlier run of the stream stored
    takes these players offline as well.
    """
    _streaming_session(spark)
    state_store.write_once(
        caches.upsert_characters(t.character_names, profiles.normalize_profiles(t.responses)),
        out, "character_names")
    chars = state_store.read_state(spark, out, "character_names")
    factions, worlds = t.faction_names, t.world_names
    since = presence.since_last_reset(frame_stream, t.resets)
    updates = presence_updates(since)
    table, published = StreamTable(spark, f"{out}/presence", reduce_presence), f"{out}/gauge"

    def publish(df: DataFrame, bid: int) -> None:
        table.add(df, bid)
        online = presence.online_set(presence.since_last_reset(table.after(bid), t.resets))
        roster = gauges.online_roster(online, chars, factions, worlds)
        state_store.write_batch(gauges.online_players_gauge(roster), published, bid)

    def build():
        return updates.writeStream.outputMode("update").foreachBatch(publish)

    run_to_end(build, f"{out}/checkpoint", restarts)
    return _last_batch(spark, published)


def online_gauge_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Players-online gauge kept current from the frame stream."""
    out = out or new_run_dir(spark, "online_gauge_stream")
    t = Tables(spark, root)
    return run_online_gauge_stream(spark, read_stream(spark, root, "frames"), t, out)


# ---------------------------------------------------------------- tracker

def _feed(frame_stream: DataFrame, response_stream: DataFrame) -> DataFrame:
    """Frames and responses as one stream of ``(kind, seq, at, text, request_ids)``."""
    f = frame_stream.select(F.lit("frame").alias("kind"), "seq", F.col("received_at").alias("at"),
                            F.col("value").alias("text"), F.lit(None).cast("string").alias("request_ids"))
    r = response_stream.select(F.lit("response").alias("kind"), F.col("response_seq").alias("seq"),
                               F.col("fetched_at").alias("at"), F.col("body").alias("text"), "request_ids")
    return f.unionByName(r)


def cache_deltas(records: DataFrame) -> dict[str, DataFrame]:
    """Per-key reductions of profile records, keeping the record order for later merges."""
    order = F.struct("response_seq", "pos")
    chars = (records.groupBy(F.col("character_id").alias("id"))
             .agg(F.min_by(F.struct("name", "faction_id", "world_id", "response_seq", "pos"), order).alias("x"))
             .select("id", "x.*"))
    outfits = (caches.outfit_rows(records).groupBy("id")
               .agg(F.min_by(F.struct("alias", "name", "faction_id", "world_id", "response_seq", "pos"),
                             order).alias("x"))
               .select("id", "x.*"))
    members = (records.groupBy("character_id")
               .agg(F.max_by(F.struct("outfit_id", F.col("fetched_at").alias("updated"), "response_seq", "pos"),
                             order).alias("x"))
               .select("character_id", "x.*"))
    return {"character_names": chars, "outfit_names": outfits, "character_outfit": members}


def _reduce_first(key: str, fields: list[str]) -> Callable[[DataFrame], DataFrame]:
    def reduce(df: DataFrame) -> DataFrame:
        order = F.struct("response_seq", "pos")
        return (df.groupBy(key).agg(F.min_by(F.struct(*fields, "response_seq", "pos"), order).alias("x"))
                .select(key, "x.*"))
    return reduce


def _reduce_last(key: str, fields: list[str]) -> Callable[[DataFrame], DataFrame]:
    def reduce(df: DataFrame) -> DataFrame:
        order = F.struct("response_seq", "pos")
        return (df.groupBy(key).agg(F.max_by(F.struct(*fields, "response_seq", "pos"), order).alias("x"))
                .select(key, "x.*"))
    return reduce


CACHE_REDUCE = {
    "character_names": _reduce_first("id", ["name", "faction_id", "world_id"]),
    "outfit_names": _reduce_first("id", ["alias", "name", "faction_id", "world_id"]),
    "character_outfit": _reduce_last("character_id", ["outfit_id", "updated"]),
}


def cache_tables(spark: SparkSession, t: Tables, store: str) -> dict[str, StreamTable]:
    """The three caches as stream tables; earlier-run rows are ordered before any landed response."""
    first = F.lit(MIN_ORDER).cast("bigint")
    return {name: StreamTable(spark, f"{store}/{name}", merge, getattr(t, name).select(
                "*", first.alias("response_seq"), F.lit(0).alias("pos")))
            for name, merge in CACHE_REDUCE.items()}


def run_tracker_stream(spark: SparkSession, frame_stream: DataFrame, response_stream: DataFrame, t: Tables,
                       out: str, restarts: int = 1) -> DataFrame:
    """Presence, cache refresh and both gauges, published as text after each micro-batch."""
    _streaming_session(spark)
    reset_seq = t.resets.select(F.max("seq")).first()[0]
    reset_seq = MIN_ORDER if reset_seq is None else reset_seq
    feed = _feed(frame_stream, response_stream)
    store, published = f"{out}/state", f"{out}/exposition_lines"
    online = StreamTable(spark, f"{store}/presence", reduce_presence)
    tables = cache_tables(spark, t, store)

    def step(batch: DataFrame, bid: int) -> None:
        fr = batch.where(F.col("kind") == "frame").select(
            "seq", F.col("at").alias("received_at"), F.col("text").alias("value"))
        rs = batch.where(F.col("kind") == "response").select(
            F.col("seq").alias("response_seq"), F.col("at").alias("fetched_at"), "request_ids",
            F.col("text").alias("body"))
        decoded = decoded_frames(fr)
        rejected = decoded.where(F.col("status") == "rejected").select("seq", "value", "reason")
        if bid:  # frames come in seq order: copies of one are in this batch or end the one before
            rejected = rejected.join(_batch(spark, f"{store}/quarantine", bid - 1).select("seq"), "seq", "left_anti")
        state_store.write_batch(frames.one_per_seq(rejected), f"{store}/quarantine", bid)
        live = decoded.where((F.col("status") == "event") & (F.col("seq") >= F.lit(reset_seq)))
        online.add(presence.presence_state(live), bid)
        parsed = checkpointed(profiles.parsed_responses(rs))
        state_store.write_batch(profiles.issues_of(parsed), f"{store}/profile_issues", bid)
        state_store.write_batch(profiles.records_of(parsed), f"{store}/profiles", bid)
        for name, delta in cache_deltas(_batch(spark, f"{store}/profiles", bid)).items():
            tables[name].add(delta, bid)
        c = {name: table.after(bid) for name, table in tables.items()}
        outfit, players = gauges_from_state(
            presence.online_set(presence.since_last_reset(online.after(bid), t.resets)), c["character_names"], c["character_outfit"],
            c["outfit_names"], t.faction_names, t.world_names)
        state_store.write_batch(gauges.exposition_lines(outfit, players), published, bid)
        text = f"{out}/exposition/batch_id={bid}"
        if not state_store.is_committed(spark, text):
            write_exposition(_batch(spark, published, bid), text, replace=True)

    def build():
        return feed.writeStream.foreachBatch(step)

    run_to_end(build, f"{out}/checkpoint", restarts)
    return _last_batch(spark, published)


def tracker_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole tracker as one checkpointed stream; the exposition after the last batch."""
    out = out or new_run_dir(spark, "tracker_stream")
    t = Tables(spark, root)
    return run_tracker_stream(spark, read_stream(spark, root, "frames"),
                              read_stream(spark, root, "responses"), t, out)


# ---------------------------------------------------------------- enrichment

def run_enrichment_stream(spark: SparkSession, frame_stream: DataFrame, t: Tables, out: str,
                          restarts: int = 1, size: int = caches.LOOKUP_BATCH_SIZE) -> DataFrame:
    """Keep the caches filled from the event stream.

    Each micro-batch queues the ids of its events that have no fresh membership
    at its latest arrival time, in first-seen order and in lookups of ``size``.
    A lookup returns the latest profile landed by then of each of its ids, and
    the three caches take them in queue order. ``out/lookups`` records per
    lookup how many ids it asked for and how many came back.
    """
    state_store.write_once(profiles.normalize_profiles(t.responses), out, "lookup_source")
    source = state_store.read_state(spark, out, "lookup_source")
    tables = cache_tables(spark, t, f"{out}/state")

    def step(batch: DataFrame, bid: int) -> None:
        ev = checkpointed(frames.event_rows(batch).select("character_id", "seq", "received_at"))
        as_of = ev.select(F.max("received_at")).scalar()
        stale = caches.stale_ids(caches.pending_ids(ev), tables["character_outfit"].after(bid - 1), as_of)
        queue = caches.lookup_batches(stale, size).select(
            "character_id", "batch_no", (F.col("batch_no") * size + F.col("pos")).alias("place"))
        known = caches.latest_records(source, as_of).drop("response_seq", "pos")
        found = checkpointed(queue.join(known, "character_id", "left"))
        state_store.write_batch(
            found.groupBy("batch_no").agg(F.count(F.lit(1)).alias("asked"), F.count("fetched_at").alias("returned")),
            f"{out}/lookups", bid)
        # The caches order their writes by micro-batch, then by place in the queue.
        records = found.where(F.col("fetched_at").isNotNull()).drop("batch_no").withColumnRenamed(
            "place", "pos").withColumn("response_seq", F.lit(bid).cast("bigint"))
        for name, delta in cache_deltas(records).items():
            tables[name].add(delta, bid)

    run_to_end(lambda: frame_stream.writeStream.foreachBatch(step), f"{out}/checkpoint", restarts)
    c = {name: table.latest().drop("response_seq", "pos") for name, table in tables.items()}
    return character_view(c["character_names"], c["outfit_names"], c["character_outfit"])


def enrichment_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Caches filled from the event stream by batched lookups; the refreshed character view."""
    out = out or new_run_dir(spark, "enrichment_stream")
    t = Tables(spark, root)
    return run_enrichment_stream(spark, read_stream(spark, root, "frames"), t, out)
