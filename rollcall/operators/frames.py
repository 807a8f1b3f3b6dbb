"""Strict decoding of raw feed frames into typed presence events.

A frame is ``(seq, received_at, value)`` where ``value`` is the message text.
Decoding is one narrow projection (no shuffle): every landed row gets an
outcome, and only the operators that promise one row per ``seq`` pay for the
de-duplicating shuffle. Copies of a frame share ``seq`` and all columns, so
aggregates such as last-event-wins are computed on the raw rows directly.

Decoding rules:
  * ``value`` must be one JSON object; keys are case-sensitive and may not
    repeat at any depth (``bad_json``).
  * The top level must be an object; ``payload``, when present and not null,
    must be an object; its ``character_id``, ``event_name``, ``timestamp``
    and ``world_id``, when present and not null, must be JSON strings
    (``bad_type``).
  * ``character_id`` then ``world_id`` must be an optional sign and ASCII
    digits within signed 64 bits (``bad_character_id``, ``bad_world_id``).
  * A missing or null payload is not an error: it decodes to character 0,
    world 0, event name '' and no event time (heartbeats, acknowledgements).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import strict
from rollcall.functions.plan import computed_once

LOGIN = "PlayerLogin"
LOGOUT = "PlayerLogout"

EVENT_COLUMNS = ["seq", "received_at", "character_id", "event_name", "world_id",
                 "event_time_text"]


def frame_outcomes(frames: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode every landed row (copies included) without a shuffle.

    Columns: seq, received_at, [value], status ('event', 'no_event',
    'rejected'), reason, character_id, event_name, world_id, event_time_text.
    Event columns are null for rejected frames.

    The work is staged as successive projections so the text is parsed once
    and each member is extracted once, whatever number of rules read it.
    """
    base = ["seq", "received_at"] + (["value"] if keep_value else [])
    parsed = frames.select(*base, strict.parse(F.col("value")).alias("_v"),
                           strict.starts_object(F.col("value")).alias("_obj"))
    payload = parsed.select(*base, F.col("_v").isNull().alias("_bad_json"), "_obj",
                            strict.member(F.col("_v"), "$.payload").alias("_p"))
    fields = ("character_id", "world_id", "event_name", "timestamp")
    members = payload.select(
        *base, "_bad_json", "_obj", strict.is_absent(F.col("_p")).alias("_no_payload"),
        strict.is_object(F.col("_p")).alias("_p_obj"),
        *[strict.member(F.col("_p"), f"$.{f}").alias(f"_m_{f}") for f in fields])
    typed = members.select(
        *base, "_bad_json", "_obj", "_no_payload", "_p_obj",
        F.greatest(*[strict.wrong_type(F.col(f"_m_{f}"), strict.is_string) for f in fields]).alias("_type_err"),
        *[strict.text(F.col(f"_m_{f}")).alias(f"_s_{f}") for f in fields])
    values = typed.select(
        *base, "_bad_json", "_obj", "_no_payload", "_p_obj", "_type_err",
        strict.strict_long(F.col("_s_character_id")).alias("_cid"),
        strict.strict_long(F.col("_s_world_id")).alias("_wid"),
        F.col("_s_event_name"), F.col("_s_timestamp"))
    reason = (F.when(F.col("_bad_json"), F.lit("bad_json"))
              .when(~F.col("_obj"), F.lit("bad_type"))
              .when(F.col("_no_payload"), F.lit(None).cast("string"))
              .when(~F.col("_p_obj") | F.col("_type_err"), F.lit("bad_type"))
              .when(F.col("_cid").isNull(), F.lit("bad_character_id"))
              .when(F.col("_wid").isNull(), F.lit("bad_world_id")))
    outcome = values.select(*base, reason.alias("reason"), "_no_payload", "_cid", "_wid",
                            "_s_event_name", "_s_timestamp")
    ok = F.col("reason").isNull()
    nop = F.col("_no_payload")
    status = (F.when(~ok, F.lit("rejected"))
              .when(nop | (F.col("_cid") == 0), F.lit("no_event"))
              .otherwise(F.lit("event")))
    return computed_once(outcome.select(
        *base, status.alias("status"), "reason",
        F.when(ok, F.when(nop, F.lit(0).cast("bigint")).otherwise(F.col("_cid"))).alias("character_id"),
        F.when(ok, F.when(nop, F.lit("")).otherwise(F.coalesce("_s_event_name", F.lit(""))))
        .alias("event_name"),
        F.when(ok, F.when(nop, F.lit(0).cast("bigint")).otherwise(F.col("_wid"))).alias("world_id"),
        F.when(ok & ~nop, F.col("_s_timestamp")).alias("event_time_text")))


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``.

    Landed copies of a frame are identical in every column, and decoded
    columns are functions of the landed row, so removing exact duplicates is
    the same as keeping one row per ``seq``; it runs as a hash aggregate on
    the row (with map-side pre-aggregation) instead of sorting to pick a
    first value per key.
    """
    return df.distinct()


def decode_events(frames: DataFrame) -> DataFrame:
    """One typed row per distinct seq that decodes (including character 0)."""
    out = frame_outcomes(frames).where(F.col("status") != "rejected")
    return one_per_seq(out.select(*EVENT_COLUMNS))


def rejected_frames(frames: DataFrame) -> DataFrame:
    """One row per distinct undecodable seq: ``(seq, value, reason)``."""
    out = frame_outcomes(frames, keep_value=True).where(F.col("status") == "rejected")
    return one_per_seq(out.select("seq", "value", "reason"))


def event_rows(frames: DataFrame) -> DataFrame:
    """Decoded rows with a real character id, copies not removed (no shuffle).

    Use for duplicate-insensitive work: last-event-wins, min/max, distinct.
    """
    return frame_outcomes(frames).where(F.col("status") == "event").select(*EVENT_COLUMNS)


def valid_events(frames: DataFrame) -> DataFrame:
    """One row per distinct seq of an event with a non-zero character id."""
    return one_per_seq(event_rows(frames))


def presence_rows(events: DataFrame) -> DataFrame:
    """Only the two event names that change presence, with ``is_login``."""
    return (events.where(F.col("event_name").isin(LOGIN, LOGOUT))
            .withColumn("is_login", F.col("event_name") == F.lit(LOGIN)))


def _restriction(values: Iterable | str | None) -> list | None:
    if values is None or isinstance(values, str) and values == "all":
        return None
    values = list(values)
    if not values or values == ["all"]:
        return None
    return values


def subscription_filter(events: DataFrame, names: Iterable[str] | str | None = (LOGIN, LOGOUT),
                        characters: Iterable[int] | DataFrame | str | None = "all",
                        worlds: Iterable[int] | str | None = "all") -> DataFrame:
    """Keep subscribed events; the three lists are combined with AND.

    An empty list or ``'all'`` means no restriction. ``characters`` may also
    be a DataFrame with a ``character_id`` column, applied as a semi join so a
    large id list is never inlined into the plan.
    """
    out = events
    name_list = _restriction(names)
    if name_list is not None:
        out = out.where(F.col("event_name").isin(name_list))
    world_list = _restriction(worlds)
    if world_list is not None:
        out = out.where(F.col("world_id").isin([int(w) for w in world_list]))
    if isinstance(characters, DataFrame):
        out = out.join(characters.select("character_id").distinct(), "character_id", "left_semi")
    else:
        char_list = _restriction(characters)
        if char_list is not None:
            out = out.where(F.col("character_id").isin([int(c) for c in char_list]))
    return out
