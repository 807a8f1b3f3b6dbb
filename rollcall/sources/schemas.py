"""Explicit schemas of the landed inputs and the state tables.

Nothing is inferred: timestamps are instants (UTC), ids are 64-bit, stored
faction and world ids are 32-bit, and raw messages stay strings until the
decoders type them.
"""

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

FRAMES = StructType([
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("value", StringType(), False),
])

RESPONSES = StructType([
    StructField("response_seq", LongType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("request_ids", StringType(), True),
    StructField("body", StringType(), False),
])

RESETS = StructType([
    StructField("seq", LongType(), False),
    StructField("started_at", TimestampType(), True),
    StructField("reason", StringType(), True),
])

FACTION_NAMES = StructType([
    StructField("id", IntegerType(), False),
    StructField("name", StringType(), True),
    StructField("tag", StringType(), True),
])

WORLD_NAMES = StructType([
    StructField("id", IntegerType(), False),
    StructField("name", StringType(), True),
])

CHARACTER_NAMES = StructType([
    StructField("id", LongType(), False),
    StructField("name", StringType(), True),
    StructField("faction_id", IntegerType(), True),
    StructField("world_id", IntegerType(), True),
])

CHARACTER_OUTFIT = StructType([
    StructField("character_id", LongType(), False),
    StructField("outfit_id", LongType(), True),
    StructField("updated", TimestampType(), True),
])

OUTFIT_NAMES = StructType([
    StructField("id", LongType(), False),
    StructField("alias", StringType(), True),
    StructField("name", StringType(), True),
    StructField("faction_id", IntegerType(), True),
    StructField("world_id", IntegerType(), True),
])

ONLINE_PLAYERS = StructType([
    StructField("character_id", LongType(), False),
])

# Decoded events as the event store keeps them; day and part are its folders.
TYPED_EVENTS = StructType([
    StructField("seq", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("character_id", LongType(), False),
    StructField("event_name", StringType(), False),
    StructField("world_id", LongType(), False),
    StructField("event_time_text", StringType(), True),
    StructField("day", DateType(), False),
    StructField("part", IntegerType(), False),
])

BY_NAME = {
    "frames": FRAMES,
    "responses": RESPONSES,
    "resets": RESETS,
    "faction_names": FACTION_NAMES,
    "world_names": WORLD_NAMES,
    "character_names": CHARACTER_NAMES,
    "character_outfit": CHARACTER_OUTFIT,
    "outfit_names": OUTFIT_NAMES,
    "online_players": ONLINE_PLAYERS,
}
