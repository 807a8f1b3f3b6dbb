"""Online rosters and the two gauges, plus their text exposition.

The rosters are inner equi-joins of the online set with the caches and the
two small dimension tables; Catalyst and adaptive execution choose broadcast
joins when a side is measured small and sort-merge joins otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import sample_line
from rollcall.functions.time import ts_lit
from rollcall.operators.ordered import positions

OUTFIT_FAMILY = "outfit_members_online"
PLAYERS_FAMILY = "online_players"
OUTFIT_HELP = "Number of members currently online from an outfit."
PLAYERS_HELP = "Number of players online."
OUTFIT_LABELS = ["alias", "name", "faction", "server"]
PLAYERS_LABELS = ["faction", "server"]
HEADERS = [(1, 1, f"# HELP {OUTFIT_FAMILY} {OUTFIT_HELP}"), (1, 2, f"# TYPE {OUTFIT_FAMILY} gauge"),
           (2, 1, f"# HELP {PLAYERS_FAMILY} {PLAYERS_HELP}"), (2, 2, f"# TYPE {PLAYERS_FAMILY} gauge")]


def _labels(factions: DataFrame, worlds: DataFrame):
    f = factions.select(F.col("id").alias("_fid"), F.col("tag").alias("faction"))
    w = worlds.select(F.col("id").alias("_wid"), F.col("name").alias("server"))
    return f, w


def online_roster(online: DataFrame, characters: DataFrame, factions: DataFrame,
                  worlds: DataFrame) -> DataFrame:
    """Online players with their own faction tag and home server."""
    f, w = _labels(factions, worlds)
    return (online.select("character_id")
            .join(characters.select(F.col("id").alias("character_id"), "name", "faction_id", "world_id"),
                  "character_id")
            .join(f, F.col("faction_id") == F.col("_fid"))
            .join(w, F.col("world_id") == F.col("_wid"))
            .select("character_id", "name", "faction", "server"))


def online_outfit_roster(online: DataFrame, memberships: DataFrame, outfits: DataFrame,
                         factions: DataFrame, worlds: DataFrame) -> DataFrame:
    """Online outfit members labelled with the outfit's alias, name, faction and server."""
    f, w = _labels(factions, worlds)
    members = memberships.where(F.col("outfit_id") != 0).select("character_id", "outfit_id")
    o = outfits.select(F.col("id").alias("outfit_id"), "alias", "name", "faction_id", "world_id")
    return (online.select("character_id").join(members, "character_id")
            .join(o, "outfit_id")
            .join(f, F.col("faction_id") == F.col("_fid"))
            .join(w, F.col("world_id") == F.col("_wid"))
            .select("character_id", "outfit_id", "alias", "name", "faction", "server"))


def online_players_gauge(roster: DataFrame) -> DataFrame:
    return roster.groupBy("faction", "server").agg(F.count(F.lit(1)).alias("online"))


def outfit_members_online(outfit_roster: DataFrame) -> DataFrame:
    return (outfit_roster.groupBy("alias", "name", "faction", "server")
            .agg(F.count(F.lit(1)).alias("online")))


def faction_balance(players_gauge: DataFrame) -> DataFrame:
    share = F.col("online") / F.sum("online").over(Window.partitionBy("server"))
    return players_gauge.select("server", "faction", "online", share.alias("share"))


def gauge_reconciliation(players_gauge: DataFrame, outfit_gauge: DataFrame, worlds: DataFrame) -> DataFrame:
    p = players_gauge.groupBy("server").agg(F.sum("online").alias("players"))
    o = outfit_gauge.groupBy("server").agg(F.sum("online").alias("outfit_members"))
    out = (worlds.select(F.col("name").alias("server"))
           .join(p, "server", "left").join(o, "server", "left")
           .select("server", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
                   F.coalesce("outfit_members", F.lit(0)).cast("bigint").alias("outfit_members")))
    return out.withColumn("difference", F.col("players") - F.col("outfit_members"))


def unresolved_online(online: DataFrame, characters: DataFrame, factions: DataFrame,
                      worlds: DataFrame) -> DataFrame:
    """Online players missing from the players gauge, with the first reason."""
    c = characters.select(F.col("id").alias("character_id"), "faction_id", "world_id",
                          F.lit(True).alias("_has"))
    f = factions.select(F.col("id").alias("_fid"), F.lit(True).alias("_f_ok"))
    w = worlds.select(F.col("id").alias("_wid"), F.lit(True).alias("_w_ok"))
    j = (online.select("character_id").join(c, "character_id", "left")
         .join(f, F.col("faction_id") == F.col("_fid"), "left")
         .join(w, F.col("world_id") == F.col("_wid"), "left"))
    reason = (F.when(F.col("_has").isNull(), F.lit("no_profile"))
              .when(F.col("_f_ok").isNull(), F.lit("unknown_faction"))
              .when(F.col("_w_ok").isNull(), F.lit("unknown_world")))
    return j.select("character_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def top_outfits_online(outfit_gauge: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` label sets with most members online, ranked 1..n."""
    order = [F.col("online").desc(), F.col("alias").asc_nulls_first(), F.col("name").asc_nulls_first(),
             F.col("faction").asc_nulls_first(), F.col("server").asc_nulls_first()]
    top = outfit_gauge.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "alias", "name", "faction", "server", "online")


def _samples(gauge: DataFrame, family_no: int, family: str, labels: list[str]) -> DataFrame:
    """A family's sample lines with up to four sort keys ``k1`` to ``k4``, its unescaped label values."""
    keys = [F.coalesce(F.col(name), F.lit("")) for name in labels] + [F.lit("")] * (4 - len(labels))
    line = sample_line(family, [(name, F.col(name)) for name in labels], F.col("online"))
    return gauge.select(*[c for c in ("tick",) if c in gauge.columns], F.lit(family_no).alias("family_no"),
                        *[key.alias(f"k{i}") for i, key in enumerate(keys, 1)], line.alias("line"))


def exposition_lines(outfit_gauge: DataFrame, players_gauge: DataFrame) -> DataFrame:
    """Both gauge families as ``(family_no, line_no, line)``: HELP, TYPE, then sorted samples."""
    headers = outfit_gauge.sparkSession.createDataFrame(HEADERS, "family_no int, line_no int, line string")
    outfit_samples = _samples(outfit_gauge, 1, OUTFIT_FAMILY, OUTFIT_LABELS)
    player_samples = _samples(players_gauge, 2, PLAYERS_FAMILY, PLAYERS_LABELS)
    samples = positions(outfit_samples.unionByName(player_samples),
                        order=["k1", "k2", "k3", "k4", "line"], group=["family_no"], out="k", slices=8)
    numbered = samples.select("family_no", (F.col("k") + 3).cast("int").alias("line_no"), "line")
    return headers.unionByName(numbered)


def openmetrics_lines(outfit_series: DataFrame, players_series: DataFrame, start: str | datetime,
                      end: str | datetime) -> DataFrame:
    """The hourly history of both gauges as lines of one OpenMetrics text per UTC day: ``(day, line_no, line)``.

    A text has both families, each with its HELP and TYPE line, then its samples
    with their time in epoch seconds, and ends with ``# EOF``. Each series stands
    together in rising time; null labels read as empty and merge with these.
    Every day from ``start`` to ``end`` has a text, also without samples.
    """
    def merged(series: DataFrame, labels: list[str]) -> DataFrame:
        return (series.select("tick", *[F.coalesce(name, F.lit("")).alias(name) for name in labels], "online")
                .groupBy("tick", *labels).agg(F.sum("online").alias("online")))

    samples = (_samples(merged(outfit_series, OUTFIT_LABELS), 1, OUTFIT_FAMILY, OUTFIT_LABELS)
               .unionByName(_samples(merged(players_series, PLAYERS_LABELS), 2, PLAYERS_FAMILY, PLAYERS_LABELS))
               .withColumn("line", F.concat("line", F.lit(" "), F.unix_seconds("tick").cast("string")))
               .select(F.to_date("tick").alias("day"), "family_no", F.lit(3).alias("part"), "k1", "k2", "k3", "k4", "tick", "line"))
    spark = outfit_series.sparkSession
    fixed = F.array(*[F.struct(F.lit(f).alias("family_no"), F.lit(n).alias("part"), F.lit(line).alias("line"))
                      for f, n, line in (*HEADERS, (3, 1, "# EOF"))])
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(ts_lit(start)), F.to_date(ts_lit(end)))).alias("day"))
    frame = days.select("day", F.inline(fixed)).select(
        "day", "family_no", "part", *[F.lit("").alias(f"k{i}") for i in range(1, 5)], F.lit(None).cast("timestamp").alias("tick"), "line")
    placed = positions(frame.unionByName(samples), ["family_no", "part", "k1", "k2", "k3", "k4", "tick"], ["day"], "k")
    return placed.select("day", (F.col("k") + 1).alias("line_no"), "line")
