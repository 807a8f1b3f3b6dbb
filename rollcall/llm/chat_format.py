"""Rebuild conversations from their event log and render them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    r"""Text without control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def messages(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages (conv_id, message, role, text).

    ``events`` has (conv_id, message, seq, kind, role, text): ``message`` orders
    the messages of a conversation and ``seq`` the events of a message. A
    'delta' adds its text, an 'edit' replaces all text so far by its own, and
    'regenerate' discards all text so far. The last event with a role decides
    the role. Equal events, as after a repeated delivery, count once; a null
    text is empty, a null role is '', and null keys and ``seq`` come first.
    Events of a long conversation are folded message by message.
    """
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(-1 << 63))
    folded = events.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), seq)).alias("last_reset"),
        F.max_by("role", F.when(F.col("role").isNotNull(), seq)).alias("role"),
        F.collect_set(F.struct(seq.alias("seq"), F.when(F.col("kind") == "regenerate", F.lit("")).otherwise(
            F.coalesce("text", F.lit(""))).alias("text"), F.col("kind").alias("kind"))).alias("parts"))
    parts = F.filter(F.sort_array("parts"), lambda p: F.col("last_reset").isNull() | (p["seq"] >= F.col("last_reset")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def rendered(final: DataFrame) -> DataFrame:
    """Render messages as one row per conversation: conv_id and ``pieces`` of (text, loss).

    The formatted conversation is the pieces one after the other
    (``formatted``); ``loss`` marks the ones to learn from, the texts of the
    assistant. Every message reads ``<|im_start|>role``, a newline, the text and
    ``<|im_end|>``, and a newline. Control strings inside texts and roles are
    escaped, so ``turns`` reads the same messages back.
    """
    role = escaped(F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    pieces = F.array(
        F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    turns = final.select("conv_id", F.struct("message", pieces.alias("pieces")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.flatten(F.transform(ordered, lambda t: t["pieces"])).alias("pieces"))


def formatted(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned(pieces: Column) -> Column:
    """The unescaped texts under the loss mask, one after the other."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def turns(text: Column) -> Column:
    """Array of (role, text) read from a formatted conversation."""
    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        said = F.substr(x, F.length(role) + 2, F.length(x) - F.length(role) - (len(END) + 2))
        role = F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescaped(said).alias("text"))

    marked = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(marked, 2, F.size(marked)), turn)
