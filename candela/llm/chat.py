"""Chat transcripts for training, rebuilt from an event log.

A message reaches the log as streamed deltas; an edit replaces what it said so
far, and a regeneration discards it.  Events are partitioned by conversation
once, folded in sequence into final messages, and rendered::

    <|role|>
    text</s>

Markers spelled inside a text are broken up by a backslash behind their first
character (and backslashes are doubled), so a transcript parses back to exactly
the messages it was made from.  The loss mask covers the assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</s>\n"
# First characters of <| |> <s> </s> [INST] [/INST], where the rest follows.
MARKER_HEAD = r"([<\[|])(?=[|>]|/?s>|/?INST\])"
ESCAPED_HEAD = r"([<\[|])\\(?!\\)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), MARKER_HEAD, r"$1\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, ESCAPED_HEAD, "$1"), F.lit("\\\\"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: conv_id, message, role, text.

    ``events`` has conv_id, message (its place in the conversation), seq, kind
    ('delta', 'edit' or 'regenerate'), role and text.  Null texts count as
    empty.  Events with equal seq apply in order of kind, then text.  A message
    whose last event is a regeneration stays, empty.
    """
    message = Window.partitionBy("conv_id", "message")
    seen = events.select("conv_id", "message", "seq", "kind", "role", "text").repartition("conv_id")
    reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message)
    live = (F.col("reset").isNull() | (F.col("seq") >= F.col("reset"))) & (F.col("kind") != "regenerate")
    said = F.when(live, F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))
    return (
        seen.withColumn("reset", reset)
        .groupBy("conv_id", "message")
        .agg(F.max("role").alias("role"), F.array_sort(F.collect_list(said)).alias("said"))
        .select("conv_id", "message", "role", F.array_join(F.transform("said", lambda e: e["text"]), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """Transcripts: conv_id, formatted and loss_spans, one row per conversation.

    A span has the index of its turn, where the turn starts in ``formatted``,
    and the start and length of the text under loss, all in code points.
    """
    role = escape(F.coalesce("role", F.lit("")))
    turns = messages.select(
        "conv_id",
        "message",
        "role",
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("opening"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    ).withColumn("turn", F.concat("opening", "body", F.lit(TURN_END)))
    order = Window.partitionBy("conv_id").orderBy("message")
    turn_start = F.sum(F.length("turn")).over(order) - F.length("turn")
    turns = turns.withColumns({"turn_start": turn_start, "index": F.row_number().over(order) - 1})
    span = F.when(
        F.col("role") == "assistant",
        F.struct(
            "index",
            "turn_start",
            (F.col("turn_start") + F.length("opening")).alias("start"),
            F.length("body").alias("length"),
        ),
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("index", "turn"))).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
        .select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), "loss_spans")
    )


def read_back(transcripts: DataFrame) -> DataFrame:
    """Parse transcripts into digests of their turns and of the text under loss.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for
    each turn), loss_chars, loss_sha256, formatted_chars.
    """
    turns = F.split("formatted", TURN_END)
    whole = F.slice("parts", 1, F.size("parts") - 1)
    opening = lambda turn: F.substring_index(turn, "|>\n", 1)
    spoken = F.transform(
        whole,
        lambda turn: F.concat(
            unescape(F.substr(opening(turn), F.lit(3))),
            F.lit("\n"),
            unescape(F.substr(turn, F.length(opening(turn)) + 4)),
            F.lit("\n"),
        ),
    )
    under_loss = F.transform(
        "loss_spans",
        lambda s: unescape(F.substr(F.get("parts", s["index"]), (s["start"] - s["turn_start"] + 1).cast("int"), s["length"])),
    )
    return (
        transcripts.withColumn("parts", turns)
        .withColumns({"spoken": F.array_join(spoken, ""), "loss": F.array_join(under_loss, "")})
        .select(
            "conv_id",
            (F.size("parts") - 1).cast("long").alias("n_turns"),
            F.sha2("spoken", 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Fold, render and read back every conversation of an event log."""
    return read_back(render(fold_events(events)))
