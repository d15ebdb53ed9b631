"""Conversations as training texts, with DataFrame functions only.

A conversation becomes one text: ``<|turn|>role<|text|>...<|end|>`` for every turn.
Adjacent turns of one role share a frame, with ``<|part|>`` between their texts.  A text that
holds ``<|`` itself gets a backslash inside it, so no text can end a turn or open another,
and ``read_conversations`` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import fold_lists, with_parts

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"


def escape(text: Column) -> Column:
    """One more backslash between every ``<`` and ``|`` that have only backslashes between them."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The reverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``loss``, the spans of assistant texts.

    ``rows`` has ``turn``, ``role`` and ``text``.  Turns are sorted by number, nulls first, and by role
    and text where numbers are equal; repeated rows are repeated turns.  Null roles and texts
    count as empty, and rows without a key form one conversation.
    ``loss`` counts code points of ``formatted``, ends exclusive.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = rows.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def add(state: Column, one: Column) -> Column:
        opened = F.concat(F.lit(TURN), escape(one["role"]), F.lit(TEXT))
        lead = F.when(state["role"].isNull(), opened).when(state["role"] == one["role"], PART).otherwise(F.concat(F.lit(END), opened))
        start = state["at"] + F.length(lead)
        end = start + F.length(escape(one["text"]))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            F.concat(state["out"], F.array(lead, escape(one["text"]))).alias("out"),
            one["role"].alias("role"),
            end.alias("at"),
            F.when(one["role"] == "assistant", F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"),
        )

    first = F.struct(
        F.array().cast("array<string>").alias("out"), F.lit(None).cast("string").alias("role"), F.lit(0).alias("at"),
        F.array().cast("array<struct<start:int,end:int>>").alias("loss"),
    )
    built = sorted_turns.select(key, fold_lists(F.col("turns"), first, ["out", "role", "at", "loss"], ["out", "loss"], add).alias("built"))
    return built.select(key, F.concat(F.array_join("built.out", ""), F.lit(END)).alias("formatted"), F.col("built.loss").alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of every turn) and ``loss_text``, the text under the loss mask."""
    frames = F.filter(F.split("formatted", r"<\|end\|>"), lambda x: x != "")

    def turns(frame: Column) -> Column:
        halves = F.split(F.substring(frame, F.lit(len(TURN) + 1), F.length(frame)), r"<\|text\|>", 2)
        role = unescape(halves[0])
        return F.transform(F.split(halves[1], r"<\|part\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    under = with_parts(F.col("formatted"), lambda part: F.transform("loss", lambda s: unescape(part(s["start"], s["end"] - s["start"]))))
    return formatted.withColumn("turns", F.flatten(F.transform(frames, turns))).withColumn("loss_text", F.array_join(under, ""))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return digests of turns and loss text."""
    read = read_conversations(format_conversations(rows))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
