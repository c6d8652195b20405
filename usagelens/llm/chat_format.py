"""Conversations as training text with a loss mask, by Spark expressions only.

The turns of a conversation are collected as structs and sorted. Neighbours with the same role
share one header:

    <|turn|>user<|says|>first text<|next|>second text<|end|>

Texts may hold anything, these markers or those of other chat templates included: a backslash is
put inside each such string, and backslashes are doubled, so what a text says can neither end a
turn nor be mistaken for a control token, and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"
#: Starts of control strings: this template's, and those of other common ones.
_CONTROL = r"(<)(?=\||/?s>|</?SYS>>)|(\[)(?=/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1$2\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, learn_from: str = "assistant", id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``loss`` spans.

    ``loss`` lists the start (from 0) and length, in code points, of each text by ``learn_from``.
    Null roles and texts read as empty. Turns are in the order of their numbers, null first;
    turns with equal numbers are ordered by role and text, and repeated rows all stay.
    """
    def text_of(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(""))

    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(turn_col).alias("turn"), text_of(role_col).alias("role"),
                 text_of(text_col).alias("text")).alias("said"))
    ordered = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def part(turn: Column, k: Column) -> Column:
        before, after = F.get("said", k - 1)["role"], F.get("said", k + 1)["role"]
        header = F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(SAYS))
        return F.struct(
            F.when(before == turn["role"], F.lit(NEXT)).otherwise(header).alias("head"),
            escaped(turn["text"]).alias("text"),
            F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END)).alias("tail"),
            (turn["role"] == learn_from).alias("learn"))

    parts = ordered.withColumn("parts", F.transform("said", part))
    nothing = F.struct(F.lit(0).alias("end"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def place(done: Column, x: Column) -> Column:
        start, length = done["end"] + F.char_length(x["head"]), F.char_length(x["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + F.char_length(x["tail"])).alias("end"),
                        F.when(x["learn"], F.concat(done["loss"], span))
                        .otherwise(done["loss"]).alias("loss"))

    return parts.select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["text"], x["tail"])), "")
        .alias("formatted"),
        F.aggregate("parts", nothing, place)["loss"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    def said(block: Column) -> Column:
        halves = F.split(F.substring(block, len(TURN) + 1, 2**31 - 1), r"<\|says\|>", 2)
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda text: F.struct(
            unescaped(halves[0]).alias("role"), unescaped(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda block: block != "")
    return F.flatten(F.transform(blocks, said))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substring(
        formatted, span["start"] + 1, span["length"]))), "")


def chat_digest(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    Returns the id, ``n_turns``, ``turns_sha256`` (role, newline, text and newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and ``formatted_chars``.
    """
    read = chats.select(id_col, F.char_length("formatted").cast("long").alias("formatted_chars"),
                        read_turns(F.col("formatted")).alias("turns"),
                        read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
