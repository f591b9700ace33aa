"""Chats as training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trainable. A chat that does not end with a
reply also gives one last example with nothing trainable, so the output
keeps every turn.

In the formatted text a turn is ``<|turn|>role<|text|>text<|end|>``. Strings
that a model could take for control marks, these or those of other common
templates, are escaped inside roles and texts by one more backslash after
their first character, which ``plain`` takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What may follow the first character, ``<`` or ``[``, of a control mark: the endings of
#: ``<|name|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>`` and ``<</SYS>>``.
MARK_ENDINGS = r"\|[^<>|]*\|>|/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    """``text`` without any control mark."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({MARK_ENDINGS})", r"$1\\$2$3")


def plain(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({MARK_ENDINGS})", "$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``example`` (the number of turns in it, which tells
    a chat's examples apart), ``formatted``, ``loss_start`` (characters before
    the trainable text) and ``loss_length``. Turns are taken in the order of
    ``turn``, nulls first and ties by role and text; repeated rows are turns
    of their own. Null roles and texts are empty. A null ``conv_id`` is a chat.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(
        F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    chats = chats.select("conv_id", "turns", formatted.alias("formatted"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (
        (F.element_at("turns", n)["role"] == "assistant") | (n == F.size("turns"))))
    last = F.element_at("turns", F.col("example"))
    text = F.array_join(F.slice("formatted", F.lit(1), F.col("example")), "")
    length = F.when(last["role"] == "assistant", F.length(escaped(last["text"]))).otherwise(0)
    return (chats.select("conv_id", "turns", "formatted", F.explode(ends).alias("example"))
            .select("conv_id", "example", text.alias("formatted"), length.alias("loss_length"))
            .select("conv_id", "example", "formatted", "loss_length",
                    (F.length("formatted") - len(END) - F.col("loss_length")).alias("loss_start")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        plain(F.substring_index(F.substring(t, len(TURN) + 1, F.length(t)), TEXT, 1)).alias("role"),
        plain(F.substring_index(t, TEXT, -1)).alias("text")))


def summarize_chats(turns: DataFrame) -> DataFrame:
    """What the examples of each chat hold, read back from their formatted texts.

    ``turns_sha256`` covers role, line feed, text and line feed of all
    turns, ``loss_sha256`` the trainable texts one after the other.
    """
    examples = chat_examples(turns)
    trainable = plain(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    per_chat = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", trainable.alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    read = per_chat.select("conv_id", "formatted_chars", read_turns(F.col("longest")).alias("turns"),
                           F.array_join("trained.text", "").alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
