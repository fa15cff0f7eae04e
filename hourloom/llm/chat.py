"""Formatting conversations into training text with a loss mask.

A conversation's turns are collected as structs and sorted, adjacent turns of
one role are merged into one block, and the blocks are concatenated:

    <|im_start|>role<|im_sep|>text<|im_sep|>text<|im_end|>

Control strings inside roles and texts are escaped by a backslash after
``<``: every ``<``, backslashes, ``|`` gets one backslash more, and reading
back removes one. So ``<|`` only ever starts a control string.

Defined results: NULL role and text count as empty; NULL turn numbers come
first; turns equal in number are ordered by role, then text, and repeated rows
are kept; NULL conversation ids form one conversation. No rows give no rows.
A conversation is one row of the result, so it must fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant"
) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    ``segments`` cuts ``formatted`` into structs of text and loss, in order;
    loss is true for exactly the texts that role ``learn`` says.
    """
    collected = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def opens(i: Column) -> Column:
        """Whether a turn's role differs from that of the turn before."""
        return (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])

    def merged(start: Column, end: Column) -> Column:
        """The turns from one start to the next as one block."""
        return F.struct(F.get("turns", start)["role"].alias("role"), F.slice("turns", start + 1, end - start)["text"].alias("texts"))

    def control(value: Column | str) -> Column:
        return F.struct((F.lit(value) if isinstance(value, str) else value).alias("text"), F.lit(False).alias("loss"))

    def segments(block: Column) -> Column:
        said = F.transform(
            block["texts"],
            lambda t: F.array(control(SEPARATOR), F.struct(escape(t).alias("text"), (block["role"] == learn).alias("loss"))),
        )
        head = F.array(control(F.concat(F.lit(START), escape(block["role"]))))
        return F.concat(head, F.flatten(said), F.array(control(END)))

    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens)
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts") - 1), F.array(F.size("turns")))
    return (
        collected.select("conv_id", "turns", starts.alias("starts"))
        .select("conv_id", F.zip_with("starts", ends, merged).alias("blocks"))
        .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of structs role, text."""

    def turns(block: Column) -> Column:
        parts = F.transform(F.split(F.regexp_replace(block, r"<\|im_end\|>\z", ""), r"<\|im_sep\|>"), unescape)
        role = F.element_at(parts, 1)
        return F.transform(
            F.slice(parts, F.lit(2), F.size(parts) - 1), lambda t: F.struct(role.alias("role"), t.alias("text"))
        )

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), turns))


def read_learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the output."""
    back = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
