r"""Conversations as training examples, one for each assistant turn.

An example holds all turns up to an assistant turn, and only that reply is trained. What
follows the last reply makes an example without a trained part, so that nothing is lost.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. In roles and texts a backslash
is doubled and ``<|`` becomes ``<\|``, so that no text can hold a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
REPLY = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``formatted``, and
    ``loss_start`` and ``loss_end``, the code points of ``formatted`` that are trained.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, null
    first, then by role and text; repeated rows stay. Null roles and texts are empty, and
    rows with a null ``conv_id`` are one conversation. An example is one row, so a
    conversation has to fit into one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    told = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    last = F.size("turns")
    # The turns that end an example: every reply, and the last turn of all.
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.get("turns", i - 1)["role"] == REPLY) | (i == last))
    examples = told.select("conv_id", "turns", written.alias("written"), F.posexplode(ends).alias("example", "upto"))
    ending = F.get("turns", F.col("upto") - 1)
    return examples.select(
        "conv_id", "example", F.array_join(F.slice("written", 1, F.col("upto")), "").alias("formatted"),
        F.when(ending["role"] == REPLY, F.length(escape(ending["text"]))).otherwise(0).alias("trained"),
    ).select(
        "conv_id", "example", "formatted",
        (F.length("formatted") - len(END) - F.col("trained")).alias("loss_start"), (F.length("formatted") - len(END)).alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    marked = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|turn\|>")) - 1, F.lit(0)))
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.replace(F.substring_index(t, TEXT, -1), F.lit(END), F.lit(""))).alias("text"),
    ))


def loss_text(examples: DataFrame) -> Column:
    """The trained part of each example."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_end"] - examples["loss_start"]))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: ``turns`` (role and text), ``trained``
    (all trained text in order) and ``formatted_chars``."""
    parts = examples.select("conv_id", "example", "formatted", loss_text(examples).alias("trained"))
    whole = parts.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return whole.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.array_join("trained.trained", "").alias("trained"), "formatted_chars"
    )
