r"""Chat conversations as training texts: one example for every assistant reply.

Each reply becomes the target of its own example, with all turns before it as context; only the reply is
trainable. A turn is written as ``### role: text</turn>`` and a line break. Inside texts a backslash is doubled,
``</turn>`` is written ``<\/turn>`` and three hash signs are parted by a backslash, so no text can look like a
turn, and ``read_turns`` gets every text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
END = "</turn>\n"


def escape_text(text: Column) -> Column:
    """``text`` with control strings broken up by backslashes."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "#(?=##)", "#\\\\")
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape_text(text: Column) -> Column:
    """Inverse of ``escape_text``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``target_turn`` (place of the last turn, from 1), ``text``, and the span
    ``target_start`` (from 1), ``target_chars`` of the trainable characters.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns with one number follow by role and text,
    repeated rows stay repeated, null roles and texts are empty, and rows without ``conv_id`` form one
    conversation. A conversation that ends with another role than the assistant gets a last example with all its
    turns and nothing trainable, so no turn is lost.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("### "), F.replace(escape_text(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    conversations = (
        turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape_text(text).alias("body")).alias("t"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    )
    last = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), last), lambda k: (k == last) | (F.element_at("turns", k)["role"] == TRAINED_ROLE))
    examples = conversations.select("conv_id", "turns", F.explode(targets).alias("target_turn")).select(
        "conv_id", "target_turn", F.element_at("turns", F.col("target_turn")).alias("target"),
        F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target_turn") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("context"),
    )
    return examples.select(
        "conv_id", "target_turn", F.concat("context", "target.head", "target.body", F.lit(END)).alias("text"),
        (F.length("context") + F.length("target.head") + 1).alias("target_start"),
        F.when(F.col("target.role") == TRAINED_ROLE, F.length("target.body")).otherwise(0).alias("target_chars"),
    )


def read_turns(text: Column) -> Column:
    """Array of ``role`` and ``text`` of all turns in a formatted example."""
    pieces = F.split(text, END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape_text(F.regexp_extract(p, r"(?s)^### ((?:[^:\\]|\\.)*): ", 1)).alias("role"),
            unescape_text(F.regexp_replace(p, r"(?s)^### (?:[^:\\]|\\.)*: ", "")).alias("text"),
        ),
    )


def read_target(text: Column, start: Column, chars: Column) -> Column:
    """The trainable text of an example, as it was before formatting."""
    return unescape_text(F.substring(text, start, chars))
