"""Chat formatting: one training text per conversation, with its loss mask.

The turns of a conversation are collected as structs and sorted; adjacent
turns of one role share a block.  Everything is built-in expressions.

Text format, with ``|`` inside angle brackets marking control strings::

    <|start|>user<|text|>first<|next|>second<|end|>
    <|start|>assistant<|text|>reply<|end|>

Control strings inside roles and texts are broken up by a backslash after
their first character (and backslashes doubled), so the text can be read back
exactly and no text can pose as a turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: Control strings broken up inside texts: the start of this format's own, and those of common chat formats.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _broken(control: str) -> str:
    return control[0] + "\\" + control[1:]


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(_broken(c))), CONTROL, doubled)


def unescape(text: Column) -> Column:
    whole = reduce(lambda t, c: F.replace(t, F.lit(_broken(c)), F.lit(c)), reversed(CONTROL), text)
    return F.replace(whole, F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the formatted ``text``, and the same text as ``pieces`` with its loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    sorted by ``turn`` (NULL first), ties by role and text; repeated rows are
    repeated turns.  NULL roles and texts count as empty.  ``pieces`` are
    (text, learn) structs that join to the text; ``learn`` is true exactly on
    texts of ``learn_role``.  Rows without a conv_id are one conversation.  A
    conversation is one training text, so it is put together in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    count = F.size("_turns")

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def pieces(t: Column, i: Column) -> Column:
        earlier = F.element_at("_turns", F.greatest(i, F.lit(1)))["role"]
        later = F.element_at("_turns", F.least(i + 2, count))["role"]
        head = F.when((i == 0) | (earlier != t["role"]), F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)))
        tail = F.when((i == count - 1) | (later != t["role"]), F.lit(END + "\n"))
        return F.array(
            piece(F.coalesce(head, F.lit(NEXT)), F.lit(False)),
            piece(escape(t["text"]), t["role"] == learn_role),
            piece(F.coalesce(tail, F.lit("")), F.lit(False)),
        )

    chats = chats.select("conv_id", F.flatten(F.transform("_turns", pieces)).alias("pieces"))
    return chats.select("conv_id", F.array_join("pieces.text", "").alias("text"), "pieces")


def read_turns(text: Column) -> Column:
    """Read a formatted text back: its turns as an array of (role, text), in order."""

    def block(b: Column) -> Column:
        role = F.substring_index(b, TEXT, 1)
        body = F.substring(b, F.length(role) + F.lit(len(TEXT) + 1), F.length(b))
        texts = F.split(body, r"\Q" + NEXT + r"\E")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(text, r"\Q" + END + r"\E\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: block(F.substring(b, F.lit(len(START) + 1), F.length(b)))))


def learned_text(pieces: Column) -> Column:
    """The text under the loss mask, unescaped, nothing in between."""
    learned = F.filter(pieces, lambda p: p["learn"])
    return F.array_join(F.transform(learned, lambda p: unescape(p["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return digests of the turns and of the learned text."""
    chats = format_chats(turns).withColumns(
        {"_read": read_turns(F.col("text")), "_learned": learned_text(F.col("pieces"))}
    )
    lines = F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
