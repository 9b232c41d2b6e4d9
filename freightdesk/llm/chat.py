"""Training texts from chat event logs.

A log holds what happened in a conversation, in order: a message opens, text
streams in, an edit replaces a message's text, a regeneration starts it anew.
Folding the events gives each message's final text, and a template renders the
conversation with marks around its turns::

    <|im_start|>user
    Hello<|im_end|>

Marks inside a text are escaped with backslashes, which reading takes away
again, so that no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"
START, END = "<|im_start|>", "<|im_end|>"
#: Texts that chat templates use as marks: a first character, then the rest.
MARKS = r"([<\[])(\\*)(/?s>|\|im_start\|>|\|im_end\|>|/?INST\]|/?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(/?s>|\|im_start\|>|\|im_end\|>|/?INST\]|/?SYS>>)"


def messages(events: DataFrame) -> DataFrame:
    """Fold ``events(conv_id, message, seq, kind, role, text)`` into (conv_id, message, role, text).

    ``message`` orders a conversation's messages, ``seq`` the events of one.
    ``open`` gives the role, ``delta`` adds text, ``edit`` replaces all text so
    far, and ``regenerate`` discards it. Only what came since the last edit or
    regeneration is kept.

    A null text adds nothing, and a null or missing role is empty. Events of
    one message that share a ``seq`` apply in the order of their text. Null
    values of ``conv_id`` or ``message`` form groups like any other value.
    """
    anew = F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq"))
    text = F.when(F.col("kind").isin(DELTA, EDIT), F.coalesce("text", F.lit("")))
    folded = events.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") == OPEN, F.col("role"))).alias("role"),
        F.max(anew).alias("since"),
        F.array_sort(F.collect_list(F.when(text.isNotNull(), F.struct("seq", text.alias("text"))))).alias("parts"))
    last = F.filter("parts", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def render(turns: DataFrame) -> DataFrame:
    """Render ``turns(conv_id, message, role, text)``: one row (conv_id, formatted, loss_spans) each conversation.

    ``loss_spans`` lists where the assistant's texts stand, as (start, length)
    in code points. Roles are percent-encoded, which leaves plain names as they
    are. Null roles and texts count as empty, and turns with equal ``message``
    are ordered by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "message", role.alias("role"), text.alias("text")).select(
        "*", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("message", "role", "text")
    size = F.length("head") + F.length("body") + F.length(F.lit(END + "\n"))
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("role") == "assistant", F.struct(
        (before + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    placed = turns.select("conv_id", F.row_number().over(order).alias("place"), span.alias("span"),
                          F.concat("head", "body", F.lit(END + "\n")).alias("piece"))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))


def parse(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, a list of (role, text), and ``loss_texts`` as read back from rendered conversations."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    head = len(START)
    turns = F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1).substr(F.lit(head + 1), F.length(p))).alias("role"),
        unescape(p.substr(F.instr(p, "\n") + 1, F.length(p))).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescape(
        F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.withColumns({"turns": turns, "loss_texts": loss})


def escape(text: Column) -> Column:
    """Put one more backslash into every mark."""
    return F.regexp_replace(text, MARKS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")
