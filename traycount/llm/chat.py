r"""Format conversations for training, with typed content parts, and read them back.

A message is a list of parts. A text part is written as it is; an image, audio or
document part becomes a placeholder, and its reference and token count are
recorded. Assistant messages end with ``</s>`` and carry the loss; all others stand as
``[INST]role[:]content[/INST]``. A control string inside a text gets a backslash
after its bracket (one more, if it has some), which reading back takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
_CONTROL = r"(?=(?:/?INST|:|IMAGE|AUDIO|DOCUMENT)\]|/?s>)"
_TURN = r"(?s)\[INST\].*?\[/INST\]|.*?</s>"
PARTS = "array<struct<kind: string, text: string, ref: string, tokens: long>>"


def escape(text: Column) -> Column:
    """Make sure that no control string stands in ``text``."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2")


def text_part(text: Column) -> Column:
    """Content that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("tokens"))).cast(PARTS)


def _written(part: Column) -> Column:
    """A part as it stands in the output; an unknown kind counts as text."""
    out = escape(F.coalesce(part["text"], F.lit("")))
    for kind, mark in PLACEHOLDERS.items():
        out = F.when(part["kind"] == kind, F.lit(mark)).otherwise(out)
    return out


def _joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts made one, so that no control string hides across their border."""
    is_text = lambda p: ~F.coalesce(p["kind"].isin(*PLACEHOLDERS), F.lit(False))

    def add(done: Column, p: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.array(F.struct(F.lit("text").alias("kind"), F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(p["text"], F.lit(""))).alias("text"), last["ref"].alias("ref"), last["tokens"].alias("tokens")))
        joins = (F.size(done) > 0) & is_text(last) & is_text(p)
        return F.when(joins, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), both.cast(PARTS))).otherwise(F.concat(done, F.array(p)))

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(PARTS), add)).otherwise(parts)


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, parts), in order of turn.

    Returns conv_id, formatted, loss (start and length, in characters, of each
    assistant's content) and attachments (turn, kind, ref, tokens, and the start of the
    placeholder), and expanded_tokens, their sum. Null parts and texts are empty, a
    null role is an empty one, null turns come first; rows of equal turn are
    ordered by role and content.
    """
    pieces = F.transform(_joined_texts(F.coalesce("parts", F.array().cast(PARTS))), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"), _written(p).alias("out")))
    spoken = F.col("role") == ASSISTANT
    rows = (
        messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), pieces.alias("pieces"))
        .withColumn("body", F.array_join(F.transform("pieces", lambda p: p["out"]), ""))
        .withColumn("head", F.when(spoken, "").otherwise(F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[:]"))))
        .withColumn("out", F.concat("head", "body", F.when(spoken, "</s>").otherwise("[/INST]")))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    start = F.coalesce(F.sum(F.length("out")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("head")
    rows = rows.withColumn("start", start).withColumn("place", F.row_number().over(order))

    # Where a placeholder stands follows from the lengths of the parts before it.
    empty = F.struct(F.col("start").alias("at"), F.array().cast("array<struct<turn: long, kind: string, ref: string, tokens: long, start: long>>").alias("found"))

    def visit(state: Column, p: Column) -> Column:
        entry = F.array(F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"), state["at"].alias("start")))
        found = F.when(p["kind"].isin(*PLACEHOLDERS), F.concat(state["found"], entry)).otherwise(state["found"])
        return F.struct((state["at"] + F.length(p["out"])).alias("at"), found.alias("found"))

    attached = F.when(F.exists("pieces", lambda p: p["kind"].isin(*PLACEHOLDERS)), F.aggregate("pieces", empty, visit)["found"])
    turns = F.array_sort(F.collect_list(F.struct("place", "out", "role", "start", F.length("body").cast("long").alias("length"), attached.alias("attached"))))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["out"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == ASSISTANT), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        F.flatten(F.filter(F.transform("turns", lambda t: t["attached"]), lambda a: a.isNotNull())).alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + F.coalesce(a["tokens"], F.lit(0))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text; placeholders stay as they are."""

    def turn(x: Column) -> Column:
        asked = x.startswith("[INST]")
        inner = F.substring(x, F.lit(7), F.length(x) - 13)
        cut = F.instr(inner, "[:]")
        role = F.when(asked, unescape(F.substring(inner, F.lit(1), cut - 1))).otherwise(ASSISTANT)
        text = F.when(asked, F.substring(inner, cut + 3, F.length(inner))).otherwise(F.substring(x, F.lit(1), F.length(x) - 4))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text that carries the loss, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
