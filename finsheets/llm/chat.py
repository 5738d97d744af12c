"""Formats conversations as text that a parser can read back exactly.

A turn is written as ``### role: text</turn>`` and a line feed.  Every turn is
read back with the grammar below and compared with its source; only where a
text holds something that the grammar would misread is it escaped, with
backslashes that the same grammar removes.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """No ``###`` and no ``</`` is left in an escaped text."""
    for plain, escaped in (("\\", "\\\\"), ("#", "\\#"), ("</", "<\\/"), (ROLE_END, ":\\ ")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    pieces = F.split(formatted, TURN_START)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ROLE_END, 1)
        rest = F.substr(piece, F.length(role) + len(ROLE_END) + 1)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring_index(rest, TURN_END, 1)).alias("text"))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conversation, formatted, loss_spans``.

    ``loss_spans`` lists start (from 1) and length, in characters, of each text of
    ``trained_role`` in ``formatted``.  Null roles and texts count as empty.  Turns without a
    number come first; turns with the same number are ordered by role and text, and
    repeated rows are repeated turns.  Rows without a conversation id form one conversation.
    """
    source = F.struct(F.col(order).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                      F.coalesce(text, F.lit("")).alias("text"))
    plain = parse(render_turn(F.col("t.role"), F.col("t.text")))
    safe = F.size(plain) == 1
    same = safe & (F.get(plain, 0)["role"] == F.col("t.role")) & (F.get(plain, 0)["text"] == F.col("t.text"))
    written = (turns.select(F.col(conversation).alias("conversation"), source.alias("t"))
               .withColumn("same", same)
               .select("conversation", "t",
                       F.when(F.col("same"), F.col("t.role")).otherwise(escape(F.col("t.role"))).alias("role"),
                       F.when(F.col("same"), F.col("t.text")).otherwise(escape(F.col("t.text"))).alias("text")))
    turn = F.struct("t", "role", "text")
    whole = (written.groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("formatted", F.array_join(F.transform("turns", lambda x: render_turn(x.role, x.text)), ""))
             .withColumn("source", F.transform("turns", lambda x: F.struct(x.t.role.alias("role"),
                                                                           x.t.text.alias("text")))))

    def advance(so_far: Column, x: Column) -> Column:
        start = so_far.at + F.length(x.role) + len(TURN_START + ROLE_END)
        span = F.array(F.struct(start.alias("start"), F.length(x.text).alias("length")))
        return F.struct((start + F.length(x.text) + len(TURN_END) + 1).alias("at"),
                        F.when(x.t.role == trained_role, F.concat(so_far.spans, span))
                        .otherwise(so_far.spans).alias("spans"))
    nothing = F.struct(F.lit(1).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans"))
    identical = parse(F.col("formatted")) == F.col("source")
    return whole.select(
        "conversation",
        F.when(identical, F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a conversation could not be read back"))).alias("formatted"),
        F.aggregate("turns", nothing, advance, lambda x: x.spans).alias("loss_spans"))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss covers, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start, s.length))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what a reader recovers from each formatted conversation."""
    read_back = (format_conversations(turns)
                 .select(F.col("conversation").alias("conv_id"), "formatted", parse(F.col("formatted")).alias("turns"),
                         masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")))
    turn = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
