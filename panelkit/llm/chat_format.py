"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trainable.  Turns after the last reply form one more
example without a target, so that no turn is lost and each conversation can be read back.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside a role
or text (the marks above and the usual ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a
backslash after their first character; reading back takes one backslash away again.

Results for odd input: null roles and texts count as empty; turns with one number are
ordered by role and text; repeated rows are repeated turns; rows with a null
conversation id form one conversation.  A conversation is handled as a whole, so its
turns must fit a task; its examples together grow with the square of its replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Break control strings so that none is left in the text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def training_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One row per reply, and one for turns after the last reply.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``, ``example``
    (from 0), ``is_last``, ``context`` (ends where the reply's text starts), ``target`` (the reply's text, all that is
    trainable) and ``ending`` (its end mark; empty where there is no reply).  All three together are the formatted text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct(
        F.col("turn"), role.alias("role"), text.alias("text"),
        F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"), F.concat(escape(text), F.lit(END)).alias("body"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    whole = whole.withColumn("n", F.size("turns"))
    places = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.element_at("turns", i)["role"] == reply_role)
    # An ending without a reply is marked by the place after the last turn.
    tail = F.when(F.element_at("turns", -1)["role"] == reply_role, F.array().cast("array<int>")).otherwise(F.array(F.col("n") + 1))
    rows = whole.withColumn("places", F.concat(places, tail)).select("*", F.posexplode("places").alias("example", "place"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("place") - 1), lambda t: F.concat(t["head"], t["body"])), "")
    reply = F.get("turns", F.col("place") - 1)
    return rows.select(
        "conv_id", "example", (F.col("example") == F.size("places") - 1).alias("is_last"),
        F.concat(before, F.coalesce(reply["head"], F.lit(""))).alias("context"), F.coalesce(escape(reply["text"]), F.lit("")).alias("target"),
        F.when(reply.isNotNull(), END).otherwise("").alias("ending"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (``role``, ``text``)."""
    ends, marks = (mark.replace("|", r"\|") for mark in (END, TEXT))
    pieces = F.slice(F.split(formatted, ends), F.lit(1), F.size(F.split(formatted, ends)) - 1)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring(F.split(p, marks)[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(F.split(p, marks)[1]).alias("text")))
