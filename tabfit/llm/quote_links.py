"""Conversations without quotations: quoted lines are linked to the messages they come from.

Lines that begin with ``>`` quote another message, one level for each sign. A quoted line and the
original are matched by a hash of their words. Every message is then placed under the latest
earlier message that it quotes at the first level, which gives reply-ordered conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.staging import stored

_MARKS = r"^\s*((?:>\s*)+)"


def _lines(text: Column) -> Column:
    """Per line of ``text``: its quote level, its words without the marks, and the words' hash (that of an empty string if none)."""

    def parsed(line: Column) -> Column:
        level = F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", ""))
        body = F.regexp_replace(line, _MARKS, "")
        words = F.trim(F.regexp_replace(F.lower(body), r"[\s\p{Punct}]+", " "))
        return F.struct(level.alias("level"), line.alias("line"), F.xxhash64(words).alias("hash"))

    return F.transform(F.split(text, r"\r?\n", -1), parsed)


def linked(messages: DataFrame, group_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """All columns of ``messages``, the text without quoted lines, and each message's place.

    New columns: quoted_lines, linked_lines (those at any level whose original was found),
    reply_to (order of the message answered, null if none), thread (order of the first message
    reached over replies) and depth (number of replies to it). Sorting by group, thread, depth and
    order puts every reply after what it answers.

    Originals are looked for among earlier messages of the same group. Of repeated lines the latest
    earlier one counts, and a message that quotes several answers the latest. Messages of equal
    order, or without one, can't answer each other. A null text stays null. Columns already named
    like the new ones are replaced.
    """
    new = ["quoted_lines", "linked_lines", "reply_to", "thread", "depth"]
    own = messages.drop(*new)
    rows = stored(own.select(F.monotonically_increasing_id().alias("_row"), F.struct(*own.columns).alias("_own"), _lines(F.col(text_col)).alias("_lines")), "parsed-messages")
    lines = rows.select("_row", F.col(f"_own.{group_col}").alias("group"), F.col(f"_own.{order_col}").alias("at"), F.explode("_lines").alias("l")).select("_row", "group", "at", "l.level", "l.hash").where((F.col("hash") != F.xxhash64(F.lit(""))) & F.col("at").isNotNull())
    quotes = lines.where("level > 0")
    asked = quotes.select("group", "hash").distinct()
    originals = lines.where("level = 0").join(asked, [lines["group"].eqNullSafe(asked["group"]), lines["hash"] == asked["hash"]], "left_semi")
    source = originals.groupBy("group", "hash", "at").agg(F.min("_row").alias("source"))
    both = source.select("group", "hash", "at", "source", F.lit(None).cast("bigint").alias("_row"), F.lit(None).cast("int").alias("level")).unionByName(quotes.withColumn("source", F.lit(None).cast("bigint")))
    latest = F.last(F.when(F.col("source").isNotNull(), F.struct("at", "source")), ignorenulls=True)
    earlier = Window.partitionBy("group", "hash").orderBy("at", F.col("source").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("original", latest.over(earlier)).where("_row is not null and original is not null")
    answered = F.max(F.when(F.col("level") == 1, F.col("original")))
    replies = stored(found.groupBy("_row").agg(answered.alias("original"), F.count("*").alias("linked_lines")), "message-replies")
    places = _places(replies.where("original is not null").select(F.col("_row").alias("node"), F.col("original.source").alias("up"), F.col("original.at").alias("top_at")))

    kept = F.filter("_lines", lambda x: x["level"] == 0)
    text = F.array_join(F.transform(kept, lambda x: x["line"]), "\n")
    columns = [(text if c == text_col else F.col(f"_own.{c}")).alias(c) for c in own.columns]
    out = rows.join(replies, "_row", "left").join(places, F.col("_row") == F.col("node"), "left")
    return out.select(
        *columns,
        F.coalesce(F.size("_lines") - F.size(kept), F.lit(0)).alias("quoted_lines"),
        F.coalesce("linked_lines", F.lit(0)).alias("linked_lines"),
        F.col("original.at").alias("reply_to"),
        F.coalesce("top_at", F.col(f"_own.{order_col}")).alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def _places(links: DataFrame) -> DataFrame:
    """Follow ``node`` to ``up`` to the first message of each thread, doubling the steps each time.

    Only messages that are not there yet take part in the next step.
    """
    replies = links.select(F.col("node").alias("up"), F.lit(True).alias("is_reply"))
    unfinished = F.coalesce("is_reply", F.lit(False)).alias("unfinished")
    now = stored(links.join(replies, "up", "left").select("node", "up", "top_at", F.lit(1).alias("depth"), unfinished), "message-places")
    while not now.where("unfinished").isEmpty():
        above = now.select(F.col("node").alias("up"), F.struct("up", "top_at", "depth", "unfinished").alias("above"))
        depth = (F.col("depth") + F.col("above.depth")).alias("depth")
        further = now.where("unfinished").join(above, "up").select("node", "above.up", "above.top_at", depth, "above.unfinished")
        now = stored(now.where("not unfinished").unionByName(further), "message-places")
    return now.select("node", "top_at", "depth")
