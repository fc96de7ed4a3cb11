"""Conversations from messages that quote each other.

Replies often repeat the text they answer, each line behind one ``>`` per quote
level.  The quoted passages say which message is answered, and they make poor
training text.  Here they are parsed, looked up among all messages by a hash
of their normalised text, and taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import discard, stored

_MARKS = r"^\s*((?:>\s?)+)"
#: Rounds that double the reach of each message towards its conversation's first one.
MAX_DOUBLINGS = 40


def normalised(text: Column) -> Column:
    """Lower-cased text without punctuation and with single spaces, as clients rewrap what they quote."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _lines(text: Column) -> Column:
    """Each line with its quote level and its text behind the marks."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 1)
        return F.struct(
            F.char_length(F.regexp_replace(marks, r"[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS, "").alias("text"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def own_text(lines: Column) -> Column:
    """The lines at quote level 0."""
    own = F.filter(lines, lambda line: line["level"] == 0)
    return F.trim(F.array_join(F.transform(own, lambda line: line["text"]), "\n"))


def _paragraphs(lines: Column, level: int) -> Column:
    """The normalised paragraphs at one quote level; blank lines and lines of other levels part them."""
    kept = F.transform(lines, lambda line: F.when(line["level"] == level, F.trim(line["text"])).otherwise(""))
    return F.filter(F.transform(F.split(F.array_join(kept, "\n"), "\n\n+"), normalised), lambda p: p != "")


def _keys(paragraphs: Column, whole: Column, behind: Column) -> Column:
    """What a text can be found by, the surest ``rank`` first.

    3: the whole text and the quote behind it, 2: a paragraph and that quote,
    1: the whole text alone, 0: a paragraph alone.
    """

    def key(rank: int, text: Column, *more: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.char_length(text).alias("size"),
            F.unhex(F.md5(F.concat_ws("\n", F.lit(str(rank)), text, *more))).alias("hash"),
        )

    parts = F.array_distinct(paragraphs)
    keys = F.concat(
        F.array(key(3, whole, behind), key(1, whole)),
        F.transform(parts, lambda p: key(2, p, behind)),
        F.transform(parts, lambda p: key(0, p)),
    )
    return F.when(whole != "", keys)


def link_conversations(
    messages: DataFrame, id_col: str = "message_id", time_col: str = "sent_at", text_col: str = "text", role_col: str = "role"
) -> DataFrame:
    """Every message with its conversation, its place there, and its text without quotes.

    The parent of a message is an earlier message (by time, then id) whose own
    text is quoted at level 1, whole or by paragraphs.  Among several, those
    come first whose own quote is the one at level 2 (or that quote nothing,
    where there is no level 2), then those quoted whole, then those of the
    longest quoted paragraph, then the newest.  Returns
    ``conversation_id`` (the id of the first message), ``position`` from 1 in
    reply order, ``depth`` (replies from the first message), ``parent_id``,
    ``message_id``, ``role`` and ``text``.

    Messages without a quote, or whose quote matches nothing, start a
    conversation.  Null and empty texts stay as empty messages that nobody can
    quote.  Rows that repeat an id are one message, of which the earliest
    counts; rows without an id are left out, since nothing can refer to them.
    """
    rows = messages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("message_id"),
        F.col(time_col).alias("time"),
        F.col(role_col).alias("role"),
        _lines(F.col(text_col)).alias("lines"),
    )
    once = Window.partitionBy("message_id").orderBy("time", F.xxhash64("lines"), "role")
    rows = rows.withColumn("n", F.row_number().over(once)).where("n = 1")
    levels = rows.select(
        "message_id",
        "time",
        "role",
        own_text(F.col("lines")).alias("text"),
        *(_paragraphs(F.col("lines"), level).alias(f"level_{level}") for level in range(3)),
    )
    wholes = levels.withColumns({f"whole_{level}": F.array_join(f"level_{level}", " ") for level in range(3)})
    behind = wholes.withColumns({"behind_own": F.md5("whole_1"), "behind_quote": F.md5("whole_2")})
    parsed = stored(
        behind.select(
            "message_id",
            "time",
            "role",
            "text",
            _keys(F.col("level_0"), F.col("whole_0"), F.col("behind_own")).alias("own_keys"),
            _keys(F.col("level_1"), F.col("whole_1"), F.col("behind_quote")).alias("quote_keys"),
        ),
        "messages",
    )
    sorted_keys = _sorted_keys(parsed)
    links = stored(parsed.select("message_id", "role", "text").join(_parents(sorted_keys), "message_id", "left"), "replies")
    discard(sorted_keys)
    rooted = _follow(links.select("message_id", "parent_id"))
    order = Window.partitionBy("conversation_id").orderBy("depth", "time", "message_id")
    return (
        links.join(rooted, "message_id")
        .join(parsed.select("message_id", "time"), "message_id")
        .withColumn("position", F.row_number().over(order))
        .select("conversation_id", "position", "depth", "parent_id", "message_id", "role", "text")
    )


def _sorted_keys(parsed: DataFrame) -> DataFrame:
    """The keys of originals and quotes in the order of key and time, with the number of their ``part`` of that order."""
    both = [
        parsed.select("message_id", "time", F.lit(original).alias("original"), F.inline(keys))
        for keys, original in (("own_keys", True), ("quote_keys", False))
    ]
    parts = both[0].union(both[1]).repartitionByRange("hash", "time", "message_id", "original")
    return stored(parts.withColumn("part", F.spark_partition_id()), "quote-keys")


def _parents(keys: DataFrame) -> DataFrame:
    """``(message_id, parent_id)`` by the surest key that an earlier message shares.

    The newest original of each key is carried forward in time order, first
    within a part and then from part to part, so a text sent and quoted very
    often makes no pairs and is not read by one task.
    """
    original = F.when(F.col("original"), F.struct("time", "message_id"))
    within = Window.partitionBy("hash", "part").orderBy("time", "message_id", "original").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        keys.groupBy("hash", "part")
        .agg(F.max(original).alias("newest"))
        .select("hash", "part", F.last("newest", ignorenulls=True).over(across).alias("carried"))
        .where("carried is not null")
    )
    return (
        keys.withColumn("newest", F.last(original, ignorenulls=True).over(within))
        .where("not original")
        .join(carried, ["hash", "part"], "left")
        .withColumn("found", F.coalesce("newest", "carried"))
        .where("found is not null")
        .groupBy("message_id")
        .agg(F.max(F.struct("rank", "size", "found.time", "found.message_id")).alias("best"))
        .select("message_id", F.col("best.message_id").alias("parent_id"))
    )


def _follow(links: DataFrame) -> DataFrame:
    """``(message_id, conversation_id, depth)`` by doubling the distance each message looks back."""
    reach = links.select(
        "message_id",
        F.coalesce("parent_id", "message_id").alias("conversation_id"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
    )
    for _ in range(MAX_DOUBLINGS):
        reach = stored(reach, "reply-chains")
        ahead = reach.where("depth > 0").select(
            F.col("message_id").alias("via"), F.col("conversation_id").alias("further"), F.col("depth").alias("steps")
        )
        moved = reach.join(ahead, F.col("conversation_id") == F.col("via"), "left")
        if moved.where("via is not null").isEmpty():
            break
        reach = moved.select(
            "message_id",
            F.coalesce("further", "conversation_id").alias("conversation_id"),
            (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
        )
    return reach
