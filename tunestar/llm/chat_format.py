"""Turn logs of chat events into training texts.

A chat is stored as events: a message arrives piece by piece, may be regenerated and may be edited.  The
events are folded into final messages, and each conversation is rendered with marks around its turns.
Only built-in SQL functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing mark of each role's turns.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
#: Turns of any other role name it themselves.
NAMED_MARKS = ("[TURN]", "[TEXT]", "[/TURN]")
LEARNED_ROLE = "assistant"

#: What follows the first character of each mark.
_TAILS = r"/?s>|</?SYS>>|/?INST\]|/?TURN\]|TEXT\]"
_TURN = r"(?s)(<<SYS>>|\[INST\]|<s>|\[TURN\])(.*?)(?:<</SYS>>|\[/INST\]|</s>|\[/TURN\])"


def escape_marks(text: Column) -> Column:
    """Put a backslash after the first character of anything that reads like a mark."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape_marks(text: Column) -> Column:
    """Undo ``escape_marks``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", r"$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages: ``conv_id``, ``message``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation), ``seq`` (the order of events),
    ``kind``, ``role`` and ``text``.  A ``delta`` adds text to the message, ``regenerate`` drops what it
    holds so far, and ``edit`` replaces it.  Deltas after an edit or a new start add to that.  The role is
    that of the latest event that has one.  A null text adds nothing, and an unknown kind counts as a
    delta.  An event that was logged twice counts once; others with the same ``seq`` follow each other by
    kind and text.  Messages are folded one by one, so a long conversation is spread over many tasks.
    """
    order = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    messages = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(order)).alias("log"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "kind", "role"))).alias("role"),
    )
    starts = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(0))
    start = F.greatest(F.array_max(starts), F.lit(1))
    current = F.expr("slice(log, start, size(log))")
    pieces = F.transform(current, lambda e: F.when(e["kind"].eqNullSafe("regenerate"), "").otherwise(e["text"]))
    return messages.withColumn("start", start).select(
        "conv_id", "message", "role", F.array_join(pieces, "").alias("text")
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``parts``, which joined make the training text.

    Each part has its ``text`` and ``learned``, true where a model should learn to write it: the
    assistant's words without their marks.  Anything in a message that reads like a mark is escaped.
    Messages at the same place follow each other by role and text.  A null role becomes an empty one, a
    null text is empty, and other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), escape_marks(F.coalesce("text", F.lit("")))
    before = F.concat(F.lit(NAMED_MARKS[0]), escape_marks(role), F.lit(NAMED_MARKS[1]))
    after = F.lit(NAMED_MARKS[2])
    for name, (opening, closing) in MARKS.items():
        before = F.when(role == name, opening).otherwise(before)
        after = F.when(role == name, closing).otherwise(after)

    def part(value: Column, learned: Column) -> Column:
        return F.struct(value.alias("text"), learned.alias("learned"))

    never = F.lit(False)
    turn = F.array(part(before, never), part(text, role == LEARNED_ROLE), part(after, never))
    turns = messages.select("conv_id", F.struct("message", role.alias("role"), turn.alias("parts")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.flatten("turns.parts").alias("parts"))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold chat events (see ``fold_events``) and render every conversation (see ``render_chats``)."""
    return render_chats(fold_events(events))


def chat_text(parts: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_text(parts: Column) -> Column:
    """All text that a model learns to write, as it was before escaping."""
    learned = F.filter(parts, lambda p: p["learned"])
    return F.array_join(F.transform(learned, lambda p: unescape_marks(p["text"])), "")


def read_turns(text: Column) -> Column:
    """Role and text of each turn, read back from a training text."""
    marks, bodies = (F.regexp_extract_all(text, F.lit(_TURN), F.lit(i)) for i in (1, 2))
    roles = F.create_map(*(F.lit(x) for role, (opening, _) in MARKS.items() for x in (opening, role)))

    def turn(mark: Column, body: Column) -> Column:
        named = F.split(body, re.escape(NAMED_MARKS[1]), 2)
        role = F.when(mark == NAMED_MARKS[0], unescape_marks(named[0])).otherwise(F.try_element_at(roles, mark))
        own = F.when(mark == NAMED_MARKS[0], named[1]).otherwise(body)
        return F.struct(role.alias("role"), unescape_marks(own).alias("text"))

    return F.zip_with(marks, bodies, turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold, read from their training texts and learned parts.

    Per conversation: its turns with a digest of their roles and texts, length and digest of the learned
    text, and the length of the whole training text.
    """
    learned = learned_text(F.col("parts"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("formatted", chat_text(F.col("parts"))).withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
