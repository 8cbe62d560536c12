"""Rebuild conversations from their event log and format them for training.

A log holds events in sequence: a complete message, a streamed piece of one
(``delta``), a new text for it (``edit``), or the decision to write it again
(``regenerate``).  Folding them gives the messages as they ended; a template then
marks turns, and control strings inside texts are escaped so that no text can
imitate a mark.  Escaping is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Control strings of common chat templates behind their first character.
_REST = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string; one that
    has backslashes there already gets one more."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The messages that an event log ends with.

    Reads ``conv_id, turn, seq, kind, role, text``; other columns are ignored.
    ``message`` starts a message, so that two in one turn stay two; ``delta`` (also
    the meaning of a null or unknown kind) appends to it, ``edit`` replaces its text
    and ``regenerate`` empties it.  Null texts count as empty.  Ties in ``seq`` go by
    kind (``message`` first), role and text.  Returns ``conv_id, turn, nth, role,
    text``, ``nth`` counting the messages of a turn.

    A turn is folded on its own, so one long conversation spreads over many tasks.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    turn = Window.partitionBy("conv_id", "turn")
    order = turn.orderBy("seq", kind != "message", kind, "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = kind == "message"
    numbered = events.select(
        "conv_id",
        "turn",
        "role",
        F.when(kind == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
        F.row_number().over(order).alias("at"),
        F.sum(starts.cast("int")).over(so_far).alias("nth"),
        F.sum((starts | kind.isin("edit", "regenerate")).cast("int")).over(so_far).alias("version"),
    )
    message = Window.partitionBy("conv_id", "turn", "nth")
    last = numbered.withColumn("last", F.max("version").over(message))
    pieces = F.collect_list(F.when(F.col("version") == F.col("last"), F.struct("at", "text")))
    return (
        last.groupBy("conv_id", "turn", "nth")
        .agg(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).alias("role"), pieces.alias("pieces"))
        .select("conv_id", "turn", "nth", "role", F.array_join(F.array_sort("pieces")["text"], "").alias("text"))
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training record per conversation from ``conv_id, turn, nth, role, text``.

    ``segments`` are the pieces of the record in order, each with the flag ``loss``:
    the texts of assistant turns are learned, all else is context.  ``formatted`` is
    the record itself.  A null role counts as empty.
    """
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    segment = lambda value, loss: F.struct(value.alias("text"), F.lit(loss).alias("loss"))
    learned = F.coalesce(F.col("role") == "assistant", F.lit(False))
    turn = F.when(
        learned,
        F.array(segment(F.concat(F.lit(START), role, F.lit(SEPARATOR)), False), segment(text, True), segment(F.lit(END), False)),
    ).otherwise(F.array(segment(F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END)), False)))
    return (
        messages.select("conv_id", F.struct("turn", "nth", turn.alias("segments")).alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.flatten("turns.segments").alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a record as (role, text), read back from its marks."""
    quoted = lambda mark: mark.replace("|", r"\|")
    turns = F.split(formatted, quoted(END), -1)
    parts = F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.split(t, quoted(SEPARATOR), 2))
    return F.transform(
        parts,
        lambda p: F.struct(unescape(F.substr(p[0], F.lit(len(START) + 1))).alias("role"), unescape(p[1]).alias("text")),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format stored conversations (``conv_id, turn, role, text``) and describe each
    record by what can be read back from it: its turns, and the text to learn."""
    events = conversations.select(
        "conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    records = format_conversations(fold_events(events))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return records.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
