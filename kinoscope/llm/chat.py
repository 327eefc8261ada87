"""Chat transcripts rebuilt from event logs and rendered with a chat template.

A log holds one event per change to a message: streamed deltas, edits and
regenerations. Messages are folded from their events, conversations from
their messages, and each conversation is rendered as one string in which
control strings mark the turns. Control strings inside texts are escaped so
that the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Every ``<|`` of a text gets one more bar, so no escaped text holds a control string.
OPEN, ESCAPED_OPEN = "<|", "<||"
#: A line break inside a role; cannot come from escaping a text.
ROLE_BREAK = "<|n"

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(OPEN), F.lit(ESCAPED_OPEN))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED_OPEN), F.lit(OPEN))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n")))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of an event log: (conv_id, message, role, text).

    Events have conv_id, message (its order in the conversation), seq, kind,
    role and text. In order of seq, a ``delta`` appends its text, an ``edit``
    replaces all text so far, and ``regenerate`` discards it. Null texts count
    as empty; other kinds change nothing. The role is that of the first event
    that has one. Events with equal seq apply in order of kind and text, and
    exactly repeated events apply again.
    """
    changes = F.when(F.col("kind").isin(DELTA, EDIT, REGENERATE), F.struct(
        "seq", "kind", F.when(F.col("kind") != REGENERATE, F.col("text")).otherwise("").alias("text")))
    logs = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(changes)).alias("log"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"))
    resets = F.filter(F.transform("log", lambda e, i: F.when(e["kind"] != DELTA, i)), lambda i: i.isNotNull())
    return logs.withColumn("since", F.coalesce(F.array_max(resets), F.lit(0))).select(
        "conv_id", "message", "role",
        F.array_join(F.transform(F.filter("log", lambda e, i: i >= F.col("since")), lambda e: e["text"]), "")
        .alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, segments, formatted).

    ``formatted`` is the rendered string. ``segments`` cuts it into pieces
    with a flag ``loss``: true exactly for the texts of assistant turns, the
    parts a model is trained to produce. Messages with equal order go by role
    and text; a null role renders as empty.
    """
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
        .alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END + "\n"), F.lit(False)))))
    return turns.select("conv_id", segments.alias("segments")).select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Folds an event log and renders every conversation in it; see the two steps for columns."""
    return render(fold_messages(events))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered string."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    body = lambda p: F.substr(p, F.instr(p, F.lit("\n")) + 1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(body(p), r"<\|im_end\|>\n$", "")).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped piece by piece."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
