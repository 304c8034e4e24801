"""Training texts for chats, rebuilt from their event logs.

A chat's log holds one row per event.  ``message`` starts a message,
``delta`` adds streamed text to it, ``edit`` replaces its text and
``regenerate`` starts it over.  Folding a log in order of sequence leaves
each message as the user last saw it; the messages are then rendered into
one text with marked turns.

All steps are DataFrame functions.  Messages and chats are grouped on the
chat, so the log is shuffled once.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that chat models read as control tokens.
CONTROL = [TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_CONTROL_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.
    One that already has backslashes there gets one more, so ``unescape``
    gives back every text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL_TAILS})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL_TAILS})", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """``events`` (conv_id, seq, message, kind, role, text) to final messages
    (conv_id, message, first_seq, role, text).

    A message's text is that of its last event other than a delta, with the
    deltas after it; its role is the first that is set.  NULL texts add
    nothing.  Events of equal sequence are taken in order of kind, role and
    text."""
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    resets = F.reverse(F.transform("log", lambda e: ~e["kind"].eqNullSafe("delta")))
    since = F.array_position(resets, True)
    last = F.when(since > 0, F.slice("log", -since.cast("int"), since.cast("int"))).otherwise(F.col("log"))
    role = F.get(F.filter(F.col("log.role"), lambda r: r.isNotNull()), 0)
    return folded.select("conv_id", "message", F.col("log")[0]["seq"].alias("first_seq"), role.alias("role"),
                         F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Final messages to one row per chat: conv_id, formatted and loss.

    ``formatted`` marks every turn, its role and its text.  ``loss`` is the
    mask of what a model learns to write: for each text of ``learned_role``
    the turn (from 0), and where in the turn, behind its first mark, the
    text starts (from 1) and how long it is.  A NULL role is empty."""
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.col("text"))
    turns = messages.select("conv_id", F.struct(
        "first_seq", "message", (F.col("role").eqNullSafe(learned_role)).alias("learned"),
        F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END)).alias("turn"),
        (F.length(role) + len(TEXT) + 1).alias("start"), F.length(text).alias("length")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    numbered = F.transform("turns", lambda t, i: F.struct(i.alias("turn"), t["start"].alias("start"),
                                                          t["length"].alias("length"), t["learned"].alias("learned")))
    loss = F.transform(F.filter(numbered, lambda t: t["learned"]),
                       lambda t: F.struct(t["turn"].alias("turn"), t["start"].alias("start"), t["length"].alias("length")))
    return chats.select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), loss.alias("loss"))


def parse(chats: DataFrame) -> DataFrame:
    """Read rendered chats back: conv_id, formatted, turns as an array of
    (role, text), and learned, the texts under the loss mask in order."""
    pieces = chats.withColumn("pieces", F.slice(F.split("formatted", re.escape(TURN)), 2, F.lit(1 << 30)))
    turns = F.transform("pieces", lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.get(F.col("pieces"), s["turn"]), s["start"], s["length"])))
    return pieces.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Lengths and digests of rendered chats, taken from what ``parse``
    reads back."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return parse(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
