"""Reply trees written out as chats for training, with a loss mask.

Messages reply to other messages, so one question can have several
continuations.  Repeated self-joins follow the replies from every last message
up to its root; each such path becomes one chat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import stored

TURN, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings: one more backslash inside every ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line: backslashes doubled, line breaks written out."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a last message up to its root: ``leaf``, ``node``, ``up`` (steps above the leaf).

    ``messages`` has ``node`` (unique) and ``parent``; a message whose parent
    is null or missing is a root.  The steps that one join covers double each
    time, so a thread of a thousand replies takes ten rounds.  Replies in a
    circle have no root and belong to no path.
    """
    links = stored(messages.select("node", "parent"), "replies")
    known = links.select(F.col("node").alias("parent"))
    jumps = stored(links.join(known, "parent", "left_semi").select("node", "parent"), "jumps")
    reached = stored(links.select("node").join(links.select(F.col("parent").alias("node")), "node", "left_anti")
                     .select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "paths")
    step, messages_left = 1, links.count()
    while step <= 2 * messages_left and not jumps.isEmpty():
        further = reached.join(jumps, "node").select("leaf", F.col("parent").alias("node"), (F.col("up") + step).alias("up"))
        ahead = jumps.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumps_next = jumps.join(ahead, "parent").select("node", F.col("next").alias("parent"))
        reached, jumps, step = stored(reached.union(further), "paths"), stored(jumps_next, "jumps"), 2 * step
    if jumps.isEmpty():
        return reached
    roots = links.join(known, "parent", "left_anti").select("node")
    return reached.join(reached.join(roots, "node", "left_semi").select("leaf").distinct(), "leaf", "left_semi")


def format_chats(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One chat per path: ``thread``, ``leaf``, ``rank``, ``chat``, ``loss_spans``.

    ``messages`` has ``thread``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``.  The paths of a thread are ranked by the mean score of their
    messages, best first and then by leaf; with ``branches`` only so many are
    kept.  Null roles, texts and scores count as empty and 0.  ``loss_spans``
    lists start (from 1) and length, in characters of ``chat``, of the texts to
    learn from: those of the assistant.
    """
    paths = reply_paths(messages)
    ranked = paths.join(messages.select("node", "thread", F.coalesce("score", F.lit(0.0)).alias("score")), "node")
    ranked = ranked.groupBy("thread", "leaf").agg(F.avg("score").alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("thread").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)

    head = F.concat(F.lit(TURN), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = messages.select("node", head.alias("head"), body.alias("body"), F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"))
    turns = paths.join(ranked.select("leaf", "thread", "rank"), "leaf").join(turns, "node")
    length = F.length("head") + F.length("body") + len(END)
    before = F.coalesce(F.sum(length).over(Window.partitionBy("leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = turns.withColumn("start", before + F.length("head") + 1)
    chats = turns.groupBy("leaf").agg(
        F.first("thread").alias("thread"), F.first("rank").alias("rank"),
        F.sort_array(F.collect_list(F.struct("start", "head", "body", "trained"))).alias("turns"))
    trained = F.filter("turns", lambda t: t.trained)
    return chats.select(
        "thread", "leaf", "rank", F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END))), "").alias("chat"),
        F.transform(trained, lambda t: F.struct(t.start.alias("start"), F.length(t.body).alias("length"))).alias("loss_spans"))


def read_turns(chat: Column) -> Column:
    """The turns of a formatted chat, as an array of ``role`` and ``text``."""
    turns = F.slice(F.split(chat, r"<\|im_start\|>"), 2, F.greatest(F.length(chat), F.lit(1)))
    return F.transform(turns, lambda turn: F.struct(
        _unescape_role(F.substring_index(turn, "\n", 1)).alias("role"),
        unescape(F.substring(turn, F.instr(turn, "\n") + 1, F.length(turn) - F.instr(turn, "\n") - len(END))).alias("text")))


def read_loss_text(chat: Column, spans: Column) -> Column:
    """The text under the loss mask, without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(chat, s.start.cast("int"), s.length))), "")


def threads_of(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Every row replies to the row before it by turn; rows of one turn follow by
    role and text.
    """
    rows = stored(conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.monotonically_increasing_id()), "messages")
    slim = rows.select("node", "conv_id", "turn", "role", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "hash", "node")
    parents = slim.select("node", F.lag("node").over(order).alias("parent"))
    return rows.join(parents, "node").select(F.col("conv_id").alias("thread"), "node", "parent", "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation as a chat, read the chats back, and return digests of what they say.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every
    turn, each followed by a line break), ``loss_chars`` and ``loss_sha256``
    (the text under the loss mask), ``formatted_chars``.
    """
    written = stored(format_chats(threads_of(conversations)), "chats")
    read = written.select("thread", "chat", read_turns(F.col("chat")).alias("turns"),
                          read_loss_text(F.col("chat"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        F.col("thread").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("chat").cast("long").alias("formatted_chars"))
