"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
the context and only the reply is trainable. A conversation that does not end
with a reply gets one closing example with nothing trainable, so no turn is
lost. A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.

Control strings inside a text are disarmed by one more backslash between
``<`` and ``|``, which reading takes out again. Null texts and roles count as
empty, turns without a number come first, and turns that share a number are
ordered by role and text. A conversation is one row, as a training example
must hold all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Training examples of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, example, text, loss_start, loss_end, last``: the mask
    covers the code points from ``loss_start`` up to ``loss_end``; ``last``
    marks the example that holds the whole conversation.
    """
    clean = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("_turn"))
    whole = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    written = whole.select("conv_id", F.transform("_turns", lambda t: F.struct(
        (t["role"] == REPLY_ROLE).alias("reply"),
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("text"))).alias("_turns"))
    written = written.withColumn("_written", F.transform(
        "_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))))
    size = F.size("_turns")
    ends = F.filter(F.sequence(F.lit(1), size),
                    lambda i: F.element_at("_turns", i)["reply"] | (i == size))
    each = written.select("*", F.explode(ends).alias("example"))
    target = F.element_at("_turns", F.col("example"))
    text = F.array_join(F.slice("_written", 1, F.col("example")), "")
    each = each.select("conv_id", "example", text.alias("text"), target.alias("_target"),
                       (F.col("example") == size).alias("last"))
    end = F.length("text") - len(END)
    return each.select(
        "conv_id", "example", "text",
        F.when(F.col("_target.reply"), end - F.length("_target.text")).otherwise(0).alias("loss_start"),
        F.when(F.col("_target.reply"), end).otherwise(0).alias("loss_end"), "last")


def read_turns(text: Column) -> Column:
    """The turns written in an example: an array of ``role, text``."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    bare = F.transform(pieces, lambda p: F.substr(p, F.lit(len(START) + 1)))
    return F.transform(bare, lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when they are read back.

    ``turns_sha256`` is of role, line feed, text, line feed for every turn;
    ``loss_sha256`` and ``loss_chars`` are of all trainable text in order.
    """
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select("conv_id", F.struct("example", reply.alias("reply")).alias("_reply"),
                           F.when(F.col("last"), F.col("text")).alias("_whole"),
                           F.length("text").cast("long").alias("_chars"))
    grouped = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("_reply")).alias("_replies"),
        F.element_at(F.collect_list("_whole"), 1).alias("_whole"), F.sum("_chars").alias("formatted_chars"))
    loss = F.array_join(F.transform("_replies", lambda r: r["reply"]), "")
    turns = grouped.select("conv_id", read_turns(F.col("_whole")).alias("_turns"), loss.alias("_loss"),
                           "formatted_chars")
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                 F.lit("\n"))), "")
    return turns.select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"),
                        F.length("_loss").cast("long").alias("loss_chars"),
                        F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars")
