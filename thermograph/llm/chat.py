"""Chat formatting: one training example for every assistant turn.

An example holds all turns up to and including one assistant turn, and only
the text of that turn is trainable. A turn is written as

    <turn:ROLE>TEXT</turn>

and a line feed. Backslashes and angle brackets inside roles and texts are
escaped by a backslash, so a text that contains such a mark stays text, and
``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<>])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<>])", "$1")


def to_examples(turns: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn (conv_id, turn, role, text).

    Returns conv_id, example (the number of its last turn, from 1), formatted,
    loss_start and loss_length (code points of ``formatted`` that are
    trainable, from 0) and complete (whether the example holds the whole
    conversation). A conversation that does not end with an assistant turn has
    one more, complete example in which nothing is trainable.

    Turns are ordered by turn, nulls first, then by role and text; repeated
    rows are turns of their own. A null role or text counts as empty, and rows
    without a conv_id form one conversation. A conversation is one row on the
    way, so its length is bounded by what fits into a cell.
    """
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t.role == ASSISTANT).alias("answers"),
            F.concat(F.lit("<turn:"), escape(t.role), F.lit(">")).alias("head"),
            escape(t.text).alias("body"))).alias("turns"),
    ).select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(TURN_END))).alias("parts"))
    targets = F.filter(
        F.transform("turns", lambda t, i: F.struct((i + 1).alias("example"), t.answers.alias("answers"),
                                                   F.length(t.body).alias("loss_length"))),
        lambda t: F.coalesce(t.answers, F.lit(False)) | (t.example == F.size("turns")))
    formatted = F.array_join(F.slice("parts", 1, F.col("target.example")), "")
    trainable = F.coalesce(F.col("target.answers"), F.lit(False))
    return written.withColumn("target", F.explode(targets)).select(
        "conv_id", "target.example", formatted.alias("formatted"),
        (F.col("target.example") == F.size("turns")).alias("complete"),
        F.when(trainable, F.col("target.loss_length")).otherwise(0).alias("loss_length"),
    ).withColumn(
        "loss_start", F.length("formatted") - len(TURN_END) - F.col("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of structs of role and text."""
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")
    head = r"(?s)^<turn:([^>\\]*+(?:\\.[^>\\]*+)*+)>"
    return F.transform(parts, lambda part: F.struct(
        unescape(F.regexp_extract(part, head, 1)).alias("role"),
        unescape(F.regexp_replace(part, head, "")).alias("text")))


def read_trainable(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substring(formatted, loss_start + 1, loss_length))
