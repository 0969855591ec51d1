"""Formatted conversations read back exactly, and only the replies are trainable."""

from __future__ import annotations

from pyspark.sql import functions as F

from thermograph.llm import chat


def test_round_trip(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "a <turn:assistant> \\</turn>\n b"), (1, 2, "assistant", "ok\\"),
             (1, 3, "assistant", None), (1, 4, "user", "bye"), (2, 0, None, "alone"), (2, None, "us>er\\", ""),
             (None, 0, "assistant", "x")]
    examples = chat.to_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trainable(
        F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("trainable")).orderBy("conv_id", "example").collect()
    whole = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows if r["complete"]}
    assert whole == {1: [(role, text or "") for _, _, role, text in turns[:5]],
                     2: [("us>er\\", ""), ("", "alone")], None: [("assistant", "x")]}
    assert [(r["conv_id"], r["example"], r["trainable"]) for r in rows] == [
        (None, 1, "x"), (1, 3, "ok\\"), (1, 4, ""), (1, 5, ""), (2, 2, "")]
