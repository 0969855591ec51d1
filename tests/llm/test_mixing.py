"""Mixing documents: what is kept meets every target that can be met, and callers can set targets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from thermograph.llm import mixing

CELLS = "source string, lang string, topic string, tokens double"


def test_kept_tokens_meet_the_targets_though_small_classes_are_kept_whole(spark):
    # Made-up sizes: the language "rare" and the source "small" have fewer tokens than their targets.
    rows = [("large", "en", "a", 4000.0), ("large", "de", "a", 2000.0), ("large", "en", "b", 1500.0), ("large", "rare", "a", 20.0),
            ("small", "en", "a", 60.0), ("small", "de", "b", 40.0), ("other", "de", "a", 1000.0), ("other", "en", "b", 1380.0)]
    report = mixing.target_report(mixing.plan_mix(spark.createDataFrame(rows, CELLS), 0.5)).collect()
    for margin in mixing.MARGINS:
        classes = [row for row in report if row["margin"] == margin]
        assert np.isclose(sum(row["kept"] for row in classes), 5000, rtol=1e-4)
        short = [row for row in classes if row["asked"] > row["tokens"]]
        assert all(np.isclose(row["kept"], row["tokens"], rtol=1e-3) for row in short)
        # The others make up for those that are too small, all by the same share.
        more = [row["kept"] / row["asked"] for row in classes if row not in short]
        assert np.allclose(more, more[0], rtol=1e-3) and more[0] >= 1 - 1e-3


def test_callers_set_shares_and_topics(spark):
    # Made-up documents of equal length.
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
        F.when(F.col("id") % 4 > 0, "en").otherwise("de").alias("lang"), (F.col("id") % 5 > 0).cast("string").alias("field"))
    got = mixing.mix(docs, 0.3, {"lang": {"de": 0.6}, "topic": {"false": 0.5}}, F.col("field")).where("mix.kept")
    kept = got.agg(F.count("*"), F.avg((F.col("lang") == "de").cast("int")), F.avg((F.col("field") == "false").cast("int"))).first()
    assert np.allclose([kept[0] / 4000, kept[1], kept[2]], [0.3, 0.6, 0.5], atol=0.04)
