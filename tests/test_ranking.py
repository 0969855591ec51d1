"""Distributed positions equal a brute-force sort, over many partitions and with nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from thermograph.operators.ranking import with_position


def test_positions_match_sorted_order(spark):
    rnd = random.Random(7)
    # Made-up station names and deltas.
    rows = [(f"name{i:05d}", None if i % 17 == 0 else round(rnd.uniform(-2, 3), 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, delta_temp double").repartition(13)
    ranked = with_position(df, [F.col("delta_temp").desc_nulls_last(), F.col("name").asc()])
    got = [(r["position"], r["name"]) for r in ranked.collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert sorted(got) == [(i + 1, name) for i, (name, _) in enumerate(expected)]


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "name string")
    assert with_position(df, [F.col("name")]).count() == 0
