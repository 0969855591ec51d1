"""Golden values of the column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermograph import functions as tf


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_round_half_away_rounds_the_stored_double(spark):
    cases = {1.005: 1.0, 1.255: 1.25, 0.125: 0.13, -0.125: -0.13, 2.0: 2.0, -0.001: 0.0}
    for value, expected in cases.items():
        assert one(spark, tf.round_half_away(F.lit(value))) == expected, value


def test_round_half_even(spark):
    assert one(spark, tf.round_half_even(F.lit(0.125))) == 0.12
    assert one(spark, tf.round_half_even(F.lit(0.135))) == 0.14
    assert one(spark, tf.round_half_even(F.lit(1.005))) == 1.0


def test_negative_zero_becomes_zero(spark):
    value = one(spark, tf.round_half_away(F.lit(-0.0001)))
    assert value == 0.0 and str(value) == "0.0"


def test_date_prefix_takes_the_date_as_written(spark):
    assert one(spark, tf.date_prefix(F.lit("1785-01-01T00:00+00:00"))) == dt.date(1785, 1, 1)
    assert one(spark, tf.date_prefix(F.lit("1900-01-01T00:00:00+00:00"))) == dt.date(1900, 1, 1)
    assert one(spark, tf.date_prefix(F.lit("2021-02-30T00:00+00:00"))) is None
    assert one(spark, tf.date_prefix(F.lit("01/02/2020"))) is None
    assert one(spark, tf.date_prefix(F.lit(None).cast("string"))) is None


def test_int_from_text(spark):
    cases = {"105": 105, "0105": 105, "-3": -3, "+7": 7, "n/a": None, "1.0": None, " 5": None,
             "2147483648": None, "": None}
    for text, expected in cases.items():
        assert one(spark, tf.int_from_text(F.lit(text))) == expected, text


def test_year_is_64_bit(spark):
    df = spark.range(1).select(tf.year_of(F.lit(dt.date(1776, 7, 4))).alias("y"))
    assert df.schema["y"].dataType.simpleString() == "bigint"
    assert df.first()["y"] == 1776


def test_lookback_start(spark):
    assert one(spark, tf.lookback_start(F.lit(dt.date(2025, 6, 1)))) == dt.date(1775, 8, 1)
    assert one(spark, tf.lookback_start(F.lit(dt.date(2026, 6, 20)))) == dt.date(1776, 8, 19)


def test_bands_and_directions(spark):
    assert one(spark, tf.warming_band(F.lit(0.99))) == "low"
    assert one(spark, tf.warming_band(F.lit(1.0))) == "high"
    assert one(spark, tf.warming_band(F.lit(None).cast("double"))) == "high"
    assert one(spark, tf.warming_direction(F.lit(0.01))) == "warming"
    assert one(spark, tf.warming_direction(F.lit(0.0))) == "not_warming"
    assert one(spark, tf.warming_direction(F.lit(None).cast("double"))) == "not_warming"


def test_degree_labels(spark):
    for value, text in {2.0: "2.0", 1.01: "1.01", -0.13: "-0.13", 0.5: "0.5"}.items():
        assert one(spark, tf.degree_label(F.lit(value))) == f"{text}°C"
        assert one(spark, tf.delta_label(F.lit(value))) == f"Δ = {text}°C"
    assert one(spark, tf.degree_label(F.lit(None).cast("double"))) is None


def test_utc_date_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = F.to_timestamp(F.lit("2025-01-15 03:00:00+00:00"))
        assert one(spark, tf.utc_date(ts)) == dt.date(2025, 1, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
