"""Warm spells: runs of days that are hot for their station and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import nan_to_null
from thermograph.operators.trends import in_baseline

LEAST_DAYS = 6
#: Tenths of the baseline days that a month's threshold is not exceeded on.
TENTHS = 9


def monthly_thresholds(readings: DataFrame, tenths: int = TENTHS) -> DataFrame:
    """The lowest baseline tlmax that at least so many tenths of a station's baseline days of a month do not exceed.

    Equal temperatures are counted first, so what is ranked are the few
    different values of a station and month, in whole numbers.
    """
    counts = readings.where(in_baseline()).groupBy("station_id", F.month("date").alias("month"), "tlmax").agg(
        F.count("*").alias("days"))
    month = Window.partitionBy("station_id", "month")
    upto = F.sum("days").over(month.orderBy("tlmax"))
    return counts.select("station_id", "month", "tlmax", upto.alias("upto"), F.sum("days").over(month).alias("all")).where(
        F.col("upto") * 10 >= F.col("all") * tenths).groupBy("station_id", "month").agg(F.min("tlmax").alias("threshold"))


def warm_spells(readings: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Runs of ``least_days`` or more consecutive days above their month's threshold, from (station_id, date, tlmax).

    A missing day ends a spell. Only warm days are put in order, and a station
    has at most one a day.
    """
    measured = readings.select("station_id", "date", nan_to_null("tlmax").alias("tlmax")).where("tlmax IS NOT NULL")
    warm = measured.withColumn("month", F.month("date")).join(
        monthly_thresholds(measured), ["station_id", "month"]).where("tlmax > threshold")
    # Consecutive dates keep the same distance to their place in order.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    return warm.withColumn("run", F.date_sub("date", place)).groupBy("station_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.max("tlmax").alias("peak"), F.avg(F.col("tlmax") - F.col("threshold")).alias("mean_excess"),
    ).where(F.col("days") >= least_days).select(
        F.col("station_id").alias("id"), "start_date", "end_date", "days", "peak", "mean_excess")
