"""Daily readings that cannot be right: measures out of order, frozen values, and values unlike the neighbours'."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import nan_to_null
from thermograph.operators.neighbours import nearest_stations, values_beside

NEIGHBOURS = 5
#: So many days in a row with the same mean temperature are a frozen instrument.
FROZEN_DAYS = 5
#: A difference to the neighbours is suspect above so many times its median size, by more than ``EQUAL``.
TIMES_MEDIAN, EQUAL = 5, 1e-9


def differences_to_neighbours(measured: DataFrame, stations: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each day's anomaly minus the mean anomaly of the nearest stations that day: station_id, date, d.

    ``measured`` has station_id, date and a tl_mittel that is never null. An
    anomaly is the difference to the station's median of the calendar month.
    Only stations with coordinates take part. A station has one reading a day,
    so a month's readings of all years are few.
    """
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").join(
        measured.select(F.col("station_id").alias("id")).distinct(), "id", "left_semi")
    near = nearest_stations(placed, neighbours)
    month = Window.partitionBy("station_id", F.month("date"))
    anomalies = measured.join(placed.select(F.col("id").cast("long").alias("station_id")), "station_id", "left_semi").select(
        F.col("station_id").alias("id"), "date", (F.col("tl_mittel") - F.median("tl_mittel").over(month)).alias("value"))
    own, around = F.max(F.when(F.col("slot") == 0, F.col("value"))), F.avg(F.when(F.col("slot") > 0, F.col("value")))
    return values_beside(anomalies, near).groupBy("id", "date").agg((own - around).alias("d")).where("d IS NOT NULL").select(
        F.col("id").cast("long").alias("station_id"), "date", "d")


def suspect_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The readings that fail a test: station_id, date, disorder, frozen, deviation.

    ``readings`` has one row per station and date with tlmax, tlmin and
    tl_mittel, ``stations`` id, latitude and longitude. ``deviation`` is the
    difference to the neighbours where it is suspect, else null. Missing
    values pass every test, and a missing day ends a run of equal values.
    """
    disorder = F.coalesce(F.expr("tlmin > tl_mittel OR tlmin > tlmax OR tl_mittel > tlmax"), F.lit(False))
    days = readings.select("station_id", "date", *(nan_to_null(m).alias(m) for m in ("tlmax", "tlmin", "tl_mittel"))).select(
        "station_id", "date", "tl_mittel", disorder.alias("disorder"))
    place = F.row_number().over(Window.partitionBy("station_id", "tl_mittel").orderBy("date"))
    run_days = F.count("tl_mittel").over(Window.partitionBy("station_id", "tl_mittel", "run"))
    by_itself = days.withColumn("run", F.date_sub("date", place)).select(
        "station_id", "date", "disorder", (run_days >= FROZEN_DAYS).alias("frozen")).where("disorder OR frozen")

    size = F.abs("d")
    usual = F.median(size).over(Window.partitionBy("station_id", F.month("date")))
    unlike = differences_to_neighbours(days.where("tl_mittel IS NOT NULL"), stations).withColumn("usual", usual).where(
        size > F.col("usual") * TIMES_MEDIAN + EQUAL).select("station_id", "date", F.col("d").alias("deviation"))
    return by_itself.join(unlike, ["station_id", "date"], "full").select(
        "station_id", "date", *(F.coalesce(test, F.lit(False)).alias(test) for test in ("disorder", "frozen")), "deviation")
