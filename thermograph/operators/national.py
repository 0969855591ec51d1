"""Figures over all stations: the national warming curve and the comparison of the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import round_half_away, year_of
from thermograph.operators.trends import ROLLING_ROWS, in_baseline

#: Cells to a degree of latitude and longitude.
CELLS_PER_DEGREE = 2


def national_warming_curve(stations: DataFrame, measurements: DataFrame, yearly: DataFrame,
                           rows: int = ROLLING_ROWS) -> DataFrame:
    """The country's anomaly against the baseline period, year by year, with every part of the map counting evenly.

    Stations are averaged within their cell of the map first, so many stations
    in one valley weigh no more than one; a cell weighs by its area.
    """
    baseline = measurements.where(in_baseline()).groupBy("id").agg(F.avg("tl_mittel").alias("baseline"))
    row, column = (F.floor(F.col(name) * CELLS_PER_DEGREE).alias(alias)
                   for name, alias in (("latitude", "row"), ("longitude", "column")))
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("id", row, column).join(baseline, "id")
    cells = yearly.join(placed, "id").groupBy("year", "row", "column").agg(
        F.avg(F.col("tl_mittel") - F.col("baseline")).alias("anomaly"), F.count("*").alias("stations"))
    weight = F.cos(F.radians((F.col("row") + 0.5) / CELLS_PER_DEGREE))
    national = cells.groupBy("year").agg(
        F.sum("stations").alias("stations"), F.count("*").alias("cells"),
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"))
    # One row per calendar year is left.
    last = Window.orderBy("year").rowsBetween(1 - rows, Window.currentRow)
    return national.select("year", "stations", "cells", round_half_away("anomaly").alias("anomaly"),
                           round_half_away(F.avg("anomaly").over(last)).alias("rolling_anomaly_10y"))


def feed_reconciliation(stations: DataFrame, yearly_feed: DataFrame, daily_feed: DataFrame) -> DataFrame:
    """The yearly mean of both feeds' measurements (id, date, tl_mittel) per station and year, side by side.

    Years that only one feed has are kept, and ``coverage`` tells how much of
    the year the daily feed measured.
    """
    def means(feed: DataFrame, name: str) -> DataFrame:
        return feed.groupBy(F.col("id").cast("long").alias("id"), year_of("date").alias("year")).agg(
            F.avg("tl_mittel").alias(name), F.count("*").alias(f"{name}_days"))

    listed = stations.select(F.col("id").cast("long").alias("id"))
    both = means(yearly_feed, "yearly_feed").join(means(daily_feed, "daily_feed"), ["id", "year"], "full").join(
        listed, "id", "left_semi")
    days = F.coalesce("daily_feed_days", F.lit(0).cast("long"))
    in_year = F.dayofyear(F.make_date(F.col("year").cast("int"), F.lit(12), F.lit(31)))
    return both.select("id", "year", "yearly_feed", "daily_feed", days.alias("days"), (days / in_year).alias("coverage"),
                       round_half_away(F.col("daily_feed") - F.col("yearly_feed")).alias("difference"))
