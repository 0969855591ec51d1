"""Yearly means, ten-row rolling means and period-to-period warming.

The period means weigh every measurement equally, never yearly means, and the
warming is the difference of the two means *after* each is rounded. The
rolling mean weighs every year equally over the last ten yearly rows, so a
frame can span more than ten calendar years where years are missing.

For the combined station view all three relations come from one pass over
the measurements: an aggregate by (station, year) keeps the sums and counts
of the whole year and of its baseline and recent parts. Because sums and
counts add up exactly, the period means derived from them equal the means
over the measurements, and the measurement-level data is aggregated only
once, with a map-side combine before its single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import round_half_away, year_of

# Baseline period: strictly after BASELINE_AFTER and strictly before BASELINE_BEFORE.
BASELINE_AFTER = dt.date(1950, 1, 1)
BASELINE_BEFORE = dt.date(1970, 1, 1)
# Recent period: on or after RECENT_SINCE, with no upper bound.
RECENT_SINCE = dt.date(2000, 1, 1)
# Yearly rows in a rolling frame, the current one included.
ROLLING_ROWS = 10


def in_baseline(date: Column | str = "date", after: dt.date = BASELINE_AFTER,
                before: dt.date = BASELINE_BEFORE) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return (d > F.lit(after)) & (d < F.lit(before))


def in_recent(date: Column | str = "date", since: dt.date = RECENT_SINCE) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return d >= F.lit(since)


def yearly_mean(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """Plain mean of tl_mittel per station and calendar year: id, year, tl_mittel (unrounded)."""
    return measurements.groupBy(F.col(id_col).alias("id"), year_of("date").alias("year")).agg(
        F.avg("tl_mittel").alias("tl_mittel"))


def baseline_mean(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """id, pre1970_temp: rounded mean over the baseline period, null if the station has none there."""
    return measurements.groupBy(F.col(id_col).alias("id")).agg(
        round_half_away(F.avg(F.when(in_baseline(), F.col("tl_mittel")))).alias("pre1970_temp"))


def recent_mean(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """id, post2000_temp: rounded mean since the recent-period start, null if none."""
    return measurements.groupBy(F.col(id_col).alias("id")).agg(
        round_half_away(F.avg(F.when(in_recent(), F.col("tl_mittel")))).alias("post2000_temp"))


def _with_delta(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "delta_temp", round_half_away(F.col("post2000_temp") - F.col("pre1970_temp")))


def station_summary(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """id, pre1970_temp, post2000_temp, delta_temp from the measurements in one aggregate.

    Both conditional means share one scan and one shuffle; the delta subtracts
    the rounded means and is rounded again, null when either is null.
    """
    summary = measurements.groupBy(F.col(id_col).alias("id")).agg(
        round_half_away(F.avg(F.when(in_baseline(), F.col("tl_mittel")))).alias("pre1970_temp"),
        round_half_away(F.avg(F.when(in_recent(), F.col("tl_mittel")))).alias("post2000_temp"),
    )
    return _with_delta(summary)


def yearly_partials(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """Per station and year: sum and count of all, baseline and recent measurements."""
    t = F.col("tl_mittel")
    base = in_baseline()
    recent = in_recent()
    return measurements.groupBy(F.col(id_col).alias("id"), year_of("date").alias("year")).agg(
        F.sum(t).alias("sum_all"), F.count(t).alias("n_all"),
        F.sum(F.when(base, t)).alias("sum_base"), F.count(F.when(base, t)).alias("n_base"),
        F.sum(F.when(recent, t)).alias("sum_recent"), F.count(F.when(recent, t)).alias("n_recent"),
    )


def rolling_mean(yearly: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Adds rolling_avg_temp_10y: rounded mean of this and up to ``rows - 1`` earlier yearly rows.

    The window holds one row per station and year, so a partition is bounded
    by the number of calendar years, however many measurements a station has.
    """
    frame = Window.partitionBy("id").orderBy("year").rowsBetween(-(rows - 1), Window.currentRow)
    return yearly.withColumn("rolling_avg_temp_10y", round_half_away(F.avg("tl_mittel").over(frame)))


def yearly_with_summary(measurements: DataFrame, id_col: str = "id", rows: int = ROLLING_ROWS) -> DataFrame:
    """Yearly statistics with the station summary on every row, from one aggregation.

    Columns: id, year, tl_mittel, rolling_avg_temp_10y, pre1970_temp,
    post2000_temp, delta_temp. The rolling mean is a ten-row frame and the
    period means are whole-station windows over the same yearly partial sums,
    so both share one shuffle by station on data that is already one row per
    station and year; the measurements are scanned and aggregated once.
    """
    partials = yearly_partials(measurements, id_col)
    station = Window.partitionBy("id")
    frame = Window.partitionBy("id").orderBy("year").rowsBetween(-(rows - 1), Window.currentRow)
    yearly_mean_col = F.col("sum_all") / F.col("n_all")

    def period_mean(s: str, n: str) -> Column:
        total = F.sum(n).over(station)
        return F.when(total > 0, F.sum(s).over(station) / total)

    combined = partials.select(
        "id", "year",
        yearly_mean_col.alias("tl_mittel"),
        round_half_away(F.avg(yearly_mean_col).over(frame)).alias("rolling_avg_temp_10y"),
        round_half_away(period_mean("sum_base", "n_base")).alias("pre1970_temp"),
        round_half_away(period_mean("sum_recent", "n_recent")).alias("post2000_temp"),
    )
    return _with_delta(combined)


def yearly_stats_and_summary(measurements: DataFrame, id_col: str = "id",
                             rows: int = ROLLING_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both derived tables from one aggregation of the measurements.

    Returns (station_yearly_stats, station_summary). They are two
    projections of one plan; materialize it first when both are written.
    """
    combined = yearly_with_summary(measurements, id_col, rows)
    yearly = combined.select("id", "year", "tl_mittel", "rolling_avg_temp_10y")
    summary = combined.select("id", "pre1970_temp", "post2000_temp", "delta_temp").dropDuplicates(["id"])
    return yearly, summary
