"""Climate indices: counts of hot and cold days and the growing season, per station and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import nan_to_null, year_of

#: Counted days by name: the measure, and the condition on it.
COUNTED_DAYS = {
    "summer_days": ("tlmax", ">= 25"),
    "hot_days": ("tlmax", ">= 30"),
    "ice_days": ("tlmax", "< 0"),
    "frost_days": ("tlmin", "< 0"),
    "tropical_nights": ("tlmin", ">= 20"),
}
#: The growing season starts with so many days in a row above this mean temperature and ends before as many below it.
SEASON_DAYS, SEASON_ABOVE = 6, 5.0


def climate_indices(readings: DataFrame) -> DataFrame:
    """Indices per station and calendar year from daily readings (station_id, date, tlmax, tlmin, tl_mittel).

    A count is null in a year without any value of its measure. A season ends
    in the second half of the year, on 31 December at the latest. Missing days
    break a series and series do not cross the new year, so all that is ever
    put in order is one station's year.
    """
    measures = ("tlmax", "tlmin", "tl_mittel")
    days = readings.select("station_id", year_of("date").alias("year"), "date", *(nan_to_null(m).alias(m) for m in measures)
                           ).where("coalesce(tlmax, tlmin, tl_mittel) IS NOT NULL").withColumn(
        "side", F.signum(F.col("tl_mittel") - SEASON_ABOVE))
    # Consecutive dates on the same side keep the same distance to their place in order.
    place = F.row_number().over(Window.partitionBy("station_id", "year", "side").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", place)).groupBy("station_id", "year", "side", "run").agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count("tl_mittel").alias("days"),
        *(F.sum(F.expr(f"CASE WHEN {measure} {test} THEN 1L WHEN {measure} IS NOT NULL THEN 0L END")).alias(name)
          for name, (measure, test) in COUNTED_DAYS.items()))
    long_run = F.col("days") >= SEASON_DAYS
    years = runs.groupBy("station_id", "year").agg(
        *(F.sum(name).alias(name) for name in ("days", *COUNTED_DAYS)),
        F.min(F.when(long_run & (F.col("side") > 0), F.col("first"))).alias("season_start"),
        F.collect_list(F.when(long_run & (F.col("side") < 0), F.struct("first", "last"))).alias("cold"))
    # A cold run can begin before July; its part from then on counts if it is long enough.
    begins = F.transform("cold", lambda run: F.struct(
        F.greatest(run["first"], F.make_date("year", F.lit(7), F.lit(1))).alias("first"), run["last"].alias("last")))
    ends = F.filter(begins, lambda run: (run["first"] > F.col("season_start"))
                    & (F.datediff(run["last"], run["first"]) >= SEASON_DAYS - 1))
    end = F.coalesce(F.date_sub(F.array_min(ends)["first"], 1), F.make_date("year", F.lit(12), F.lit(31)))
    return years.select(F.col("station_id").alias("id"), "year", "days", *COUNTED_DAYS, "season_start",
                        F.when(F.col("season_start").isNotNull(), end).alias("season_end"))
