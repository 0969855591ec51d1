"""Jumps in a station's record against its neighbours, and warming without them.

A station that moves or gets a new instrument jumps while its neighbours do
not. The standard normal homogeneity test finds the year that splits the
difference to the neighbours best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators import trends
from thermograph.operators.neighbours import nearest_stations

SINCE = 1950
NEIGHBOURS = 5
#: Differences and test values this close count as equal.
EQUAL = 1e-9
#: A jump counts as real when its test value exceeds this.
BREAK_ABOVE = 9.0


def differences(yearly: DataFrame, stations: DataFrame, since: int = SINCE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each station's yearly anomaly minus the mean anomaly of its neighbours: (id, year, d).

    ``yearly`` has id, year and tl_mittel, ``stations`` id, latitude and
    longitude. Years in which no neighbour has an anomaly drop out.
    """
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("id", "latitude", "longitude")
    anomalies = yearly.where(F.col("year") >= since).join(placed.select("id"), "id", "left_semi").select(
        "id", "year", (F.col("tl_mittel") - F.avg("tl_mittel").over(Window.partitionBy("id"))).alias("anomaly"))
    near = nearest_stations(placed.join(anomalies.select("id").distinct(), "id", "left_semi"), neighbours)
    around = near.join(anomalies.withColumnRenamed("id", "neighbour"), "neighbour").groupBy("id", "year").agg(
        F.avg("anomaly").alias("around"))
    return anomalies.join(around, ["id", "year"]).select("id", "year", (F.col("anomaly") - F.col("around")).alias("d"))


def strongest_breaks(differences: DataFrame) -> DataFrame:
    """The most likely jump in each station's differences: id, years, t_max, break_year, shift.

    The mean before and after every possible split comes from running sums
    over the station's years. A station with one year, or without any
    difference between its years, has no split.
    """
    station = Window.partitionBy("id")
    before = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    n, k, total = F.count("*").over(station), F.count("*").over(before), F.sum("d").over(station)
    earlier = F.sum("d").over(before)
    spread = F.max("d").over(station) - F.min("d").over(station)
    splits = differences.select(
        "id", "year", n.alias("n"), k.alias("k"), spread.alias("spread"), (total / n).alias("mean"),
        F.stddev_samp("d").over(station).alias("deviation"), (earlier / k).alias("before"),
        ((total - earlier) / (n - k)).alias("after"))
    centred = [((F.col(part) - F.col("mean")) / F.col("deviation")) ** 2 for part in ("before", "after")]
    tested = splits.withColumn("t", F.when(
        (F.col("k") > 0) & (F.col("spread") > EQUAL), F.col("k") * centred[0] + (F.col("n") - F.col("k")) * centred[1]))
    best = tested.withColumn("t_max", F.max("t").over(station))
    first = F.min(F.when(F.col("t") >= F.col("t_max") - EQUAL, F.struct("year", (F.col("after") - F.col("before")).alias("shift"))))
    return best.groupBy("id").agg(F.max("n").alias("years"), F.max("t_max").alias("t_max"), first.alias("first")).select(
        "id", "years", "t_max", F.col("first.year").alias("break_year"), F.col("first.shift").alias("shift"))


def homogenised_warming(measurements: DataFrame, breaks: DataFrame, break_above: float = BREAK_ABOVE) -> DataFrame:
    """Each station's warming as measured and with its jump removed: values before the jump are shifted to the later level."""
    jumps = breaks.where(F.col("t_max") > break_above).select("id", "break_year", "shift")
    adjusted = measurements.join(jumps, "id", "left").withColumn("tl_mittel", F.col("tl_mittel") + F.when(
        F.year("date") < F.col("break_year"), F.col("shift")).otherwise(0.0))
    return trends.station_summary(measurements).select("id", "delta_temp").join(
        trends.station_summary(adjusted).select("id", F.col("delta_temp").alias("adjusted_delta_temp")), "id",
    ).join(jumps, "id", "left").select("id", "break_year", "delta_temp", "adjusted_delta_temp")
