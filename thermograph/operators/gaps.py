"""Missing days estimated from the neighbouring stations, and the warming with them filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.operators import trends
from thermograph.operators.neighbours import nearest_stations, values_beside

NEIGHBOURS = 5


def filled_series(measured: DataFrame, stations: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The daily means of both comparison periods with gaps filled: id, date, tl_mittel, estimated.

    ``measured`` has id, date and a tl_mittel that is never null, ``stations``
    id, latitude and longitude (never null), each with measurements. A missing
    day is the mean of what the nearest stations measured, each shifted by its
    usual difference to the station in that calendar month. Days that no such
    neighbour measured stay missing. Only measured values serve as neighbours.
    """
    in_periods = trends.in_baseline() | trends.in_recent()
    near = nearest_stations(stations, neighbours)
    in_slot = [F.max(F.when(F.col("slot") == slot, F.col("value"))) for slot in range(neighbours + 1)]
    beside = values_beside(measured.select("id", "date", F.col("tl_mittel").alias("value")), near).groupBy("id", "date").agg(
        in_slot[0].alias("tl_mittel"), F.array(*in_slot[1:]).alias("around")).select(
        "id", "date", F.month("date").alias("month"), "tl_mittel", F.posexplode("around").alias("slot", "value")).where(
        "value IS NOT NULL")
    offsets = beside.where("tl_mittel IS NOT NULL").groupBy("id", "slot", "month").agg(
        F.avg(F.col("tl_mittel") - F.col("value")).alias("offset"))
    estimates = beside.where(F.col("tl_mittel").isNull() & in_periods).join(offsets, ["id", "slot", "month"]).groupBy(
        "id", "date").agg(F.avg(F.col("value") + F.col("offset")).alias("tl_mittel"))
    return measured.where(in_periods).select("id", "date", "tl_mittel", F.lit(False).alias("estimated")).union(
        estimates.withColumn("estimated", F.lit(True)))


def gap_filled_warming(filled: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's warming from its measured days and with its gaps filled.

    Returns id, measured, estimated and missing (numbers of days, of those on
    which any station measured), delta_temp and filled_delta_temp.
    """
    days = filled.where("NOT estimated").agg(F.countDistinct("date")).first()[0]
    counts = filled.groupBy("id").agg(F.count_if(~F.col("estimated")).alias("measured"), F.count_if("estimated").alias("estimated"))
    before = trends.station_summary(filled.where("NOT estimated")).select("id", "delta_temp")
    after = trends.station_summary(filled).select("id", F.col("delta_temp").alias("filled_delta_temp"))
    measured, estimated = (F.coalesce(name, F.lit(0).cast("long")) for name in ("measured", "estimated"))
    return stations.select("id").join(counts, "id", "left").join(before, "id", "left").join(after, "id", "left").select(
        "id", measured.alias("measured"), estimated.alias("estimated"), (F.lit(days) - measured - estimated).alias("missing"),
        "delta_temp", "filled_delta_temp")
