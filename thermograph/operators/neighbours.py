"""The nearest stations on the globe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import materialize

#: Widths of the grids' cells as shares of the earth's radius: from about 100 m, each ``WIDER`` times the last, to the whole earth.
NARROWEST, WIDER, GRIDS = 1 / 65536, 4, 10
#: The first search uses the widest grid that compares a station with about this many others in its cell.
COMPARED = 8
#: Distances are rounded to this many places of the earth's radius (a few micrometres), so that equal ones tie.
PLACES = 12


def _cells(width: float, spread: int = 0) -> Column:
    """The cube that a point lies in, or with ``spread`` that one and those around it."""
    steps = F.array(*(F.lit(step) for step in range(-spread, spread + 1)))

    def along(axis: str) -> Column:
        return F.transform(steps, lambda step: F.floor(F.col(axis) / width) + step)

    return F.flatten(F.flatten(F.transform(along("x"), lambda x: F.transform(
        along("y"), lambda y: F.transform(along("z"), lambda z: F.struct(x.alias("i"), y.alias("j"), z.alias("k")))))))


def _first_width(points: DataFrame) -> float:
    """The widest grid's cell width at which sharing a cell pairs each point with few others."""
    widths = [NARROWEST * WIDER ** grid for grid in range(GRIDS)]
    cells = points.select(F.explode(F.array(*(
        F.struct(F.lit(width).alias("width"), _cells(width)[0].alias("cell")) for width in widths))).alias("grid"))
    crowds = cells.groupBy("grid").count().groupBy("grid.width").agg(
        (F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("compared"))
    return crowds.where(F.col("compared") <= COMPARED).agg(F.max("width")).first()[0] or NARROWEST


def nearest_stations(stations: DataFrame, count: int = 5) -> DataFrame:
    """For each station (id, latitude, longitude) its ``count`` nearest others: (id, neighbour).

    Distances are great-circle distances, ties go to the smaller id, and
    stations without both coordinates take no part. The earth is cut into
    cubes; whoever is nearer than a cube's width lies in the same cube or one
    next to it. The first cubes are as narrow as the stations are dense.
    Stations that do not find enough others so near look again in wider cubes,
    until all have found theirs or the cubes span the earth. Of many stations
    at one place only those with the smallest ids can be anyone's neighbours.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = Window.partitionBy("x", "y", "z").orderBy("id")
    points = materialize(stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "id", (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z")).withColumn("place_rank", F.dense_rank().over(place)), "station-points")
    eligible = points.where(F.col("place_rank") <= count + 1)
    searching, found, width = points.drop("place_rank"), [], _first_width(eligible)
    while True:
        others = eligible.select(F.explode(_cells(width)).alias("cell"), F.col("id").alias("neighbour"),
                                 *(F.col(axis).alias(f"other_{axis}") for axis in "xyz"))
        chord = F.sqrt(sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in "xyz"))
        ranked = searching.withColumn("cell", F.explode(_cells(width, 1))).join(others, "cell").where(
            "id <> neighbour").select("id", "neighbour", F.round(2 * F.asin(F.least(chord / 2, F.lit(1.0))), PLACES)
                                      .alias("distance"), chord.alias("chord"))
        order = Window.partitionBy("id").orderBy("distance", "neighbour")
        nearest = materialize(ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count),
                              "nearest-stations")
        # Beyond a cube's width there may be nearer ones outside the cubes searched.
        complete = nearest.where(F.col("chord") < width).groupBy("id").count().where(F.col("count") >= count)
        if width > 2:
            found.append(nearest.select("id", "neighbour"))
            break
        found.append(nearest.join(complete, "id", "left_semi").select("id", "neighbour"))
        searching = materialize(searching.join(complete, "id", "left_anti"), "stations-searching")
        if searching.isEmpty():
            break
        width *= WIDER
    return reduce(DataFrame.unionByName, found)


def values_beside(values: DataFrame, near: DataFrame) -> DataFrame:
    """Each day's values at a station (slot 0) and its neighbours (from 1 on): (id, date, slot, value).

    ``values`` has id, date and value, ``near`` the pairs (id, neighbour).
    Each value is sent once, to where all values of its day are, and repeated
    for the stations it is a neighbour of only there. So the result can be
    grouped by station and date without moving it again.
    """
    slot = F.row_number().over(Window.partitionBy("id").orderBy("neighbour"))
    slots = near.select("id", "neighbour", slot.alias("slot")).union(
        near.select("id", F.col("id").alias("neighbour"), F.lit(0)).distinct())
    return values.select(F.col("id").alias("neighbour"), "date", "value").repartition("date").join(
        F.broadcast(slots), "neighbour").select("id", "date", "slot", "value")
