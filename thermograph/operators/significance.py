"""Whether a station's yearly temperatures rise or fall: Mann-Kendall test and median slope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SINCE = 1950
#: Temperatures this close count as equal.
TIED = 1e-9
#: A trend is significant when |z| exceeds this, the two-sided 5 % bound of the normal distribution.
SIGNIFICANT = 1.96


def _over_pairs(series: Column, of_pair) -> Column:
    """``of_pair(earlier, later)`` for every two elements of a series, as one array."""
    return F.flatten(F.transform(series, lambda earlier, i: F.transform(
        F.slice(series, i + 2, F.size(series)), lambda later: of_pair(earlier, later))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _median(values: Column) -> Column:
    """The middle value, or the mean of the middle two; null for an empty array."""
    in_order, n = F.sort_array(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(in_order, low) + F.get(in_order, high)) / 2)


def warming_significance(yearly: DataFrame, since: int = SINCE) -> DataFrame:
    """One row per station with yearly means (id, year, tl_mittel) since ``since``.

    A station's years are gathered in one row, which calendar years bound, and
    its pairs of years exist only as arrays within that row.
    """
    per_station = yearly.where(F.col("year") >= since).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("year", F.col("tl_mittel").alias("t")))).alias("series"))

    def direction(earlier: Column, later: Column) -> Column:
        return F.when(F.abs(later.t - earlier.t) > TIED, F.signum(later.t - earlier.t)).otherwise(0.0)

    n = F.col("years")
    # Each of t tied values adds its share of t (t - 1) (2 t + 5).
    counts = F.transform("series", lambda x: F.size(F.filter("series", lambda y: F.abs(x.t - y.t) <= TIED)))
    ties = _total(F.transform(counts, lambda t: ((t - 1) * (2 * t + 5)).cast("double")))
    measured = per_station.select(
        "id", F.size("series").cast("long").alias("years"),
        _total(_over_pairs(F.col("series"), direction)).alias("s"), ties.alias("ties"),
        (10 * _median(_over_pairs(F.col("series"), lambda a, b: (b.t - a.t) / (b.year - a.year)))).alias("slope_per_decade"))
    variance = (n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18
    z = F.when(F.col("s") == 0, F.lit(0.0)).otherwise((F.col("s") - F.signum("s")) / F.sqrt(variance))
    return measured.withColumn("z", z).select(
        "id", "years", "slope_per_decade", "z",
        F.when(F.col("z") > SIGNIFICANT, "rising").when(F.col("z") < -SIGNIFICANT, "falling").otherwise("none")
        .alias("trend"))
