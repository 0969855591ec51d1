"""How far the trend figures can be trusted, and how they split by season.

Data quality per station, revisions per delivery, monthly means and the
warming per meteorological season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import nan_to_null, round_half_away, year_of
from thermograph.operators.trends import in_baseline, in_recent


def station_data_quality(observations: DataFrame) -> DataFrame:
    """Per station: delivered rows, NaN means, days, days without a current mean and re-delivered days.

    One aggregate by (station, day) computes the current reading and the
    day's delivery statistics together, and a second, much smaller one by
    station sums them; both combine map-side before they shuffle.
    """
    per_day = observations.groupBy("station_id", "date").agg(
        F.max(F.struct("fetched_at", "delivery_id", "tl_mittel")).alias("_w"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.isnan("tl_mittel"), F.lit(1))).alias("_nan_rows"),
        F.min("delivery_id").alias("_first_delivery"),
        F.max("delivery_id").alias("_last_delivery"),
    )
    return per_day.groupBy("station_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_nan_rows").cast("long").alias("nan_rows"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(nan_to_null(F.col("_w.tl_mittel")).isNull(), F.lit(1))).alias("missing_mean_days"),
        F.count(F.when(F.col("_first_delivery") != F.col("_last_delivery"), F.lit(1))).alias("redelivered_days"),
    ).withColumn("missing_share", F.col("missing_mean_days") / F.col("days"))


def monthly_mean(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """Plain mean of tl_mittel per station, calendar year and month, with the number of days."""
    return measurements.groupBy(
        F.col(id_col).alias("id"), year_of("date").alias("year"), F.month("date").alias("month"),
    ).agg(F.avg("tl_mittel").alias("tl_mittel"), F.count(F.lit(1)).alias("days"))


def delivery_revision_report(observations: DataFrame) -> DataFrame:
    """Per delivery: days delivered, days new to the feed, days revised, days won, mean absolute revision.

    A day is revised by a delivery when an earlier delivery (by fetched_at,
    then delivery_id) sent the same station and day with another mean; the
    revision is the change from the previous delivery's mean. Copies count
    once. The window runs per station and day, so a partition holds only that
    day's deliveries.
    """
    deliveries = observations.select(
        "station_id", "date", "delivery_id", "fetched_at", nan_to_null("tl_mittel").alias("tl_mittel"),
    ).distinct()
    order = Window.partitionBy("station_id", "date").orderBy("fetched_at", "delivery_id")
    latest_first = Window.partitionBy("station_id", "date").orderBy(
        F.col("fetched_at").desc(), F.col("delivery_id").desc())
    steps = deliveries.select(
        "delivery_id",
        F.lag("tl_mittel").over(order).alias("_previous"),
        F.row_number().over(order).alias("_nth"),
        F.row_number().over(latest_first).alias("_from_latest"),
        "tl_mittel",
    )
    change = F.abs(F.col("tl_mittel") - F.col("_previous"))
    revised = (F.col("_nth") > 1) & ~F.col("tl_mittel").eqNullSafe(F.col("_previous"))
    return steps.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("_nth") == 1, F.lit(1))).alias("new_days"),
        F.count(F.when(revised, F.lit(1))).alias("revised_days"),
        F.count(F.when(F.col("_from_latest") == 1, F.lit(1))).alias("won_days"),
        F.avg(F.when(revised, change)).alias("mean_abs_revision"),
    )


def meteorological_season(date_col: str = "date") -> Column:
    """DJF, MAM, JJA or SON of a date's month."""
    m = F.month(date_col)
    return (F.when(m.isin(12, 1, 2), F.lit("DJF")).when(m.isin(3, 4, 5), F.lit("MAM"))
            .when(m.isin(6, 7, 8), F.lit("JJA")).otherwise(F.lit("SON")))


def seasonal_warming(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """Per station and meteorological season: baseline mean, recent mean and their rounded difference.

    The periods and the rounding are those of the station summary; each
    measurement weighs the same, and one aggregate computes both means.
    """
    t = F.col("tl_mittel")
    means = measurements.groupBy(F.col(id_col).alias("id"), meteorological_season().alias("season")).agg(
        round_half_away(F.avg(F.when(in_baseline(), t))).alias("pre1970_temp"),
        round_half_away(F.avg(F.when(in_recent(), t))).alias("post2000_temp"),
    )
    return means.withColumn("delta_temp", round_half_away(F.col("post2000_temp") - F.col("pre1970_temp")))
