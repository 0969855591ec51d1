"""Daily feed deliveries: from re-sent, revised rows to one current reading per station and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import nan_to_null

READING_COLUMNS = ["station_id", "date", "tlmax", "tlmin", "tl_mittel", "delivery_id", "fetched_at"]


def current_readings(observations: DataFrame) -> DataFrame:
    """One row per (station_id, date): the whole row of the latest delivery.

    The winner has the greatest ``fetched_at``, ties to the greater
    ``delivery_id``; it replaces all three measures, nulls included. Taking
    the maximum of a struct led by the ordering keys is an aggregate, so Spark
    combines rows map-side before the shuffle: copies and re-deliveries that
    land in the same file partition never cross the network, and a station
    that holds a large share of all rows is spread over its days. NaN means
    become null.
    """
    latest = F.max(F.struct("fetched_at", "delivery_id", "tlmax", "tlmin", "tl_mittel")).alias("w")
    return (
        observations.groupBy("station_id", "date").agg(latest)
        .select(
            "station_id", "date",
            F.col("w.tlmax").alias("tlmax"),
            F.col("w.tlmin").alias("tlmin"),
            nan_to_null("w.tl_mittel").alias("tl_mittel"),
            F.col("w.delivery_id").alias("delivery_id"),
            F.col("w.fetched_at").alias("fetched_at"),
        )
    )


def drop_missing_mean(rows: DataFrame) -> DataFrame:
    """Rows whose mean temperature is present; missing maximum or minimum is fine."""
    return rows.filter(F.col("tl_mittel").isNotNull() & ~F.isnan("tl_mittel"))


def daily_measurements(observations: DataFrame) -> DataFrame:
    """Current readings that carry a mean temperature: station_id, date, tlmax, tlmin, tl_mittel."""
    return drop_missing_mean(current_readings(observations)).select(
        "station_id", "date", "tlmax", "tlmin", "tl_mittel")
