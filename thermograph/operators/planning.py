"""Planning a load run: which stations to fetch, what to ask for, and what a run obtained."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions import LOOKBACK_DAYS, lookback_start, utc_date
from thermograph.sources.responses import REQUIRED_CODES, measurement_count

# Parameter codes requested from the yearly-history endpoint, as sent.
REQUEST_CODES = tuple(code.upper() for code in REQUIRED_CODES)


def loaded_station_ids(measurements: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct station ids that already have measurement rows, named id."""
    return measurements.select(F.col(id_col).alias("id")).distinct()


def pending_stations(stations: DataFrame, loaded: DataFrame) -> DataFrame:
    """Ids of stations with no measurement row yet (an anti-join, so no id list reaches the Spark driver)."""
    s = stations.select("id")
    return s.join(loaded.select(F.col("id").alias("_lid")), s["id"].cast("long") == F.col("_lid").cast("long"),
                  "left_anti")


def request_plan(station_ids: DataFrame, as_of: dt.date | Column | None = None,
                 days: int = LOOKBACK_DAYS, codes: tuple[str, ...] = REQUEST_CODES) -> DataFrame:
    """One yearly-history request per station: parameters, start, end, station_ids.

    ``as_of`` defaults to the current date; dates are written yyyy-MM-dd.
    """
    if as_of is None:
        run_date = F.current_date()
    elif isinstance(as_of, dt.date):
        run_date = F.lit(as_of)
    else:
        run_date = as_of
    return station_ids.select(
        F.lit(",".join(codes)).alias("parameters"),
        F.date_format(lookback_start(run_date, days), "yyyy-MM-dd").alias("start"),
        F.date_format(run_date, "yyyy-MM-dd").alias("end"),
        F.col("id").cast("int").alias("station_ids"),
    )


def lookback_range(responses: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per run date (UTC date of requested_at): as_of, start_date, end_date."""
    runs = responses.select(utc_date("requested_at").alias("as_of")).distinct()
    return runs.select("as_of", lookback_start("as_of", days).alias("start_date"), F.col("as_of").alias("end_date"))


def load_run_report(classified: DataFrame) -> DataFrame:
    """Per run date: requests, stations asked, good and failed responses, measurement rows obtained."""
    per_fetch = classified.select(
        utc_date("requested_at").alias("run_date"),
        "station_id",
        F.col("reason").isNull().alias("_good"),
        measurement_count(classified).alias("_rows"),
    )
    return per_fetch.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("station_id").alias("stations"),
        F.count(F.when(F.col("_good"), F.lit(1))).alias("good"),
        F.count(F.when(~F.col("_good"), F.lit(1))).alias("failed"),
        F.sum("_rows").cast("long").alias("rows"),
    )
