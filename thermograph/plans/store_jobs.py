"""Store jobs over a data folder: each builds a fresh store under the shared folder and reads it back.

The store's measurements here are the current daily readings of the daily
feed (the same rows the trend jobs use), and its stations are the clean
stations of the latest catalogue snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.plans import jobs
from thermograph.plans.store import TrendStore
from thermograph.session import fresh_dir
from thermograph.sources import responses


def _fresh_store(spark: SparkSession) -> TrendStore:
    store = TrendStore(spark, fresh_dir(spark, "store"))
    store.ensure_tables()
    return store


def _filled_store(spark: SparkSession, data_dir: str) -> TrendStore:
    store = _fresh_store(spark)
    store.append_stations(jobs.clean_station_table(spark, data_dir))
    store.append_measurements(jobs.measurements(spark, data_dir))
    store.replace_derived_tables()
    store.publish_view()
    return store


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, store the clean stations, create them again; the stations survive."""
    store = _fresh_store(spark)
    store.append_stations(jobs.clean_station_table(spark, data_dir))
    store.ensure_tables()
    return store.table("stations")


def append_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean stations to an empty stations table and read it back."""
    store = _fresh_store(spark)
    store.append_stations(jobs.clean_station_table(spark, data_dir))
    return store.table("stations")


def append_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the decoded response rows to an empty measurements table and read it back."""
    store = _fresh_store(spark)
    rows = responses.measurement_rows(jobs.classified_responses(spark, data_dir)).drop("fetch_id")
    store.append_measurements(rows)
    return store.table("measurements")


def replace_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the derived tables twice (the second run replaces the first); the summary table."""
    store = _filled_store(spark, data_dir)
    store.replace_derived_tables()
    return store.table("station_summary")


def ordered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored yearly statistics, range-partitioned by station and sorted by (id, year)."""
    return _filled_store(spark, data_dir).table("station_yearly_stats")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published station view, read by name."""
    return _filled_store(spark, data_dir).view()


def cached_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station view scanned once and cached; a ranking-sized summary is read from the cache."""
    view = _filled_store(spark, data_dir).cached_view()
    return view.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("delta_temp").alias("delta_temp"),
    )
