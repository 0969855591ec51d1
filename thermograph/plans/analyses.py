"""Analyses over a folder of landed tables: how sure, how even and how comparable the warming figures are.

Each job takes (spark, data_dir) and returns a DataFrame. Those that read the
yearly feed work on the store that the load job leaves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.operators import (
    gaps, history, homogeneity, indices, national, reports, significance, spells, suggestions, suspects, towns, trends,
)
from thermograph.plans import jobs, load
from thermograph.plans.store import TrendStore
from thermograph.session import fresh_dir, materialize
from thermograph.sources import catalog, observations, tables
from thermograph.streaming import ingest


def merge_snapshots(store: TrendStore, pages: DataFrame) -> None:
    """Merge every catalogue snapshot into the store's station history, in the order they were listed.

    Snapshots from before the latest change in the history are part of it and
    are left out; the others change nothing if they are merged again.
    """
    store.ensure_tables()
    listed = pages.select(F.unix_micros("listed_at").alias("at")).distinct().collect()
    latest = store.table("station_history").agg(F.max(F.unix_micros(F.greatest("seen_from", "seen_until")))).first()[0]
    for at in sorted(row["at"] for row in listed if latest is None or row["at"] > latest):
        listed_at = F.timestamp_micros(F.lit(at))
        stations = history.listed_stations(catalog.catalog_entries(pages.where(F.col("listed_at") == listed_at)))
        store.replace_table("station_history", history.merge_snapshot(store.table("station_history"), stations, listed_at),
                            schemas.STATION_HISTORY)


def station_catalog_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every catalogue station and the time it held; kept in the store below ``root``."""
    store = TrendStore(spark, root or os.path.join(fresh_dir(spark, "store"), "history"))
    merge_snapshots(store, tables.catalog_pages(spark, data_dir))
    return store.table("station_history")


def warming_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station's yearly temperatures rise or fall since 1950, and by how much a decade."""
    return significance.warming_significance(load.yearly_rolling_means(spark, data_dir))


def _breaks(store: TrendStore) -> DataFrame:
    differences = homogeneity.differences(store.table("station_yearly_stats"), store.table("stations"))
    return homogeneity.strongest_breaks(differences)


def homogeneity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each station's temperatures most likely jumped against its neighbours."""
    return _breaks(load.loaded_store(spark, data_dir))


def homogenised_warming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's warming before and after its jump against the neighbours is removed."""
    store = load.loaded_store(spark, data_dir)
    return homogeneity.homogenised_warming(store.table("measurements"), materialize(_breaks(store), "breaks"))


def national_warming_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national warming year by year against the baseline period, every part of the map counting evenly."""
    store = load.loaded_store(spark, data_dir)
    return national.national_warming_curve(
        store.table("stations"), store.table("measurements"), store.table("station_yearly_stats"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feed's yearly means beside the yearly feed's, per station and year."""
    yearly_feed = load.refresh_load(spark, data_dir)
    return national.feed_reconciliation(
        jobs.clean_station_table(spark, data_dir), yearly_feed, jobs.measurements(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six or more days in a row that are hotter than nine tenths of the baseline days of their month."""
    readings = observations.current_readings(tables.observations(spark, data_dir)).select("station_id", "date", "tlmax")
    return spells.warm_spells(materialize(readings, "daily-maxima"))


def town_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station name that each unknown requested town most likely means."""
    names = reports.name_index(reports.distinct_stations(jobs.station_view(spark, data_dir)))
    return suggestions.town_name_suggestions(tables.town_requests(spark, data_dir), materialize(names, "names"))


def climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot days, frost days, tropical nights and the growing season, per station and year."""
    return indices.climate_indices(observations.current_readings(tables.observations(spark, data_dir)))


def suspect_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The daily readings that cannot be right, set aside in a quarantine table of the store below ``root``."""
    readings = observations.current_readings(tables.observations(spark, data_dir)).select(
        "station_id", "date", "tlmax", "tlmin", "tl_mittel")
    found = suspects.suspect_readings(materialize(readings, "current-readings"),
                                      materialize(jobs.clean_station_table(spark, data_dir), "clean-stations"))
    store = TrendStore(spark, root or os.path.join(fresh_dir(spark, "store"), "quarantine"))
    store.ensure_tables()
    store.replace_table("suspect_readings", found, schemas.SUSPECT_READINGS)
    return store.table("suspect_readings")


def gap_filled_warming(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each station's warming with missing days estimated from its neighbours; the filled series stays in the store."""
    everywhere = materialize(jobs.measurements(spark, data_dir).select(
        F.col("id").cast("int"), "date", "tl_mittel"), "daily-means")
    stations = materialize(jobs.clean_station_table(spark, data_dir).where(
        "latitude IS NOT NULL AND longitude IS NOT NULL").join(everywhere.select("id").distinct(), "id", "left_semi"), "placed-stations")
    measured = everywhere.join(stations.select("id"), "id", "left_semi")
    store = TrendStore(spark, root or os.path.join(fresh_dir(spark, "store"), "filled"))
    store.ensure_tables()
    store.replace_table("filled_readings", gaps.filled_series(measured, stations), schemas.FILLED_READINGS)
    return gaps.gap_filled_warming(store.table("filled_readings"), stations)


def joined_town_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One yearly series per town, from all stations the latest catalogue lists under its name."""
    yearly = materialize(trends.yearly_mean(ingest.streaming_measurement_ingest(spark, data_dir, restarts=0)), "yearly-means")
    listed = towns.town_stations(jobs.latest_entries(spark, data_dir))
    return towns.joined_town_series(yearly, materialize(listed, "town-stations"))
