"""The load job: catalogue, pending stations, yearly histories, derived tables and the view.

One run, without refresh:

1. create the base tables if absent;
2. load the catalogue only when the stations table is empty;
3. find the stations without measurement rows (an anti-join);
4. take, for each pending station, the first good response (in
   ``requested_at`` order, ties by ``fetch_id``) that gives at least one
   measurement row, and append its rows; quarantine every failed response of
   a pending station and carry on with the others;
5. rebuild the derived tables and publish the view.

With refresh the catalogue is replaced by the given snapshot and every
station that has a good, non-empty response gets the rows of its latest one;
a station whose refetch failed keeps its rows.

Responses are the landed outcomes of the yearly-history requests (see
``thermograph.sources.fetch`` for fetching and landing them). Picking the
winning response per station is one aggregate, so the job is set-based:
rerunning it on the same input changes nothing, and a restart after a stop
neither loses nor repeats rows, because each table write is committed as a
whole and the next run recomputes what is still pending.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.operators import planning, stations
from thermograph.plans.store import TrendStore
from thermograph.session import fresh_dir, materialize
from thermograph.sources import catalog, fetch, responses, tables

log = logging.getLogger(__name__)


def _classified(landed: DataFrame) -> DataFrame:
    """Responses parsed and validated once, without their bodies, cut from their lineage.

    The job reads the result three times (failures, winners, rows); the copy
    in the shared folder keeps the JSON from being parsed again and survives
    the loss of an executor.
    """
    classified = responses.classify_responses(landed).drop("parameters")
    classified = classified.withColumn("_n_rows", responses.measurement_count(classified))
    return materialize(classified, "classified-responses")


def _winning_rows(classified: DataFrame, station_ids: DataFrame, latest: bool) -> DataFrame:
    """Measurement rows of each station's first (or latest) good response that gives rows."""
    ids = station_ids.select(F.col("id").cast("long").alias("_sid"))
    eligible = classified.filter(F.col("reason").isNull() & (F.col("_n_rows") > 0))
    eligible = eligible.join(ids, eligible["station_id"] == ids["_sid"], "left_semi")
    pick = F.max if latest else F.min
    winners = eligible.groupBy("station_id").agg(
        pick(F.struct("requested_at", "fetch_id")).alias("_w")).select(F.col("_w.fetch_id").alias("_fid"))
    chosen = classified.join(winners, classified["fetch_id"] == winners["_fid"], "left_semi")
    return responses.measurement_rows(chosen)


def run_load(store: TrendStore, catalog_entries: DataFrame, landed_responses: DataFrame,
             refresh: bool = False) -> TrendStore:
    """Run the load job once against ``store``.

    ``catalog_entries`` are the entries of the catalogue snapshot to load
    (see ``thermograph.sources.catalog``); ``landed_responses`` are the
    yearly-history responses of the run, with the columns of the landed
    ``api_responses`` table.
    """
    store.ensure_tables()
    clean = stations.clean_stations(catalog_entries)
    if refresh:
        store.replace_table("stations", clean, schemas.STATIONS)
    elif store.is_empty("stations"):
        store.append_stations(clean)
    station_table = store.table("stations")

    classified = _classified(landed_responses)
    if refresh:
        targets = station_table.select("id")
    else:
        loaded = planning.loaded_station_ids(store.table("measurements"))
        targets = planning.pending_stations(station_table, loaded)

    target_ids = targets.select(F.col("id").cast("long").alias("_sid"))
    failures = classified.filter(F.col("reason").isNotNull())
    failures = failures.join(target_ids, failures["station_id"] == target_ids["_sid"], "left_semi")
    store.log_failures(responses.failed_responses(failures))

    new_rows = _winning_rows(classified, targets, latest=refresh).drop("fetch_id")
    if refresh:
        refetched = new_rows.select(F.col("id").alias("_rid")).distinct()
        old = store.table("measurements")
        kept = old.join(refetched, old["id"] == refetched["_rid"], "left_anti")
        store.replace_table("measurements", kept.unionByName(new_rows.select(*kept.columns)),
                            schemas.MEASUREMENTS)
    else:
        store.append_measurements(new_rows)

    store.replace_derived_tables()
    store.publish_view()
    log.info("load run finished: refresh=%s", refresh)
    return store


def fetch_and_load(store: TrendStore, catalog_entries: DataFrame, transport, landing_path: str,
                   as_of: dt.date | None = None, refresh: bool = False, concurrency: int = 16) -> TrendStore:
    """A complete load run against the remote service.

    Plans one request per station to fetch (every station with refresh,
    otherwise the pending ones), fetches them ``concurrency`` at a time
    through ``transport``, appends the answers to ``landing_path`` once and
    loads them with ``run_load``. The catalogue is stored first when the
    store is empty, so that the pending stations can be found. The requests
    are settled before the load replaces any table that they come from.
    """
    store.ensure_tables()
    clean = stations.clean_stations(catalog_entries)
    if refresh:
        targets = clean.select("id")
    else:
        if store.is_empty("stations"):
            store.append_stations(clean)
        targets = planning.pending_stations(
            store.table("stations"), planning.loaded_station_ids(store.table("measurements")))
    requests = materialize(planning.request_plan(targets, as_of), "requests")
    landed = fetch.land_responses(fetch.fetch_payloads(requests, transport, concurrency), landing_path)
    run = landed.join(requests.select(F.col("station_ids").cast("long").alias("_sid")),
                      landed["station_id"] == F.col("_sid"), "left_semi")
    return run_load(store, catalog_entries, run, refresh=refresh)


# ------------------------------------------------------------ jobs over a data folder

def _load_into_fresh_store(spark: SparkSession, data_dir: str, refresh: bool) -> TrendStore:
    store = TrendStore(spark, fresh_dir(spark, "store"))
    pages = tables.catalog_pages(spark, data_dir)
    snapshot = catalog.snapshot_pages(pages, "latest" if refresh else "earliest")
    run_load(store, catalog.catalog_entries(snapshot), tables.api_responses(spark, data_dir), refresh=refresh)
    return store


def _measurement_output(store: TrendStore) -> DataFrame:
    return store.table("measurements").select("id", "date", "tlmax", "tlmin", "tl_mittel")


def loaded_store(spark: SparkSession, data_dir: str) -> TrendStore:
    """The store that an incremental load of the landed tables leaves."""
    return _load_into_fresh_store(spark, data_dir, refresh=False)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty store from the landed tables without refresh; the final measurements."""
    return _measurement_output(_load_into_fresh_store(spark, data_dir, refresh=False))


def refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with refresh from the latest catalogue; the final measurements."""
    return _measurement_output(_load_into_fresh_store(spark, data_dir, refresh=True))


def yearly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station summary the load job leaves after an incremental load."""
    return _load_into_fresh_store(spark, data_dir, refresh=False).table("station_summary")


def yearly_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly statistics with rolling means the load job leaves after an incremental load."""
    return _load_into_fresh_store(spark, data_dir, refresh=False).table("station_yearly_stats")
