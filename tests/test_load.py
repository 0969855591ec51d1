"""Load job scenarios: first load, rerun, retry after a failure, refresh and key checks."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import LISTED, catalog_pages, payload, responses, station, ts
from pyspark.sql import functions as F
from thermograph import schemas
from thermograph.operators import planning
from thermograph.plans.load import run_load
from thermograph.plans.store import KeyViolation, TrendStore
from thermograph.sources import catalog

T0 = dt.datetime(2025, 1, 15, 6, 0)
T1 = dt.datetime(2025, 9, 2, 6, 0)


def entries(spark):
    # Made-up catalogue with three loadable stations.
    pages = catalog_pages(spark, [(1, LISTED, 0, [
        station(1, "One", ts(1900), ts(2100)), station(2, "Two", ts(1900), ts(2100)),
        station(3, "Three", ts(1900), ts(2100))])])
    return catalog.catalog_entries(pages)


def body(sid, years, base):
    stamps = [ts(y) for y in years]
    return payload(sid, stamps, {"TLMAX": [base + 10] * len(years), "TLMIN": [base - 10] * len(years),
                                 "TL_MITTEL": [base + i / 10 for i in range(len(years))]})


def rows_of(store):
    return sorted((r["id"], r["date"], r["tl_mittel"]) for r in store.table("measurements").collect())


def test_first_load_then_rerun(spark, scratch_dir):
    store = TrendStore(spark, scratch_dir)
    landed = responses(spark, [(10, 1, T0, 200, body(1, [1960, 2001], 8.0)),
                               (11, 2, T0, 200, body(2, [1960, 2001], 9.0)),
                               (12, 3, T0, 503, "busy")])
    run_load(store, entries(spark), landed)
    first = rows_of(store)
    assert {r[0] for r in first} == {1, 2}
    pending = planning.pending_stations(store.table("stations"),
                                        planning.loaded_station_ids(store.table("measurements")))
    assert [r["id"] for r in pending.collect()] == [3]
    assert {r["station_id"]: r["reason"] for r in store.table("load_errors").collect()} == {3: "http_status"}

    run_load(store, entries(spark), landed)
    assert rows_of(store) == first
    assert store.table("load_errors").count() == 1
    assert store.table("stations").count() == 3
    assert store.view().select("id").distinct().count() == 2


def test_failed_station_recovers_and_loaded_ones_stay(spark, scratch_dir):
    store = TrendStore(spark, scratch_dir)
    run_load(store, entries(spark), responses(spark, [(10, 1, T0, 200, body(1, [1960], 8.0)),
                                                      (12, 3, T0, None, None)]))
    later = responses(spark, [(20, 1, T1, 200, body(1, [1960, 2024], 9.0)),
                              (21, 3, T1, 200, body(3, [1960, 2001], 7.0))])
    run_load(store, entries(spark), later)
    got = rows_of(store)
    assert [r for r in got if r[0] == 1] == [(1, dt.date(1960, 1, 1), 8.0)]
    assert [r[1].year for r in got if r[0] == 3] == [1960, 2001]


def test_refresh_replaces_refetched_stations_only(spark, scratch_dir):
    store = TrendStore(spark, scratch_dir)
    run_load(store, entries(spark), responses(spark, [(10, 1, T0, 200, body(1, [1960], 8.0)),
                                                      (11, 2, T0, 200, body(2, [1960], 9.0))]))
    refetch = responses(spark, [(20, 1, T1, 200, body(1, [1960, 2024], 8.5)),
                                (21, 2, T1, 500, "boom")])
    run_load(store, entries(spark), refetch, refresh=True)
    got = rows_of(store)
    assert [r for r in got if r[0] == 1] == [(1, dt.date(1960, 1, 1), 8.5), (1, dt.date(2024, 1, 1), 8.6)]
    assert [r for r in got if r[0] == 2] == [(2, dt.date(1960, 1, 1), 9.0)]


@pytest.mark.parametrize("ids", [[1, 1], [None], [5]])
def test_append_stations_refuses_bad_keys(spark, scratch_dir, ids):
    store = TrendStore(spark, scratch_dir)
    store.ensure_tables()
    first = spark.createDataFrame([(5, "Five")], "id int, name string")
    store.append_stations(first.selectExpr("id", "name", "null as state", "null as latitude",
                                           "null as longitude", "null as altitude", "null as valid_from",
                                           "null as valid_to"))
    bad = spark.createDataFrame([(i, f"n{k}") for k, i in enumerate(ids)], "id int, name string")
    with pytest.raises(KeyViolation):
        store.append_stations(bad.selectExpr("id", "name", "null as state", "null as latitude",
                                             "null as longitude", "null as altitude", "null as valid_from",
                                             "null as valid_to"))
    assert [r["id"] for r in store.table("stations").collect()] == [5]


def test_stores_with_equal_folder_names_share_nothing_and_are_found_again(spark, scratch_dir):
    stores = [TrendStore(spark, f"{scratch_dir}/{parent}/main") for parent in "xy"]
    for store in stores:
        store.ensure_tables()
    rows = spark.createDataFrame([(1, dt.date(1960, 1, 1), 8.0)], "id int, date date, tl_mittel double").selectExpr(
        "id", "date", "tl_mittel", "null as tlmax", "null as tlmin")
    stores[0].replace_table("measurements", rows, schemas.MEASUREMENTS)
    assert [store.table("measurements").count() for store in stores] == [1, 0]
    # A table can be replaced by rows computed from itself.
    stores[0].replace_table("measurements", stores[0].table("measurements").union(stores[0].table("measurements")),
                            schemas.MEASUREMENTS)
    spark.sql(f"DROP DATABASE `{stores[0].database}` CASCADE")
    reopened = TrendStore(spark, f"{scratch_dir}/x/main")
    reopened.ensure_tables()
    assert reopened.table("measurements").count() == 2


def test_view_follows_rebuilds(spark, scratch_dir):
    store = TrendStore(spark, scratch_dir)
    run_load(store, entries(spark), responses(spark, [(10, 1, T0, 200, body(1, [1960, 2001], 8.0))]))
    assert store.view().count() == 2
    run_load(store, entries(spark), responses(spark, [(11, 2, T1, 200, body(2, [1960, 1961, 2001], 8.0))]))
    assert store.view().count() == 5


def test_fetch_and_load_asks_only_for_pending_stations(spark, scratch_dir):
    import os

    from thermograph.plans.load import fetch_and_load

    asked = []

    def transport(params):
        # A stand-in for the remote service: station 2 fails once, made-up values otherwise.
        sid = int(params["station_ids"])
        asked.append(sid)
        if sid == 2:
            return 503, "busy"
        return 200, body(sid, [1960, 2001], 8.0)

    store = TrendStore(spark, os.path.join(scratch_dir, "store"))
    fetch_and_load(store, entries(spark), transport, os.path.join(scratch_dir, "landed-1"),
                   as_of=dt.date(2026, 6, 20), concurrency=2)
    assert {r[0] for r in rows_of(store)} == {1, 3}
    landed = spark.read.parquet(os.path.join(scratch_dir, "landed-1"))
    assert sorted(r["station_id"] for r in landed.collect()) == [1, 2, 3]
    assert landed.first()["request_query"].endswith(f"&station_ids={landed.first()['station_id']}")

    fetch_and_load(store, entries(spark), transport, os.path.join(scratch_dir, "landed-2"),
                   as_of=dt.date(2026, 6, 21), concurrency=2)
    second = spark.read.parquet(os.path.join(scratch_dir, "landed-2"))
    assert [r["station_id"] for r in second.collect()] == [2]

    # A refresh asks for every station again, also on a filled store; stations whose answer fails keep their rows.
    before = {r["id"]: r["n"] for r in store.table("measurements").groupBy("id").agg(F.count("*").alias("n")).collect()}
    fetch_and_load(store, entries(spark), lambda params: (503, "down"), os.path.join(scratch_dir, "landed-3"),
                   refresh=True)
    after = {r["id"]: r["n"] for r in store.table("measurements").groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert after == before and before
    fetch_and_load(store, entries(spark), transport, os.path.join(scratch_dir, "landed-4"), refresh=True)
    assert store.table("measurements").count() > 0
