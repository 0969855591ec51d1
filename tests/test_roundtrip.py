"""Exact round trips: rows packed into landed JSON documents decode back to the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import compare_rows
from thermograph.operators import stations
from thermograph.plans import jobs, store_jobs
from thermograph.sources import catalog, responses


def test_measurement_rows_survive_a_json_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.clean_measurements(spark, data_dir)
    # Pack each response's rows into a fresh payload, arrays built from one sorted list of structs.
    packed = rows.groupBy("fetch_id", "id").agg(
        F.sort_array(F.collect_list(F.struct("date", "tlmax", "tlmin", "tl_mittel"))).alias("r"))
    body = F.to_json(F.struct(
        F.transform("r", lambda x: F.concat(F.date_format(x["date"], "yyyy-MM-dd"),
                                            F.lit("T00:00+00:00"))).alias("timestamps"),
        F.array(F.struct(F.struct(
            F.col("id").cast("string").alias("station"),
            F.create_map(
                F.lit("TL_MITTEL"), F.struct(F.transform("r", lambda x: x["tl_mittel"]).alias("data")),
                F.lit("TLMAX"), F.struct(F.transform("r", lambda x: x["tlmax"]).alias("data")),
                F.lit("TLMIN"), F.struct(F.transform("r", lambda x: x["tlmin"]).alias("data")),
            ).alias("parameters"),
        ).alias("properties"))).alias("features"),
    ), {"ignoreNullFields": "false"})
    landed = packed.select(
        "fetch_id", F.col("id").cast("long").alias("station_id"), F.current_timestamp().alias("requested_at"),
        F.lit("q").alias("request_query"), F.lit(200).alias("status"), body.alias("body"))
    decoded = responses.measurement_rows(responses.classify_responses(landed))
    assert rows.count() > 0
    assert not compare_rows(decoded.collect(), rows.collect(), slack=0.0)


def test_clean_stations_survive_a_catalogue_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    clean = jobs.clean_station_table(spark, data_dir)
    entry = F.struct(
        F.col("id").cast("string").alias("id"), "name", "state",
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "altitude",
        F.concat(F.date_format("valid_from", "yyyy-MM-dd"), F.lit("T00:00+00:00")).alias("valid_from"),
        F.concat(F.date_format("valid_to", "yyyy-MM-dd"), F.lit("T00:00+00:00")).alias("valid_to"),
    )
    page = clean.agg(F.sort_array(F.collect_list(F.struct("name", entry.alias("e")))).alias("s")).select(
        F.lit(1).cast("long").alias("page_id"), F.current_timestamp().alias("listed_at"),
        F.lit(0).alias("page_no"),
        F.to_json(F.struct(F.transform("s", lambda x: x["e"]).alias("stations")),
                  {"ignoreNullFields": "false"}).alias("body"))
    again = stations.clean_stations(catalog.catalog_entries(page))
    assert not compare_rows(again.collect(), clean.collect(), slack=0.0)


def test_cached_view_scan_equals_a_direct_aggregate(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    cached = store_jobs.cached_view_scan(spark, data_dir)
    view = jobs.station_view(spark, data_dir)
    direct = view.groupBy("id", "name").agg(F.count(F.lit(1)).alias("years"), F.max("delta_temp").alias("delta_temp"))
    assert not compare_rows(cached.collect(), direct.collect(), slack=0.0)
