"""Reports over the station view: ranking, national mean, directory, town lookups, details.

The view has one row per station and year. Everything a page shows per
station is derived from it with one aggregate by station id (headline values
and series together), and town requests are answered by an equi-join of the
requests to that per-station result; Spark picks a broadcast of the station
side when its measured size allows, and otherwise a sort-merge join whose
skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import degree_label, delta_label, round_half_even, warming_band, warming_direction
from thermograph.operators.ranking import with_position

# Station answered for unknown towns, and the town shown when none is requested.
FALLBACK_STATION_ID = 105
DEFAULT_TOWN = "Aigen im Ennstal"

VIEW_COLUMNS = ["id", "name", "latitude", "longitude", "pre1970_temp", "post2000_temp", "delta_temp",
                "year", "tl_mittel", "rolling_avg_temp_10y"]


def station_trend_join(stations: DataFrame, summary: DataFrame, yearly: DataFrame) -> DataFrame:
    """Inner join of stations, their summary and their yearly rows on id.

    Stations without measurements and measurements without a station drop
    out. The summary and yearly rows are both keyed by station, so after the
    aggregations they are already small; the station side is a dimension.
    """
    s = stations.select("id", "name", "latitude", "longitude")
    ss = summary.select(F.col("id").alias("_sid"), "pre1970_temp", "post2000_temp", "delta_temp")
    ys = yearly.select(F.col("id").alias("_yid"), "year", "tl_mittel", "rolling_avg_temp_10y")
    return (
        s.join(ss, s["id"].cast("long") == ss["_sid"].cast("long"))
        .join(ys, s["id"].cast("long") == ys["_yid"].cast("long"))
        .select(*VIEW_COLUMNS)
    )


def station_year_view(stations: DataFrame, yearly_with_summary: DataFrame) -> DataFrame:
    """The station view from stations and yearly rows that already carry their station's summary.

    Same rows as ``station_trend_join``, with one join instead of two.
    """
    s = stations.select("id", "name", "latitude", "longitude")
    ys = yearly_with_summary.withColumnRenamed("id", "_yid")
    return s.join(ys, s["id"].cast("long") == ys["_yid"].cast("long")).select(*VIEW_COLUMNS)


def station_slice(view: DataFrame, station_id: int = FALLBACK_STATION_ID) -> DataFrame:
    """All view rows of one station."""
    return view.filter(F.col("id") == F.lit(station_id))


def distinct_station_deltas(view: DataFrame) -> DataFrame:
    """Distinct (name, delta_temp) pairs; a null delta is a value of its own."""
    return view.select("name", "delta_temp").distinct()


def national_average(deltas: DataFrame) -> DataFrame:
    """One row: mean of the non-null deltas, one per station, rounded half to even."""
    return deltas.agg(round_half_even(F.avg("delta_temp")).alias("national_average"))


def distinct_stations(view: DataFrame) -> DataFrame:
    """Distinct (id, name, latitude, longitude) of the stations with data."""
    return view.select("id", "name", "latitude", "longitude").distinct()


def name_index(stations: DataFrame) -> DataFrame:
    """name -> id lookup; a repeated name resolves to its largest id."""
    return stations.groupBy("name").agg(F.max("id").alias("id"))


def station_headline(view: DataFrame) -> DataFrame:
    """The three summary values per station; they repeat on every view row of the station."""
    return view.groupBy("id").agg(
        F.max("pre1970_temp").alias("pre1970_temp"),
        F.max("post2000_temp").alias("post2000_temp"),
        F.max("delta_temp").alias("delta_temp"),
    )


def _series_columns(sorted_pairs: str) -> list:
    return [
        F.transform(sorted_pairs, lambda p: p["year"]).alias("labels"),
        F.transform(sorted_pairs, lambda p: p["rolling_avg_temp_10y"]).alias("smoothed_data"),
    ]


def _sorted_pairs():
    # One list of structs keeps years and values aligned even where a value is null.
    return F.sort_array(F.collect_list(F.struct("year", "rolling_avg_temp_10y"))).alias("_pairs")


def station_series(view: DataFrame) -> DataFrame:
    """id, labels (years ascending) and smoothed_data (rolling means of the same years).

    A station's list holds one element per calendar year, so it is bounded
    whatever the number of measurements.
    """
    return view.groupBy("id").agg(_sorted_pairs()).select("id", *_series_columns("_pairs"))


def station_details(view: DataFrame) -> DataFrame:
    """Headline values and series per station in a single aggregate."""
    return view.groupBy("id").agg(
        F.max("pre1970_temp").alias("pre1970_temp"),
        F.max("post2000_temp").alias("post2000_temp"),
        F.max("delta_temp").alias("delta_temp"),
        _sorted_pairs(),
    ).select("id", "pre1970_temp", "post2000_temp", "delta_temp", *_series_columns("_pairs"))


def resolve_town(requests: DataFrame, names: DataFrame, fallback_id: int = FALLBACK_STATION_ID,
                 default_town: str = DEFAULT_TOWN) -> DataFrame:
    """request_id, town and the id of the station with exactly that name, else the fallback.

    An omitted town means the default town. Matching is exact: case, spaces
    and Unicode form all count.
    """
    req = requests.select("request_id", F.coalesce(F.col("town"), F.lit(default_town)).alias("town"))
    idx = names.select(F.col("name").alias("_name"), F.col("id").alias("_id"))
    return req.join(idx, req["town"] == idx["_name"], "left").select(
        "request_id", "town", F.coalesce(F.col("_id"), F.lit(fallback_id)).cast("int").alias("id"))


def station_detail(resolved: DataFrame, details: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """One answer per request: the resolved station's period means, warming and series.

    ``legacy_labels`` reproduces the older answer in which the two period
    means were exchanged. A station without view rows gives null values.
    """
    d = details.select(F.col("id").alias("_did"), "pre1970_temp", "post2000_temp", "delta_temp",
                       "labels", "smoothed_data")
    joined = resolved.join(d, resolved["id"] == d["_did"], "left")
    pre, post = ("post2000_temp", "pre1970_temp") if legacy_labels else ("pre1970_temp", "post2000_temp")
    return joined.select(
        "request_id", "town", "id",
        F.col(pre).alias("pre_industrial"),
        F.col(post).alias("modern_avg"),
        F.col("delta_temp").alias("delta"),
        "labels", "smoothed_data",
    )


_ANSWER_COLUMNS = ("pre1970_temp", "post2000_temp", "delta_temp", "labels", "smoothed_data")


def answer_requests(requests: DataFrame, names: DataFrame, details: DataFrame,
                    fallback_id: int = FALLBACK_STATION_ID, default_town: str = DEFAULT_TOWN,
                    legacy_labels: bool = False) -> DataFrame:
    """Answer town requests with one join of the requests.

    Same result as ``resolve_town`` followed by ``station_detail``. The name
    index is joined to the per-station details first (both are per station),
    so each request is shuffled once, on its town. Requests without a match
    take the fallback station's answer from a broadcast of the details of that
    one station: the details hold one row per id, so it is at most one row.
    """
    req = requests.select("request_id", F.coalesce(F.col("town"), F.lit(default_town)).alias("town"))
    d = details.select(F.col("id").alias("_did"), *_ANSWER_COLUMNS)
    idx = names.select(F.col("name").alias("_name"), F.col("id").alias("_id"))
    by_name = idx.join(d, idx["_id"] == d["_did"], "left").drop("_did")
    fallback = details.filter(F.col("id") == F.lit(fallback_id)).select(
        F.col("id").alias("_fid"), *[F.col(c).alias(f"_fb_{c}") for c in _ANSWER_COLUMNS])

    matched = req.join(by_name, req["town"] == by_name["_name"], "left")
    resolved_id = F.coalesce(F.col("_id"), F.lit(fallback_id)).cast("int")
    # Only unmatched requests carry the fallback key, so only they meet the fallback row.
    keyed = matched.withColumn("_fb_key", F.when(F.col("_id").isNull(), F.lit(fallback_id)))
    joined = keyed.join(F.broadcast(fallback), keyed["_fb_key"] == fallback["_fid"], "left")

    def pick(c: str):
        return F.when(F.col("_id").isNotNull(), F.col(c)).otherwise(F.col(f"_fb_{c}"))

    pre, post = ("post2000_temp", "pre1970_temp") if legacy_labels else ("pre1970_temp", "post2000_temp")
    return joined.select(
        "request_id", "town", resolved_id.alias("id"),
        pick(pre).alias("pre_industrial"),
        pick(post).alias("modern_avg"),
        pick("delta_temp").alias("delta"),
        pick("labels").alias("labels"),
        pick("smoothed_data").alias("smoothed_data"),
    )


def trend_chart_series(detail: DataFrame) -> DataFrame:
    """Three aligned series per request and year: rolling_mean, baseline_mean, recent_mean."""
    points = detail.filter(F.col("labels").isNotNull()).select(
        "request_id", "pre_industrial", "modern_avg",
        F.inline(F.arrays_zip(F.col("labels").alias("year"), F.col("smoothed_data").alias("rolling"))),
    )
    return points.select(
        "request_id", "year",
        F.inline(F.array(
            F.struct(F.lit("rolling_mean").alias("series"), F.col("rolling").alias("value")),
            F.struct(F.lit("baseline_mean").alias("series"), F.col("pre_industrial").alias("value")),
            F.struct(F.lit("recent_mean").alias("series"), F.col("modern_avg").alias("value")),
        )),
    ).select("request_id", "series", "year", "value")


def warming_ranking(deltas: DataFrame) -> DataFrame:
    """position 1..n by delta descending, missing deltas last, ties by name in code-point order."""
    ranked = with_position(deltas, [F.col("delta_temp").desc_nulls_last(), F.col("name").asc_nulls_last()])
    return ranked.select("position", "name", "delta_temp")


def town_directory(stations: DataFrame) -> DataFrame:
    """position 1..n by name in code-point order, with lat and lon for the map."""
    ranked = with_position(stations, [F.col("name").asc_nulls_last(), F.col("id").asc_nulls_last()])
    return ranked.select("position", "name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def with_warming_band(ranking: DataFrame) -> DataFrame:
    return ranking.select("name", "delta_temp", warming_band("delta_temp").alias("band"))


def with_warming_direction(headline: DataFrame) -> DataFrame:
    return headline.select("id", "delta_temp", warming_direction("delta_temp").alias("direction"))


def temperature_labels(ranking: DataFrame) -> DataFrame:
    return ranking.select(
        "name",
        degree_label("delta_temp").alias("value_label"),
        delta_label("delta_temp").alias("delta_label"),
    )


def warming_list_view(ranking: DataFrame) -> DataFrame:
    """The ranked list as shown: position, name, delta, colour band and degree label."""
    return ranking.select(
        "position", "name", "delta_temp",
        warming_band("delta_temp").alias("band"),
        degree_label("delta_temp").alias("value_label"),
    )


_JSON_OPTIONS = {"ignoreNullFields": "false"}


def ranking_json(ranking: DataFrame) -> DataFrame:
    """position and a JSON record {name, delta_temp}; a missing delta is written as null."""
    return ranking.select(
        "position", F.to_json(F.struct("name", "delta_temp"), _JSON_OPTIONS).alias("json"))


def detail_json(detail: DataFrame) -> DataFrame:
    """request_id and the detail answer as a JSON document with nulls written out."""
    doc = F.struct("town", "pre_industrial", "modern_avg", "delta", "labels", "smoothed_data")
    return detail.select("request_id", F.to_json(doc, _JSON_OPTIONS).alias("json"))


def overview_report(directory: DataFrame, ranking: DataFrame, average: DataFrame,
                    town: str = DEFAULT_TOWN) -> DataFrame:
    """One record: the town, the directory, the ranking and the national mean.

    The record holds one list element per station, which the page needs as a
    whole. The three inputs are stacked and folded by one global aggregate
    (partial lists are built map-side), so no join is needed.
    """
    parts = (
        directory.select(F.struct("position", "name", "lat", "lon").alias("_t"))
        .unionByName(ranking.select(F.struct("position", "name", "delta_temp").alias("_r")),
                     allowMissingColumns=True)
        .unionByName(average.select(F.col("national_average").alias("_avg")), allowMissingColumns=True)
    )
    folded = parts.agg(
        F.sort_array(F.collect_list("_t")).alias("_t"),
        F.sort_array(F.collect_list("_r")).alias("_r"),
        F.max("_avg").alias("national_average"),
    )
    return folded.select(
        F.lit(town).alias("town"),
        F.transform("_t", lambda t: F.struct(t["name"].alias("name"), t["lat"].alias("lat"),
                                             t["lon"].alias("lon"))).alias("towns"),
        F.transform("_r", lambda r: F.struct(r["name"].alias("name"),
                                             r["delta_temp"].alias("delta_temp"))).alias("scroll_list"),
        "national_average",
    )
