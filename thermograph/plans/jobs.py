"""Jobs over a folder of landed tables: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the
landed Parquet tables it needs from ``data_dir`` with explicit schemas and
returns a DataFrame. Jobs that keep state write it under the session's shared
folder: the stations table behind its key check (``clean_stations``), the
quarantine of failed responses (``clean_measurements``), the keyed
current-readings table (``daily_current_readings``), and checkpoints of
small intermediate results that a job reads more than once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions import round_half_away, round_half_even, year_of
from thermograph.operators import planning, quality, reports, stations, trends
from thermograph.plans.store import TrendStore
from thermograph.session import fresh_dir, materialize, path_bytes
from thermograph.sources import catalog, observations, responses, tables
from thermograph.streaming import daily

# Run date of the request plans when none is given.
DEFAULT_AS_OF = dt.date(2026, 6, 20)


# ------------------------------------------------------------------ building blocks

def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station entries of the latest catalogue snapshot."""
    return catalog.catalog_entries(catalog.snapshot_pages(tables.catalog_pages(spark, data_dir), "latest"))


def clean_station_table(spark: SparkSession, data_dir: str, snapshot: str = "latest") -> DataFrame:
    """The clean stations of one catalogue snapshot (``latest`` or ``earliest``), not yet stored."""
    entries = catalog.catalog_entries(catalog.snapshot_pages(tables.catalog_pages(spark, data_dir), snapshot))
    return stations.clean_stations(entries)


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily readings with a mean temperature, keyed by id (the station)."""
    return observations.daily_measurements(tables.observations(spark, data_dir)).withColumnRenamed(
        "station_id", "id")


def classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed response, parsed, with its decoded parts and failure reason."""
    return responses.classify_responses(tables.api_responses(spark, data_dir))


def station_view(spark: SparkSession, data_dir: str, station_ids: list[int] | None = None) -> DataFrame:
    """The per-station-year view: clean stations ⋈ summary ⋈ yearly statistics.

    With ``station_ids`` only those stations' measurements are read: every
    view column of a station depends on its own measurements alone, so the
    filter goes straight into the Parquet scan of the daily feed.
    """
    daily = measurements(spark, data_dir)
    if station_ids is not None:
        daily = daily.filter(F.col("id").isin(*station_ids))
    combined = trends.yearly_with_summary(daily)
    return reports.station_year_view(clean_station_table(spark, data_dir), combined)


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station view computed once and written to the shared folder, for jobs that read it more than once.

    It has one row per station and year, so it is small next to the daily
    measurements it is computed from.
    """
    return materialize(station_view(spark, data_dir), "station-view")


def warming_ranking_of(view: DataFrame) -> DataFrame:
    """The warming ranking of a station view."""
    return reports.warming_ranking(reports.distinct_station_deltas(view))


def detail_answers(spark: SparkSession, data_dir: str, legacy_labels: bool = False) -> DataFrame:
    """Answers to every landed town request against the station view."""
    view = materialized_view(spark, data_dir)
    names = reports.name_index(reports.distinct_stations(view))
    return reports.answer_requests(tables.town_requests(spark, data_dir), names, reports.station_details(view),
                                   legacy_labels=legacy_labels)


# ------------------------------------------------------------- daily measurements

def daily_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into a current-readings table keyed by station and day; read it back.

    The merge is the same idempotent upsert the daily stream runs per
    micro-batch, here over all landed deliveries at once.
    """
    table_path = os.path.join(fresh_dir(spark, "current-readings"), "current_readings")
    buckets = daily.buckets_for(path_bytes(spark, tables.table_path(data_dir, "observations")))
    daily.upsert_deliveries(spark, table_path, tables.observations(spark, data_dir), batch_id=0, buckets=buckets)
    return daily.read_current_readings(spark, table_path)


def drop_missing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed rows that carry a mean temperature; rows missing only the maximum or minimum stay."""
    return observations.drop_missing_mean(tables.observations(spark, data_dir))


def loaded_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that already have a current daily measurement, catalogued or not."""
    return planning.loaded_station_ids(measurements(spark, data_dir))


def approx_loaded_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate (1% relative error) of the stations with current measurements.

    Unlike an exact distinct count it needs no shuffle by station: each task
    keeps a fixed-size sketch and the sketches merge in one final step.
    """
    return measurements(spark, data_dir).agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("loaded_stations"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current daily measurement with its calendar year as a 64-bit integer."""
    return measurements(spark, data_dir).select(
        F.col("id").alias("station_id"), "date", year_of("date").alias("year"))


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean temperature per station and calendar year of the current daily measurements."""
    return trends.yearly_mean(measurements(spark, data_dir))


def baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean per station over the baseline period (after 1950-01-01, before 1970-01-01)."""
    return trends.baseline_mean(measurements(spark, data_dir))


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean per station since 2000-01-01."""
    return trends.recent_mean(measurements(spark, data_dir))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline mean, recent mean and the warming between the rounded means, per station."""
    return trends.station_summary(measurements(spark, data_dir))


def rolling_mean_10y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means with the rounded mean of each station's last ten yearly rows."""
    return trends.rolling_mean(trends.yearly_mean(measurements(spark, data_dir)))


def round_two_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means rounded to two places both ways: halves away from zero and halves to even."""
    return trends.yearly_mean(measurements(spark, data_dir)).select(
        "id", "year", "tl_mittel",
        round_half_away("tl_mittel").alias("half_away"),
        round_half_even("tl_mittel").alias("half_even"),
    )


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and day count per station, year and month, for seasonal charts."""
    return quality.monthly_mean(measurements(spark, data_dir))


def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: delivered rows, NaN means, days, days without a mean, re-delivered days."""
    return quality.station_data_quality(tables.observations(spark, data_dir))


def seasonal_warming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline mean, recent mean and warming per station and meteorological season."""
    return quality.seasonal_warming(measurements(spark, data_dir))


def delivery_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: days delivered, new, revised and won, and the mean revision of the mean."""
    return quality.delivery_revision_report(tables.observations(spark, data_dir))


# ---------------------------------------------------------------------- catalogue

def station_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every landed catalogue page, with its page and position, fields as written."""
    return catalog.catalog_entries(tables.catalog_pages(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validity dates of every catalogue entry, taken as written in the first ten characters."""
    return stations.parse_dates(station_catalog_scan(spark, data_dir)).select(
        "page_id", "pos", "valid_from", "valid_to")


def coverage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-snapshot entries valid from before 1950 until after 2040."""
    entries = stations.parse_dates(latest_entries(spark, data_dir))
    return stations.coverage_filter(entries).select("page_id", "pos", "id", "name", "valid_from", "valid_to")


def dedupe_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first covered entry of each exact name in document order."""
    covered = stations.coverage_filter(stations.parse_dates(latest_entries(spark, data_dir)))
    first = stations.dedupe_station_names(covered.select("page_no", "pos", "page_id", "id", "name"))
    return first.select("name", "page_id", "pos", "id")


def exclude_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-snapshot entries without the stations known to have gaps (id 37)."""
    kept = stations.exclude_stations(latest_entries(spark, data_dir))
    return stations.station_projection(kept).select("page_id", "pos", "id", "name")


def station_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-snapshot entries reduced to the eight station columns."""
    return stations.station_projection(latest_entries(spark, data_dir))


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean stations of the latest snapshot to a stations table, refusing bad keys; read it back."""
    store = TrendStore(spark, fresh_dir(spark, "store"))
    store.ensure_tables()
    store.append_stations(clean_station_table(spark, data_dir))
    return store.table("stations")


def station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean stations; zero means the catalogue must be loaded."""
    return clean_station_table(spark, data_dir).agg(F.count(F.lit(1)).alias("station_count"))


# ---------------------------------------------------------------------- responses

def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, timestamps and parameter map of each decodable landed response."""
    return responses.payload_decode(classified_responses(spark, data_dir))


def cast_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station of each decoded response as text and as an integer (null when not one)."""
    return responses.cast_station_id(classified_responses(spark, data_dir))


def series_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parameter code and array position of each decoded response."""
    return responses.series_unnest(responses.payload_decode(classified_responses(spark, data_dir)))


def parameter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three temperature arrays of each usable response as columns, one row per timestamp."""
    return responses.parameter_columns(classified_responses(spark, data_dir))


def failed_station_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response that cannot be loaded, with the first reason it fails."""
    return responses.failed_responses(classified_responses(spark, data_dir))


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows of the good responses; each failed response is quarantined with its reason.

    The responses are parsed once (and written to the shared folder), the quarantine rows are
    written to the shared folder, and the good rows come from the same copy.
    """
    classified = materialize(classified_responses(spark, data_dir).drop("parameters"), "classified-responses")
    responses.failed_responses(classified).write.parquet(fresh_dir(spark, "quarantine"))
    return responses.measurement_rows(classified)


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: requests, stations asked, good and failed responses, rows obtained."""
    return planning.load_run_report(classified_responses(spark, data_dir))


def lookback_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested date range of each load run, 91,250 days back from its date."""
    return planning.lookback_range(tables.api_responses(spark, data_dir))


# ----------------------------------------------------------------------- planning

def request_plan(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One yearly-history request per clean station."""
    return planning.request_plan(clean_station_table(spark, data_dir), as_of)


def pending_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stations that have no current measurement yet."""
    loaded = planning.loaded_station_ids(measurements(spark, data_dir))
    return planning.pending_stations(clean_station_table(spark, data_dir), loaded)


def pending_request_plan(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One yearly-history request per pending station."""
    return planning.request_plan(pending_stations(spark, data_dir), as_of)


# ------------------------------------------------------------------- view reports

def station_trend_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-station-year view of clean stations, their summary and their yearly statistics."""
    return station_view(spark, data_dir)


def distinct_station_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, warming) pairs of the view."""
    return reports.distinct_station_deltas(station_view(spark, data_dir))


def national_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean warming over the stations with data, rounded half to even."""
    return reports.national_average(reports.distinct_station_deltas(station_view(spark, data_dir)))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and position of the stations with data."""
    return reports.distinct_stations(station_view(spark, data_dir))


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station name to id lookup (largest id per name)."""
    return reports.name_index(reports.distinct_stations(station_view(spark, data_dir)))


def station_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's baseline mean, recent mean and warming."""
    return reports.station_headline(station_view(spark, data_dir))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's years and rolling means as two aligned lists."""
    return reports.station_series(station_view(spark, data_dir))


def station_slice(spark: SparkSession, data_dir: str, station_id: int = reports.FALLBACK_STATION_ID) -> DataFrame:
    """All view rows of one station; only that station's measurements are read."""
    return reports.station_slice(station_view(spark, data_dir, [station_id]), station_id)


def resolve_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town request resolved to a station id by exact name, else the fallback station."""
    names = reports.name_index(reports.distinct_stations(station_view(spark, data_dir)))
    return reports.resolve_town(tables.town_requests(spark, data_dir), names)


def station_detail(spark: SparkSession, data_dir: str, legacy_labels: bool = False) -> DataFrame:
    """Each town request answered with period means, warming and the smoothed series."""
    return detail_answers(spark, data_dir, legacy_labels)


def trend_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail answer as three aligned chart series per year."""
    return reports.trend_chart_series(detail_answers(spark, data_dir))


def detail_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail answer as a JSON document with nulls written out."""
    return reports.detail_json(detail_answers(spark, data_dir))


def warming_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by warming, largest first, missing last."""
    return warming_ranking_of(station_view(spark, data_dir))


def town_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names with coordinates in code-point order of name."""
    return reports.town_directory(reports.distinct_stations(station_view(spark, data_dir)))


def warming_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's colour band: low below one degree, otherwise high."""
    return reports.with_warming_band(distinct_station_deltas(spark, data_dir))


def warming_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's direction: warming above zero, otherwise not warming."""
    return reports.with_warming_direction(reports.station_headline(station_view(spark, data_dir)))


def temperature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree labels of each station's warming."""
    return reports.temperature_labels(distinct_station_deltas(spark, data_dir))


def warming_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked list as shown: position, name, warming, band and label."""
    return reports.warming_list_view(warming_ranking(spark, data_dir))


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as JSON records with missing warming written as null."""
    return reports.ranking_json(warming_ranking(spark, data_dir))


def overview_report(spark: SparkSession, data_dir: str, town: str = reports.DEFAULT_TOWN) -> DataFrame:
    """One record with the directory, the ranking and the national average."""
    view = materialized_view(spark, data_dir)
    deltas = reports.distinct_station_deltas(view)
    return reports.overview_report(
        reports.town_directory(reports.distinct_stations(view)),
        reports.warming_ranking(deltas),
        reports.national_average(deltas),
        town,
    )
