"""Catalogue cleaning: coverage filter, first entry per name, exclusions, projection.

The step order is part of the result: the name dedupe runs after the coverage
filter and before the exclusion, so a name whose first remaining entry is an
excluded station disappears altogether.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions import date_prefix, int_from_text, year_of

# Stations dropped from every catalogue because their records have gaps.
EXCLUDED_STATION_IDS = (37,)

def parse_dates(entries: DataFrame) -> DataFrame:
    """Validity texts to dates as written; null or invalid text gives null."""
    return entries.withColumn("valid_from", date_prefix("valid_from")).withColumn(
        "valid_to", date_prefix("valid_to"))


def coverage_filter(entries: DataFrame, from_before: int = 1950, to_after: int = 2040) -> DataFrame:
    """Entries valid from before ``from_before`` until after ``to_after`` (both strict).

    Expects dates in valid_from and valid_to; a null date drops the entry.
    """
    return entries.filter(
        (year_of("valid_from") < F.lit(from_before)) & (year_of("valid_to") > F.lit(to_after)))


def dedupe_station_names(entries: DataFrame, key: str = "name",
                         order: tuple[str, ...] = ("page_no", "pos")) -> DataFrame:
    """The first entry of each name in document order; the id plays no part.

    Names compare exactly. The minimum of a struct led by the document
    position is an aggregate, so entries are combined map-side and a name
    shared by very many entries never gathers them in one task. All other
    columns ride along in the struct and come back unchanged.
    """
    rest = [c for c in entries.columns if c != key and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return entries.groupBy(key).agg(first).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])


def exclude_stations(entries: DataFrame, ids: Iterable[int] = EXCLUDED_STATION_IDS,
                     id_col: str = "id") -> DataFrame:
    """Drop entries of the given station ids; an id given as text counts by its value.

    Entries whose id is not an integer are not among the excluded ids and stay.
    """
    column = F.col(id_col)
    numeric = int_from_text(column) if dict(entries.dtypes)[id_col] == "string" else column
    return entries.filter(F.coalesce(~numeric.isin(*list(ids)), F.lit(True)))


def station_projection(entries: DataFrame) -> DataFrame:
    """The eight station columns of catalogue entries as written (see ``catalog_entries``).

    lat and lon become latitude and longitude, the text id an integer and the
    validity texts dates; page_id and pos are kept so a row can be traced back
    to its page.
    """
    keys = [c for c in ("page_id", "pos") if c in entries.columns]
    return entries.select(
        *keys,
        int_from_text("id").alias("id"),
        "name", "state",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "altitude",
        date_prefix("valid_from").alias("valid_from"),
        date_prefix("valid_to").alias("valid_to"),
    )


def clean_stations(entries: DataFrame, from_before: int = 1950, to_after: int = 2040,
                   excluded_ids: Iterable[int] = EXCLUDED_STATION_IDS) -> DataFrame:
    """Catalogue entries of one snapshot to the station table, one row per kept station.

    Steps: parse dates, coverage filter, first entry per name, cast ids,
    exclude ids, keep the eight station columns.
    """
    dated = parse_dates(entries)
    covered = coverage_filter(dated, from_before, to_after)
    first_per_name = dedupe_station_names(covered)
    with_ids = first_per_name.withColumn("id", int_from_text("id"))
    kept = exclude_stations(with_ids, excluded_ids)
    return kept.select(
        "id", "name", "state",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "altitude", "valid_from", "valid_to",
    )
