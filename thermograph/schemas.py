"""Explicit schemas of the landed tables, the JSON documents and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed tables

CATALOG_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("listed_at", T.TimestampType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("body", T.StringType(), False),
])

API_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("station_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("request_query", T.StringType(), False),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("tlmax", T.DoubleType(), True),
    T.StructField("tlmin", T.DoubleType(), True),
    T.StructField("tl_mittel", T.DoubleType(), True),
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
])

TOWN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("town", T.StringType(), True),
])

LANDED = {
    "catalog_pages": CATALOG_PAGES,
    "api_responses": API_RESPONSES,
    "observations": OBSERVATIONS,
    "town_requests": TOWN_REQUESTS,
}

# ------------------------------------------------------------- JSON documents

# One station entry of a catalogue page. Ids arrive as JSON numbers or digit
# strings; reading them as text keeps both (a number gives its digits).
CATALOG_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
])

CATALOG_PAGE_BODY = T.StructType([
    T.StructField("stations", T.ArrayType(CATALOG_ENTRY)),
])

# ---------------------------------------------------------------- stored tables

STATIONS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("tlmax", T.DoubleType()),
    T.StructField("tlmin", T.DoubleType()),
    T.StructField("tl_mittel", T.DoubleType()),
    T.StructField("id", T.IntegerType()),
])

LOAD_ERRORS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

STATION_YEARLY_STATS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("year", T.LongType()),
    T.StructField("tl_mittel", T.DoubleType()),
    T.StructField("rolling_avg_temp_10y", T.DoubleType()),
])

STATION_SUMMARY = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("pre1970_temp", T.DoubleType()),
    T.StructField("post2000_temp", T.DoubleType()),
    T.StructField("delta_temp", T.DoubleType()),
])

# One version of a listed station and the time it held; seen_until is null while it does.
STATION_HISTORY = T.StructType([
    *STATIONS.fields,
    T.StructField("seen_from", T.TimestampType()),
    T.StructField("seen_until", T.TimestampType()),
])

# Daily readings set aside, with the tests they failed.
SUSPECT_READINGS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("disorder", T.BooleanType()),
    T.StructField("frozen", T.BooleanType()),
    T.StructField("deviation", T.DoubleType()),
])

# Daily means of the comparison periods, with missing days estimated from the neighbours.
FILLED_READINGS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("tl_mittel", T.DoubleType()),
    T.StructField("estimated", T.BooleanType()),
])

# A station's warming as published after a load run.
PUBLISHED_WARMING = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("delta_temp", T.DoubleType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("previous_delta_temp", T.DoubleType()),
    T.StructField("change", T.DoubleType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in SQL DDL form, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
