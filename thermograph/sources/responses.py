"""Landed yearly-history responses: decode, validate, flatten and quarantine.

A response is *good* when it can be loaded whole: HTTP 200, a JSON body with
at least one feature, an integer station in the first feature, a valid leading
date on every timestamp, the three temperature codes (matched ignoring case,
no two codes equal ignoring case) and three data arrays as long as the
timestamps. Every other response gets exactly one reason, the first that
applies, and is quarantined instead of stopping the others.

Everything here is a column expression over the parsed JSON, so validation
and flattening run inside the JVM in one pass over the responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions import date_prefix, int_from_text

# Parameter codes a yearly response must carry, lower-cased, in table column order.
REQUIRED_CODES = ("tlmax", "tlmin", "tl_mittel")

# Failure reasons, in the order they are checked.
FAILURE_REASONS = (
    "transport",
    "http_status",
    "bad_json",
    "no_features",
    "bad_station",
    "bad_timestamp",
    "missing_parameter",
    "length_mismatch",
)


def unique_responses(classified: DataFrame) -> DataFrame:
    """Classified responses without repeats of a landed row.

    A hash stands for the body, so the shuffle carries only what a job reads
    of the parsed parts and never the bodies."""
    landed = ["fetch_id", "station_id", "requested_at", "request_query", "status", "_body_hash"]
    return classified.dropDuplicates(landed).drop("_body_hash")


def _code_array(params: Column, code: str) -> Column:
    """The data array of ``code`` in a parameter map, matching the code ignoring case."""
    matches = F.filter(F.map_entries(params), lambda e: F.lower(e["key"]) == F.lit(code))
    return F.get(matches, 0)["value"]


def _document(body: str) -> Column:
    """A body's JSON document as a variant, or null where the body is not exactly one document.

    The parser stops at the end of the first value it finds. So the body is read as the first item of an array whose
    second item is a hash of the body: text behind the document, or a bracket that ends the array early, leaves
    something else in that place. An object that names a key twice is no document.
    """
    seal = F.xxhash64(body)
    items = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), seal, F.lit("]")))
    sealed = F.try_variant_get(items, "$[1]", "bigint") == seal
    return F.when(sealed, F.try_variant_get(items, "$[0]", "variant"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Parse every distinct response and attach its decoded parts and failure reason.

    Columns: fetch_id, station_id, requested_at, request_query, status,
    decoded (status 200, JSON body, non-empty features), station (first
    feature's station as text), id (that station as an integer), timestamps,
    parameters (code as written -> data array), tlmax_data, tlmin_data,
    tl_mittel_data (arrays matched by code ignoring case) and reason (null
    for a good response).

    Only the parts named here are judged: later features and other codes may
    hold anything. A value that is no number counts as missing.
    """
    document = F.col("doc")
    parsed = responses.withColumn("doc", _document("body")).select(
        "fetch_id", "station_id", "requested_at", "request_query", "status", "body",
        document.isNotNull().alias("is_json"),
        F.size(F.try_variant_get(document, "$.features", "array<variant>")).alias("n_features"),
        F.try_variant_get(document, "$.features[0].properties.station", "string").alias("station"),
        F.try_variant_get(document, "$.timestamps", "array<string>").alias("timestamps"),
        F.transform_values(
            F.try_variant_get(document, "$.features[0].properties.parameters", "map<string,variant>"),
            lambda _, series: F.try_variant_get(series, "$.data", "array<double>")).alias("parameters"),
    )

    ts = F.col("timestamps")
    params = F.col("parameters")
    lower_codes = F.transform(F.map_keys(params), lambda k: F.lower(k))
    arrays = {code: _code_array(params, code) for code in REQUIRED_CODES}

    not_json = ~F.col("is_json")
    no_features = F.coalesce(F.col("n_features"), F.lit(0)) < 1
    bad_station = int_from_text("station").isNull()
    bad_timestamp = ts.isNull() | F.exists(ts, lambda t: date_prefix(t).isNull())
    missing_code = F.lit(False)
    for code in REQUIRED_CODES:
        missing_code = missing_code | ~F.array_contains(lower_codes, F.lit(code))
    missing_parameter = (params.isNull() | missing_code
                         | (F.size(F.array_distinct(lower_codes)) != F.size(lower_codes)))
    length_mismatch = F.lit(False)
    for arr in arrays.values():
        length_mismatch = length_mismatch | F.coalesce(F.size(arr) != F.size(ts), F.lit(True))

    reason = (
        F.when(F.col("status").isNull(), F.lit("transport"))
        .when(F.col("status") != 200, F.lit("http_status"))
        .when(not_json, F.lit("bad_json"))
        .when(no_features, F.lit("no_features"))
        .when(bad_station, F.lit("bad_station"))
        .when(bad_timestamp, F.lit("bad_timestamp"))
        .when(missing_parameter, F.lit("missing_parameter"))
        .when(length_mismatch, F.lit("length_mismatch"))
    )
    decoded = (F.col("status") == 200) & ~not_json & ~no_features
    classified = parsed.select(
        "fetch_id", "station_id", "requested_at", "request_query", "status",
        F.coalesce(decoded, F.lit(False)).alias("decoded"),
        "station",
        int_from_text("station").alias("id"),
        "timestamps",
        "parameters",
        *[arr.alias(f"{code}_data") for code, arr in arrays.items()],
        reason.alias("reason"),
        F.xxhash64("body").alias("_body_hash"),
    )
    return unique_responses(classified)


def payload_decode(classified: DataFrame) -> DataFrame:
    """Decoded payloads: fetch_id, station (text), timestamps, parameters (codes as written)."""
    return classified.filter("decoded").select("fetch_id", "station", "timestamps", "parameters")


def cast_station_id(classified: DataFrame) -> DataFrame:
    """fetch_id, station as text and the integer it denotes (null when it is not one)."""
    return classified.filter("decoded").select("fetch_id", "station", "id")


def series_unnest(decoded: DataFrame) -> DataFrame:
    """One row per parameter code and array position: fetch_id, code, pos, ts, value."""
    per_code = decoded.select(
        "fetch_id", "timestamps",
        F.explode(F.map_entries("parameters")).alias("entry"),
    )
    return per_code.select(
        "fetch_id", "timestamps",
        F.col("entry.key").alias("code"),
        F.posexplode("entry.value").alias("pos", "value"),
    ).select(
        "fetch_id", "code", "pos",
        F.get(F.col("timestamps"), F.col("pos")).alias("ts"),
        "value",
    )


def parameter_columns(classified: DataFrame) -> DataFrame:
    """One row per timestamp position with tlmax, tlmin and tl_mittel as columns.

    Codes are matched by name ignoring case, in whatever order they come;
    other codes are ignored. Only payloads whose codes are distinct ignoring
    case, include the three temperature codes and carry arrays as long as the
    timestamps take part. Nulls stay.
    """
    lower_codes = F.transform(F.map_keys("parameters"), lambda k: F.lower(k))
    usable = F.size(F.array_distinct(lower_codes)) == F.size(lower_codes)
    for code in REQUIRED_CODES:
        usable = usable & F.array_contains(lower_codes, F.lit(code)) & (
            F.size(f"{code}_data") == F.size("timestamps"))
    rows = classified.filter(F.col("decoded") & F.coalesce(usable, F.lit(False)))
    return rows.select(
        "fetch_id", "tlmax_data", "tlmin_data", "tl_mittel_data",
        F.posexplode("timestamps").alias("pos", "ts"),
    ).select(
        "fetch_id", "pos", "ts",
        *[F.get(F.col(f"{code}_data"), F.col("pos")).alias(code) for code in REQUIRED_CODES],
    )


def good_responses(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def failed_responses(classified: DataFrame) -> DataFrame:
    """Quarantine: fetch_id, station_id as requested and the first failure reason."""
    return classified.filter(F.col("reason").isNotNull()).select("fetch_id", "station_id", "reason")


def measurement_count(classified: DataFrame) -> Column:
    """Number of measurement rows a good response gives (positions with a mean temperature)."""
    return F.when(
        F.col("reason").isNull(),
        F.size(F.filter("tl_mittel_data", lambda v: v.isNotNull())),
    ).otherwise(F.lit(0))


def measurement_rows(classified: DataFrame, with_position: bool = False) -> DataFrame:
    """Measurement rows of good responses: fetch_id, id, date, tlmax, tlmin, tl_mittel.

    One row per position whose mean temperature is present; each value comes
    from the same position of its own array. ``with_position`` adds pos, the
    0-based array position, which keys a row within its response.
    """
    good = good_responses(classified)
    zipped = F.transform(
        "timestamps",
        lambda t, i: F.struct(
            i.alias("pos"),
            date_prefix(t).alias("date"),
            *[F.get(F.col(f"{code}_data"), i).alias(code) for code in REQUIRED_CODES],
        ),
    )
    return (
        good.select("fetch_id", "id", F.inline(zipped))
        .filter(F.col("tl_mittel").isNotNull())
        .select("fetch_id", *(["pos"] if with_position else []), "id", "date", *REQUIRED_CODES)
    )
