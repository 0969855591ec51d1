"""Station catalogue pages: from landed JSON pages to one row per station entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.functions import date_prefix, int_from_text

ENTRY_COLUMNS = ["id", "name", "state", "lat", "lon", "altitude", "valid_from", "valid_to"]


def snapshot_pages(pages: DataFrame, which: str = "latest") -> DataFrame:
    """Pages of one catalogue snapshot: the greatest (``latest``) or smallest (``earliest``) ``listed_at``.

    The snapshot time is one global aggregate row, so joining it back is a
    broadcast of a single row; the JSON of other snapshots is never parsed.
    """
    if which not in ("latest", "earliest"):
        raise ValueError("which must be 'latest' or 'earliest'")
    pick = F.max if which == "latest" else F.min
    chosen = pages.agg(pick("listed_at").alias("_snapshot_at"))
    return pages.join(F.broadcast(chosen), pages["listed_at"] == chosen["_snapshot_at"]).drop("_snapshot_at")


def catalog_entries(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``stations`` array, in document position.

    Columns: page_id, listed_at, page_no, pos (0-based array index), then the
    entry's fields as written: id as text (a JSON number gives its digits),
    name, state, lat, lon, altitude, valid_from, valid_to. Other fields are
    ignored; missing fields are null.
    """
    parsed = pages.select(
        "page_id", "listed_at", "page_no",
        F.from_json("body", schemas.CATALOG_PAGE_BODY).alias("doc"),
    )
    exploded = parsed.select(
        "page_id", "listed_at", "page_no",
        F.posexplode("doc.stations").alias("pos", "entry"),
    )
    return exploded.select(
        "page_id", "listed_at", "page_no", "pos",
        *[F.col(f"entry.{c}").alias(c) for c in ENTRY_COLUMNS],
    )


def with_parsed_fields(entries: DataFrame) -> DataFrame:
    """Replace the text id and validity texts by an integer id and dates taken as written."""
    return (
        entries
        .withColumn("id", int_from_text("id"))
        .withColumn("valid_from", date_prefix("valid_from"))
        .withColumn("valid_to", date_prefix("valid_to"))
    )
