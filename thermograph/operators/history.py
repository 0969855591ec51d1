"""The history of the station catalogue: what each station was listed as, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.sources.catalog import with_parsed_fields

#: What makes a version: a change in any of these starts a new one.
DETAILS = [name for name in schemas.STATIONS.names if name != "id"]


def listed_stations(entries: DataFrame) -> DataFrame:
    """One row per station of a catalogue snapshot, whatever its validity dates.

    Where an id is listed more than once the entry with the latest valid_to
    counts, null being earliest, and of equal ones the first in the document.
    Entries without an integer id drop out.
    """
    listed = with_parsed_fields(entries).withColumnsRenamed({"lat": "latitude", "lon": "longitude"}).where("id IS NOT NULL")
    counts = F.max_by(F.struct(*DETAILS), F.struct("valid_to", -F.col("page_no"), -F.col("pos")))
    return listed.groupBy("id").agg(counts.alias("details")).select("id", "details.*")


def merge_snapshot(history: DataFrame, listed: DataFrame, listed_at: Column) -> DataFrame:
    """The history after one more catalogue snapshot (``listed``, one row per id).

    A station listed as before keeps its open version. One that changed or
    vanished has its version closed at ``listed_at``, and one that is new,
    changed or back starts a version there. Merging a snapshot that is already
    part of the history as its last one changes nothing.
    """
    now = listed.select("id", F.struct(*DETAILS).alias("new"))
    state = history.where("seen_until IS NULL").select("id", "seen_from", F.struct(*DETAILS).alias("old"))
    both = state.join(now, "id", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    until = F.when(~same, listed_at)
    kept = both.where("old IS NOT NULL").select("id", "old.*", "seen_from", until.alias("seen_until"))
    started = both.where(F.col("new").isNotNull() & ~same).select(
        "id", "new.*", listed_at.alias("seen_from"), F.lit(None).cast("timestamp").alias("seen_until"))
    return history.where("seen_until IS NOT NULL").unionByName(kept).unionByName(started)
