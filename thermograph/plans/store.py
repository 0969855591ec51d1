"""The station-trend store: typed Parquet tables under one root folder and a SQL view over them.

Tables: ``stations`` and ``measurements`` (the base tables the load job
appends to), ``station_yearly_stats`` and ``station_summary`` (derived,
replaced on every run, stored sorted by station so that a station's rows sit
in few row groups) and the ``station_frontend_data`` view, defined in SQL over
the table names so that it always reads the current tables.

There is no transaction log, so the store keeps two rules itself: a key
check runs before any station is appended, and a table is never overwritten.
Its replacement is written to a folder of its own, and then one small file
makes that folder the table. Readers and a job that stops halfway find the old
table or the new one, never a part.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.operators import reports, trends
from thermograph.session import folder_names, remove_own_dir, write_text

log = logging.getLogger(__name__)

VIEW_NAME = "station_frontend_data"
ERRORS_TABLE = "load_errors"

BASE_TABLES = {"stations": schemas.STATIONS, "measurements": schemas.MEASUREMENTS,
               ERRORS_TABLE: schemas.LOAD_ERRORS, "station_history": schemas.STATION_HISTORY}
DERIVED_TABLES = {"station_yearly_stats": schemas.STATION_YEARLY_STATS, "station_summary": schemas.STATION_SUMMARY,
                  "suspect_readings": schemas.SUSPECT_READINGS, "filled_readings": schemas.FILLED_READINGS}


class KeyViolation(ValueError):
    """An append would store a null, repeated or existing station id."""


def database_for(root: str) -> str:
    """A database name of its own for each store folder."""
    return f"thermograph_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def refuse_bad_ids(stations: DataFrame, stored: DataFrame | None = None) -> None:
    """Raise if a station id is null, repeated, or already among the ``stored`` stations.

    The check is one aggregate over the new ids, joined to the stored ids, so
    it runs on the cluster and only its verdict reaches the Spark driver.
    """
    ids = stations.groupBy("id").agg(F.count(F.lit(1)).alias("n")).withColumn("is_stored", F.lit(False))
    if stored is not None:
        known = stored.select(F.col("id").alias("stored_id")).distinct()
        ids = ids.join(known, F.col("id") == F.col("stored_id"), "left").withColumn(
            "is_stored", F.col("stored_id").isNotNull())
    bad = ids.filter(F.col("id").isNull() | (F.col("n") > 1) | F.col("is_stored")).limit(5).collect()
    if bad:
        raise KeyViolation(f"station ids null, repeated or already stored: {[r['id'] for r in bad]}")


class TrendStore:
    """Tables of one station-trend database, kept as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.database = database or database_for(root)
        self._cached: DataFrame | None = None
        self._staged: list[str] = []

    # ------------------------------------------------------------------ naming

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        """The folder that holds a table now: the one it started in, or that of its latest replacement."""
        versions = folder_names(self.spark, self._version_log(table))
        return os.path.join(self.root, table, versions[-1] if versions else "first")

    def _version_log(self, table: str) -> str:
        return os.path.join(self.root, "_versions", table)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    # ------------------------------------------------------------------ tables

    def ensure_tables(self) -> None:
        """Create the typed base tables if absent; existing data is left alone.

        Tables that an earlier session left under the root folder are found again.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/database'")
        for table, schema in BASE_TABLES.items():
            self._register(table, schema)
        for table, schema in DERIVED_TABLES.items():
            if folder_names(self.spark, self._version_log(table)):
                self._register(table, schema)

    def _register(self, table: str, schema) -> None:
        """Point a table's name at the folder that holds it now."""
        path = self.path(table)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schemas.ddl(schema)}) "
                       f"USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(table))

    def is_empty(self, table: str) -> bool:
        return self.table(table).isEmpty()

    def station_count(self) -> DataFrame:
        return self.table("stations").agg(F.count(F.lit(1)).alias("station_count"))

    @staticmethod
    def _typed(df: DataFrame, schema) -> DataFrame:
        """Columns by name, cast to the table's types, in the table's order."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def append_stations(self, stations: DataFrame) -> None:
        """Append stations; refuse the whole write on a null, repeated or already stored id."""
        rows = self._typed(stations, schemas.STATIONS)
        refuse_bad_ids(rows, self.table("stations"))
        rows.write.insertInto(self.name("stations"))

    def append_measurements(self, measurements: DataFrame) -> None:
        """Append measurement rows cast by column name; nothing is deduplicated."""
        self._typed(measurements, schemas.MEASUREMENTS).write.insertInto(self.name("measurements"))

    def log_failures(self, failures: DataFrame) -> None:
        """Append quarantined responses (fetch_id, station_id, reason) that are not yet logged."""
        logged = self.table(ERRORS_TABLE).select("fetch_id")
        failures.join(logged, "fetch_id", "left_anti").select(
            "fetch_id", "station_id", "reason", F.current_timestamp().alias("logged_at"),
        ).write.insertInto(self.name(ERRORS_TABLE))

    def replace_table(self, table: str, df: DataFrame, schema) -> None:
        """Replace a table's rows, also by rows computed from the table itself."""
        versions = folder_names(self.spark, self._version_log(table))
        version = f"{len(versions) + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._typed(df, schema).write.parquet(os.path.join(self.root, table, version))
        write_text(self.spark, os.path.join(self._version_log(table), version), "")
        self._register(table, schema)

    def replace_derived_tables(self, rows: int = trends.ROLLING_ROWS) -> None:
        """Recompute both derived tables from the measurements and replace them.

        Both come from one aggregation of the measurements by station and
        year. Each is range-partitioned by station and sorted by (id, year)
        or id before it is written.
        """
        combined = trends.yearly_with_summary(self.table("measurements"), rows=rows)
        # Both tables are projections of one aggregation: compute it once.
        combined = self._materialize(combined, "derived")
        yearly = combined.select("id", "year", "tl_mittel", "rolling_avg_temp_10y")
        summary = combined.select("id", "pre1970_temp", "post2000_temp", "delta_temp").dropDuplicates(["id"])
        self.replace_table("station_yearly_stats",
                           yearly.repartitionByRange("id").sortWithinPartitions("id", "year"),
                           schemas.STATION_YEARLY_STATS)
        self.replace_table("station_summary",
                           summary.repartitionByRange("id").sortWithinPartitions("id"),
                           schemas.STATION_SUMMARY)
        self.uncache_view()
        for path in self._staged:
            remove_own_dir(self.spark, path)
        self._staged = []

    def _materialize(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write an intermediate result under the store's staging folder and read it back."""
        path = os.path.join(self.root, "_staging", f"{purpose}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        self._staged.append(path)
        return self.spark.read.parquet(path)

    def publish_view(self) -> None:
        """Define the station view in SQL over the table names, so it follows every rebuild."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(VIEW_NAME)} AS SELECT {', '.join(reports.VIEW_COLUMNS)} "
            f"FROM {self.name('stations')} JOIN {self.name('station_yearly_stats')} USING (id) "
            f"JOIN {self.name('station_summary')} USING (id)")

    def view(self) -> DataFrame:
        return self.table(VIEW_NAME)

    def cached_view(self) -> DataFrame:
        """The whole view, scanned once and kept in executor memory for later reports."""
        if self._cached is None:
            self._cached = self.view().cache()
        return self._cached

    def uncache_view(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None
