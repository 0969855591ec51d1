"""Streaming merge of daily feed deliveries into a current-readings table.

Deliveries arrive as new Parquet files. Each micro-batch is reduced to one
row per station and day (latest ``fetched_at``, ties to the greater
``delivery_id``) and upserted into the current-readings table, which is
partitioned by decade and a station bucket. A re-sent recent window touches
only the recent decades, and a new station's first delivery only its own
bucket. A row that arrives after a newer reading of the same station and day
loses the comparison, so late rows are merged, never dropped, and never
override newer values. Progress lives in the checkpoint; a restarted query
replays at most the unfinished batch, which the idempotent merge absorbs.

The table has (decades × ``buckets``) partitions and a micro-batch rewrites
the ones it touches; choose ``buckets`` so that a partition holds a few
gigabytes at most (thousands of buckets for a feed of many terabytes).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.session import fresh_dir, path_bytes
from thermograph.sources import tables
from thermograph.sources.observations import READING_COLUMNS, current_readings
from thermograph.streaming.upsert import (
    PART, batch_name, bucket_of, read_table, stored_buckets, upsert_partitions,
)

READINGS_SCHEMA = schemas.OBSERVATIONS


# Decades a daily feed spans (1770s to 2020s), and the partition size aimed at.
FEED_DECADES = 26
TARGET_PARTITION_BYTES = 1 << 30
# Partition numbers are decade * MOST_BUCKETS + bucket.
MOST_BUCKETS = 100_000


def buckets_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Station buckets so that one (decade, bucket) partition holds about ``target_bytes``."""
    return min(max(1, -(-input_bytes // (FEED_DECADES * target_bytes))), MOST_BUCKETS)


def _with_part(df: DataFrame, buckets: int) -> DataFrame:
    decade = F.floor(F.year("date") / 10).cast("int")
    # By station and year, so that one station's long record is spread over the buckets.
    return df.withColumn(PART, decade * F.lit(MOST_BUCKETS) + bucket_of("station_id", F.year("date"), buckets=buckets))


def _latest_per_day(rows: DataFrame) -> DataFrame:
    return current_readings(rows.drop(PART))


def upsert_deliveries(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int,
                      buckets: int = 8) -> None:
    """Merge one batch of deliveries into the current-readings table."""
    winners = _with_part(current_readings(batch), buckets)

    def resolve(rows: DataFrame) -> DataFrame:
        return _with_part(_latest_per_day(rows), buckets)

    keys = _with_part(batch.select("station_id", "date"), buckets)
    upsert_partitions(spark, table_path, READINGS_SCHEMA, winners, resolve, batch_name(spark, batch_id), keys)


def start_daily_upsert(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str,
                       buckets: int = 8, available_now: bool = True):
    """Start the streaming merge of ``source`` (a stream of observation rows) into ``table_path``."""
    buckets = stored_buckets(spark, table_path, buckets)
    writer = (
        source.writeStream
        .foreachBatch(lambda df, batch_id: upsert_deliveries(spark, table_path, df, batch_id, buckets))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_readings(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, READINGS_SCHEMA).select(*READING_COLUMNS)


def streaming_daily_upsert(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Stream the observations into a current-readings table, stopping and restarting the query.

    Each run processes whatever the checkpoint has not seen yet and stops; the
    later runs find nothing new, so the table must come out unchanged. A run
    takes all files that have landed as one micro-batch: old and new readings
    mix in every file, so going file by file would rewrite the whole table
    once for each of them.
    """
    root = fresh_dir(spark, "daily-upsert")
    table_path = os.path.join(root, "current_readings")
    checkpoint = os.path.join(root, "checkpoint")
    buckets = buckets_for(path_bytes(spark, tables.table_path(data_dir, "observations")))
    for _ in range(1 + restarts):
        source = tables.stream_landed(spark, data_dir, "observations")
        query = start_daily_upsert(spark, source, table_path, checkpoint, buckets)
        query.awaitTermination()
    return read_current_readings(spark, table_path)
