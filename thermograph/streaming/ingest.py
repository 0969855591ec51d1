"""Streaming ingest of landed yearly-history responses into a measurements table.

Responses arrive as new Parquet files. Each micro-batch is validated like the
batch load: failures go to a quarantine folder (one partition per batch, so a
replayed batch overwrites its own entries instead of adding copies) and the
rows of good responses are upserted into a measurements table partitioned by
station bucket. Per station, the rows of the good response with the smallest
``requested_at`` (ties to the smaller ``fetch_id``) that gives at least one
row win, whatever order the responses arrive in; a response already stored
adds nothing when it arrives again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.session import fresh_dir
from thermograph.sources import responses, tables
from thermograph.streaming.upsert import PART, batch_name, bucket_of, read_table, upsert_partitions

INGESTED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("tlmax", T.DoubleType()),
    T.StructField("tlmin", T.DoubleType()),
    T.StructField("tl_mittel", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])

OUTPUT_COLUMNS = ["fetch_id", "id", "date", "tlmax", "tlmin", "tl_mittel"]


def _earliest_response_rows(rows: DataFrame) -> DataFrame:
    """Keep, per station, the rows of its earliest response (requested_at, then fetch_id)."""
    firsts = rows.groupBy("id").agg(F.min(F.struct("requested_at", "fetch_id")).alias("_w")).select(
        F.col("_w.fetch_id").alias("_fid"))
    return rows.join(firsts, rows["fetch_id"] == firsts["_fid"], "left_semi")


def ingest_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, buckets: int = 8) -> None:
    """Validate one batch of responses, quarantine its failures and upsert its good rows."""
    classified = responses.classify_responses(batch).drop("parameters").persist()
    try:
        failures = responses.failed_responses(classified)
        failures.write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"batch={batch_id}"))

        requested = classified.select("fetch_id", "requested_at")
        rows = responses.measurement_rows(classified, with_position=True).join(requested, "fetch_id")
        updates = rows.withColumn(PART, bucket_of("id", buckets=buckets))

        def resolve(stored_and_new: DataFrame) -> DataFrame:
            # A response stored before and landed again must not double its rows.
            deduped = stored_and_new.dropDuplicates(["fetch_id", "pos"])
            return _earliest_response_rows(deduped)

        upsert_partitions(spark, os.path.join(root, "measurements"), INGESTED_SCHEMA, updates, resolve,
                          batch_name(spark, batch_id))
    finally:
        classified.unpersist()


def start_ingest(spark: SparkSession, source: DataFrame, root: str, checkpoint: str, buckets: int = 8):
    return (
        source.writeStream
        .foreachBatch(lambda df, batch_id: ingest_batch(spark, root, df, batch_id, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, os.path.join(root, "measurements"), INGESTED_SCHEMA).select(*OUTPUT_COLUMNS)


def streaming_measurement_ingest(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Stream api_responses into the measurements table, stopping and restarting the query.

    A run takes all files that have landed as one micro-batch, since every
    file has responses of stations in every partition of the table.
    """
    root = fresh_dir(spark, "response-ingest")
    checkpoint = os.path.join(root, "checkpoint")
    for _ in range(1 + restarts):
        query = start_ingest(spark, tables.stream_landed(spark, data_dir, "api_responses"), root, checkpoint)
        query.awaitTermination()
    return read_ingested(spark, root)
