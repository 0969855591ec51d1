"""Answering town requests that arrive as a stream, against the current station view.

The per-station answers (headline values and series) and the name index are
computed once from the view and written as static tables; each arriving
request is then resolved and answered by stream-static left joins. The
answers go to a Parquet file sink, whose commit log in the checkpoint makes
the output exactly-once: after a restart no request is answered twice and
none is lost, whatever order or batches the requests arrive in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermograph.operators import reports
from thermograph.plans import jobs
from thermograph.session import fresh_dir
from thermograph.sources import tables

DETAIL_COLUMNS = ["request_id", "town", "id", "pre_industrial", "modern_avg", "delta", "labels", "smoothed_data"]


def materialize_answers(view: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the name index and per-station details of a view; return them read back."""
    spark = view.sparkSession
    names_path = os.path.join(root, "name_index")
    details_path = os.path.join(root, "station_details")
    reports.name_index(reports.distinct_stations(view)).write.mode("overwrite").parquet(names_path)
    reports.station_details(view).write.mode("overwrite").parquet(details_path)
    return spark.read.parquet(names_path), spark.read.parquet(details_path)


def answer_stream(requests: DataFrame, names: DataFrame, details: DataFrame,
                  legacy_labels: bool = False) -> DataFrame:
    """Streaming answers: the same resolution and join as the batch station detail."""
    return reports.answer_requests(requests, names, details, legacy_labels=legacy_labels).select(*DETAIL_COLUMNS)


def start_answering(answers: DataFrame, output: str, checkpoint: str):
    return (
        answers.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def streaming_station_detail(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Stream town_requests through the answering query, stopping and restarting it.

    A run takes all files that have landed as one micro-batch, since every
    micro-batch reads the details of all stations again.
    """
    root = fresh_dir(spark, "detail-stream")
    names, details = materialize_answers(jobs.materialized_view(spark, data_dir), root)
    output = os.path.join(root, "answers")
    checkpoint = os.path.join(root, "checkpoint")
    for _ in range(1 + restarts):
        requests = tables.stream_landed(spark, data_dir, "town_requests")
        start_answering(answer_stream(requests, names, details), output, checkpoint).awaitTermination()
    return spark.read.parquet(output).select(*DETAIL_COLUMNS)
