"""Streams over files that arrive out of order, in several batches, across restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import compare_rows
from thermograph import schemas
from thermograph.plans import analyses, jobs
from thermograph.sources import observations, responses, tables
from thermograph.sources.observations import current_readings
from thermograph.streaming import daily, detail, ingest, upsert


def split_into_files(source: str, landing: str, name: str, parts: int, order_by: str, reverse: bool):
    """Cut a landed table into ``parts`` files; return them in the order they should arrive."""
    table = pq.read_table(source).sort_by([(order_by, "descending" if reverse else "ascending")])
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(landing, f".staged-{name}-{i}")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def land(paths, landing, name, start):
    for i, path in enumerate(paths, start=start):
        shutil.copyfile(path, os.path.join(landing, f"{name}-{i:03d}.parquet"))


def test_daily_upsert_equals_batch_merge(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    parts = split_into_files(tables.table_path(data_dir, "observations"), landing, "observations", 6,
                             "fetched_at", reverse=True)
    table_path = os.path.join(scratch_dir, "current")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    land(parts[:3], landing, "observations", 0)
    daily.start_daily_upsert(spark, tables.stream_landed(spark, landing, "observations", 1), table_path,
                             checkpoint, buckets=4).awaitTermination()
    # Restart; the rest arrives, and one delivery file lands a second time.
    land(parts[3:] + parts[:1], landing, "observations", 3)
    daily.start_daily_upsert(spark, tables.stream_landed(spark, landing, "observations", 2), table_path,
                             checkpoint, buckets=4).awaitTermination()

    got = daily.read_current_readings(spark, table_path).collect()
    expected = observations.current_readings(tables.observations(spark, data_dir)).collect()
    assert not compare_rows(got, expected, slack=0.0)


def test_ingest_keeps_the_earliest_good_response(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    landing = os.path.join(scratch_dir, "landing")
    parts = split_into_files(tables.table_path(data_dir, "api_responses"), landing, "api_responses", 5,
                             "requested_at", reverse=True)
    root = os.path.join(scratch_dir, "ingest")
    checkpoint = os.path.join(root, "checkpoint")
    land(parts[:2], landing, "api_responses", 0)
    ingest.start_ingest(spark, tables.stream_landed(spark, landing, "api_responses", 1), root, checkpoint,
                        buckets=4).awaitTermination()
    land(parts[2:] + parts[:1], landing, "api_responses", 2)
    ingest.start_ingest(spark, tables.stream_landed(spark, landing, "api_responses", 1), root, checkpoint,
                        buckets=4).awaitTermination()

    classified = responses.classify_responses(tables.api_responses(spark, data_dir))
    rows = responses.measurement_rows(classified).join(classified.select("fetch_id", "requested_at"), "fetch_id")
    firsts = rows.groupBy("id").agg(F.min(F.struct("requested_at", "fetch_id")).alias("w")).select("w.fetch_id")
    expected = rows.join(firsts, "fetch_id", "left_semi").select(*ingest.OUTPUT_COLUMNS).collect()
    got = ingest.read_ingested(spark, root).collect()
    assert got and not compare_rows(got, expected, slack=0.0)


def test_streamed_requests_are_answered_once(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    parts = split_into_files(tables.table_path(data_dir, "town_requests"), landing, "town_requests", 4,
                             "requested_at", reverse=True)
    names, details = detail.materialize_answers(jobs.station_view(spark, data_dir), scratch_dir)
    output, checkpoint = os.path.join(scratch_dir, "answers"), os.path.join(scratch_dir, "checkpoint")
    for start, batch in ((0, parts[:2]), (2, parts[2:])):
        land(batch, landing, "town_requests", start)
        stream = tables.stream_landed(spark, landing, "town_requests", 1)
        detail.start_answering(detail.answer_stream(stream, names, details), output, checkpoint).awaitTermination()
    got = spark.read.parquet(output).select(*detail.DETAIL_COLUMNS).collect()
    expected = jobs.station_detail(spark, data_dir).collect()
    assert len({r["request_id"] for r in got}) == len(got)
    assert not compare_rows(got, expected, slack=0.0)


def test_a_table_stored_as_a_folder_is_streamed_whole(spark, data_root, scratch_dir):
    table = tables.observations(spark, os.path.join(data_root, "sf0.001"))
    table.repartition(3).write.parquet(os.path.join(scratch_dir, "observations.parquet"))
    table.limit(5).write.parquet(os.path.join(scratch_dir, "observations_old.parquet"))
    assert daily.streaming_daily_upsert(spark, scratch_dir, restarts=0).count() == current_readings(table).count()


@pytest.mark.parametrize("module, job, table", [
    (daily, daily.streaming_daily_upsert, "observations"),
    (detail, detail.streaming_station_detail, "town_requests"),
    (ingest, analyses.joined_town_series, "api_responses"),
    (ingest, ingest.streaming_measurement_ingest, "api_responses"),
])
def test_a_backlog_of_many_files_is_taken_at_once(spark, data_root, scratch_dir, monkeypatch, module, job, table):
    for name in schemas.LANDED:
        landed = tables.read_landed(spark, os.path.join(data_root, "sf0.001"), name)
        landed.repartition(4 if name == table else 1).write.parquet(tables.table_path(scratch_dir, name))
    root = os.path.join(scratch_dir, "job")
    monkeypatch.setattr(module, "fresh_dir", lambda spark, purpose: root)
    assert job(spark, scratch_dir).count()
    assert [name for name in os.listdir(os.path.join(root, "checkpoint", "commits")) if name.isdigit()] == ["0"]


def test_a_batch_stopped_while_replacing_partitions_is_finished_from_its_staged_copy(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType())])
    path = os.path.join(scratch_dir, "table")

    def rows(*keys):
        return spark.createDataFrame([(k, k % 2) for k in keys], "k long, part int")

    upsert.upsert_partitions(spark, path, schema, rows(1, 2, 3), lambda r: r.distinct(), "first")
    # What the stopped batch left: its complete staged copy, and a partition already deleted from the table.
    staged = os.path.join(scratch_dir, "_staging", "table-second")
    rows(1, 3, 5).write.partitionBy("part").parquet(staged)
    rows(2).write.mode("overwrite").partitionBy("part").parquet(path)
    upsert.upsert_partitions(spark, path, schema, rows(5), lambda r: r.distinct(), "second")
    assert sorted(r["k"] for r in upsert.read_table(spark, path, schema).collect()) == [1, 2, 3, 5]


def test_a_table_keeps_the_bucket_count_it_was_made_with(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    assert [upsert.stored_buckets(spark, path, n) for n in (4, 9)] == [4, 4]
