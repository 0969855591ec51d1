"""Typed readers of the landed Parquet tables.

Every reader passes an explicit schema, so a file never decides the types and
Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermograph import schemas
from thermograph.session import is_folder


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``catalog_pages``, ``api_responses``, ``observations``, ``town_requests``)."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(data_dir, name))


def stream_landed(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of new files, with its explicit schema.

    A table stored as a folder, as Spark writes it, is watched for new part
    files. Otherwise the stream watches ``data_dir`` for the table's own file
    and for numbered ones (``<table>-000.parquet``) that arrive over time.
    """
    reader = spark.readStream.schema(schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}{{.parquet,-[0-9]*.parquet}}").parquet(data_dir)


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "catalog_pages")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "api_responses")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "observations")


def town_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "town_requests")
