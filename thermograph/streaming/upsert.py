"""Upserting a micro-batch into a partitioned Parquet table, idempotently.

Each micro-batch only rewrites the partitions it touches. The rows already
stored in those partitions and the batch's rows are merged by a caller-given
resolution (a per-key maximum or minimum), the result is staged, and the
staged copy replaces exactly those partitions (dynamic partition overwrite).
Because the resolution is idempotent, replaying a batch after a failure, or
applying a delivery twice, leaves the table as it was; a crash between any
two steps is repaired by the replay that Structured Streaming does on
restart.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.session import path_exists, remove_own_dir

PART = "part"
#: The file Spark leaves in a folder once a write into it has been committed.
COMPLETE = "_SUCCESS"


def bucket_of(*cols, buckets: int) -> F.Column:
    """A stable bucket number in [0, buckets) from the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def upsert_partitions(spark: SparkSession, path: str, schema: T.StructType, updates: DataFrame,
                      resolve: Callable[[DataFrame], DataFrame], batch_tag: str,
                      touched_from: DataFrame | None = None) -> None:
    """Merge ``updates`` (which carry the partition column ``part``) into the table at ``path``.

    ``resolve`` takes stored and new rows together and returns the rows to
    keep, with the columns of ``schema`` plus ``part``. The set of touched
    partitions is bounded by the number of partitions, so it is collected to
    turn the read of the stored rows into a partition-pruned scan;
    ``batch_tag`` names the batch and must differ between streams: a complete
    staged copy under it is taken for this very batch, stopped half-way.
    ``touched_from`` (any frame with the ``part`` column, such as the raw
    batch keys) lets it be found without computing ``updates`` twice.
    """
    columns = [*schema.fieldNames(), PART]
    stored_schema = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])
    staging = os.path.join(os.path.dirname(path.rstrip("/")), "_staging", f"{os.path.basename(path)}-{batch_tag}")
    if path_exists(spark, os.path.join(staging, COMPLETE)):
        # This batch stopped while its partitions were being replaced: the staged copy has all their rows.
        _write_partitions(spark.read.schema(stored_schema).parquet(staging).select(*columns), path)
        return
    if not path_exists(spark, path):
        # Nothing stored yet: the resolved batch is the whole table.
        _write_partitions(resolve(updates.select(*columns)).select(*columns), path)
        return
    source = updates if touched_from is None else touched_from
    touched = [r[PART] for r in source.select(PART).distinct().collect()]
    if not touched:
        return
    stored = spark.read.schema(stored_schema).parquet(path).filter(F.col(PART).isin(touched)).select(*columns)
    merged = resolve(stored.unionByName(updates.select(*columns)))

    # Written as a whole, so that Spark marks the copy once it is complete.
    _write_partitions(merged.select(*columns), staging, mode="static")
    _write_partitions(spark.read.schema(stored_schema).parquet(staging).select(*columns), path)
    remove_own_dir(spark, staging)


def _write_partitions(df: DataFrame, path: str, mode: str = "dynamic") -> None:
    """Replace the partitions present in ``df``, each written by as few tasks as its size needs.

    The rebalance groups a partition's rows into one task unless it is large,
    in which case adaptive execution splits it; this keeps the file count
    near the partition count without funnelling a hot partition into one task.
    """
    (df.hint("rebalance", PART).write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(PART).parquet(path))


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A batch's name: the id its streaming query keeps over restarts, and the batch number."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex
    return f"{query}-{batch_id}"


def stored_buckets(spark: SparkSession, table_path: str, wanted: int) -> int:
    """The bucket count a table was made with; ``wanted`` is stored and used for a new table.

    Rows of one key must always fall into the same partition, so the count
    never changes while a table lives.
    """
    layout = f"{table_path.rstrip('/')}-layout"
    if not path_exists(spark, os.path.join(layout, COMPLETE)):
        spark.range(1).select(F.lit(wanted).alias("buckets")).write.mode("overwrite").parquet(layout)
    return spark.read.schema("buckets int").parquet(layout).first()["buckets"]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of an upserted table without its partition column (empty if nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
