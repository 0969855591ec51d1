"""Dense 1..n positions in a global sort order, computed without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row records its
partition and its index within it, and a tiny table of per-partition counts
(one row per partition, so its size is bounded by the partition count) gives
each partition its offset. The tagged rows, with their partition and index
as columns, are checkpointed to the shared folder first, so both uses see the
same numbering, even if an executor is lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import shared_dir

_PID = "_part"
_IDX = "_row_in_part"


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add ``name``, a long: 0 for the first row in ``order``, n - 1 for the last.

    ``order`` must be a total order over the rows (add a unique tie-breaker),
    otherwise rows that tie get an arbitrary order among themselves.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_offset") + F.col(_IDX))
        .drop(_PID, _IDX, "_offset")
    )


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, an integer: 1 for the first row in ``order``, n for the last."""
    return with_row_index(df, order, name).withColumn(name, (F.col(name) + 1).cast("int"))
