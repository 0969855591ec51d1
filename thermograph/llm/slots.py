"""Dense numbers within each of a few, possibly very large, groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.operators.ranking import with_row_index


def with_slots(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``slot``: the place of each row within its group, 0, 1, 2 and so on without gaps.

    The rows are numbered over all groups by a distributed sort, which splits
    a large group over many tasks; the first number of each group is then
    taken off. There must be few groups: they are broadcast, one small row each.
    """
    numbered = with_row_index(rows, [F.col(group), *order], "slot")
    firsts = numbered.groupBy(F.col(group).alias("of group")).agg(F.min("slot").alias("first slot"))
    return numbered.join(F.broadcast(firsts), F.col(group) == F.col("of group")).withColumn(
        "slot", F.col("slot") - F.col("first slot")).drop("of group", "first slot")
