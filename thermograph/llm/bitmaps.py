"""Finding the rows with wanted keys without shuffling all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap of wanted keys: 8 MB.
FILTER_BITS = 1 << 26


def split_by_likely_keys(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be in ``wanted``, and those whose key is surely not (nulls among them).

    The wanted keys set bits of a bitmap of fixed size, which is small enough
    to broadcast for any number of keys. A few rows with other keys share a bit
    with a wanted one.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bitmap = wanted.where(F.col(key).isNotNull()).select(place.alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("bitmap part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.bit_get(byte, (bit % 8).cast("int")) != 0
    likely = F.coalesce(is_set & F.col(key).isNotNull(), F.lit(False))
    tested = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bitmap part"), "left")
    columns = [F.col(f"`{name}`") for name in rows.columns]
    return tested.where(likely).select(*columns), tested.where(~likely).select(*columns)
