"""Sharding by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions. A row first draws its region, then a
rack of that region, then a shard of that rack. In each draw every candidate
gets a hash-based number, exponentially distributed with the weight of all that
lies below it as rate, and the lowest wins.

So a change of weights moves rows only where totals change: weight shifted
between two shards of a rack moves rows inside that rack alone. A region that
grows takes rows from the others, which then spread over all its shards; a shard
that is to take rows only into itself comes in a region of its own
(``with_new_region``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import fsum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Region, rack and shard, each by name; a shard has a number and a weight above 0.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, filling rack after rack and region after region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, alone in a new region: rows move only into it."""
    return {**tree, f"region-of-{shard}": {"rack-0": {shard: weight}}}


def _total(below: Mapping | float) -> float:
    return fsum(map(_total, below.values())) if isinstance(below, Mapping) else below


def placement(key: Column, tree: Tree) -> Column:
    """The region, rack and shard of a key, as a struct.

    Equal keys have equal places; null is a key like any other.
    """
    text = F.coalesce(key.cast("string"), F.lit(""))

    def drawn(children: Mapping, path: str, place: Callable[[Any], Column]) -> Column:
        """The place below the child with the lowest draw; only that child's own draws are made."""
        def draw(name: Any) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(text, F.lit(f"{path}/{name}")), 11)
            return -F.ln((bits + 0.5) / float(2**53)) / _total(children[name])

        names = list(children)
        lowest = F.array_min(F.array(*(F.struct(draw(name), F.lit(at)) for at, name in enumerate(names))))["col2"]

        def chosen(at: Column) -> Column:
            cases = F
            for number, name in enumerate(names):
                cases = cases.when(at == number, place(name))
            return cases

        return F.transform(F.array(lowest), chosen)[0]

    return drawn(tree, "", lambda region: drawn(tree[region], f"/{region}", lambda rack: drawn(
        tree[region][rack], f"/{region}/{rack}", lambda shard: F.struct(
            F.lit(region).alias("region"), F.lit(rack).alias("rack"), F.lit(shard).alias("shard")))))


def write_shards(rows: DataFrame, shard: str, path: str) -> None:
    """Write each shard to a folder of its own below ``path``."""
    rows.write.partitionBy(shard).parquet(path)
