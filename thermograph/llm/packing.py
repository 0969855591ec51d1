"""Packing documents into training sequences as a cutting-stock problem.

Documents are cut into whole sequences and one shorter rest. How the rests
share sequences depends only on how many there are of each length: column
generation finds the mix of patterns (so many rests of this length, so many of
that) that needs the fewest sequences. Lengths count in steps of a few
tokens, so the linear program has the same small size for any corpus, and
only the histogram of lengths reaches the Spark driver.

The rests of each length are then numbered, and their numbers tell the
pattern, the sequence and the place.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.slots import with_slots
from thermograph.llm.tokens import tokenizer
from thermograph.llm.word_hashes import utf8_slices
from thermograph.session import materialize

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: Lengths are rounded up to a multiple of this for choosing patterns.
STEP = 8
#: Column generation stops after so many patterns at the latest; what it has by then is valid, if not the best.
MOST_PATTERNS = 3000

PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>"


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(text: str, ranks_path: str) -> Column:
    """The ids of each text, with the end id after them. A null counts as an empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([ids.astype(np.int32) for ids in _documents(texts, ranks_path)], pa.list_(pa.int32()))

    return encode(text)


def _documents(texts: pa.Array, ranks_path: str):
    for data, offsets in utf8_slices(texts):
        ids, firsts = tokenizer(ranks_path).encode(data, offsets)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.append(ids[a:b], np.uint32(END_ID))


def pieces(text: str, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> Column:
    """Each text's pieces: as many whole sequences as it fills, and the rest."""

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([
            [{"start": at, "length": len(ids[at:at + sequence_tokens]),
              "ids_crc32": zlib.crc32(ids[at:at + sequence_tokens].astype("<u4").tobytes()), "doc_tokens": len(ids)}
             for at in range(0, len(ids), sequence_tokens)]
            for ids in _documents(texts, ranks_path)
        ], pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "ids_crc32", "doc_tokens")])))

    return cut(text)


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: an unbounded knapsack over sizes 1 to ``capacity``."""
    best = np.zeros(capacity + 1)
    chosen = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        worth = values[:room] + best[room - 1::-1]
        size = int(worth.argmax())
        if worth[size] > best[room - 1] + 1e-12:
            best[room], chosen[room] = worth[size], size + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(capacity), capacity
    while room > 0:
        if chosen[room]:
            pattern[chosen[room] - 1] += 1
        room -= max(int(chosen[room]), 1)
    return float(best[capacity]), pattern


def choose_patterns(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern to place ``demand[k]`` pieces of size k + 1 each.

    Sizes run up to the capacity, ``len(demand)``. The simplex method starts
    with patterns of one size each; the knapsack then prices new ones by the
    program's dual values until none is worth adding. Counts are rounded down
    and the few pieces left over are placed largest first.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand)
    patterns = [np.bincount([s], minlength=capacity)[:capacity] * float(capacity // (s + 1)) for s in sizes]
    inverse = np.diag([1 / pattern[s] for pattern, s in zip(patterns, sizes)]) if len(sizes) else np.zeros((0, 0))
    uses = inverse @ demand[sizes]
    for _ in range(MOST_PATTERNS):
        values = np.zeros(capacity)
        values[sizes] = inverse.sum(axis=0)
        worth, pattern = _best_pattern(values, capacity)
        if not len(sizes) or worth <= 1 + 1e-7:
            break
        change = inverse @ pattern[sizes]
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        patterns[leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        uses = np.maximum(uses - ratios[leaves] * change, 0)
        uses[leaves] = ratios[leaves]
    plan, left = [], demand.astype(np.int64).copy()
    for count, pattern in zip(np.floor(uses + 1e-6).astype(np.int64), patterns):
        wanted = pattern.astype(np.int64)
        used = wanted > 0
        count = min([int(count), *(left[used] // wanted[used])])
        if count:
            plan.append((count, wanted))
            left -= count * wanted
    while left.any():
        room, pattern = capacity, np.zeros(capacity, dtype=np.int64)
        for size in np.flatnonzero(left)[::-1] + 1:
            pattern[size - 1] = min(left[size - 1], room // size)
            room -= size * pattern[size - 1]
        used = pattern > 0
        count = int((left[used] // pattern[used]).min())
        plan.append((count, pattern))
        left -= count * pattern
    return plan


def _places(demand: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """For each size and pattern: size, its first and last number there, pieces per sequence, first sequence."""
    places, sequence, taken = [], 0, np.zeros(len(demand), dtype=np.int64)
    for count, pattern in choose_patterns(demand):
        for size in np.flatnonzero(pattern):
            number, each = int(taken[size]), int(pattern[size])
            taken[size] += count * each
            places.append((int(size) + 1, number, int(taken[size]) - 1, each, sequence))
        sequence += count
    return places


def pack(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every piece of every document (doc_id, text) to a place in a training sequence.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. Null and empty texts have one piece, the end id.
    Repeated rows are packed like any others.
    """
    rows = materialize(docs.select(
        "doc_id", F.explode(pieces("text", ranks_path, sequence_tokens)).alias("p"),
    ).select("doc_id", "p.*", F.ceil(F.col("p.length") / STEP).cast("int").alias("size")), "pieces")
    demand = np.zeros(sequence_tokens // STEP, dtype=np.int64)
    for size, count in rows.groupBy("size").count().collect():
        demand[size - 1] = count
    places = docs.sparkSession.createDataFrame(
        _places(demand), "size int, first long, last long, each long, first_sequence long")
    numbered = with_slots(rows, "size", [F.xxhash64("doc_id", "start"), F.col("doc_id"), F.col("start")])
    # One row for each size in each pattern: a few thousand at most, whatever the corpus.
    placed = numbered.join(F.broadcast(places), "size").where(F.col("slot").between(F.col("first"), F.col("last")))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.col("size").desc(), "slot").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("slot") - F.col("first")) / F.col("each")),
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"))
