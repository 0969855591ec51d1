"""Near-duplicate documents by HyperMinHash.

A document's word shingles are hashed and dealt to buckets. A register keeps,
of the lowest hash in its bucket, only the number of leading zeros and a few
of the bits that follow, so a signature takes two bytes a register. Documents
that agree in a band of registers are candidates; an estimate from all
registers, corrected for agreement by chance, and a bitmap that bounds how
much two sets differ drop most false ones; the rest are confirmed on their
full shingle sets.

Documents with equal sets are joined by a digest first, so a group of copies,
however large, takes part as one document. In a bucket of candidates each one
is compared with the most central (the one that shares most buckets), and in
small buckets also with all others. Links that this misses can only join two
different groups of a crowded bucket, so a second pass compares the documents
outside the largest group with all those of other groups, in blocks. Linked
copies are not compared again, however many they are. Only documents that
crowd together without being linked, such as versions of one text that are a
little too different, cost comparisons with the square of their number.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.bitmaps import split_by_likely_keys
from thermograph.llm.components import connected_components
from thermograph.llm.word_hashes import mix, shingle_sets
from thermograph.session import materialize

#: log2 of the number of registers.
REGISTER_BITS = 7
REGISTERS = 1 << REGISTER_BITS
#: Bits kept behind the leading one.
MANTISSA_BITS = 9
#: Registers to a band, and bands. Two documents of similarity 0.85 miss all bands once in two million times.
BAND_ROWS, BANDS = 5, 25
#: Buckets of up to so many documents compare all of them with each other.
SMALL_BUCKET = 10
#: Crowded buckets are compared in blocks of about so many documents, each a task's share.
BLOCK = 2000

#: Bits of the parity sketch.
PARITY_BITS = 2048

SIGNATURE = "n_shingles bigint, digest array<bigint>, registers array<smallint>, parity array<bigint>"
#: What is needed of a document to judge a pair.
SKETCHES = ("registers", "parity", "n_shingles")


@cache
def _donors() -> np.ndarray:
    """For each register the order in which it looks for another one to copy when its bucket is empty."""
    return np.argsort(np.random.default_rng(REGISTERS).random((REGISTERS, REGISTERS)), axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted set of shingle hashes. Empty buckets copy a filled one."""
    shift = np.uint64(64 - REGISTER_BITS)
    starts = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << shift)
    filled = np.append(starts[1:], len(shingles)) > starts
    lowest = (shingles[starts[filled]] << np.uint64(REGISTER_BITS)) | np.uint64(1)
    top = np.minimum(np.log2(lowest.astype(np.float64)).astype(np.int64), 63)
    top -= (lowest >> top.astype(np.uint64)) == 0
    mantissa = np.where(top >= MANTISSA_BITS, lowest >> np.maximum(top - MANTISSA_BITS, 0).astype(np.uint64), lowest)
    values = np.zeros(REGISTERS, dtype=np.int16)
    values[filled] = ((63 - top) << MANTISSA_BITS) | (mantissa.astype(np.int64) & ((1 << MANTISSA_BITS) - 1))
    if not filled.all() and filled.any():
        donors = _donors()[~filled]
        values[~filled] = values[donors[np.arange(len(donors)), filled[donors].argmax(axis=1)]]
    return values


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap that tells for each remainder of the hashes whether an odd number of them has it.

    Where two bitmaps differ, so do the sets: these bits never outnumber the shingles that only one set has.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def signature(text: str, width: int) -> Column:
    """A text's number of distinct shingles, a digest of their set, its registers and its parity bitmap."""

    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        counts, digests, signatures, parities = [], [], [], []
        for shingles in shingle_sets(texts, width):
            counts.append(len(shingles))
            digests.append([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)])
            signatures.append(registers(shingles))
            parities.append(parity(shingles))
        return pa.StructArray.from_arrays([
            pa.array(counts, pa.int64()),
            pa.FixedSizeListArray.from_arrays(
                np.array(digests, dtype=np.uint64).view(np.int64).ravel(), 2).cast(pa.list_(pa.int64())),
            pa.FixedSizeListArray.from_arrays(np.concatenate(signatures) if signatures else np.zeros(0, np.int16),
                                              REGISTERS).cast(pa.list_(pa.int16())),
            pa.FixedSizeListArray.from_arrays(np.concatenate(parities) if parities else np.zeros(0, np.int64),
                                              PARITY_BITS // 64).cast(pa.list_(pa.int64())),
        ], names=["n_shingles", "digest", "registers", "parity"])

    return sign(text)


def shingle_set(text: str, width: int) -> Column:
    """The hashes of a text's distinct word shingles."""

    @F.arrow_udf("array<bigint>")
    def shingle(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, width))
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return shingle(text)


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """Which documents agree in which band: (id, bucket, size), from (id, registers)."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda k: F.xxhash64(k, F.slice("registers", k * BAND_ROWS + 1, BAND_ROWS)))
    members = signatures.select("id", F.explode(band).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(members.join(sizes, "bucket").select("id", "bucket", "size"), "buckets")


def _ordered_pairs(rows: DataFrame) -> DataFrame:
    return rows.where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b): each document with its buckets' most central ones, and all pairs of small buckets."""
    centrality = shared.groupBy("id").agg(F.sum("size").alias("centrality"))
    centres = shared.join(centrality, "id").groupBy("bucket").agg(
        F.max_by("id", F.struct("centrality", -F.col("id"))).alias("other"))
    to_centre = shared.join(centres, "bucket").select("id", "other")
    together = shared.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(
        F.sort_array(F.collect_set("id")).alias("ids"))
    among_all = together.select("ids", F.posexplode("ids").alias("at", "id")).select(
        "id", F.explode(F.slice("ids", F.col("at") + 2, SMALL_BUCKET)).alias("other"))
    return _ordered_pairs(to_centre.union(among_all))


def _similar_by_sketches(percent: int) -> Column:
    """Whether two signatures (SKETCHES and other_ likewise) may belong to similar documents.

    The parity bitmaps rule out most others and never a true pair. In very
    long texts they say little, and the registers decide. Registers that agree by chance, whose number follows from the two sets'
    sizes, are taken off. The margin is five standard errors, so that next to
    no true pair is lost.
    """
    agree = F.size(F.filter(F.arrays_zip(F.col("registers").alias("x"), F.col("other_registers").alias("y")),
                            lambda pair: pair.x == pair.y))
    ratio = F.col("n_shingles") / F.col("other_n_shingles")
    by_chance = 0.1699 * 2.0 ** (REGISTER_BITS - MANTISSA_BITS) * 4 * ratio / ((1 + ratio) * (1 + ratio))
    estimate = (agree - by_chance) / REGISTERS
    wanted = percent / 100
    seen = F.least(F.lit(REGISTERS), F.col("n_shingles"), F.col("other_n_shingles"))
    close = estimate >= wanted - 5 * F.sqrt(F.lit(wanted * (1 - wanted)) / seen)
    lengths = 100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles")
    differing = F.aggregate(F.zip_with("parity", "other_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, bits: total + bits)
    few_differ = (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("other_n_shingles"))
    return lengths & few_differ & close


def pairs_across_groups(shared: DataFrame, named: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Likely pairs (a, b) of crowded buckets that are not yet in one component (id, component).

    In each bucket the members outside its largest component are compared
    with those of all other components. A pair is judged by its sketches in
    the first bucket that both share and nowhere else, so only likely pairs
    leave the join, each once.
    """
    crowded = shared.where(F.col("size") > SMALL_BUCKET).join(components, "id", "left").select(
        "id", "bucket", F.coalesce("component", "id").alias("component"))
    groups = crowded.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0")
    mixed = materialize(
        crowded.join(groups, "bucket").withColumn("parts", (F.col("outside") / BLOCK).cast("long") + 1), "crowded")
    judged = mixed.groupBy("id").agg(F.collect_set("bucket").alias("buckets")).join(
        named.select("id", *SKETCHES), "id")
    members = mixed.join(judged, "id")
    outside = members.where("component <> main").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    others = members.select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        *(F.col(name).alias(f"other_{name}") for name in ("id", "component", "buckets", *SKETCHES)))
    once = (F.col("other_component") == F.col("main")) | (F.col("id") < F.col("other_id"))
    first = F.array_min(F.array_intersect("buckets", "other_buckets")) == F.col("bucket")
    return outside.join(others, ["bucket", "part"]).where(
        (F.col("component") != F.col("other_component")) & once & first & _similar_by_sketches(percent),
    ).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))


def likely_pairs(candidates: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (a, b) that may be similar by their sketches."""
    left = named.select(F.col("id").alias("a"), *SKETCHES)
    right = named.select(F.col("id").alias("b"), *(F.col(name).alias(f"other_{name}") for name in SKETCHES))
    return candidates.join(left, "a").join(right, "b").where(_similar_by_sketches(percent)).select("a", "b")


def confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    likely, _ = split_by_likely_keys(texts, wanted, "doc_id")
    sets = materialize(
        likely.join(wanted, "doc_id").select(
            F.col("doc_id").alias("id"), shingle_set("text", width).alias("set")),
        "shingle-sets")
    shared = F.size(F.array_intersect("set", "other_set"))
    return pairs.join(sets.withColumnRenamed("id", "a"), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("other_set")), "b",
    ).where(100 * shared >= percent * (F.size("set") + F.size("other_set") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the lowest doc_id that can be
    reached over links, its own included) and kept (whether it is that one).
    Words are compared without regard to the case of A-Z. A text of fewer
    than ``width`` words is one shingle; one without words, or a null, is
    linked with nothing. Rows that share a doc_id are judged each by its text,
    and rows without one join a group but do not name it.
    """
    texts = docs.select("doc_id", "text")
    signed = materialize(
        texts.select("doc_id", signature("text", width).alias("s")).select("doc_id", "s.*"), "signatures")
    distinct = materialize(
        signed.where("n_shingles > 0").groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers"),
             F.first("parity").alias("parity")), "distinct-sets")
    named = distinct.where("id IS NOT NULL").dropDuplicates(["id"])

    shared = shared_buckets(named.select("id", "registers"))
    pairs = materialize(likely_pairs(candidate_pairs(shared), named, percent), "pairs")
    links = confirmed_links(pairs, texts, width, percent)
    component = materialize(
        connected_components(links).select(F.col("node").alias("id"), "component"), "components")

    across = materialize(pairs_across_groups(shared, named, component, percent), "pairs-across")
    if not across.isEmpty():
        names = named.select("id").join(component, "id", "left").select(
            "id", F.coalesce("component", "id").alias("component"))
        bridges = confirmed_links(across, texts, width, percent).join(
            names.select(F.col("id").alias("a"), F.col("component").alias("low")), "a").join(
            names.select(F.col("id").alias("b"), F.col("component").alias("high")), "b")
        joined = connected_components(bridges.select(F.col("low").alias("a"), F.col("high").alias("b")))
        component = names.join(joined.select(F.col("node").alias("component"), F.col("component").alias("lowest")),
                               "component", "left").select("id", F.coalesce("lowest", "component").alias("component"))

    classes = distinct.join(component, "id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(
        classes, ["digest", "n_shingles"], "left",
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
