"""How the sources of each language differ in their words.

Words are counted by single-pass in-memory indexing. Each task counts the
words of its documents in memory until a block of postings is full, then hands
it on as a run in the order of its terms and starts the next. The runs are
dealt to shards by a hash of the term, where sorting merges them into
frequencies. A text is read once, and only blocks of counts are shuffled.

Two sources are compared over all words of their language. Most words occur in
neither, and for these the comparison has one value. The rest are corrections
to it, summed from the words that do occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import materialize

#: A block of postings is full at so many terms (about 100 MB).
BLOCK_TERMS = 400_000
#: A language keeps the terms that so many of its documents have.
LEAST_DOCUMENTS = 3
#: Probabilities are whole numbers of this unit.
UNIT = 1_000_000_000
MOST_TERMS_LISTED = 200

#: Terms are runs of ASCII letters and of all characters beyond ASCII, in UTF-8: every other byte becomes a space.
_TERM_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)).lower()
POSTINGS = "lang string, source string, term string, n bigint, docs bigint"

Postings = dict[tuple[str, str], tuple[Counter, Counter]]


def _run(block: Postings) -> pa.RecordBatch:
    """A block's postings in the order of their terms."""
    groups = sorted(block)
    sizes = [len(block[group][0]) for group in groups]
    of_term = pa.array(np.repeat(np.arange(len(groups)), sizes))
    terms = pa.array(chain.from_iterable(block[group][0] for group in groups), pa.binary(), size=sum(sizes))
    counts, documents = (np.fromiter(chain.from_iterable(block[group][part].values() for group in groups), np.int64, sum(sizes))
                         for part in (0, 1))
    langs, sources = (pa.array([group[part] for group in groups], pa.string()).take(of_term) for part in (0, 1))
    return pa.RecordBatch.from_arrays([langs, sources, terms.cast(pa.string()), pa.array(counts), pa.array(documents)],
                                      names=["lang", "source", "term", "n", "docs"]).take(pc.sort_indices(terms))


def index_blocks(batches: Iterator[pa.RecordBatch], block_terms: int = BLOCK_TERMS) -> Iterator[pa.RecordBatch]:
    """Postings of the documents (lang, source, text) of one partition, a sorted run for each full block."""
    block: Postings = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        langs, sources, texts = batch.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.cast(pa.large_binary())):
            terms = text.as_py().translate(_TERM_BYTES).split()
            counts, docs = block[lang, source]
            before = len(counts)
            counts.update(terms)
            # Both counters get new terms in the order in which the text has them, so their values stay side by side.
            docs.update(iter(dict.fromkeys(terms)))
            held += len(counts) - before
            if held >= block_terms:
                yield _run(block)
                block.clear()
                held = 0
    if held:
        yield _run(block)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """How often each source has each term that its language keeps: lang, source, term, n, and lang_n of the language.

    ``docs`` has lang, source and text, none of them null.
    """
    runs = docs.select("lang", "source", "text").mapInArrow(index_blocks, POSTINGS)
    # Both the sums by source and those by language need no other shuffle than this one.
    merged = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return merged.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                         F.sum("docs").over(term).alias("lang_docs")).where(F.col("lang_docs") >= LEAST_DOCUMENTS).drop("lang_docs")


def _probability(n: str, total: str) -> Column:
    """1 + floor(UNIT * (n + 1) / total), in whole numbers of any size."""
    return F.expr(f"1 + ({UNIT} * (CAST({n} AS DECIMAL(27, 0)) + 1)) DIV {total}")


def _difference(p: str, q: str) -> Column:
    """floor((p - q)² / q)."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV {q}")


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare every source of a language with its other sources, and name the words that set it apart.

    ``docs`` has lang, source and text; a null counts as ''. Returns lang,
    source, part, item, value and rank. In part ``pair`` the item is another
    source, in part ``term`` one of the 200 words by which the source exceeds
    its language the most. Ranks count from 1 by falling value, ties in
    code-point order. Sources without any kept term are compared too.
    """
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = materialize(term_frequencies(docs), "term-frequencies")
    kept = counted.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = counted.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left").select(
            "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
            (F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
            (F.col("lang_total") + F.col("terms")).alias("lang_total"),
        ).withColumn("p0", F.when(F.col("terms") > 0, _probability("0", "total"))), "sources")
    known = materialize(counted.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "p0", _probability("n", "total").alias("p"), _probability("lang_n", "lang_total").alias("q")),
        "term-probabilities")

    pairs = groups.select("lang", "source", "terms", "p0").join(
        groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("item_p0")), "lang").where("source <> item")
    neither = _difference("p0", "item_p0")
    everywhere = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * neither, F.lit(0)).alias("value"))
    # The same for all words of one probability: those that this source has, and those that the other has.
    levels = known.groupBy("lang", "source", "p").agg(F.count("*").alias("words"))
    own = pairs.join(levels, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("words") * (_difference("p", "item_p0") - neither)).alias("value"))
    others = pairs.join(levels.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        "lang", "source", "item", (F.col("words") * (_difference("p0", "p") - neither)).alias("value"))
    # Words that both have were corrected twice.
    other = known.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("p0").alias("item_p0"))
    common = known.join(other, ["lang", "term"]).where("source <> item").select(
        "lang", "source", "item", (_difference("p", "item_p") - _difference("p", "item_p0") - _difference("p0", "item_p")
                                   + neither).alias("value"))
    compared = everywhere.union(own).union(others).union(common).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    telling = known.where("p > q").select("lang", "source", F.col("term").alias("item"), _difference("p", "q").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(compared, "pair").union(ranked(telling, "term").where(F.col("rank") <= MOST_TERMS_LISTED))
