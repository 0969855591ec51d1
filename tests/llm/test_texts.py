"""Differences between sources, toxicity and fill-in-the-middle: against SQL, held-out texts and exact round trips."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from thermograph.llm import divergence, fill_middle, queries, toxicity


def test_sources_differ_as_sql_says(spark, docs):
    rows = docs.select("doc_id", "text", "lang", "source")
    # Made-up terms: one in each case and script, one in two documents only, one as text of its own language.
    extra = [(900 + k, f"Straße STRASSE straße İx-y the the {'rare' if k < 2 else ''}", "de", f"src{k}") for k in range(4)]
    extra += [(950, "alone alone", "xx", "a"), (951, None, "xx", "b"), (952, "one two", None, None), (953, "two", None, "b")]
    rows = rows.union(spark.createDataFrame(extra, rows.schema))
    documents = pa.Table.from_pylist([row.asDict() for row in rows.collect()])
    expected = duckdb.connect().register("documents", documents).sql(queries.SOURCE_DIFFERENCES_SQL).fetchall()
    got = divergence.source_divergence(rows.withColumn("term", F.lit("clash")))
    assert {tuple(row) for row in got.collect()} == set(expected) and len(expected) > 100
    assert divergence.source_divergence(rows.limit(0)).count() == 0


def test_full_blocks_are_handed_on_as_sorted_runs():
    texts = pa.table({"lang": ["en"] * 3, "source": ["a", "b", "a"], "text": ["b a a", "c a", "d"]}).to_batches()
    runs = [run.to_pydict() for run in divergence.index_blocks(iter(texts), block_terms=4)]
    assert [run["term"] for run in runs] == [["a", "a", "b", "c"], ["d"]]
    assert (runs[0]["source"], runs[0]["n"], runs[0]["docs"]) == (["a", "b", "a", "b"], [2, 1, 1, 1], [1, 1, 1, 1])


def test_indexing_takes_little_longer_than_finding_the_terms():
    rng = random.Random(5)
    # Made-up words, most of them rare.
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(300)) for _ in range(500)]
    batches = pa.table({"lang": ["en"] * 500, "source": ["a", "b"] * 250, "text": texts}).to_batches()

    def seconds(work) -> float:
        times = []
        for _ in range(5):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    found = seconds(lambda: Counter(term for text in texts for term in re.findall("[a-z]+", text.lower())))
    indexed = seconds(lambda: list(divergence.index_blocks(iter(batches))))
    assert indexed < 5 * found


def _labelled(rng, count):
    # Made-up words; toxic texts use one word list, or words that begin alike.
    rows = []
    for k in range(count):
        words = ["".join(rng.choices("aeioklmnrst", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 200))]
        toxic = int(k % 8 == 0)
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["zonk", "fnord", "grumz" + rng.choice(words)])
        rows.append((k, " ".join(words), toxic))
    return rows


def test_toxic_texts_are_found_and_clean_ones_left_alone(spark):
    rows = _labelled(random.Random(11), 1600)
    odd = [(9000, None, 0), (9001, "", None), (9002, "x" * 100_000, None), (None, "no id", 1), (9003, "one", 7)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 1200 OR doc_id >= 9000 OR doc_id IS NULL"))
    scores = {row["doc_id"]: row["score"] for row in table.select(
        "doc_id", toxicity.toxicity(table, model).alias("score")).collect()}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[9000] < 0.3 and scores[9001] == scores[9000]
    unseen = [(scores[k] >= 0.3, bool(toxic)) for k, _, toxic in rows[1200:]]
    assert sum(found and toxic for found, toxic in unseen) >= 45  # of 50
    assert sum(found and not toxic for found, toxic in unseen) <= 3  # of 350
    nothing = toxicity.train(table.limit(0))
    assert table.select(toxicity.toxicity(table, nothing).alias("score")).distinct().collect() == [(0.0,)]


def test_votes_that_repeat_each_other_count_as_one():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    right = [np.where(rng.random(4000) < rate, truth, ~truth) for rate in (0.9, 0.85, 0.8)]
    votes = np.stack([*right, *[right[2]] * 6], axis=1).astype(np.float32)
    labels = np.where(rng.random(4000) < 0.95, truth, ~truth).astype(int)
    posterior = toxicity.label_model(votes, labels)
    # Seven copies of the weakest vote do not overrule the two better ones together with the label.
    assert ((posterior > 0.5) == truth).mean() > 0.95


def test_middles_are_moved_and_moved_back(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "has <S> in it", "<", "<S", "P>", "\U0001F600é\n" * 50, "x" * 50_000]
    texts += ["".join(rng.choices("ab<>PSM \U0001F600", k=rng.randint(0, 12))) for _ in range(2000)]
    table = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)] + [(None, "no id", "clash")],
                                  "doc_id long, text string, form string")
    cut = table.select("doc_id", "text", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("cut"))
    rows = cut.select("*", fill_middle.restored(F.col("cut.output"), F.col("cut.form")).alias("restored")).collect()
    forms = {"plain": 0, "psm": 0, "spm": 0}
    for row in rows:
        text, (form, prefix, middle, output) = row["text"] or "", row["cut"]
        forms[form] += 1
        assert row["restored"] == text
        if form == "plain":
            assert (prefix, middle, output) == (None, None, text)
            continue
        first, second, third = text[:prefix], text[prefix:prefix + middle], text[prefix + middle:]
        assert output == {"psm": f"<P>{first}<S>{third}<M>{second}", "spm": f"<S>{third}<P>{first}<M>{second}"}[form]
    assert min(forms.values()) > 100
    assert table.limit(0).select(fill_middle.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
