"""Line deduplication against a comparison of all lines, and the whole corpus pipeline on a small corpus."""

from __future__ import annotations

import random
import time

import corpus_pipeline
from pyspark.sql import functions as F

from thermograph.llm import line_duplicates


def _one_edit(a, b):
    if a == b:
        return True
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1:] == b[at + (len(b) >= len(a)):] if len(a) >= len(b) else a[at:] == b[at + 1:]


def test_lines_go_as_a_comparison_of_all_lines_says(spark):
    rng = random.Random(4)
    # Made-up lines, many of them one or two words away from another.
    bases = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(4, 16))] for _ in range(60)]
    texts = []
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(bases))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = [rng.choice("xyz")] * rng.randint(0, 1)
            lines.append((" " * rng.randint(1, 2)).join(words))
        texts.append("\n".join(lines))
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            gone = len(words) >= 5 and any(words == other or (
                min(len(words), len(other)) >= 10 and abs(len(words) - len(other)) <= 1 and _one_edit(words, other))
                for other in seen)
            seen.append(words)
            kept += [] if gone else [line]
        expected.append("\n".join(kept))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["text"] for row in line_duplicates.without_duplicate_lines(table).collect()}
    assert [got[k] for k in range(len(texts))] == expected and expected != texts


def test_a_text_of_very_many_equal_lines_takes_no_time(spark):
    line = "one line that is said over and over again\n"
    table = spark.createDataFrame([(1, line * 200_000)], "doc_id long, text string")
    started = time.monotonic()
    row = line_duplicates.without_duplicate_lines(table).first()
    assert (row["text"], row["n_lines_removed"]) == (line, 199_999)
    assert time.monotonic() - started < 120


def test_the_pipeline_keeps_clean_documents_and_packs_every_token_once(spark, scratch_dir, corpus, docs):
    columns = ["doc_id", "text", "lang", "source", "mix", "predicted"]
    documents = docs.select("doc_id", "text", "lang", "source", F.lit("own").alias("mix"), F.lit("own").alias("predicted"))
    stage_input = documents.where("doc_id IS NOT NULL").withColumn("n_chars", F.length("text").cast("long"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = corpus_pipeline.materialize(stage(spark, stage_input, scratch_dir), name.replace(" ", "-"))
        assert stage_input.columns == [*columns, "n_chars"]
        assert {tuple(row) for row in stage_input.select("mix", "predicted").distinct().collect()} == {("own", "own")}
        kept[name] = {row["doc_id"] for row in stage_input.select("doc_id").collect()}
    clean = set(range(40))
    assert clean <= kept["language identification"] and clean <= kept["near-duplicate removal"]
    assert kept["line deduplication"].isdisjoint({100, 101, 102}) and kept["source mixing"] <= kept["near-duplicate removal"]

    documents.write.parquet(f"{scratch_dir}/corpus/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{scratch_dir}/corpus")
    assert {row["doc_id"] for row in pieces.select("doc_id").distinct().collect()} == kept["source mixing"]
    placed = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("length"))
    assert placed.where("length <> doc_tokens").count() == 0

    documents.limit(0).write.parquet(f"{scratch_dir}/nothing/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/nothing").count() == 0
