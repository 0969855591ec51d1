"""Operators on documents against brute-force versions, with odd rows and empty tables."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermograph.llm import (
    components, language, line_duplicates, mixing, near_duplicates, packing, personal_data, quality, sharding, sketches,
)
from thermograph.session import path_bytes, shared_dir

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_language_is_learnt_from_labelled_text(docs, no_docs):
    model = language.train(language.labelled_samples(docs))
    got = docs.select("doc_id", "lang", language.predict_language(docs, model).alias("p")).select("*", "p.*").collect()
    assert all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in got if r["lang"])
    assert {r["lang_pred"] for r in got if r["doc_id"] in (100, 101, 102, 104)} == {"und"}
    nothing = language.train(language.labelled_samples(no_docs))
    assert {r[0]["lang_pred"] for r in docs.select(language.predict_language(docs, nothing)).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts_in_the_samples(spark):
    rows = spark.range(60 * 60).select(F.lit("en").alias("lang"), F.concat(F.lit("text "), F.col("id") % 60).alias("text"))
    sample = language.labelled_samples(rows)["en"].split("\n")
    assert len(sample) == len(set(sample)) == 50


def test_the_lead_does_not_shrink_with_more_languages(docs):
    samples = language.labelled_samples(docs)
    # Thirty made-up languages that are all as far from English as German is.
    many = language.train({"en": samples["en"], **{f"de{k:02}": samples["de"] for k in range(30)}})
    few = language.train(samples)
    rows = docs.where("lang = 'en'").select(
        language.predict_language(docs, few).alias("few"), language.predict_language(docs, many).alias("many")).collect()
    assert all(np.isclose(r["few"]["lead"], r["many"]["lead"]) and r["many"]["lang_pred"] == "en" for r in rows)


def test_quality_measurements_and_ablations(docs, corpus):
    ledger = quality.with_ledger(docs)
    assert ledger.columns == [*docs.columns, "ledger"]
    texts = {row[0]: row[1] or "" for row in corpus}
    for row in ledger.select("doc_id", "ledger.*").collect():
        words = WORD.findall(texts[row["doc_id"]])
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if count[window] > 1 for j in range(3)}
        lines = [line for line in texts[row["doc_id"]].split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    failed = ledger.select("ledger.failed").cache()
    few = {r["rule"]: r["n_failed"] for r in quality.ablations(failed).collect()}["few_words"]
    assert few == failed.where("failed & 1 = 1").count() > 0


def test_sketches_estimate_containment(spark):
    words = [f"w{k}" for k in range(4000)]
    rows = spark.createDataFrame([(" ".join(words), " ".join(words[:1000]), " ".join(reversed(words)))], "a string, b string, c string")
    a, b, c = (sketches.sketch(F.col(x)) for x in "abc")
    row = rows.select(sketches.containment(a, b), sketches.containment(a, c), F.size(a["hashes"]),
                      sketches.merge(a, b) == a, F.size(sketches.sketch(F.lit(None).cast("string"))["hashes"])).first()
    assert row[0] > 0.95 and row[1] == 0 and 400 < row[2] < 600 and row[3] and row[4] == 0


def test_short_texts_are_found_in_a_long_one(spark):
    rng = np.random.default_rng(11)
    words = [f"w{k}" for k in range(4000)]
    rows = []
    for length in (1, 4, 5, 8, 12, 20, 100, 400, 900):
        for start in rng.integers(0, 3000, 10):
            # Made-up texts: the second of each pair has another word in its middle.
            cut = words[start:start + length]
            rows += [(" ".join(cut), " ".join(words)), (" ".join([*cut[:length // 2], "other", *cut[length // 2 + 1:]]), " ".join(words))]
    short, long = F.col("short"), F.col("long")
    pairs = spark.createDataFrame(rows, "short string, long string")
    for row in pairs.select("*", sketches.containment(sketches.sketch(short), sketches.sketch(long, sketches.scale_for(short)))
                            .alias("estimate")).collect():
        own = shingles(row["short"], 5)
        exact = len(own & shingles(row["long"], 5)) / len(own)
        assert abs(row["estimate"] - exact) <= (0 if len(own) < 128 else 0.05)


def test_personal_data_by_form_and_by_context(spark):
    # Made-up addresses and numbers; the last text's number fails its check digit but stands where card numbers do.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004", "30000000000004",
             "3530111333300000", "4012888888881881", "4222222222222"]
    texts = [f"please charge my card {card} for this" for card in cards] + ["please charge my card 9999888877776666 for this"]
    texts += ["a@b.c_d@e.f, 1.2.3.4.5.6.7.8 or 999.1.1.1 and +1 (017) 555-7713.", None, "", "x" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in got[9]["base"]] == [
        ("email", 0, 5), ("email", 5, 11), ("ip", 13, 20), ("ip", 21, 28), ("phone", 46, 63)]
    assert [s.found for s in got[8]["learnt"]] == ["9999888877776666"] and not got[8]["base"]
    assert all(not got[k]["base"] and not got[k]["learnt"] for k in (10, 11, 12))


def test_possible_identifiers_in_all_their_forms(spark):
    # Made-up numbers and addresses.
    forms = {"12345678.": "12345678", "12345678,": "12345678", "AB123456C": "AB123456C", "joe@intranet": "joe@intranet",
             "555-867-5309": "555-867-5309", "078-05-1120": "078-05-1120", "555 867 5309;": "555 867 5309",
             "555.867.5309)": "555.867.5309", "(555) 867-5309": "(555) 867-5309", "(12345)": "12345",
             "12345678 2": "12345678", "no 12 or 1234": None, "x" * 20000: None, "12 " * 20000: "12 12 12 12 12 12 12 12 12 12"}
    rows = spark.createDataFrame([(f"call {form} now", found) for form, found in forms.items()], "text string, wanted string")
    for row in rows.select("text", "wanted", personal_data.possible_spans(F.col("text")).alias("spans")).collect():
        assert [s.found for s in row.spans][:1] == [row.wanted][:row.wanted is not None]
        assert all(row.text[s.start:s.end] == s.found for s in row.spans)


def test_identifiers_in_groups_and_before_punctuation_are_learnt(spark):
    # Made-up addresses and numbers.
    texts = [f"you can reach me at person{k}@example.com" for k in range(8)]
    texts += ["you can reach me at 555-867-5309, or not", "you can reach me at joe@intranet."]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {s.found for r in found.collect() for s in r["learnt"]} == {"555-867-5309", "joe@intranet"}


def shingles(text: str, width: int) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(docs, no_docs, corpus):
    sets = {row[0]: shingles(row[1], 3) for row in corpus}
    lowest = {key: key for key in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            lowest[b] = min(lowest[a], lowest[b])
    got = near_duplicates.near_duplicates(docs, width=3, percent=85).collect()
    assert len(got) == len(corpus)
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in got} == {
        key: (lowest[key], len(sets[key])) for key in sets}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_chains_through_crowded_buckets_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    # Made-up texts around one shared passage: only neighbours in a chain are similar enough to be linked.
    passage = " ".join(f"p{k}" for k in range(320))
    chains = [[f"{passage} " + " ".join(f"{name}{k}" for k in range(at * 25, at * 25 + 80)) for at in range(30)]
              for name in "uv"]
    for chain in chains:
        sets = [shingles(text, 3) for text in chain]
        assert all((100 * len(a & b) >= 85 * len(a | b)) == (j == i + 1)
                   for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2))
    ids = np.random.default_rng(5).permutation(60).reshape(2, 30).tolist()
    rows = [(key, text) for keys, chain in zip(ids, chains) for key, text in zip(keys, chain)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {key: min(keys) for keys in ids for key in keys}


def test_parity_bitmaps_never_overstate_a_difference():
    rng = np.random.default_rng(7)
    for size in (0, 1, 50, 5000):
        hashes = np.unique(rng.integers(0, 2**64, size + size // 4 + 1, dtype=np.uint64))
        one, other = hashes[:size], hashes[size // 4:]
        bits = np.bitwise_count(near_duplicates.parity(one).view(np.uint64) ^ near_duplicates.parity(other).view(np.uint64))
        assert 0 < bits.sum() <= len(np.setxor1d(one, other))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 40)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(1, 31)}, 40: 40, 50: 40}


def test_lines_within_one_edit_of_an_earlier_one_go(spark, no_docs):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [f"{line}\nkeep me", line.replace("four", "4"), line.replace("two ", ""), line.replace("ten", "ten more"),
             line.replace("one", "1").replace("ten", "10"), f"short line\n{line}\nshort line", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_duplicates.without_duplicate_lines(docs).collect()}
    # The fifth line is two edits from the first and more from the others.
    assert got == {0: texts[0], 1: "", 2: "", 3: "", 4: texts[4], 5: "short line\nshort line", 6: None, 7: ""}
    assert line_duplicates.without_duplicate_lines(no_docs).count() == 0


def test_lines_are_numbered_without_moving_their_texts(spark):
    # Made-up lines that begin alike, two of them within one edit.
    rng = random.Random(3)
    texts = ["one two three four five " + " ".join(f"{rng.getrandbits(64):x}" for _ in range(500)) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate([*texts, texts[7] + " more"])], "doc_id long, text string")
    shared_dir(spark)
    numbered = spark.sparkContext.getCheckpointDir()
    before = path_bytes(spark, numbered)
    assert [tuple(row) for row in line_duplicates.duplicate_lines(docs).collect()] == [(40, 0)]
    assert path_bytes(spark, numbered) - before < sum(map(len, texts)) / 10


@pytest.fixture()
def repeated_lines(spark, scratch_dir):
    """Made-up documents in one file, by falling doc_id; each repeats one or two lines of the first."""
    rng = random.Random(5)
    lines = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(12)) for _ in range(20)]
    rows = [(k, f"text {k}\n{lines[k % 20]}\nmore {k}\n{lines[k % 7]}") for k in range(400, 0, -1)]
    spark.createDataFrame([*rows, (0, "\n".join(lines))], "doc_id long, text string").coalesce(1).write.parquet(scratch_dir)
    return spark.read.parquet(scratch_dir)


def test_documents_lose_lines_without_being_shuffled(spark, repeated_lines):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = [(row["doc_id"], row["text"]) for row in line_duplicates.without_duplicate_lines(repeated_lines).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert dict(got) == {0: repeated_lines.where("doc_id = 0").first()["text"], **{k: f"text {k}\nmore {k}" for k in range(1, 401)}}
    # Documents that are not shuffled come in the order of their file.
    assert sum(one[0] == other[0] + 1 for one, other in zip(got, got[1:])) > 300


@pytest.mark.parametrize("bound", [{"MOST_MARKS": 0}, {"GROUP_MARKS": 1}, {"GROUP_MARKS": 1 << 20}])
def test_lines_go_whether_or_not_they_are_marked(repeated_lines, monkeypatch, bound):
    for name, value in bound.items():
        monkeypatch.setattr(line_duplicates, name, value)
    got = {row["doc_id"]: (row["text"], row["n_lines_removed"])
           for row in line_duplicates.without_duplicate_lines(repeated_lines).where("doc_id > 0").collect()}
    assert got == {k: (f"text {k}\nmore {k}", 2) for k in range(1, 401)}


def test_lines_are_measured_by_their_words_or_else_their_length(spark):
    # Made-up lines.
    stay = ["    }", "    ", "\t\t\t\treturn x", "  if a:", "-" * 60, "第一章", "</div>"]
    go = ["one\ttwo\tthree\tfour\tfive", "    total = first + second", "这是一个没有空格的很长的句子", "a1" * 30]
    texts = ["\n".join(stay + go)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_duplicates.without_duplicate_lines(docs).collect()}
    assert got == {0: texts[0], 1: "\n".join(stay)}


def test_packing_places_every_token_once(docs, no_docs, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = Counter()
    for key, text, *_ in corpus:
        lengths[key] += len(reference.encode(text or "", add_special_tokens=False).ids) + 1
    placed, sequences = Counter(), defaultdict(list)
    for row in packing.pack(docs, packing.default_ranks_path()).collect():
        placed[row["doc_id"]] += row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert placed == lengths
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack(no_docs, packing.default_ranks_path()).count() == 0


def test_added_tokens_have_their_own_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["end<|endoftext|>start", "<|endoftext|>", "one two  <|endoftext|> three four <|endoftext|>\n\n<|endoftext|>five six",
             "a <|endoftext| > b <|endoftext|><|endoftext|>"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", packing.token_ids("text", packing.default_ranks_path()).alias("ids")).collect()
    for row in rows:
        assert row["ids"][:-1] == reference.encode(row["text"], add_special_tokens=False).ids


def test_patterns_come_close_to_a_known_perfect_packing():
    # 5,000 whole sequences of size 64, each cut at random: no packing of the pieces needs fewer.
    rng = np.random.default_rng(3)
    cuts = [np.diff([0, *sorted(rng.choice(np.arange(1, 64), rng.integers(1, 6), replace=False)), 64]) for _ in range(5000)]
    demand = np.bincount(np.concatenate(cuts), minlength=65)[1:]
    plan = packing.choose_patterns(demand)
    assert (sum(count * pattern for count, pattern in plan) == demand).all()
    assert 5000 <= sum(count for count, _ in plan) <= 5050


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([("a", "x", "t", 10.0, 50.0), ("a", "y", "t", 20.0, 50.0), ("b", "x", "t", 30.0, 50.0),
                                   ("b", "y", "t", 40.0, 50.0)],
                                  "source string, lang string, topic string, tokens double, wanted double")
    rows = mixing.rake(cells, {"lang": {"x": 60.0, "y": 40.0}, "topic": {"t": 100.0}}).orderBy("source", "lang").collect()
    weights = np.array([row["tokens"] * row["factor"] for row in rows]) / 100
    assert np.allclose([weights[:2].sum(), weights[::2].sum()], [.5, .6])


def test_every_source_has_a_target_of_its_own(spark):
    # Made-up documents of equal length: 250 sources with one each and one source with 250.
    rows = [(k, "some text", f"site{min(k, 250)}", "en") for k in range(500)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).collect()
    small, large = ({round(r["mix"]["weight"], 6) for r in got if (r["source"] == "site250") == big} for big in (False, True))
    assert len(small) == len(large) == 1
    assert np.isclose(small.pop() / large.pop(), 250 ** (1 - mixing.FLATTENING["source"]), rtol=1e-4)
    assert np.isclose(sum(r["mix"]["tokens"] * r["mix"]["probability"] for r in got), mixing.KEPT_TOKENS * 1500)


def test_mixing_judges_every_document(docs, no_docs, corpus):
    got = mixing.mix(docs).select("mix.*").collect()
    assert len(got) == len(corpus) and all(0 <= r["probability"] <= 1 for r in got)
    assert mixing.mix(no_docs).count() == 0


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(4000)
    tree = sharding.even_tree(10)
    trees = [tree, sharding.with_new_region(tree, 10)]
    rows = keys.select(*(sharding.placement(F.col("id"), tree)["shard"] for tree in trees)).collect()
    assert all(new in (old, 10) for old, new in rows) and any(new == 10 for _, new in rows)
    assert all(300 < n < 500 for n in Counter(old for old, _ in rows).values())


def test_weight_shifted_inside_a_rack_or_region_moves_rows_only_there(spark):
    tree = {"north": {"a": {0: 1.0, 1: 1.0}, "b": {2: 2.0}}, "south": {"c": {3: 1.0, 4: 3.0}}}
    in_rack = {**tree, "north": {"a": {0: 0.5, 1: 1.5}, "b": {2: 2.0}}}
    in_region = {**tree, "north": {"a": {0: 1.0, 1: 2.0}, "b": {2: 1.0}}}
    rows = spark.range(8000).select(*(sharding.placement(F.col("id"), t)["shard"] for t in (tree, in_rack, in_region))).collect()
    assert {(old, new) for old, new, _ in rows if old != new} == {(0, 1)}
    moved = {(old, new) for old, _, new in rows if old != new}
    assert moved and all(old < 3 and new < 3 for old, new in moved)
    assert all(abs(n / 1000 - weight) < 0.15 for n, weight in zip(
        [n for _, n in sorted(Counter(old for old, *_ in rows).items())], (1, 1, 2, 1, 3)))
