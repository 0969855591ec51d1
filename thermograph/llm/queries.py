"""The operators applied to the tables of a data folder.

Each function takes a session and a folder that holds the tables as
``<table>.parquet``, works on the whole table and returns one row per document
(or piece, or conversation) with the figures that describe the result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import (
    chat, divergence, fill_middle, language, line_duplicates, mixing, near_duplicates, packing, quality, sharding,
    toxicity,
)
from thermograph.llm import personal_data as pii
from thermograph.llm.slots import with_slots


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out() -> Column:
    """Whether a document is in fold 2 of 4, by the CRC-32 of its id; its labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the labelled ones.

    The labels of the fourth fold are never seen, so they can measure the accuracy.
    """
    docs = documents(spark, data_dir)
    held_out = _is_held_out()
    model = language.train(language.labelled_samples(docs.where(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.predict_language(docs, model).alias("p"),
    ).select("doc_id", "held_out", "p.lang_pred", "p.score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current quality policy."""
    ledger = quality.with_ledger(documents(spark, data_dir))
    return ledger.select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
        "ledger.n_repeat_words",
        (~quality.passes(F.col("ledger.failed"), "base")).alias("base_failed"),
        quality.passes(F.col("ledger.failed")).alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the formatted examples of each conversation."""
    examples = chat.to_examples(turns)
    said = F.when(F.col("complete"), chat.read_turns(F.col("formatted")))
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"),
        F.size(said).alias("n_turns"),
        F.sha2(F.array_join(F.transform(said, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.when(F.col("loss_length") > 0, chat.read_trainable(
            F.col("formatted"), F.col("loss_start"), F.col("loss_length"))).otherwise("").alias("trainable"))
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trainable"))),
                                       lambda e: e.trainable), "")
    return read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        trained.alias("trained"), F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def shard_assignments(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, and the shard it would have with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tree = sharding.even_tree(shards)
    placed = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.placement(F.col("doc_id"), tree)["shard"].alias("shard"),
        sharding.placement(F.col("doc_id"), sharding.with_new_region(tree, shards))["shard"].alias("grown_shard"))
    return with_slots(placed, "shard", [F.xxhash64("doc_id"), F.col("doc_id")]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, at 85 % of three-word shingles in common."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), width=3, percent=85)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return packing.pack(documents(spark, data_dir), packing.default_ranks_path())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document, as counts by kind and as spans."""
    found = pii.find_personal_data(documents(spark, data_dir))

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind))

    def listed(spans: str) -> Column:
        order = F.transform(spans, lambda s: F.struct(
            F.array_position(F.array(*map(F.lit, pii.KINDS)), s.kind).alias("rank"), s.start.alias("start"),
            s.end.alias("end"), s.kind.alias("kind")))
        return F.array_join(F.transform(F.sort_array(order), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.withColumn("all", F.concat("base", "learnt")).select(
        "doc_id",
        *(counted(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight in the training mix and whether it was drawn."""
    return mixing.mix(documents(spark, data_dir)).select("doc_id", "source", "lang", "mix.*")


def documents_without_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one of the corpus."""
    return line_duplicates.without_duplicate_lines(documents(spark, data_dir))


#: The result of ``source_differences`` in SQL, for checking it against another engine.
SOURCE_DIFFERENCES_SQL = Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words tell them apart."""
    return divergence.source_divergence(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Every document's toxicity, learnt from three of four folds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~_is_held_out())
    model = toxicity.train(docs.join(labels, "doc_id"))
    return docs.select("doc_id", _is_held_out().alias("held_out"), toxicity.toxicity(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def fill_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, and digests of its text in that form and restored from it."""
    formatted = documents(spark, data_dir).select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n"),
        fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("cut"))
    return formatted.select(
        "doc_id", "n", "cut.form", "cut.prefix_chars", "cut.middle_chars", F.sha2("cut.output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("cut.output"), F.col("cut.form")), 256).alias("restored_sha256"))
