"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept and the
data folder. ``run`` writes every stage's result to the shared folder and
reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import language, line_duplicates, mixing, near_duplicates, packing
from thermograph.session import materialize

#: Documents whose language leads the runner-up by less are rejected; at 0.5 the two are level. With four languages, of
#: which three are equally far off, this is a share of 0.3 among all.
LEAST_LEAD = 0.5625


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language as predicted; documents without a recognisable language go."""
    model = language.train(language.labelled_samples(docs))
    predicted = language.predict_language(docs, model)
    # As a row of its own the prediction is made once; a filter on a plain column would make it a second time.
    judged = docs.select("*", F.inline(F.array(F.struct(predicted.alias("predicted language")))))
    found = F.col("predicted language")
    return judged.where((found["lang_pred"] != language.UNDETERMINED) & (found["lead"] >= LEAST_LEAD)).withColumn(
        "lang", found["lang_pred"]).select(*docs.columns)


def remove_duplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents left without text go."""
    return line_duplicates.without_duplicate_lines(docs).where(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target weights."""
    judged = mixing.mix(docs.withColumnRenamed("mix", "mix before"))
    return judged.where("mix.kept").drop("mix").withColumnRenamed("mix before", "mix").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(docs, packing.default_ranks_path())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_duplicate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
