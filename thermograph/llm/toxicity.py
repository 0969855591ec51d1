"""Toxicity by weak supervision.

Voters are simple and often wrong: each says that a text is toxic if it holds
one stem of a lexicon, or one pattern such as shouting. The lexicon is mined
from labelled texts. A generative model then estimates how often each voter
is right and which voters only repeat each other, and turns the votes on a text
into a probability. A linear classifier learns from these probabilities
and scores all texts.

Stems are whole words and their beginnings, so that forms of a word that no
labelled text has are known by how they begin.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.session import materialize

#: The models are fitted on so many labelled texts, drawn by a hash of their ids.
SAMPLE = 12_000
#: Size of the lexicon, and how many toxic texts of the sample must have a stem.
LEXICON, LEAST_TEXTS = 200, 2
#: A stem must be so many times as frequent in toxic texts as in others.
LEAST_LIFT = 3.0
#: Lengths of word beginnings.
BEGINNINGS = (4, 5, 6)
ROUNDS = 5
#: Log odds that a label is right, about 98 in 100: it counts as one more vote on its text.
LABEL_VOTE = 4.0
#: Strength of the pull of the classifier's weights towards 0.
RIDGE = 1.0

_WORD = re.compile(r"[^\W\d_]+")
#: Voters that know no words: shouting, strings of exclamation marks, and words masked with asterisks.
PATTERNS = (re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){4}"), re.compile(r"!{3}"), re.compile(r"\b[^\W\d_]\*{2,}"))


def stems(text: str) -> set[str]:
    """A text's words and the beginnings of its words, which end in an asterisk."""
    words = set(_WORD.findall(text.lower()))
    found = set(words)
    for length in BEGINNINGS:
        found.update([word[:length] + "*" for word in words if len(word) >= length])
    return found


@dataclass(frozen=True)
class Voters:
    """The lexicon's stems by number; the patterns follow."""

    numbers: dict[str, int]

    def __len__(self) -> int:
        return len(self.numbers) + len(PATTERNS)

    def votes(self, text: str) -> list[int]:
        """The numbers of the voters that call a text toxic."""
        found = [self.numbers[stem] for stem in self.numbers.keys() & stems(text)]
        return found + [k for k, pattern in enumerate(PATTERNS, len(self.numbers)) if pattern.search(text)]


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[self.voters.votes(text)].sum()))))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts (text, toxic) of a partition have each stem."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
            counts[toxic].update(stems(text))
    found = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), *(pa.array([count[stem] for stem in found], pa.int64()) for count in counts)],
        names=["stem", "others", "toxic"])


def mine_lexicon(labelled: DataFrame, size: int = LEXICON) -> Voters:
    """The ``size`` stems that speak most clearly for toxic texts, from (text, toxic)."""
    texts = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    share = [(F.col(name) + 0.5) / (texts.get(toxic, 0) + 1) for toxic, name in enumerate(("others", "toxic"))]
    counts = labelled.select("text", "toxic").mapInArrow(_count_stems, "stem string, others bigint, toxic bigint")
    ranked = counts.groupBy("stem").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).where(
        F.col("toxic") >= LEAST_TEXTS).withColumn("lift", share[1] / share[0]).where(F.col("lift") >= LEAST_LIFT)
    best = ranked.orderBy(F.desc(F.col("toxic") * F.ln("lift")), "stem").limit(size).collect()
    return Voters({row["stem"]: k for k, row in enumerate(best)})


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The probability that each text is toxic, from the votes on it (a row of 0 and 1 per text).

    The labels ``toxic`` give the first guess, and then are one vote among others,
    which the voters together can overrule. The voters' rates among toxic and
    other texts follow from the probabilities, and these from the rates, in
    turns. Voters that agree more than their rates explain share one vote's weight.
    """
    probability = toxic.astype(np.float64)
    for _ in range(rounds):
        weight = np.stack([1 - probability, probability])
        rates = (weight @ votes + 0.05) / (weight.sum(axis=1, keepdims=True) + 1)
        surprise = votes - weight.T @ rates
        spread = np.sqrt((surprise ** 2).sum(axis=0)) + 1e-9
        agreement = np.clip(surprise.T @ surprise / spread / spread[:, None], 0, 1)
        share = 1 / np.maximum(np.where(agreement > 0.1, agreement, 0).sum(axis=0), 1)
        present, absent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        prior = np.log((probability.sum() + 0.5) / ((1 - probability).sum() + 0.5))
        logit = prior + LABEL_VOTE * (2 * toxic - 1) + votes @ (share * (present - absent)) + (share * absent).sum()
        probability = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return probability


def fit_linear(votes: np.ndarray, probability: np.ndarray, ridge: float = RIDGE, steps: int = 12) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on probabilities, by Newton's method."""
    rows = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (probability - guess) - penalty * weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + np.diag(penalty)
        weights += np.linalg.solve(curve, slope)
    return weights


def train(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the voters, their model and the classifier on up to ``sample`` texts of (doc_id, text, toxic).

    Rows without a label do not count; null texts count as empty. Without any
    labelled text every score is 0.
    """
    known = labelled.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    drawn = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = materialize(known.join(F.broadcast(drawn), "doc_id", "left_semi").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")), "labelled-texts")
    voters = mine_lexicon(texts)
    shared = labelled.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("array<int>")
    def vote(batch: pa.Array) -> pa.Array:
        return pa.array([shared.value.votes(text.as_py()) for text in batch], pa.list_(pa.int32()))

    rows = texts.select(vote("text").alias("votes"), "toxic").collect()
    if not rows:
        return ToxicityModel(voters, np.zeros(len(voters)), -np.inf)
    votes = np.zeros((len(rows), len(voters)), dtype=np.float32)
    for k, row in enumerate(rows):
        votes[k, row["votes"]] = 1
    weights = fit_linear(votes, label_model(votes, np.array([row["toxic"] for row in rows])))
    return ToxicityModel(voters, weights[:-1], float(weights[-1]))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The probability, from 0 to 1, that the whole text of each row is toxic. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return score(F.coalesce(F.col(text), F.lit("")))
