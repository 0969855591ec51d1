"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built over labelled text. A document
is then cut greedily into the longest phrases that occur in that text: the
more alike the two are, the longer the phrases and the fewer of them. Each
count is normalised by the length of the labelled text (a longer text offers
longer matches by chance) and the language with the fewest wins.

The automata are small, whatever the size of the corpus, and go to the
executors as one transition table. There, whole batches of texts are parsed
side by side in NumPy, one table look-up per letter and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.word_hashes import utf8_slices

#: Phrases end at the border of a block of this many letters, so blocks can be parsed side by side.
BLOCK = 256
#: How strongly the score follows the ratio between the languages' phrase counts.
SHARPNESS = 8
#: The prediction for a text without letters.
UNDETERMINED = "und"

PREDICTION = "lang_pred string, score double, lead double"

_SEPARATOR, _PAD, _UNSEEN = 0, 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages in one table.

    ``table[state + letter]`` is twice the next state, plus one if a phrase
    ended before the letter. States are row offsets of the table.
    """

    languages: list[str]
    letters: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    log_sizes: np.ndarray


def _letters_of(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Map bytes to letters; runs of digits, punctuation and white space become one separator."""
    mapped = letters[data]
    keep = mapped != _SEPARATOR
    keep[1:] |= keep[:-1]
    return mapped[keep]


def _suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text.tolist():
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in follow[at]:
            follow[at][letter] = state
            at = link[at]
        if at >= 0:
            target = follow[at][letter]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and follow[at].get(letter) == target:
                    follow[at][letter] = copy
                    at = link[at]
        last = state
    return follow


def train(samples: dict[str, str]) -> LanguageModel:
    """Build the model from one text per language."""
    languages = sorted(samples)
    texts = {name: np.frombuffer(samples[name].encode(), dtype=np.uint8) for name in languages}
    letters = np.full(256, _SEPARATOR, dtype=np.uint8)
    letters[ord("a"):ord("z") + 1] = letters[ord("A"):ord("Z") + 1] = letters[128:] = _UNSEEN
    seen = np.unique(np.concatenate([*texts.values(), np.zeros(0, dtype=np.uint8)]))
    seen = np.unique(np.where((seen >= ord("A")) & (seen <= ord("Z")), seen + 32, seen))
    seen = seen[letters[seen] == _UNSEEN]
    letters[seen] = np.arange(len(seen)) + _UNSEEN + 1
    letters[ord("A"):ord("Z") + 1] = letters[ord("a"):ord("z") + 1]
    width = _UNSEEN + 1 + len(seen)
    tables, roots, first = [], [], 0
    for name in languages:
        follow = _suffix_automaton(_letters_of(texts[name], letters))
        # A letter that does not continue the phrase starts the next one.
        restart = np.full(width, first * 2 + 1, dtype=np.int64)
        for letter, state in follow[0].items():
            restart[letter] += state * width * 2
        table = np.tile(restart, (len(follow), 1))
        for state, moves in enumerate(follow):
            table[state, list(moves)] = [2 * (first + width * to) for to in moves.values()]
        table[:, _PAD] = 2 * (first + width * np.arange(len(follow)))
        tables.append(table.ravel())
        roots.append(first)
        first += table.size
    sizes = np.array([max(len(texts[name]), 2) for name in languages])
    dtype = np.int32 if 2 * first < 2**31 else np.int64
    return LanguageModel(languages, letters, np.concatenate(tables).astype(dtype) if tables else np.zeros(0, dtype),
                         np.array(roots, dtype=dtype), np.log2(sizes))


def phrase_counts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of phrases in each language, and its number of letters."""
    parsed = [_letters_of(data[a:b], model.letters) for a, b in zip(offsets[:-1], offsets[1:])]
    lengths = np.array([len(text) for text in parsed])
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.full(int(blocks.sum()) * BLOCK, _PAD, dtype=np.uint8)
    for text, end, count in zip(parsed, ends, blocks):
        start = (end - count) * BLOCK
        padded[start:start + len(text)] = text
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    state = np.repeat(model.roots[:, None], columns.shape[1], axis=1)
    phrases = np.ones(state.shape, dtype=np.int32)
    for letter in columns:
        state += letter
        move = model.table.take(state)
        phrases += move & 1
        state = move >> 1
    sums = np.zeros((len(model.languages), columns.shape[1] + 1), dtype=np.int64)
    np.cumsum(phrases, axis=1, out=sums[:, 1:])
    return (sums[:, ends] - sums[:, ends - blocks]).T, lengths


def _has_letter(text: bytes) -> bool:
    return any(character.isalpha() for character in text.decode("utf-8", "replace"))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    names, scores, leads = [], [], []
    for data, offsets in utf8_slices(texts):
        counts, lengths = phrase_counts(model, data, offsets)
        entropy = counts * model.log_sizes / np.maximum(lengths, 1)[:, None]
        order = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        weight = (least[:, None] / np.maximum(entropy, 1e-9)) ** SHARPNESS
        # The winner's weight is 1; a model of one language has no runner-up.
        second = np.sort(weight, axis=1)[:, -2] if weight.shape[1] > 1 else np.zeros(len(weight))
        for k, (best, share) in enumerate(zip(order, 1 / np.maximum(weight.sum(axis=1), 1))):
            known = _has_letter(data[offsets[k]:offsets[k + 1]].tobytes())
            names.append(model.languages[best] if known else UNDETERMINED)
            scores.append(float(share) if known else 0.0)
            leads.append(float(1 / (1 + second[k])) if known else 0.0)
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(leads, pa.float64())],
        names=["lang_pred", "score", "lead"])


def labelled_samples(docs: DataFrame, lang: str = "lang", text: str = "text",
                     texts_per_language: int = 50, letters_per_text: int = 400) -> dict[str, str]:
    """A bounded sample of labelled text for each language, to build its automaton from.

    Up to ``texts_per_language`` different texts are drawn by a hash of their content
    and give ``letters_per_text`` characters each, from their middle. The
    bound depends on the number of languages alone.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    labelled = known.where(F.length("text") > 0).withColumn("draw", F.xxhash64("text"))
    # Copies share their hash: without them, a text counts once however often it occurs.
    drawn = labelled.select("lang", "draw").distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")),
    ).where(F.col("rank") <= texts_per_language).drop("rank")
    middle = F.substring(F.col("text"), F.greatest(F.lit(1), (F.length("text") - letters_per_text) / 2).cast("int"),
                         F.lit(letters_per_text))
    parts = labelled.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min(middle).alias("sample"))
    samples = {name: [] for (name,) in known.select("lang").distinct().collect()}
    for row in sorted(parts.collect(), key=lambda row: row["draw"]):
        samples[row["lang"]].append(row["sample"])
    return {name: "\n".join(texts) for name, texts in samples.items()}


def predict_language(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct column (``lang_pred``, ``score``, ``lead``) for the whole text of each row.

    ``lang_pred`` is ``und`` with score and lead 0 where the text is null, empty or has
    no letter. The score, from 0 to 1, is the winner's share among all
    languages; ties go to the first language by name. The lead, from 0.5 to 1,
    is its share against the runner-up alone, whatever the number of languages.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                        F.lit(0.0).alias("lead"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(shared.value, texts)

    return predict(text)
