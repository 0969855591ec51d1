"""A small corpus with copies, edits, odd rows and a column whose name clashes with the operators' own."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"en": ["the", "ing", "tion", "and", "wh", "er"], "de": ["sch", "ung", "keit", "der", "ein", "ich"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    # Made-up words; only their syllables tell the languages apart.
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for k in range(40):
        lang = "en" if k % 3 else "de"
        rows.append((k, "\n".join(prose(rng, lang, rng.randint(12, 60)) for _ in range(4)), lang, f"src{k % 4}"))
    words = rows[5][1].split(" ")
    words[20] = "changed"
    odd = [None, "", " \n\t ", "one", "12 34", rows[5][1], " ".join(words), "x" * 5000, "a b " * 3000]
    rows += [(100 + k, text, None, None) for k, text in enumerate(odd)]
    return rows + [rows[5]]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame([(*row, "clash") for row in corpus],
                                 "doc_id long, text string, lang string, source string, size string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
