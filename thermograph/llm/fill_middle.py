"""Fill-in-the-middle documents through a piece table.

A document is a list of descriptors, each naming a buffer and a stretch of it.
The buffers, which are the text and the marks, never change: cutting a
document splits a descriptor, rearranging it permutes them, and only reading it
puts text together. Restoring a document does the same the other way round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: The parts of a document in the order each form shows them.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
#: Percentage of documents that are cut, and of these, that show the suffix first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20

CUT = "form string, prefix_chars bigint, middle_chars bigint, output string"


class Piece(NamedTuple):
    """A stretch of a buffer, in code points."""

    buffer: str
    start: int
    end: int


def cut(piece: Piece, places: Iterable[int]) -> list[Piece]:
    """Split a piece at some places of its buffer, given in order."""
    bounds = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(bounds, bounds[1:])]


def read(pieces: Iterable[Piece]) -> str:
    """The text that pieces describe."""
    return "".join(piece.buffer[piece.start:piece.end] for piece in pieces)


def marked(parts: dict[str, Piece], form: str) -> list[Piece]:
    """The pieces of a cut document in the order of its form, each behind its mark."""
    return [piece for mark in ORDERS[form] for piece in (Piece(mark, 0, len(mark)), parts[mark])]


def parts_of(output: str, form: str) -> dict[str, Piece]:
    """The prefix, suffix and middle as pieces of a formatted document.

    No mark can arise where a text meets a mark, as each begins with the only < and ends with the only > in it.
    """
    first, second, third = ORDERS[form]
    at = output.index(second), output.index(third)
    bounds = [(len(first), at[0]), (at[0] + len(second), at[1]), (at[1] + len(third), len(output))]
    return {mark: Piece(output, *bound) for mark, bound in zip(ORDERS[form], bounds)}


def draws(seed: int, key: str) -> list[int]:
    """Four numbers below 2**32 from a hash of a document's key."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def arrange(text: str, key: str, seed: int = 1) -> tuple[str, int | None, int | None, str]:
    """A document's form, the lengths of its prefix and middle (None if plain) and its text in that form."""
    one, other, whether, which = draws(seed, key)
    if not text or whether % 100 >= CUT_PERCENT or any(mark in text for mark in MARKS):
        return PLAIN, None, None, text
    places = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    prefix, middle, suffix = cut(Piece(text, 0, len(text)), places)
    form = "spm" if which % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return form, places[0], places[1] - places[0], read(marked({PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}, form))


def restore(output: str, form: str) -> str:
    """The document that a formatted one was made from."""
    if form == PLAIN:
        return output
    parts = parts_of(output, form)
    return read(parts[mark] for mark in (PREFIX, MIDDLE, SUFFIX))


def fill_in_middle(text: Column, key: Column, seed: int = 1) -> Column:
    """A struct of form, prefix_chars, middle_chars and output for the whole text of each row.

    A hash of ``key`` decides on the cuts and the form, so equal keys are cut
    alike in every run. Null texts count as empty, null keys as the empty key,
    and empty texts are plain.
    """

    @F.arrow_udf(CUT)
    def format_texts(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [arrange(text.as_py(), key.as_py(), seed) for text, key in zip(texts, keys)]
        columns = zip(*rows) if rows else ([],) * 4
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            names=["form", "prefix_chars", "middle_chars", "output"])

    return format_texts(F.coalesce(text, F.lit("")), F.coalesce(key.cast("string"), F.lit("")))


def restored(output: Column, form: Column) -> Column:
    """The original text of each formatted document."""

    @F.arrow_udf("string")
    def restore_texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(text.as_py(), form.as_py()) for text, form in zip(outputs, forms)], pa.string())

    return restore_texts(output, form)
