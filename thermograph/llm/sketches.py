"""Document fingerprints: sketches that keep every shingle hash below a fraction of all values.

The sketch of a text grows with the text, unlike one of fixed size, so a short
document can be found inside a very long one. Two sketches are merged by a
union, and the share of one that lies in the other estimates containment.

From ``LEAST_HASHES`` times ``SCALE`` different shingles on the fraction is one
in ``SCALE``. Below that it is doubled until enough hashes are left to tell
texts apart, so the shortest texts keep all of theirs. Sketches of different
fractions are compared at the smaller one. To look for a short text in a long
one, sketch the long one at the short one's ``scale``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermograph.llm.quality import split_words

#: Words to a shingle.
WIDTH = 5
#: One in so many shingle hashes of a long text is kept; a power of 2.
SCALE = 8
#: A text with so many different shingles keeps about this number of hashes at least.
LEAST_HASHES = 64


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _below(hashes: Column, scale: Column) -> Column:
    """The hashes in the lowest 1/scale of all values."""
    return _bound(F.lit(2**63 - 1) / scale, lambda limit: F.filter(hashes, lambda h: h <= limit))


def _shingle_hashes(text: Column, width: int) -> Column:
    """The different hashes, from 0 to 2^63 - 1, of a text's shingles; fewer than ``width`` words are one shingle."""

    def shingles(words: Column) -> Column:
        whole = F.transform(F.slice(words, 1, F.least(F.size(words), F.lit(1))),
                            lambda _: F.xxhash64(F.array_join(words, " ")))
        windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0))),
                              lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))))
        return F.array_distinct(F.transform(F.when(F.size(words) < width, whole).otherwise(windows),
                                            lambda h: F.shiftrightunsigned(h, 1)))

    return _bound(split_words(F.coalesce(text, F.lit(""))), shingles)


def _scale_for(hashes: Column) -> Column:
    scale, chosen = SCALE, F
    while scale > 1:
        chosen = chosen.when(F.size(hashes) >= LEAST_HASHES * scale, F.lit(scale))
        scale //= 2
    return chosen.otherwise(F.lit(1))


def scale_for(text: Column, width: int = WIDTH) -> Column:
    """One in how many hashes the sketch of a text keeps."""
    return _bound(_shingle_hashes(text, width), _scale_for)


def sketch(text: Column, scale: Column | None = None, width: int = WIDTH) -> Column:
    """A text's sketch: ``scale``, and the sorted ``hashes`` that fall into the lowest 1/scale of all values.

    Without a given ``scale`` the text's own is taken. A text without words,
    or a null, has no hashes.
    """

    def kept(hashes: Column) -> Column:
        return _bound(_scale_for(hashes) if scale is None else scale, lambda s: F.struct(
            s.cast("int").alias("scale"), F.sort_array(_below(hashes, s)).alias("hashes")))

    return _bound(_shingle_hashes(text, width), kept)


def coarsened(sketch: Column, scale: Column) -> Column:
    """The sketch as it would be at ``scale``, which must not be lower than its own."""
    return F.struct(scale.cast("int").alias("scale"), _below(sketch["hashes"], scale).alias("hashes"))


def _at_common_scale(first: Column, second: Column, use) -> Column:
    """``use(a, b, scale)`` with the hashes of both sketches at the larger of their scales."""
    def aligned(pair: Column) -> Column:
        return _bound(F.greatest(pair["a"]["scale"], pair["b"]["scale"]), lambda scale: _bound(F.struct(
            _below(pair["a"]["hashes"], scale).alias("a"), _below(pair["b"]["hashes"], scale).alias("b")),
            lambda both: use(both["a"], both["b"], scale)))

    return _bound(F.struct(first.alias("a"), second.alias("b")), aligned)


def merge(first: Column, second: Column) -> Column:
    """The sketch of two texts together, at the larger of both scales."""
    return _at_common_scale(first, second, lambda a, b, scale: F.struct(
        scale.alias("scale"), F.sort_array(F.array_union(a, b)).alias("hashes")))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its scale, a colon, and its hashes in hexadecimal, separated by commas."""
    return F.concat(sketch["scale"].cast("string"), F.lit(":"),
                    F.array_join(F.transform(sketch["hashes"], lambda h: F.lower(F.hex(h))), ","))


def containment(first: Column, second: Column) -> Column:
    """The estimated share of the smaller text's shingles that the larger one has, from 0 to 1.

    Two sketches without hashes are alike (1), one without and one with are not (0).
    """

    def share(a: Column, b: Column, _: Column) -> Column:
        smaller = F.least(F.size(a), F.size(b))
        return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
            F.when(F.size(a) == F.size(b), F.lit(1.0)).otherwise(F.lit(0.0)))

    return _at_common_scale(first, second, share)
