"""The station name that a mistyped town most likely means.

Two texts are at most two edits apart only if one of three parts of the one
occurs in the other, moved by two places at most. So a name gives three keys
and a text a few dozen, and names meet texts where keys are equal; no text is
compared with all names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MOST_EDITS = 2


@F.pandas_udf(StringType())
def comparable(texts: pd.Series) -> pd.Series:
    """Texts in composed Unicode form and lower case, without white space at the ends."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text).lower().strip(), na_action="ignore")


def _name_keys(text: Column, edits: int) -> Column:
    """Hashes of a text's ``edits`` + 1 parts, each with its number and the text's length."""
    n, parts = F.length(text), edits + 1
    return F.array(*(F.xxhash64(n, F.lit(part), _part(text, n, part, parts, F.lit(0))) for part in range(parts)))


def _part(text: Column, n: Column, part: int, parts: int, moved: Column) -> Column:
    """What a text of length ``n``, cut into parts, has as one of them; ``moved`` places to the right."""
    start, end = (F.floor(n * at / parts).cast("int") for at in (part, part + 1))
    return text.substr(start + moved + 1, end - start)


def _text_keys(text: Column, edits: int) -> Column:
    """The keys of all names that a text can be within ``edits`` of."""
    steps = F.array(*(F.lit(step) for step in range(-edits, edits + 1)))
    parts = edits + 1

    def occurrences(n: Column, part: int) -> Column:
        # A part moved beyond the beginning cannot occur there.
        places = F.filter(steps, lambda step: F.floor(n * part / parts) + step >= 0)
        return F.transform(places, lambda step: F.xxhash64(n, F.lit(part), _part(text, n, part, parts, step)))

    lengths = F.filter(F.transform(steps, lambda step: F.length(text) + step), lambda n: n >= 0)
    return F.array_distinct(F.flatten(F.transform(
        lengths, lambda n: F.flatten(F.array(*(occurrences(n, part) for part in range(parts)))))))


def town_name_suggestions(requests: DataFrame, names: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """For each requested town that is no station name exactly: how often it was asked for, and the nearest name.

    Case, white space at the ends and Unicode form do not count as
    differences. Names further than ``edits`` away are not suggested. Ties go
    to the first name in code-point order.
    """
    towns = requests.where("town IS NOT NULL").groupBy("town").agg(F.count("*").alias("requests")).join(
        names.select(F.col("name").alias("town")), "town", "left_anti").withColumn("text", comparable("town"))
    known = names.select("name", comparable("name").alias("name_text"))
    # A text much longer than any name has no keys to look up.
    longest = known.agg(F.max(F.length("name_text")).alias("longest"))
    near = towns.join(F.broadcast(longest), F.length("text") <= F.col("longest") + edits).select(
        "town", "text", F.explode(_text_keys(F.col("text"), edits)).alias("key")).join(
        known.select("name", "name_text", F.explode(_name_keys(F.col("name_text"), edits)).alias("key")), "key")
    distance = F.levenshtein("text", "name_text")
    best = near.select("town", distance.alias("distance"), "name").where(F.col("distance") <= edits).groupBy("town").agg(
        F.min(F.struct("distance", "name")).alias("best"))
    return towns.join(best, "town", "left").select(
        "town", "requests", F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))
