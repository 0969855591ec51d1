"""Line deduplication by deletion neighbourhoods.

Two lines are within one edit of each other (a word inserted, deleted or
replaced) exactly if they agree after at most one word is taken out of each.
So every line emits a hashed key for itself and for each variant without one
of its words, and lines meet where their keys are equal; no pair of lines is
formed otherwise. A line goes if an earlier one lies within the edit bound.

Few lines have such a partner. One edit leaves the first or the last words of a
line as they were, so only lines that share those with another emit variants.

Words are runs of characters other than white space. In scripts written without
spaces every character takes the part of a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.bitmaps import split_by_likely_keys
from thermograph.operators.ranking import with_row_index
from thermograph.session import materialize

#: Lines of fewer words are never removed: they are headings, list marks and the like.
LEAST_WORDS = 5
#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF00}-\x{FFEF}\x{20000}-\x{3FFFF}"
#: Lines without spaces are measured by their length: so many of those characters, or so many others in one run that
#: is not all punctuation, as a ruled line is.
LEAST_UNSPACED, LEAST_RUN = 10, 40
#: Lines of fewer words must be equal to count as duplicates; one edit would change too much of them.
LEAST_WORDS_EDITED = 10
#: Removed lines are marked in groups of about so many, and at most so many in all, which takes 64 MB.
GROUP_MARKS, MOST_MARKS = 64, 1 << 25


def _has_words(line: Column, count: int) -> Column:
    """Whether a line with single spaces between its words has so many, found without splitting it."""
    return F.length(F.substring_index(line, " ", count - 1)) < F.length(line)


def _can_be_removed(line: Column) -> Column:
    """Whether a line is long enough to be removed: in words, or in characters if it has no spaces."""
    return (line.rlike(rf"^\s*+(?:\S++\s++){{{LEAST_WORDS - 1}}}\S")
            | ((F.octet_length(line) > F.length(line)) & line.rlike(rf"(?:[{UNSPACED}][^{UNSPACED}]*+){{{LEAST_UNSPACED}}}"))
            | line.rlike(rf"^\s*+(?=\p{{Punct}}*+[^\p{{Punct}}\s])\S{{{LEAST_RUN},}}+\s*+$"))


def _with_single_spaces(line: Column) -> Column:
    """The words of a line with one space between them."""
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(f"[{UNSPACED}]")
    uneven = F.lit(False)
    for white in ("  ", "\t", "\r", "\f", "\v"):
        uneven |= line.contains(white)
    uneven |= line.startswith(" ") | line.endswith(" ")
    apart = F.when(unspaced, F.regexp_replace(line, f"([{UNSPACED}])", " $1 ")).otherwise(line)
    return F.when(unspaced | uneven, F.trim(F.regexp_replace(apart, r"\s+", " "))).otherwise(line)


def _place() -> Column:
    """A number that orders lines by document, then by line; as a plain number it is cheap to take the lowest of."""
    return (F.col("doc_id").cast("decimal(20,0)") * F.lit(2**31) + F.col("line")).cast("decimal(31,0)").alias("place")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line: doc_id, line and content."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _ends(line: Column) -> list[Column]:
    """Hashes of a line's first and last words. One edit changes at most one of the two."""
    half = LEAST_WORDS_EDITED // 2
    long_enough = _has_words(line, LEAST_WORDS_EDITED)
    return [F.when(long_enough, F.xxhash64(F.lit(end), F.substring_index(line, " ", count))).alias(end)
            for end, count in (("opening", half), ("ending", -half))]


def _halves(words: Column) -> Column:
    """Hashes of a line's halves, as they are and as they would be if a word were taken out of the other half."""
    n = F.size(words)

    def first(length: Column) -> Column:
        return F.xxhash64(F.lit("first"), length, F.slice(words, 1, length))

    def last(length: Column) -> Column:
        return F.xxhash64(F.lit("last"), length, F.slice(words, n - length + 1, length))

    half, shorter = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return F.array_distinct(F.array(first(half), last(n - half), first(shorter), last(n - 1 - shorter)))


def _sharing(lines: DataFrame, name: str, keys: Column) -> DataFrame:
    """The ``name`` of each line that has one of its keys in common with another line."""
    keyed = lines.select(name, F.explode(keys).alias("key"))
    common = materialize(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "common-keys")
    return _with_keys(keyed, common, "key").select(name).distinct()


def _with_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows joined to those of ``wanted`` with their key; few of the others are shuffled."""
    likely, _ = split_by_likely_keys(rows, wanted, key)
    return likely.join(wanted, key)


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of each line (id, number, words): one for the line (left_out null) and one for each word left out.

    A key is made of the hashes of all words and their positions. Running
    sums over a line give those before and after each word, so the work grows
    with the length of the line and not with its square.
    """
    # Whole lines are smaller to shuffle than their words one by one. Those joined by id are not shuffled again.
    words = lines.repartition("id").select("id", "number", F.posexplode("words").alias("at", "word"))
    line = Window.partitionBy("id", "number")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summed = words.select(
        "number", "at",
        F.bit_xor(F.xxhash64("word", "at")).over(before).alias("before"),
        F.bit_xor(F.xxhash64("word", F.col("at") - 1)).over(line.orderBy("at").rowsBetween(
            Window.unboundedPreceding, 0)).alias("until"),
        F.bit_xor(F.xxhash64("word", F.col("at") - 1)).over(line).alias("all"))
    without = summed.select(
        "number", F.col("at").alias("left_out"),
        F.coalesce("before", F.lit(0)).bitwiseXOR(F.col("all")).bitwiseXOR(F.col("until")).alias("key"))
    whole = words.groupBy("id", "number").agg(F.bit_xor(F.xxhash64("word", "at")).alias("key"))
    return without.unionByName(whole.select("number", F.lit(None).cast("int").alias("left_out"), "key"))


def _edited(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """The places of lines (id, place, words) within one edit of an earlier one, among those with a number.

    Where a key meets, the earliest line stands for all: lines that agree
    without the word at one position are all within one edit of each other.
    """
    keys = materialize(_variants(_with_keys(lines, numbers.select("id", "number"), "id")), "line-variants")
    replaced = keys.where("left_out IS NOT NULL")
    earliest = F.min("number").alias("earlier")
    # The same word replaced: equal without it.
    alike = materialize(replaced.groupBy("key", "left_out").agg(earliest, F.count("*").alias("n")).where("n > 1").drop("n"),
                        "lines-alike")
    likely, _ = split_by_likely_keys(replaced, alike, "key")
    by_position = likely.join(alike, ["key", "left_out"]).select("number", "earlier")
    # A word more or less: one line equals the other without a word.
    whole = keys.where("left_out IS NULL").select("number", "key")
    shortened, _ = split_by_likely_keys(replaced, whole, "key")
    shortened = materialize(shortened, "shortened-lines")
    longer = whole.join(shortened.groupBy("key").agg(earliest), "key").select("number", "earlier")
    shorter = shortened.join(whole.groupBy("key").agg(earliest), "key").select("number", "earlier")
    found = by_position.union(longer).union(shorter).where("earlier < number").distinct()
    ids = numbers.select("id", "number")
    pairs = materialize(found.join(ids, "number").join(ids.toDF("earlier_id", "earlier"), "earlier").select("id", "earlier_id"),
                        "line-pairs")
    earlier = lines.select(F.col("id").alias("earlier_id"), F.col("words").alias("earlier_words"))
    return _with_keys(earlier, _with_keys(lines, pairs, "id"), "earlier_id").where(
        within_one_edit(F.col("words"), F.col("earlier_words"))).select("place").distinct()


def within_one_edit(words: Column, others: Column) -> Column:
    """Whether two lists of words differ by at most one word inserted, deleted or replaced."""
    n, m = F.size(words), F.size(others)
    differs = F.filter(F.transform(words, lambda w, i: F.when(~w.eqNullSafe(F.get(others, i)), i)),
                       lambda i: i.isNotNull())
    at = F.coalesce(F.get(differs, F.lit(0)), n)

    def rest(of: Column, skipped: Column) -> Column:
        return F.slice(of, at + 1 + skipped, F.size(of))

    return (F.abs(n - m) <= 1) & (
        rest(words, (n >= m).cast("int")) == rest(others, (m >= n).cast("int")))


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """The lines (doc_id, line) that repeat an earlier one of the corpus, up to one edit.

    Earlier means a lower doc_id, then a lower line number, from 0. Equal
    lines are first reduced to the earliest, so a line that a third of all
    documents share is one row from there on.
    """
    lines = _lines(docs)
    removable = lines.where(_can_be_removed(F.col("content"))).withColumn("content", _with_single_spaces(F.col("content")))
    identity = ["line_hash", "second_hash"]
    content = F.col("content")
    keyed = materialize(removable.select(
        "doc_id", "line", F.xxhash64(content).alias("line_hash"), F.xxhash64(F.lit("again"), content).alias("second_hash"),
        *_ends(content)), "lines")
    first = materialize(keyed.groupBy(*identity).agg(
        F.min(_place()).alias("place"), F.first("opening").alias("opening"), F.first("ending").alias("ending"),
        F.count("*").alias("n")), "distinct-lines")

    partnered = materialize(
        _sharing(first.where("opening IS NOT NULL"), "place", F.array("opening", "ending")), "lines-with-partners")
    # Few lines have a partner, so the texts of the others are left out. The odd one that slips in goes below.
    likely, _ = split_by_likely_keys(lines.select(_place(), "content"), partnered, "place")
    candidates = materialize(likely.select(
        F.monotonically_increasing_id().alias("id"), "place", F.split(_with_single_spaces(F.col("content")), " ").alias("words")),
        "partnered-lines").where(F.size("words") >= LEAST_WORDS_EDITED)
    near = materialize(_sharing(candidates, "place", _halves(F.col("words"))).join(partnered, "place"), "lines-sharing-halves")
    # Lines are numbered without their texts.
    close = _with_keys(candidates.select("id", "place"), near, "place")
    numbers = materialize(with_row_index(close, [F.col("place")], "number"), "line-numbers")
    gone = _edited(candidates, numbers).withColumn("edited", F.lit(True))

    # Of equal lines the earliest stays, or none if that one is an edit of an earlier line.
    judged = materialize(first.join(gone, "place", "left").where("n > 1 OR edited").select(
        *identity, F.col("place").alias("earliest"), "edited"), "repeated-lines")
    return keyed.join(judged, identity).where(
        F.col("edited").isNotNull() | (_place() > F.col("earliest"))).select("doc_id", "line").distinct()


def _without_lines(text: Column, removed: Column) -> Column:
    """A text without some of its lines, which are given by number in rising order.

    What lies between two removed lines is kept as a slice, so the work grows
    with the number of lines alone.
    """
    lines = F.split(text, "\n")
    given = F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines))).alias("bounds"))

    def kept(text: Column) -> Column:
        gaps = F.sequence(F.lit(0), F.size(text.bounds) - 2)
        return F.flatten(F.transform(gaps, lambda i: F.slice(
            text.lines, F.get(text.bounds, i) + 2, F.get(text.bounds, i + 1) - F.get(text.bounds, i) - 1)))

    # As an element of an array the text is split once, and not again for each gap.
    return F.transform(F.array(given), lambda text: F.array_join(kept(text), "\n"))[0]


def _marks(removed: DataFrame) -> tuple[DataFrame, Column, Callable[[Column], Column]]:
    """Marks of two bytes for the removed lines, by groups of documents; a document's group; and the mark of a line.

    About one other line in a thousand has the mark of a removed one of its group.
    Very many lines of one document have no marks, nor have those beyond ``MOST_MARKS``.
    """
    groups = (removed.agg(F.sum(F.size("removed lines"))).first()[0] or 0) // GROUP_MARKS + 1
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups))

    def mark(line: Column) -> Column:
        return (F.pmod(F.xxhash64("doc_id", line), F.lit(1 << 16)) - (1 << 15)).cast("smallint")

    marked = removed.where((F.size("removed lines") <= GROUP_MARKS) & (group < MOST_MARKS // GROUP_MARKS))
    marks = marked.groupBy(group.alias("marked group")).agg(
        F.flatten(F.collect_list(F.transform("removed lines", mark))).alias("marks"))
    return materialize(marks, "line-marks"), group, mark


def without_duplicate_lines(docs: DataFrame) -> DataFrame:
    """The documents with every line removed that repeats an earlier one, up to one edit.

    Adds n_lines_removed; all other columns stay. Lines of fewer than five
    words stay, those of fewer than ten must be equal to an earlier one to go.
    White space does not tell lines apart. Lines without spaces go by their length.
    Null texts and documents without an id are returned as they are, and rows
    that share a doc_id count as one document.
    """
    removed = materialize(duplicate_lines(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("removed lines")), "removed-lines")
    marks, group, mark = _marks(removed)

    def with_marked_lines(rows: DataFrame) -> DataFrame:
        numbers = F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1)
        marked = F.filter(numbers, lambda line: F.array_contains("marks", mark(line)))
        return rows.join(F.broadcast(marks), F.col("doc_id").isNotNull() & (group == F.col("marked group")), "left").select(
            *(F.col(f"`{name}`") for name in rows.columns),
            F.coalesce(F.when(F.col("marks").isNotNull(), marked), F.array().cast("array<int>")).alias("marked lines"))

    def shortened(rows: DataFrame, lines: str) -> DataFrame:
        gone = F.coalesce(F.size(lines), F.lit(0))
        return rows.withColumns({
            "text": F.when(F.col(lines).isNull() | (gone == 0), F.col("text")).otherwise(_without_lines(F.col("text"), F.col(lines))),
            "n_lines_removed": F.when(F.col(lines).isNull(), 0).otherwise(gone),
        }).drop(lines)

    # The marks go to the documents, so that few texts are shuffled: those whose marks do not tell exactly the removed lines.
    marked = materialize(with_marked_lines(docs.select("doc_id", "text")).select("doc_id", "marked lines"), "marked-lines")
    unclear = materialize(marked.where(F.size("marked lines") > 0).join(removed, "doc_id", "full").where(
        ~F.col("marked lines").eqNullSafe(F.col("removed lines"))).select("doc_id").distinct(), "unclear-documents")
    likely, clear = split_by_likely_keys(docs, unclear, "doc_id")
    return shortened(likely.join(removed, "doc_id", "left"), "removed lines").unionByName(
        shortened(with_marked_lines(clear), "marked lines"))
