"""Personal data in texts: fixed patterns, and more found by the company they keep.

E-mail and IP addresses, card and phone numbers are found by their form. These
certain finds are seeds: the words around them become patterns ("reach me at
_"), and whatever else with digits or an @ stands in the same places is a
possible identifier. Patterns and instances form a graph. In each round a
pattern is as trustworthy as the instances it has, and an instance as the best
of its patterns; instances that end up trusted are reported as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import materialize

#: Forms by kind, and what a text must contain for it to be worth a search. Repeats never give back what they took,
#: and a search starts only where a run of such characters starts, so the time stays in proportion to the text.
FORMS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
KINDS = tuple(FORMS)
#: Five digits, in a row or in groups with a space, dot, hyphen or closing bracket between them.
DIGITS = r"[0-9](?:(?:[.-]|\)? |\))?[0-9]){4}"
#: Possible identifiers: parts of a text with an @ or five digits. A space ends a part unless it joins groups of fewer
#: than five digits, as in phone numbers; the number of groups is bounded so that rows of figures are not one match.
POSSIBLE = (rf"(?<![^\s\"'(])(?:\((?=[0-9]{{1,4}}\)[ .-]?[0-9]))?+(?=[^\s\"'(]*?(?:{DIGITS}|@))[^\s\"'(]++"
            r"(?:(?<=[0-9]\)?)(?<![0-9]{5}) (?=[0-9])[^\s\"'(]++){0,9}+", rf"{DIGITS}|@")
#: Marks that end a sentence or bracket and not an identifier.
CLOSING = ".,;:!?)]}>"
#: Words of context, as many before as after, are looked for within so many characters.
CONTEXT_CHARACTERS = 40
#: Long lists and texts are worked on in blocks of so many elements or characters, which keeps the time in proportion
#: to their length: appending to a list copies it, and a character is found by counting from the start.
BLOCK = 256

ROUNDS = 3
#: A pattern needs so many different instances, and is trusted less the fewer it has.
LEAST_INSTANCES = 3
TRUSTED = 0.6

SPAN = "struct<kind: string, start: int, end: int, found: string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums_before(numbers: Column, first: Column) -> Column:
    """For each number, ``first`` and all numbers before it added up."""
    return F.aggregate(
        numbers, F.struct(first.alias("sum"), F.array().cast("array<int>").alias("sums")),
        lambda state, n: F.struct((state["sum"] + n).alias("sum"), F.array_append(state["sums"], state["sum"]).alias("sums")),
        lambda state: state["sums"])


def running_starts(lengths: Column) -> Column:
    """Where each of many adjoining parts starts, given their lengths."""
    def in_blocks(numbers: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(BLOCK)), lambda at: at <= F.size(numbers))
        return F.transform(firsts, lambda at: F.slice(numbers, at, F.lit(BLOCK)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        return F.flatten(F.zip_with(blocks, _sums_before(totals, F.lit(0)), _sums_before))

    return _let(_let(lengths, in_blocks), joined)


def matches(text: Column, kind: str, form: str, needs: str) -> Column:
    """All matches of a form from left to right, as spans in code points with the text found."""
    gaps, found = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))

    def located(parts: Column) -> Column:
        starts = running_starts(F.transform(parts, lambda part: F.length(part["gap"]) + F.length(part["found"])))
        return F.zip_with(parts, starts, lambda part, start: F.struct(
            F.lit(kind).alias("kind"), (start + F.length(part["gap"])).alias("start"),
            (start + F.length(part["gap"]) + F.length(part["found"])).alias("end"), part["found"].alias("found")).cast(SPAN))

    # There is one gap more than there are matches: the one after the last.
    parts = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda part: part["found"].isNotNull())
    return F.when(text.rlike(needs), _let(parts, located)).otherwise(F.array().cast(f"array<{SPAN}>"))


def possible_spans(text: Column) -> Column:
    """The possible identifiers of a text, without the punctuation after them."""
    def trimmed(span: Column) -> Column:
        found = F.rtrim(span["found"], F.lit(CLOSING))
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"),
                        (span["start"] + F.length(found)).alias("end"), found.alias("found"))

    return F.transform(matches(text, "", *POSSIBLE), trimmed)


def _passes_luhn(digits: Column) -> Column:
    backwards = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(backwards, lambda d, i: d.cast("int") * (i % 2 + 1)), F.lit(0),
        lambda sum_, d: sum_ + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether a match of a form is what it looks like: address parts, check digit and number of digits."""
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    count = F.length(digits)
    return (F.when(span["kind"] == "ip", ~F.exists(
                F.split(span["found"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) > 3)
                & ~F.exists(F.split(span["found"], r"\."), lambda p: F.right(p, F.lit(3)).cast("int") > 255))
            .when(span["kind"] == "card", F.when(count.between(13, 19), _passes_luhn(digits)).otherwise(False))
            .when(span["kind"] == "phone", count.between(9, 15))
            .otherwise(True))


def base_spans(text: Column) -> Column:
    """The valid matches of all forms, by kind and then from left to right."""
    return F.filter(F.concat(*(matches(text, kind, *FORMS[kind]) for kind in KINDS)), is_valid)


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """The characters of a text from ``start`` to before ``end``, read from the blocks they lie in."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.substring(near, start - first * BLOCK + 1, end - start)


def _contexts(blocks: Column, span: Column) -> Column:
    """The patterns a span stands in: the two words before it, and the word on either side."""
    def plain(part: Column) -> Column:
        return F.regexp_replace(F.lower(part), "[0-9]+", "0")

    def patterns(around: Column) -> Column:
        before, after = around["before"], around["after"]
        two = F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1)
        last, following = F.regexp_extract(before, r"(\S+)\s*$", 1), F.regexp_extract(after, r"^\s*(\S+)", 1)
        return F.filter(F.array(F.when(two != "", F.concat(two, F.lit(" _"))),
                                F.when((last != "") & (following != ""), F.concat_ws(" _ ", last, following))),
                        lambda pattern: pattern.isNotNull())

    return _let(F.struct(
        plain(_cut(blocks, F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0)), span["start"])).alias("before"),
        plain(_cut(blocks, span["end"], span["end"] + CONTEXT_CHARACTERS)).alias("after")), patterns)


def trusted_instances(occurrences: DataFrame) -> DataFrame:
    """Score the graph of patterns and instances and return the trusted ones: kind and found.

    ``occurrences`` has kind (null unless certain), found and pattern. The
    graph holds each edge once, however often it occurs.
    """
    edges = materialize(occurrences.select("kind", "found", "pattern").distinct(), "pattern-edges")
    seeds = edges.where("kind IS NOT NULL").select("kind", "found", F.lit(1.0).alias("trust")).distinct()
    counts = edges.groupBy("pattern").agg(F.countDistinct("found").alias("n")).where(F.col("n") >= LEAST_INSTANCES)
    graph = materialize(edges.select("found", "pattern").distinct().join(counts, "pattern"), "pattern-graph")
    trusted = seeds
    for _ in range(ROUNDS):
        patterns = graph.join(trusted, "found").groupBy("pattern", "kind").agg(
            (F.sum("trust") / (F.first("n") + 1)).alias("trust"))
        learnt = graph.join(patterns, "pattern").groupBy("kind", "found").agg(F.max("trust").alias("trust"))
        trusted = materialize(
            learnt.union(seeds).groupBy("kind", "found").agg(F.max("trust").alias("trust")), "trusted-instances")
    return trusted.where(F.col("trust") >= TRUSTED).groupBy("found").agg(F.max_by("kind", "trust").alias("kind"))


def _apart_from_certain(spans: DataFrame) -> DataFrame:
    """Drop the possible identifiers (kind null) that share characters with a certain one of the same ``row``."""
    in_order = Window.partitionBy("row").orderBy("start", "end", "kind")
    certain = F.col("kind").isNotNull()
    before = F.max(F.when(certain, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # The next certain one is the first of those that follow, so the frame need not be searched to its end.
    after = F.min(F.when(certain, F.col("start"))).over(
        Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(
            Window.unboundedPreceding, -1))
    return spans.withColumn("certain before", before).withColumn("certain after", after).where(
        certain | ~(F.coalesce(F.col("certain before") > F.col("start"), F.lit(False))
                    | F.coalesce(F.col("certain after") < F.col("end"), F.lit(False)))).drop("certain before", "certain after")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in documents (doc_id, text).

    Returns doc_id, base (spans of known form) and learnt (further spans, found by
    their context and apart from any base one): arrays of kind, start, end and found,
    in code points with the end exclusive. Null and empty texts have none. Rows that
    share a doc_id share their learnt spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.select("doc_id", text.alias("text"), base_spans(text).alias("base"),
                        possible_spans(text).alias("possible"))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def with_patterns(blocks: Column) -> Column:
        return F.transform(F.concat("base", "possible"), lambda s: F.struct(
            F.when(s.kind != "", s.kind).alias("kind"), s.start.alias("start"), s.end.alias("end"),
            s.found.alias("found"), _contexts(blocks, s).alias("patterns")))

    with_context = materialize(spans.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "base", _let(blocks, with_patterns).alias("all")), "spans")
    each = materialize(_apart_from_certain(
        with_context.select("row", "doc_id", F.explode("all").alias("s")).select("row", "doc_id", "s.*")).drop("row"), "each-span")
    trusted = trusted_instances(each.select("kind", "found", F.explode("patterns").alias("pattern")))
    learnt = each.where("kind IS NULL").drop("kind").join(trusted, "found").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("kind", "start", "end", "found"))).alias("learnt"))
    return with_context.select("doc_id", "base").join(learnt, "doc_id", "left").withColumn(
        "learnt", F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")))
