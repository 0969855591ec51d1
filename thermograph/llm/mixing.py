"""Mixing documents to target weights by iterative proportional fitting.

Token counts are summed over every combination of source, language and topic.
The weights of these cells are then raked: scaled to the wanted total of each
source, of each language, of each topic, and again, until all totals hold at
once. No document can be kept more than once, so a second raking holds every
cell's factor to 1 at most; these factors are the probabilities to keep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import materialize

MARGINS = ("source", "lang", "topic")
#: Up to so many cells are raked in one task, which spares them the shuffles.
CELLS_PER_TASK = 200_000
#: Raking ends when no language's or topic's factor changes by more than this share in a round.
SETTLED = 1e-6
#: Targets are token shares to this power: below 1, small classes gain at the expense of large ones.
FLATTENING = {"source": 0.7, "lang": 0.8, "topic": 0.9}
#: The share of all tokens to keep.
KEPT_TOKENS = 0.8


def content_kind(text: Column) -> Column:
    """A coarse topic read off the text: a table, code or configuration, a licence notice, or prose."""
    return (F.when(text.contains(" | "), "table").when(text.contains(" = ") | text.contains("{"), "code")
            .when(text.contains("Licen"), "licence").otherwise("prose"))


def _meeting_sources(cells: DataFrame, factors: dict[str, dict[str, float]], limited: bool) -> DataFrame:
    """Add each cell's factor: those of its language and topic, and what then makes its source meet its target."""
    pairs = cells.sparkSession.createDataFrame(
        [(lang, topic, a * b) for lang, a in factors["lang"].items() for topic, b in factors["topic"].items()],
        "lang string, topic string, pair double")
    paired = cells.join(F.broadcast(pairs), ["lang", "topic"])
    source, weighted = Window.partitionBy("source"), F.col("tokens") * F.col("pair")
    if not limited:
        return paired.select(*cells.columns, (F.col("pair") * F.col("wanted") / F.sum(weighted).over(source)).alias("factor"))
    # With the k largest cells kept whole, the others need this scale; the largest of these scales is the one that fits.
    smaller = source.orderBy("pair", "lang", "topic").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("tokens").over(source) - F.sum("tokens").over(smaller)
    scales = paired.withColumn("scale", F.try_divide(F.col("wanted") - whole, F.sum(weighted).over(smaller)))
    scale = F.greatest(F.coalesce(F.max("scale").over(source), F.lit(0.0)), F.lit(0.0))
    return scales.select(*cells.columns, F.least(F.col("pair") * scale, F.lit(1.0)).alias("factor"))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], rounds: int = 50, limited: bool = False) -> DataFrame:
    """Add to each cell the factor that makes the totals of every source, language and topic meet its target.

    ``cells`` has source, lang, topic, tokens and the tokens wanted of the
    source; ``targets`` has those wanted of each language and topic. With
    ``limited`` no factor exceeds 1. Sources can be many and stay in the table;
    only sums by language and topic reach the Spark driver. Targets that cannot
    all be met are met as nearly as the last round gets.
    """
    factors = {name: dict.fromkeys(wanted, 1.0) for name, wanted in targets.items()}
    at_limit = F.lit(limited) & (F.col("factor") >= 1)
    for _ in range(rounds):
        sums = _meeting_sources(cells, factors, limited).groupBy("lang", "topic").agg(
            F.sum(F.when(at_limit, F.col("tokens")).otherwise(0.0)).alias("whole"),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("tokens") * F.col("factor"))).alias("part")).collect()
        changes = {name: dict.fromkeys(wanted, 1.0) for name, wanted in targets.items()}
        for name, wanted in targets.items():
            whole, part = dict.fromkeys(wanted, 0.0), dict.fromkeys(wanted, 0.0)
            for row in sums:
                whole[row[name]] += row["whole"]
                part[row[name]] += row["part"] * changes["lang"][row["lang"]] * changes["topic"][row["topic"]]
            for key, tokens in wanted.items():
                # Only cells below the limit can grow; when there is too much, all shrink.
                fixed = whole[key] if tokens > whole[key] + part[key] else 0.0
                growing = whole[key] + part[key] - fixed
                changes[name][key] = (tokens - fixed) / growing if growing else 1.0
            factors[name] = {key: factor * changes[name][key] for key, factor in factors[name].items()}
        if all(abs(change - 1) < SETTLED for of_class in changes.values() for change in of_class.values()):
            break
    return _meeting_sources(cells, factors, limited)


def scale_to_keep(cells: DataFrame, kept: float) -> float:
    """The scale at which probabilities of scale times factor, 1 at most, keep a share ``kept`` of all tokens.

    Newton's method: what is kept grows with the scale along straight pieces,
    ever less steep, so each step lands on the answer or short of it.
    """
    scale = 0.0
    while True:
        certain = F.col("factor") * scale >= 1
        total, full, rest = cells.agg(
            F.sum("tokens"), F.sum(F.when(certain, F.col("tokens")).otherwise(0.0)),
            F.sum(F.when(certain, 0.0).otherwise(F.col("tokens") * F.col("factor")))).first()
        following = (kept * total - full) / rest if rest else scale
        if following <= scale * (1 + 1e-12):
            return scale
        scale = following


def _shares(classes: DataFrame, name: str, given: dict[str, float]) -> DataFrame:
    """Add each class's wanted share of the kept tokens: as given, the rest by size, flattened."""
    flattened = F.col("n") ** FLATTENING[name]
    if not given:
        return classes.withColumn("share", flattened)
    by_class = F.create_map(*(F.lit(part) for item in given.items() for part in item))[F.col(name)]
    named = classes.withColumn("given", by_class.cast("double"))
    asked, others = named.agg(F.sum("given"), F.sum(F.when(F.col("given").isNull(), flattened))).first()
    left = max(1 - (asked or 0.0), 0.0) / (others or 1.0)
    return named.withColumn("share", F.coalesce("given", flattened * left)).drop("given")


def plan_mix(sums: DataFrame, kept_tokens: float = KEPT_TOKENS,
             shares: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Weigh the combinations of source, language and topic, given their tokens.

    ``shares`` can give classes of a margin the share of the kept tokens they
    should have, as in ``{"lang": {"en": 0.5}}``; the others divide what is left
    by their size, flattened. A class with fewer tokens than its share is kept
    whole and the others make up for it. Adds ``weight`` (how often the mix would
    use a document if it could repeat it, 1 on average), ``probability`` and, for
    each margin, the tokens ``asked`` of the cell's class.
    """
    shares = shares or {}
    cells, free, possible = sums, {}, {}
    for name in MARGINS:
        classes = _shares(sums.groupBy(name).agg(F.sum("tokens").alias("n")), name, shares.get(name, {}))
        total, all_shares = classes.agg(F.sum("n"), F.sum("share")).first()
        per_token = classes.select(name, F.col("n").alias("tokens"), "share", (F.col("share") / F.col("n")).alias("factor"))
        scale = scale_to_keep(per_token, kept_tokens) if total else 0.0
        wanted = per_token.select(
            name, (F.col("share") * ((total or 0) / (all_shares or 1))).alias(f"free {name}"),
            F.least(F.col("tokens"), F.col("share") * scale).alias(f"possible {name}"),
            (F.col("share") * ((total or 0) * kept_tokens / (all_shares or 1))).alias(f"asked_{name}"))
        if name != "source":
            rows = wanted.collect()
            free[name], possible[name] = ({row[name]: row[f"{kind} {name}"] for row in rows} for kind in ("free", "possible"))
        cells = cells.join(wanted, name)
    cells = materialize(cells, "cells-with-targets")
    tasks = cells.count() // CELLS_PER_TASK + 1
    weighted = materialize(rake(cells.coalesce(tasks).withColumn("wanted", F.col("free source")), free).withColumnRenamed(
        "factor", "weight"), "cell-weights").withColumn("wanted", F.col("possible source"))
    asked = [f"asked_{name}" for name in MARGINS]
    return materialize(rake(weighted.coalesce(tasks), possible, limited=True).select(
        *MARGINS, "tokens", *asked, "weight", F.col("factor").alias("probability")), "cell-probabilities")


def target_report(plan: DataFrame) -> DataFrame:
    """How near each class comes to what was asked of it: margin, class, tokens, asked and kept."""
    return reduce(DataFrame.union, (plan.groupBy(F.lit(name).alias("margin"), F.col(name).alias("class")).agg(
        F.sum("tokens").alias("tokens"), F.first(f"asked_{name}").alias("asked"),
        F.sum(F.col("tokens") * F.col("probability")).alias("kept")) for name in MARGINS))


def _with_facts(docs: DataFrame, topic: Column | None) -> DataFrame:
    """Add ``mix``: a document's source, language, topic and tokens."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("mix", F.struct(
        F.coalesce("source", F.lit("(none)")).alias("source"), F.coalesce("lang", F.lit("(none)")).alias("lang"),
        F.coalesce(content_kind(text) if topic is None else topic, F.lit("(none)")).alias("topic"),
        F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1)).cast("double").alias("tokens")))


def token_sums(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """The tokens of every combination of source, language and topic: what ``plan_mix`` starts from."""
    return materialize(_with_facts(docs, topic).groupBy(*(F.col(f"mix.{name}").alias(name) for name in MARGINS)).agg(
        F.sum("mix.tokens").alias("tokens")), "cells")


def mix(docs: DataFrame, kept_tokens: float = KEPT_TOKENS, shares: dict[str, dict[str, float]] | None = None,
        topic: Column | None = None) -> DataFrame:
    """Judge each document (doc_id, text, source, lang) for the training mix.

    Returns all columns of ``docs`` and ``mix``, a struct of topic, tokens (a
    quarter of the text's bytes, 1 at least), weight, probability and kept; see
    ``plan_mix`` for these and for ``shares``. ``topic`` can name the documents'
    own topics instead of the coarse ones read off the text. A null source,
    language or topic is a class of its own. The draw is a hash of the doc_id,
    so it is the same in every run and for repeated rows.
    """
    table = plan_mix(token_sums(docs, topic), kept_tokens, shares).select(
        *(F.col(name).alias(f"mix {name}") for name in MARGINS),
        F.col("weight").alias("mix weight"), F.col("probability").alias("mix chance"))
    judged = _with_facts(docs, topic)
    for name in MARGINS:
        judged = judged.withColumn(f"mix {name}", F.col(f"mix.{name}"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) / float(2**53)
    return judged.join(table, [f"mix {name}" for name in MARGINS], "left").withColumn("mix", F.struct(
        "mix.topic", F.col("mix.tokens").cast("long").alias("tokens"), F.col("mix weight").alias("weight"),
        F.col("mix chance").alias("probability"), (draw < F.col("mix chance")).alias("kept"),
    )).select(*(F.col(f"`{name}`") for name in docs.columns if name != "mix"), "mix")
