"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit; the measurements
behind it are kept beside the bits. A policy is a named set of rules, so trying
another policy, or asking what a rule costs, is bit arithmetic over the stored
ledger and reads no text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each rule's name and the measurements that fail it, in bit order. Append only: stored bits keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "odd_word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
    "shouting": lambda m: 2 * m.n_upper > m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
}

#: Versions of the rule sets in use. A published version is never changed.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "2024-1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"),
    "2024-2": tuple(RULES),
}
CURRENT_POLICY = "2024-2"


#: Bits of a sort key that hold a window's position; the others hold its hash.
POSITION_BITS = 24


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also when ``use`` reads it from within a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Windows are compared by their hash. Sorting the hashes, each with its
    position in the low bits, brings equal windows together, so the work is
    n log n in the number of words.
    """
    position = (1 << POSITION_BITS) - 1
    hash_bits = (1 << 63) - 1 - position

    keys = F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(F.lit(hash_bits)).bitwiseOR(i.cast("long"))))

    def repeated_starts(keys: Column) -> Column:
        as_next = F.filter(keys, lambda x, k: x.bitwiseXOR(F.get(keys, k + 1)) <= position)
        as_last = F.filter(keys, lambda x, k: x.bitwiseXOR(F.get(keys, k - 1)) <= position)
        both = _let(as_next, lambda x: F.when(F.size(x) == 0, x).otherwise(F.array_union(x, as_last)))
        return F.sort_array(F.transform(both, lambda x: x.bitwiseAND(F.lit(position))))

    def covered(starts: Column) -> Column:
        """Each window adds its words up to the start of the next repeated one."""
        return F.aggregate(
            F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(_let(keys, repeated_starts), covered)


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than space, tab, line feed, \\v, \\f and carriage return."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def measurements(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, for a text and its words. Characters are code points."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\v\f\r")) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long"),
        "n_upper": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    }


def with_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``ledger``, a struct of all measurements and of ``failed``, the bits of the rules each document fails.

    A column called ``ledger`` is replaced; all others are kept. A null or
    empty text has no words and fails ``few_words``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    # Steps are plain columns, not fields of a struct: Spark then computes each of them once.
    step = "ledger step "
    split = docs.withColumn(step + "words", split_words(content))
    measured = split.withColumns({
        step + name: m for name, m in measurements(content, F.col(step + "words")).items()})
    names = [name.removeprefix(step) for name in measured.columns if name.startswith(step) and name != step + "words"]
    ledger = F.struct(*(F.col(step + name).alias(name) for name in names))
    bits = (F.when(fails(ledger), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, fails in enumerate(RULES.values()))
    return measured.withColumn("ledger", ledger.withField("failed", reduce(Column.bitwiseOR, bits))).drop(
        *(name for name in measured.columns if name.startswith(step)))


def policy_bits(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << k for k, name in enumerate(RULES) if name in POLICIES[policy])


def passes(failed: Column, policy: str = CURRENT_POLICY) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failed.bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it removes.

    ``ledger`` has the column ``failed``. Documents are first counted by
    their bits, of which there are few combinations; no text is read.
    """
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, name in enumerate(RULES) if name in POLICIES[policy]))
    applied = F.col("failed").bitwiseAND(F.lit(policy_bits(policy)))
    return (
        counts.withColumn("r", F.explode(rules))
        .groupBy("r.rule")
        .agg(F.sum(F.when(applied.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(applied == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_only_this"))
    )
