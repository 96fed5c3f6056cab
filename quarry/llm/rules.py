"""Rule-based text quality: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import let, words

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on",
    "le", "la", "les", "de", "des", "et", "est", "que", "un", "une", "dans", "pour",
    "el", "los", "las", "en", "y", "por", "con", "una",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein",
)


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: Too short, or more than half of it in repeated three-word windows.
BASE_RULES = (Rule("n_words", 50, None), Rule("repeated_word_ratio", None, 0.5))

#: What running prose of the supported languages keeps to.
PROSE_RULES = (
    Rule("mean_word_chars", 2.5, 12),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("repeated_line_ratio", None, 0.5),
)


def repeated_words(found: Column) -> Column:
    """How many words of an array lie in a window of three that the array holds twice or more.

    Each window becomes one number, its hash above and its position below, so that a plain sort
    puts equal windows side by side. The hash takes all bits that the positions leave (over 40 up
    to 16 million words).
    """
    width = F.length(F.bin(F.size(found))).cast("int").alias("width")
    shift = lambda name, x, n: F.call_function(name, x, n)

    def keyed(row: Column) -> Column:
        at = lambda i: F.get(row["words"], i)
        key = lambda i: shift("shiftleft", F.xxhash64(at(i), at(i + 1), at(i + 2)), row["width"]).bitwiseOR(i)
        return F.transform(row["starts"], key)

    def repeated(row: Column) -> Column:
        keys, high = row["keys"], lambda x: shift("shiftright", x, row["width"])
        twice = lambda x, i: (high(x) == high(F.get(keys, i + 1))) | (high(x) == high(F.get(keys, i - 1)))
        return F.transform(F.filter(keys, twice), lambda x: x.bitwiseAND(row["mask"]))

    def covered(starts: Column) -> Column:
        to_next = lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))
        return F.aggregate(F.transform(starts, to_next), F.lit(0).cast("long"), lambda total, x: total + x)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.size(found) - 3, F.lit(0)).cast("long")).alias("starts")
    keys = F.sort_array(let(F.struct(found.alias("words"), width, starts), keyed)).alias("keys")
    mask = (shift("shiftleft", F.lit(1).cast("long"), width) - 1).alias("mask")
    positions = F.sort_array(let(F.struct(keys, width, mask), repeated))
    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(let(positions, covered))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts and ratios that rules refer to, one row per document.

    Null and empty texts have no words and all measures 0. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    ratio = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    n = F.col("n_words")
    repeats = F.col("lines.n") - F.col("lines.distinct")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", repeats.cast("long").alias("n_dup_lines"), "n_repeat_words", "n_stop_words",
        ratio(F.col("word_chars"), n).alias("mean_word_chars"),
        ratio(F.col("n_symbols"), n).alias("symbol_ratio"),
        ratio(F.col("n_stop_words"), n).alias("stop_word_ratio"),
        ratio(repeats, F.col("lines.n")).alias("repeated_line_ratio"),
        ratio(F.col("n_repeat_words"), n).alias("repeated_word_ratio"),
    )


def passes(rules: Sequence[Rule]) -> Column:
    """One condition for a whole table of rules."""
    ok = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            ok = ok & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            ok = ok & (F.col(rule.measure) <= rule.high)
    return ok


def judged(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, prose: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """:func:`measures` with ``base_failed`` and ``kept``, the verdict of all rules.

    A text without words fails. Repeated rows are judged one by one.
    """
    failed = ~passes(base)
    return measures(docs).withColumns({"base_failed": failed, "kept": ~failed & passes(prose)})
