"""Line-first quality rules: drop bad lines, then reject documents that lose too much text.

Each line is judged on its own by punctuation, navigation and boilerplate rules. A document is
rejected when the failed lines hold more than ``max_lost_share`` of its characters, or when it fails
the base rules: too few words, or too many words inside repeated three-word windows.

Everything is a column expression, so the work stays in one narrow pass without a shuffle.

Defined cases: a null text counts as empty; an empty document has no words and is rejected; blank
lines are kept and never fail; repeated rows are judged alike; columns other than the text pass
through untouched, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.llm.words import SPACES, words

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (
    r"(?i)\b(cookies?|javascript|all rights reserved|privacy policy|terms of (use|service)"
    r"|copyright|licen[sc]ed? under|under the .{0,30}licen[sc]e|subscribe|sign in|log in)\b"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line and document rules.

    A line fails when it holds at least one boilerplate phrase per ``words_per_phrase`` words, so that
    prose may mention one, at least one separator (``|``, ``>``, ``»``) per
    ``words_per_separator`` words, at least one symbol or shouted mark per ``words_per_symbol`` words
    (in lines of more than two words), or under ``short_line_words`` words without closing
    punctuation.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    words_per_separator: int = 3
    words_per_symbol: int = 4
    short_line_words: int = 4
    words_per_phrase: int = 20
    max_lost_share: float = 0.5
    boilerplate: str = BOILERPLATE


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _measured(line: Column) -> Column:
    """A line with its counts, so the rules below don't count anew for every comparison."""
    return F.struct(
        line.alias("line"),
        F.size(words(line)).alias("n"),
        _count_of(line, "|»›>").alias("separators"),
        _count_of(line, SYMBOLS + "{}!?").alias("marks"),
    )


def _fails(line: Column, rules: QualityRules) -> Column:
    """Whether one measured line breaks a rule; a line without words never does."""
    return (line["n"] > 0) & (
        (line["separators"] * rules.words_per_separator >= line["n"])
        | ((line["n"] > 2) & (line["marks"] * rules.words_per_symbol >= line["n"]))
        | ((line["n"] < rules.short_line_words) & ~F.rlike(line["line"], F.lit(r"[.!?…:;\"'”»)\]]\s*$")))
        | (
            F.rlike(line["line"], F.lit(rules.boilerplate))
            & (F.regexp_count(line["line"], F.lit(rules.boilerplate)) * rules.words_per_phrase >= line["n"])
        )
    )


def _repeat_words(word_list: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted by hash next to their position; equal neighbours are repeats. This takes
    n log n steps for any text, however often it repeats itself.
    """
    windows = F.when(
        F.size(word_list) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(word_list) - 3),
            lambda i: F.struct(
                F.xxhash64(
                    F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2)
                ).alias("h"),
                i.alias("i"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    return F.sort_array(windows)


def _covered(sorted_windows: Column) -> Column:
    """Starts of the repeated windows in text order."""
    repeated = F.filter(
        sorted_windows,
        lambda w, k: F.coalesce(F.get(sorted_windows, k - 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.get(sorted_windows, k + 1)["h"] == w["h"], F.lit(False)),
    )
    return F.sort_array(F.transform(repeated, lambda w: w["i"]))


def _covered_words(starts: Column) -> Column:
    """Words covered by three-word windows at the given sorted starts, each counted once."""
    return F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")
        ),
        lambda a: a["n"],
    )


def assess(docs: DataFrame, text: str = "text", rules: QualityRules | None = None) -> DataFrame:
    """One row per input row: ``doc`` (all its columns), the counts, ``clean_text`` and ``kept``."""
    rules = rules or QualityRules()
    body = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    # Each step is a projection of its own: the arrays below are read many times per row, so they
    # must be columns, not expressions repeated inside a lambda.
    rows = rows.select("doc", body.alias("body"), words(body).alias("words"), F.transform(F.split(body, "\n"), _measured).alias("lines"))
    rows = rows.select(
        "doc",
        "body",
        F.size("words").cast("long").alias("n_words"),
        _repeat_words(F.col("words")).alias("windows"),
        F.filter("lines", lambda line: line["n"] > 0)["line"].alias("full_lines"),
        F.filter("lines", lambda line: ~_fails(line, rules))["line"].alias("good_lines"),
    )
    rows = rows.select(
        "doc",
        "body",
        "n_words",
        _covered(F.col("windows")).alias("starts"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )
    rows = rows.select(
        "doc",
        "n_words",
        F.length(F.translate("body", SPACES, "")).cast("long").alias("word_chars"),
        _count_of(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        "n_dup_lines",
        _covered_words(F.col("starts")).alias("n_repeat_words"),
        "clean_text",
        (F.length("body") - F.length("clean_text") > rules.max_lost_share * F.length("body")).alias("lost"),
    )
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.col("lost")).drop("lost")
    # A filter on these results must not move below the projections above: it would repeat their array
    # work inside itself for every element. It can't pass a generator.
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def document_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """The counts and the verdict of every document, by ``doc_id``."""
    return assess(docs, rules=rules).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def keep_good_documents(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns they came with."""
    kept = assess(docs, rules=rules).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
