"""Rule-based quality filter whose cheapest, most selective rules run first.

Every rule says what it rejects.  On a small sample each rule's cost and share
of rejected documents are measured; rules then run in order of rejections per
cost, and a document that one rule rejects is not looked at by later ones.  The
order changes only the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.llm.frames import SPACES, WORD, documents, text_or_empty

SYMBOLS = "#*$%&|<>"
#: Documents on which the rules are measured.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to leave out."""

    name: str
    rejects: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _count_of(characters: str, text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def word_list(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more, the first one included."""

    def shifted(x: Column, by: int) -> Column:
        return F.slice(x, by + 1, F.greatest(F.size(x), F.lit(1)))

    def covered(runs: Column) -> Column:
        placed = F.zip_with(runs, F.sequence(F.lit(0), F.size(runs) - 1), lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        equal = _let(
            F.sort_array(placed),
            lambda x: F.zip_with(
                x,
                shifted(x, 1),
                lambda a, b: F.when(
                    a["run"] == b["run"],
                    F.array(*(c["at"] + i for c in (a, b) for i in range(3))),
                ),
            ),
        )
        return F.size(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))).cast("long")

    def in_runs(x: Column) -> Column:
        pairs = F.zip_with(x, shifted(x, 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        threes = F.zip_with(pairs, shifted(x, 2), lambda p, c: F.xxhash64(p["a"], p["b"], c))
        runs = F.slice(threes, 1, F.size(x) - 2)
        return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0)))

    return F.when(F.size(words) > 3, _let(words, in_runs)).otherwise(F.lit(0)).cast("long")


def base_rules(text: Column) -> list[Rule]:
    """Too short, or mostly the same short runs of words."""
    return [
        Rule("few_words", F.regexp_count(text, F.lit(WORD)) < 50),
        Rule("repeated_words", _let(word_list(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w))),
    ]


def style_rules(text: Column) -> list[Rule]:
    """Text that is mostly marks, shouting, repeated lines or unlikely words."""
    letters = F.length(F.translate(text, SPACES, ""))
    n_words = F.regexp_count(text, F.lit(WORD))
    n_lines = F.size(F.split(text, "\n", -1))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        Rule("symbols", _count_of(SYMBOLS, text) > 0.2 * n_words),
        Rule("exclamations", _count_of("!", text) > 0.2 * n_words),
        Rule("capitals", capitals > 0.4 * letters),
        Rule("repeated_lines", duplicate_lines(text) > 0.5 * n_lines),
        Rule("word_length", (letters < 2 * n_words) | (letters > 20 * n_words)),
    ]


def order_by_rejections_per_cost(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Measure each rule alone on up to ``sample_rows`` documents, and put the best value first."""
    sample = docs.limit(sample_rows).cache()

    def measured(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        found = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - start, found

    measured(F.lit(True))
    idle, _ = measured(F.lit(True))
    value = {}
    for rule in rules:
        seconds, rejected = measured(rule.rejects)
        value[rule.name] = rejected / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -value[rule.name])


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects a document, null if none does; later rules are not evaluated."""
    return F.coalesce(*(F.when(rule.rejects, F.lit(rule.name)) for rule in rules))


def keep_by_rules(docs: DataFrame) -> DataFrame:
    """The documents that no base or style rule rejects, with their columns unchanged.

    A null text counts as an empty one and is rejected for having no words.
    """
    text = text_or_empty()
    rules = order_by_rejections_per_cost(docs, [*base_rules(text), *style_rules(text)])
    return docs.filter(first_rejection(rules).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``rejected_by``, the style rule that rejects the document.  A null text has
    no words; repeated ids keep a row each.
    """
    text = text_or_empty()
    rules = order_by_rejections_per_cost(docs, style_rules(text))
    counted = docs.select(
        "doc_id",
        text.alias("text"),
        _let(
            word_list(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))
        ).alias("words"),
    )
    failed = (F.col("words.n") < 50) | (100 * F.col("words.repeated") > 50 * F.col("words.n"))
    rejected_by = F.when(~failed, first_rejection(rules))
    return counted.select(
        "doc_id",
        F.col("words.n").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS, F.col("text")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        failed.alias("base_failed"),
        rejected_by.alias("rejected_by"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(documents(spark, root))
