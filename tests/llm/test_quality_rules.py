"""Document counts and verdicts against a plain version."""

from __future__ import annotations

import re
from collections import Counter

import made_up
import pytest

from cleave.llm import quality_rules as rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_counts(spark):
    got = {r["doc_id"]: r for r in rules.quality_report(made_up.documents(spark)).collect()}
    for doc_id, text, *_ in made_up.rows():
        r, expected = got[doc_id], plain(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_verdicts_do_not_depend_on_the_sample(spark):
    docs = made_up.documents(spark)
    one = rules.quality_report(docs).select("doc_id", "kept").collect()
    two = rules.quality_report(docs.orderBy("text")).select("doc_id", "kept").collect()
    assert sorted(one) == sorted(two)


@pytest.mark.parametrize(
    "text, rule",
    [
        (" ".join(f"w{i}xy***" for i in range(60)), "symbols"),
        (" ".join(f"word{i}!!" for i in range(60)), "exclamations"),
        (" ".join(f"SHOUT{'ABCDEFG'[i % 7]}{i}" for i in range(60)), "capitals"),
        ("\n".join(f"line number {i % 9} of the text {i % 9}" for i in range(14)), None),
        (" ".join(f"a{i}" * 9 for i in range(60)), "word_length"),
    ],
)
def test_style_rules(spark, text, rule):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = rules.quality_report(df).first()
    assert not row["kept"] and (rule is None or row["rejected_by"] == rule)


def test_kept_documents_keep_their_columns(spark):
    docs = made_up.documents(spark)
    kept = rules.keep_by_rules(docs)
    assert kept.schema == docs.schema
    report = rules.quality_report(docs).filter("kept").select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in report)


def test_odd_and_empty_tables(spark):
    assert rules.quality_report(made_up.odd_ids(spark)).count() == 4
    assert rules.quality_report(made_up.empty(spark)).count() == 0
