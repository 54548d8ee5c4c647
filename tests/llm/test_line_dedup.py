"""Repeated passages against a search for maximal repeated runs of lines."""

from __future__ import annotations

import random

import made_up
import pytest

from cleave.llm import line_dedup


def plain(docs: dict, min_words: int) -> dict:
    """Delete every line that lies in a run of enough words which also occurs earlier."""
    places, out = {}, {}
    for doc_id in sorted(docs):
        lines = (docs[doc_id] or "").split("\n")
        worded = [i for i, line in enumerate(lines) if line.split()]
        deleted = set()
        for a in range(len(worded)):
            for b in range(a, len(worded)):
                run = tuple(lines[i] for i in worded[a : b + 1])
                if places.setdefault(run, (doc_id, a)) != (doc_id, a) and sum(len(x.split()) for x in run) >= min_words:
                    deleted |= set(range(worded[a], worded[b] + 1))
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in deleted) if deleted else docs[doc_id]
    return out


@pytest.mark.parametrize("min_words", [1, 5, 12])
def test_maximal_repeated_runs(spark, min_words):
    rng = random.Random(min_words)
    pool = [made_up.sentence(rng, rng.randint(1, 5)) for _ in range(7)] + ["", "  "]
    docs = {i: "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 14))) for i in range(30)}
    docs[30] = docs[4] + "\n" + docs[7]
    docs[31] = None
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(df, min_words).collect()}
    # Lines without words may stay between deleted ones.
    worded = {d: [x for x in (t or "").split("\n") if x.split()] for d, t in got.items()}
    assert worded == {d: [x for x in (t or "").split("\n") if x.split()] for d, t in plain(docs, min_words).items()}


def test_columns_and_odd_tables(spark):
    docs = made_up.documents(spark)
    out = line_dedup.without_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_deleted_lines"] and out.count() == docs.count()
    odd = line_dedup.without_repeated_lines(made_up.odd_ids(spark)).collect()
    assert len(odd) == 4 and [r["text"] for r in odd if r["doc_id"] is None][0]
    assert all(r["text"] in ("", "other words") for r in odd if r["doc_id"] == 5)
    assert line_dedup.without_repeated_lines(made_up.empty(spark)).count() == 0
