"""Repeating stretches of words against a search of all periods."""

from __future__ import annotations

import random

import made_up
import numpy as np
import pytest

from cleave.llm import word_runs


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(400):
        word = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 25))]
        expected = [next((j - i for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word) - i) for i in range(len(word))]
        assert word_runs.lyndon_lengths(np.array(word)).tolist() == expected


def plain_runs(words: list[str], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for p in range(1, n // least_repeats + 1):
        same = [words[i] == words[i + p] for i in range(n - p)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                stretch = words[start : i + p]
                if len(stretch) >= max(least_length, least_repeats * p) and i > start:
                    if not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                        found.append((start, len(stretch), p))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randint(0, 5)):
        words += [rng.choice("abc") for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
        words = words[: len(words) - rng.randint(0, 3)]
    return rng.choice([" ", "\n", "  "]).join(words)


@pytest.mark.parametrize("least_length, least_repeats, chunk", [(6, 4, 4 << 20), (3, 3, 200)])
def test_runs_and_what_stays(spark, monkeypatch, least_length, least_repeats, chunk):
    monkeypatch.setattr(word_runs, "CHUNK", chunk)
    rng = random.Random(3)
    texts = [None, "", " \t", "a", "so " * 3000 + "on", *(repetitive(rng) for _ in range(500)), "x y " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {r["doc_id"]: r for r in word_runs.collapse_runs(docs, least_length, least_repeats).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, least_length, least_repeats)
        gone = {j for start, length, p in runs for j in range(start + p, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["text"] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_odd_and_empty_documents(spark):
    docs = made_up.odd_ids(spark).selectExpr("*", "1 AS runs")
    assert [(r["runs"][0]["period"], r["text"]) for r in word_runs.collapse_runs(docs).filter("doc_id IS NULL").collect()] == [(4, "alpha beta gamma delta")]
    assert word_runs.collapse_runs(docs).count() == 4
    assert word_runs.collapse_runs(made_up.empty(spark)).count() == 0
    with pytest.raises(ValueError):
        word_runs.collapse_runs(docs, least_repeats=2)
