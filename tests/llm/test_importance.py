"""Weights, scores and ranks of drawn documents against a plain version."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import made_up
import pytest
from pyspark.sql import functions as F

from cleave.llm import importance


def buckets(text: str | None, longest: int, n: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % n for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain(docs, target, percent, longest, n, least_words):
    found = {d: buckets(t, longest, n) for d, t in docs}
    s = collections.Counter(x for xs in found.values() for x in xs)
    t = collections.Counter(x for text in target for x in buckets(text, longest, n))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[i] + 1) * (total_s + n) / ((s[i] + 1) * (total_t + n)))) for i in range(n)]
    rows = {}
    for d, text in docs:
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x] for x in found[d])
        rows[d] = [len(buckets(text, 1, n)), len(found[d]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((d for d in rows if rows[d][0] >= least_words), key=lambda d: (-rows[d][3], d))
    for rank, d in enumerate(order[: len(order) * percent // 100], 1):
        rows[d][4] = rank
    return {d: tuple(r) for d, r in rows.items()}


@pytest.mark.parametrize("longest, piece, percent", [(1, 1 << 20, 10), (3, 50, 40), (2, 1, 100)])
def test_ranks(spark, monkeypatch, longest, piece, percent):
    monkeypatch.setattr(importance, "PIECE", piece)
    monkeypatch.setattr(importance, "REMEMBERED", 40)
    docs = made_up.documents(spark, n=150)
    target = ["river stone light", "Seven tables", None, "été walks under the table 7"]
    got = importance.importance_ranks(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, 500, 5)
    expected = plain([r[:2] for r in made_up.rows(n=150)], target, percent, longest, 500, 5)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_ties_are_ranked_by_id_across_segments(spark):
    rows = spark.createDataFrame([(i * 37 % 401, 20, 1, 0, 7 if i % 3 else i) for i in range(401)], "doc_id long, n_words long, n_features long, weight long, score long")
    stored = importance.stored(rows.repartition(5), importance.fresh_path(spark, "ties"))
    got = importance.ranked(stored, F.col("n_words") >= 20, 90).filter("rank IS NOT NULL").sort("rank").collect()
    expected = sorted(((-r["score"], r["doc_id"]) for r in rows.collect()))[:360]
    assert [(-r["score"], r["doc_id"]) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, 361))


def test_odd_and_empty_tables(spark):
    target = spark.createDataFrame([("alpha beta",)], "text string")
    docs = made_up.odd_ids(spark).selectExpr("*", "0 AS rank")
    got = importance.importance_ranks(docs, target, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert importance.resample(docs, target, percent=100).count() == 4
    assert importance.importance_ranks(made_up.empty(spark), target).count() == 0
    assert importance.importance_ranks(docs, target.limit(0)).count() == 4
