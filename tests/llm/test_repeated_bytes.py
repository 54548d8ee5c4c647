"""Removed byte ranges against a dictionary of all strings."""

from __future__ import annotations

import random

import made_up
import numpy as np
import pytest

from cleave.llm import repeated_bytes


def plain(docs: list[tuple]) -> dict:
    """(doc_id, text) in order: every string of LENGTH bytes, first places, and covered bytes."""
    n, first, out = repeated_bytes.LENGTH, {}, {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - n + 1):
            if first.setdefault(data[i : i + n], (doc_id, i)) != (doc_id, i):
                gone[i : i + n] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(data) else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), int(gone.sum()), spans, kept)
    return out


def found(df) -> dict:
    rows = repeated_bytes.without_repeated_bytes(df).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}


def test_documents_with_copies_and_odd_texts(spark):
    assert found(made_up.documents(spark)) == plain([r[:2] for r in made_up.rows()])


@pytest.mark.parametrize("seed", [1, 2])
def test_pieces_cut_and_joined_at_any_byte(spark, monkeypatch, seed):
    monkeypatch.setattr("cleave.llm.shingles.CHUNK", 5000)
    rng = random.Random(seed)
    long = "".join(rng.choice("abcdefgh é\n") for _ in range(4000))
    texts = []
    for _ in range(60):
        cuts = [rng.randrange(len(long)) for _ in range(rng.randint(1, 4))]
        texts.append("".join(long[c : c + rng.choice([60, 99, 100, 101, 130, 400])] + rng.choice(["", "x", "yz"]) for c in cuts))
    texts += ["-" * 350, "ab" * 140, "-" * 120, long[:99], long[:100]]
    docs = [(i * 5 % 67, t) for i, t in enumerate(texts)]
    assert found(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)) == plain(docs)


def test_a_task_sends_equal_rows_once():
    n = 1000
    columns = {
        "rows": np.full((n, repeated_bytes.SPAN), 7, np.uint8), "key": np.arange(n) * 3, "doc": np.arange(n)[::-1].copy(),
        "start": np.full(n, 5), "first": np.full(n, 2, np.uint8), "last": np.full(n, 9, np.uint8),
    }
    sent = [r for b in repeated_bytes.packed_strings(np.full(n, 11, np.uint64), columns, 16) for r in b.to_pylist()]
    assert b"".join(r["rows"] for r in sent) == bytes([7] * repeated_bytes.SPAN)
    assert b"".join(r["doc"] for r in sent) == bytes(8)
    settled = np.frombuffer(b"".join(r["settled"] for r in sent), np.int64).reshape(-1, 3)
    assert sorted(settled.tolist()) == [[3 * i, 7, 114] for i in range(n - 1)]
    assert len({r["bucket"] for r in sent if r["settled"]}) == 16


def test_odd_and_empty_tables(spark):
    rows = repeated_bytes.without_repeated_bytes(made_up.odd_ids(spark)).collect()
    removed = sorted((r["doc_id"] is not None, r["n_bytes"], r["n_removed"] > 0) for r in rows)
    assert len(rows) == 4 and all(r["doc_id"] is None or r["n_removed"] > 0 or r["n_bytes"] < 100 for r in rows), removed
    assert repeated_bytes.without_repeated_bytes(made_up.empty(spark)).count() == 0
