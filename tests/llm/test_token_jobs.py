"""Token files, packing and the word-by-word encoder against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import made_up
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cleave.llm import packing, token_files, tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokens.read_tokenizer()


def ids_of(tokenizer_json: str, text, end: int) -> np.ndarray:
    found = Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4")


def test_encoder_gives_the_tokenizers_own_ids(tokenizer_json):
    rng = random.Random(4)
    alphabet = [*" \n\t\r\x0b\x85\xa0 　\x1c\x00ab1!'sé²，.Ⅷ", "<|endoftext|>", "'ll", " the", "​"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(20_000)]
    own = Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)
    found = tokens.TextEncoder(tokenizer_json).encode(pa.array(texts))
    assert [np.array(e.ids, "<u4").tobytes() for e in own] == found


def test_token_files_round_trip(spark, tokenizer_json, scratch):
    docs = made_up.documents(spark)
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_json, end_id=2)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text, *_ in sorted(made_up.rows()):
        expected = ids_of(tokenizer_json, text, 2)
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"]) == (start, len(expected))
        assert got[doc_id]["ids"] == expected.tolist()
        start += len(expected)
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_ids_crc32(token_files.read_token_files(spark, f"{scratch}/ids")).collect()}
    assert sums == {d: zlib.crc32(ids_of(tokenizer_json, t, 2).tobytes()) for d, t, *_ in made_up.rows()}


def test_token_files_of_odd_and_empty_tables(spark, tokenizer_json, scratch):
    token_files.write_token_files(made_up.odd_ids(spark), f"{scratch}/odd", tokenizer_json, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 5, 5, 5]
    token_files.write_token_files(made_up.empty(spark), f"{scratch}/none", tokenizer_json, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def check_pieces(pieces, expected, window):
    """Every id once, sequences gapless, within the window; returns the padded share."""
    docs, sequences = {}, {}
    for r in pieces:
        docs.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert docs.keys() == expected.keys()
    for doc_id, own in docs.items():
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        assert b"".join(bytes(r["ids"]) for r in own) == expected[doc_id].tobytes()
        assert {r["doc_tokens"] for r in own} == {len(expected[doc_id])}
    padding = total = 0
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at and length > 0
            at += length
        assert at <= window
        total += at
        padding += 0 if at & (at - 1) == 0 else window - at
    return padding / total


@pytest.mark.parametrize("window", [256, 2048])
def test_packing_keeps_every_id_once(spark, tokenizer_json, window):
    pieces = packing.pack(made_up.documents(spark), tokenizer_json, end_id=1, window=window).collect()
    expected = {d: ids_of(tokenizer_json, t, 1) for d, t, *_ in made_up.rows()}
    assert check_pieces(pieces, expected, window) == 0


def test_packing_odd_and_empty_tables(spark, tokenizer_json):
    rows = packing.pack(made_up.odd_ids(spark), tokenizer_json, end_id=1).collect()
    assert sum(r["length"] for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    assert packing.pack(made_up.empty(spark), tokenizer_json, end_id=1).count() == 0


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(3).integers(1, 3000, 5000)
    pieces = packing.pack_lengths(lengths, 2048)
    assert sum(p[2] for p in pieces) == lengths.sum()
    rests = Counter(document for document, _, length, *_ in pieces if length < 2048)
    assert sum(n > 1 for n in rests.values()) < 0.2 * len(lengths)


def test_least_squares_recovers_a_mix_of_combinations():
    fills = packing.combinations(16, 3)
    wanted = np.zeros(fills.shape[1])
    wanted[[1, 5, 9]] = [30, 20, 10]
    found = packing.non_negative_least_squares(fills, fills @ wanted)
    assert (found >= 0).all() and np.allclose(fills @ found, fills @ wanted, atol=1e-3)
