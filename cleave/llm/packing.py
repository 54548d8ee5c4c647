"""Pack tokenized documents into fixed windows with almost no padding.

Each block of documents is packed on its own, so the work is one pass over the
texts with no shuffle and bounded memory.  Documents are first cut into full
windows; the rests are counted by length class, shallow combinations of
classes that fill a window are enumerated, and non-negative least squares finds
how often to repeat each combination.  The rounded counts place most rests
uncut; what remains is cut to fill the gaps and then further windows.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.llm.frames import documents
from cleave.llm.tokens import encoded, read_tokenizer

#: Length classes per window, documents in one combination, and tokens packed at a time.
CLASSES, DEPTH, BLOCK_TOKENS = 64, 4, 4_000_000


@functools.lru_cache(maxsize=4)
def combinations(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """One column per way to fill ``classes`` units with up to ``depth`` lengths: how many of each length."""
    found: list[list[int]] = []

    def fill(left: int, most: int, chosen: list[int]) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < depth:
            for size in range(min(left, most), 0, -1):
                if size * (depth - len(chosen)) < left:
                    break
                fill(left - size, size, [*chosen, size])

    fill(classes, classes, [])
    return np.array([np.bincount(c, minlength=classes + 1)[1:] for c in found], float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by an active set of columns."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, b.max(initial=0)):
            break
        active[best] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (s <= 1e-9)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - s[low], 1e-12))
            x += step * (s - x)
            active &= x > 1e-9
            x[~active] = 0
            if not active.any():
                break
        x = np.where(active, s, 0)
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) per piece.

    The last, partly filled window becomes sequences whose lengths are powers
    of two, which need no padding.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for i in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[i]) // window * window, window):
            pieces.append((int(i), start, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    classes = min(CLASSES, window)
    kind = -(-rest * classes // window)
    members = [list(np.flatnonzero(kind == c)) for c in range(classes + 1)]
    fills = combinations(classes)
    repeats = np.floor(non_negative_least_squares(fills, np.array([len(m) for m in members[1:]], float)) + 1e-6)
    placed: list[list[int]] = []
    for p in np.argsort(-repeats, kind="stable"):
        wanted = np.repeat(np.arange(1, classes + 1), fills[:, p].astype(int))
        for _ in range(int(repeats[p])):
            if any(len(members[c]) < fills[c - 1, p] for c in wanted):
                break
            placed.append([members[c].pop() for c in wanted])
    # Longest first: the documents that get cut are the ones that bear it best.
    loose = sorted((i for m in members[1:] for i in m), key=lambda i: -rest[i])
    gap = sum(window - int(rest[g].sum()) for g in placed)
    left = int(rest[loose].sum()) if loose else 0
    while placed and gap > left:
        group = placed.pop()
        loose += group
        gap -= window - int(rest[group].sum())
        left += int(rest[group].sum())
    slots: list[tuple[int, int, int]] = []
    for group in placed:
        offset = 0
        for i in group:
            pieces.append((int(i), int(lengths[i] - rest[i]), int(rest[i]), sequence, offset))
            offset += int(rest[i])
        if offset < window:
            slots.append((sequence, offset, window - offset))
        sequence += 1
    left -= gap
    while left > 0:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        slots.append((sequence, 0, room))
        sequence, left = sequence + 1, left - room
    free = iter(slots)
    at, offset, room = 0, 0, 0
    for i in loose:
        start, todo = int(lengths[i] - rest[i]), int(rest[i])
        while todo:
            if not room:
                at, offset, room = next(free)
            n = min(todo, room)
            pieces.append((int(i), start, n, at, offset))
            start, todo, offset, room = start + n, todo - n, offset + n, room - n
    return pieces


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, window: int = 2048) -> DataFrame:
    """Tokenize every whole text, close it with ``end_id`` and pack all ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  A null text is an empty one; null and
    repeated ids are packed as rows of their own; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def packed(keys: list, texts: list[bytes], first: int):
        lengths = np.array([len(t) // 4 for t in texts], np.int64)
        pieces = pack_lengths(lengths, window)
        used = 1 + max(p[3] for p in pieces)
        for at in range(0, len(pieces), 20_000):
            part = pieces[at : at + 20_000]
            doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*part))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([keys[i] for i in doc], pa.int64()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([texts[i][4 * a : 4 * (a + n)] for i, a, n in zip(doc, start, length)], pa.binary()),
                    pa.array(lengths[doc]),
                    pa.array(sequence + first),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
        return used

    def run(batches):
        # As monotonically_increasing_id does, each partition numbers its own range.
        first = TaskContext.get().partitionId() << 33
        keys: list = []
        texts: list[bytes] = []
        held = 0
        for rows, ids in encoded(batches, "text", shared.value, end_id):
            keys += rows.column("doc_id").to_pylist()
            texts += ids
            held += sum(map(len, ids)) // 4
            if held >= BLOCK_TOKENS:
                first += yield from packed(keys, texts, first)
                keys, texts, held = [], [], 0
        if texts:
            yield from packed(keys, texts, first)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, with a checksum of each piece."""
    pieces = pack(documents(spark, root), read_tokenizer(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
