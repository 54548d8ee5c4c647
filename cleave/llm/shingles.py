"""Hashes of words and word runs, computed for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed together: working arrays take about 60 times as much.
CHUNK = 1 << 20


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = scrambled(np.arange(1, 257, dtype=np.uint64) * _STEP)
_LOWER = BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


@functools.lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    base = int(_STEP)
    inverse = pow(base, -1, 1 << 64)
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(n, x, np.uint64))]) for x in (base, inverse))


def prefix_sums(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors with which any substring hashes as (sums[end] - sums[start]) * factors[start]."""
    up, down = powers(max(CHUNK, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums, down


def texts_in_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, ends) for runs of texts of about CHUNK bytes; a null text is an empty one."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts in one byte array, and where each text's words begin and end."""
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = _SPACE[data]
    inner = ~edge[1:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inner & (edge[:-2] | cut[:-1]))
    ends = np.flatnonzero(inner & (edge[2:] | cut[1:])) + 1
    sums, factors = prefix_sums(data, _LOWER if lower else BYTES)
    hashes = scrambled((sums[ends] - sums[starts]) * factors[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    runs = max(len(words) - n + 1, 0)
    total = np.full(runs, n, np.uint64)
    for i in range(n):
        total = total * _STEP + words[i : runs + i]
    return scrambled(total)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``n`` words, sorted; a shorter text is one run, and none without words."""
    for _, data, bounds in texts_in_chunks(column):
        words, at = word_hashes(data, bounds)
        runs = run_hashes(words, n)
        for start, end in zip(at[:-1], at[1:]):
            if end - start >= n:
                yield np.unique(runs[start : end - n + 1])
            else:
                yield run_hashes(words[start:end], int(end - start))[: int(end > start)]
