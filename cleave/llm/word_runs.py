"""Find and collapse stretches in which a text repeats the same words over and over.

A run is a longest stretch of words that repeats with some period.  The sorting
by groups that opens a linear-time suffix sorter yields, for every word, the
longest Lyndon word that starts there.  Taken under an order of the words and
under its reverse, these include a root of every run, and comparing words on
both sides of a root gives the run's whole extent.

Inside a run each word comes back within one period.  Stretches where that holds
are found first, for all texts of a batch at once, so that only they are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled together; a longer text is handled alone.
CHUNK = 4 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(word: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes begin in groups by first letter.  From the highest group down, the
    nearest place before a member that lies in a lower group takes the member's
    Lyndon word onto its own, and moves to a group right above its old one.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    heads = np.flatnonzero(np.diff(word[order], prepend=word[order[:1]] - 1))
    tails = np.append(heads[1:], n)
    group, place = np.empty(n, np.int64), np.empty(n, np.int64)
    group[order], place[order] = np.repeat(heads, tails - heads), np.arange(n)
    suffixes, group, place = order.tolist(), group.tolist(), place.tolist()
    end = dict(zip(heads.tolist(), tails.tolist()))
    length, before, top = [1] * n, [-1] * n, n
    while top:
        low = group[suffixes[top - 1]]
        members = sorted(suffixes[low:top])
        taken: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                taken[j] = taken.get(j, 0) + 1
        for copies in sorted(set(taken.values()), reverse=True):
            moved = [j for j, k in taken.items() if k == copies]
            old_ends: dict[int, int] = {}
            for j in moved:
                g = group[j]
                old_ends.setdefault(g, end[g])
                last = end[g] = end[g] - 1
                other = suffixes[last]
                suffixes[place[j]], place[other] = other, place[j]
                suffixes[last], place[j] = j, last
                length[j] += copies * length[members[0]]
            starts = [end[group[j]] for j in moved]
            for j, start in zip(moved, starts):
                group[j] = start
            for g, old_end in old_ends.items():
                end[end[g]] = old_end
        top = low
    return np.array(length)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values two arrays have in common."""
    most, at, step = min(len(a), len(b)), 0, 16
    while at < most:
        differ = np.flatnonzero(a[at : at + step][: most - at] != b[at : at + step][: most - at])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return most


def find_runs(word: np.ndarray, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of so many words and periods, by start and period."""
    found = set()
    for letters in (word, -word):
        period = lyndon_lengths(letters)
        # The root of such a run stands in it, whole, once less than it has periods at least.
        roots = np.flatnonzero(np.arange(len(word)) + (least_repeats - 1) * period <= len(word))
        for k in range(1, least_repeats - 1):
            roots = roots[period[roots + k * period[roots]] == period[roots]]
        seen: dict[int, int] = {}
        for i in roots.tolist():
            p = int(period[i])
            if i + p <= seen.get(p, 0):
                continue
            end = i + p + common_length(word[i:], word[i + p :])
            start = i - common_length(word[:i][::-1], word[: i + p][::-1])
            seen[p] = end
            if end - start >= max(least_length, least_repeats * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray, bounds: np.ndarray, least_length: int, least_repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches of the texts between ``bounds`` outside which no run can lie.

    In a run of period q, every word but those of the last period comes back
    within q words.  Periods are taken together up to each power of two.
    """
    n, texts = len(words), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero((words[order[1:]] == words[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]]))
    ahead = np.full(n, n + 1)
    ahead[order[again]] = order[again + 1] - order[again]
    change, top = np.zeros(n + 1, np.int64), 1
    while top == 1 or top // 2 * least_repeats < np.diff(bounds).max(initial=0):
        edges = np.flatnonzero(np.diff(ahead <= top, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        shortest = top // 2 + 1
        long = ends - starts >= max(least_length - top, (least_repeats - 1) * shortest)
        starts, ends = starts[long], ends[long]
        np.add.at(change, starts, 1)
        np.add.at(change, np.minimum(ends + top, bounds[np.searchsorted(bounds, starts, "right")]), -1)
        top *= 2
    inside = np.cumsum(change[:-1]) > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (texts[1:] != texts[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (texts[1:] != texts[:-1])
    yield from zip(np.flatnonzero(first).tolist(), (np.flatnonzero(last) + 1).tolist())


def collapsed(texts: list[bytes], least_length: int, least_repeats: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Each text's runs, and its words without those that repeat a run's first period."""
    split = [text.split() for text in texts]
    words = pa.array([w for ws in split for w in ws], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(ws) for ws in split])]).astype(np.int64)
    runs: dict[int, list] = {}
    for start, end in repeating_stretches(words, bounds, least_length, least_repeats) if len(words) else ():
        text = int(np.searchsorted(bounds, start, "right")) - 1
        at = start - int(bounds[text])
        runs.setdefault(text, []).extend((at + s, length, p) for s, length, p in find_runs(words[start:end], least_length, least_repeats))
    for i, ws in enumerate(split):
        found = runs.get(i, [])
        if found:
            stays = np.ones(len(ws), bool)
            for start, length, period in found:
                stays[start + period : start + length] = False
            ws = [ws[j] for j in np.flatnonzero(stays).tolist()]
        yield found, b" ".join(ws)


def collapse_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """Find the runs of every text, and leave only the first period of each.

    Words are cut at ASCII white space.  A run has a period, the smallest number
    of words after which it repeats, ``least_length`` words and ``least_repeats``
    (3 or more) periods at least.  Returns one row per input row: ``doc_id``,
    ``runs`` (start as a word number, length and period in words, ordered by
    start and period) and ``text``, the words that stay, joined by one space.  A
    null text has no words.  Ids may be null or repeated and other columns don't
    matter.  A text is held whole by one task, with about 100 bytes for a word.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")

    def found(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.large_binary())
            sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]))
            for piece in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // CHUNK)) + 1):
                if not len(piece):
                    continue
                at = int(piece[0])
                results = list(collapsed([t or b"" for t in texts.slice(at, len(piece)).to_pylist()], least_length, least_repeats))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs, _ in results]
                kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(piece)), pa.array(runs, kind), pa.array([t for _, t in results], pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(found, f"doc_id {kind}, runs {RUNS}, text string")
