"""Remove every long byte string that also starts earlier in the corpus.

The strings of LENGTH bytes that start at each byte are sorted by radix, most
significant digit first, and only as deep as LENGTH: what is then still equal
is repeated.  The first digit is not a string's first bytes but the DIGIT bytes
with the smallest hash inside it.  Neighbouring strings share that digit, so one
entry stands for about 35 of them, and equal strings still have equal digits.

First pass: digits that occur once are finished; in ordinary text that is
nearly all.  Second pass: the strings of the remaining digits are sorted by all
their bytes.  Both passes drop repeats inside a task before anything is sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.llm.buckets import bucket_count, by_bucket, whole_buckets
from cleave.llm.frames import checkpointed, documents, same_text_key
from cleave.llm.shingles import BYTES, powers, prefix_sums, scrambled, texts_in_chunks

LENGTH, DIGIT = 100, 32
#: Digits in a string, and bytes that all strings around one digit can span.
PLACES = LENGTH - DIGIT + 1
SPAN = LENGTH + PLACES - 1
#: Entries gathered in a task before they are sent: digits, and strings with their bytes.
DIGITS_HELD, STRINGS_HELD = 2_000_000, 100_000


def smallest_digits(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The digits of all strings in several texts, one entry per digit and place.

    Returns ``digit`` (hash), ``at`` (its place), ``first`` and ``last`` (starts of
    the strings it stands for) and ``text`` (number of the text).
    """
    ends = bounds[1:]
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return {"digit": none.astype(np.uint64), "at": none, "first": none, "last": none, "text": none}
    sums, factors = prefix_sums(data, BYTES)
    n = len(data) - DIGIT + 1
    digits = scrambled((sums[DIGIT:] - sums[:n]) * factors[:n])
    # Half a hash, then the place: the leftmost of equal digits wins wherever the text lies.
    least = (digits & ~np.uint64(0xFFFFFFFF)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < PLACES:
        step = min(width, PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(bounds))[: len(place)]
    starts = np.flatnonzero(np.arange(len(place)) + LENGTH <= ends[text])
    place, text = place[starts], text[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return {"digit": digits[place[first]], "at": place[first], "first": starts[first], "last": starts[last], "text": text[first]}


def repeated_digits(texts: DataFrame) -> DataFrame:
    """``key`` and ``digits``: the digits of a document that occur more than once in the corpus."""
    buckets = bucket_count(texts)
    alone, first_here, again_here = 0, 1, 2

    def digits_of(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sent():
            digit, key = (np.concatenate(x) for x in zip(*held))
            if not len(digit):
                return
            order = np.argsort(digit, kind="stable")
            digit, key = digit[order], key[order]
            same = digit[1:] == digit[:-1]
            mark = np.where(np.append(False, same), again_here, np.append(same, False).astype(int)).astype(np.int8)
            # Digits met again in this block are settled: they travel by document, not by digit.
            for part, deal in ((mark != again_here, digit), (mark == again_here, key.view(np.uint64))):
                yield from by_bucket(deal[part], {"digit": digit[part], "key": key[part], "mark": mark[part]}, buckets)

        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, data, bounds in texts_in_chunks(batch.column("text")):
                found = smallest_digits(data, bounds)
                held.append((found["digit"], keys[row + found["text"]]))
            if sum(len(d) for d, _ in held) >= DIGITS_HELD:
                yield from sent()
                held = []
        if held:
            yield from sent()

    def repeated(batches):
        for x in whole_buckets(batches, {"digit": np.dtype(np.uint64), "key": np.dtype(np.int64), "mark": np.dtype(np.int8)}):
            repeat = x["mark"] > alone
            grouped = np.flatnonzero(x["mark"] != again_here)
            order = grouped[np.argsort(x["digit"][grouped], kind="stable")]
            same = x["digit"][order[1:]] == x["digit"][order[:-1]]
            repeat[order[1:][same]] = repeat[order[:-1][same]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(x["key"][repeat]), pa.array(x["digit"][repeat].view(np.int64))], names=["key", "digit"]
            )

    return (
        texts.select("key", "text")
        .mapInArrow(digits_of, "bucket int, digit binary, key binary, mark binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(repeated, "key long, digit long")
        .groupBy("key")
        .agg(F.collect_set("digit").alias("digits"))
    )


def packed_strings(digit: np.ndarray, columns: dict[str, np.ndarray], buckets: int):
    """Rows of strings dealt by digit; of equal rows only the earliest, and the others as ``settled`` ranges.

    ``settled`` holds key, begin and end, and is dealt by document.
    """
    rows, doc, start, first, last = (columns[c] for c in ("rows", "doc", "start", "first", "last"))
    whole = np.ascontiguousarray(rows).view(f"S{SPAN}").ravel()
    order = np.lexsort((start, doc, last, first, whole))
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in (whole, first, last)], axis=0)
    earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[earliest]) | (start[order] != start[earliest])
    key = columns["key"][later]
    settled = np.stack([key, start[later] + first[later], start[later] + last[later] + LENGTH], axis=1)
    left = {name: values[~later] for name, values in columns.items()}
    yield from by_bucket(digit[~later], left | {"settled": np.zeros((len(digit) - len(key), 0))}, buckets)
    yield from by_bucket(key.view(np.uint64), {name: np.zeros((len(key), 0)) for name in columns} | {"settled": settled}, buckets)


def _later_strings(rows: np.ndarray, doc: np.ndarray, start: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Of the strings in rows of SPAN bytes, those equal to one in an earlier place: (row, offset), sorted."""
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = powers(SPAN)
    sums = np.zeros((len(rows), SPAN + 1), np.uint64)
    np.cumsum(BYTES[rows] * up[:SPAN], axis=1, out=sums[:, 1:])
    names = (sums[:, LENGTH:] - sums[:, :PLACES]) * down[:PLACES]
    offsets = np.arange(PLACES)
    row, offset = np.nonzero((offsets >= first[:, None]) & (offsets <= last[:, None]))
    name = names[row, offset]
    order = np.argsort(name)
    same = name[order[1:]] == name[order[:-1]]
    shared = order[np.append(same, False) | np.append(False, same)]
    place = start[row[shared]] + offset[shared]
    order = np.lexsort((place, doc[row[shared]], name[shared]))
    shared, place = shared[order], place[order]
    new = np.ones(len(shared), bool)
    new[1:] = name[shared[1:]] != name[shared[:-1]]
    earliest = np.flatnonzero(new)[np.cumsum(new) - 1] if len(shared) else np.zeros(0, int)
    own = doc[row[shared]]
    later = shared[(own != own[earliest]) | (place != place[earliest])]
    later.sort()
    return row[later], offset[later]


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``key``, ``begin`` and ``end`` of byte ranges whose strings all start earlier too; ranges may overlap.

    ``texts`` has ``key``, ``doc_id``, ``text`` and the ``digits`` to look at.
    """
    buckets = bucket_count(texts)
    kinds = {"rows": np.uint8, "key": np.int64, "doc": np.int64, "start": np.int64, "first": np.uint8, "last": np.uint8}

    def strings_of(batches):
        held: list[list[np.ndarray]] = []

        def sent():
            digit, *columns = (np.concatenate(x) for x in zip(*held))
            yield from packed_strings(digit, dict(zip(kinds, columns)), buckets)

        for batch in batches:
            keys, docs = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            digits = batch.column("digits")
            for row, data, bounds in texts_in_chunks(batch.column("text")):
                wanted = digits.slice(row, len(bounds) - 1).flatten().to_numpy()
                if not len(wanted):
                    continue
                found = smallest_digits(data, bounds)
                on = np.isin(found["digit"], wanted.view(np.uint64))
                digit, at, first, last, text = (found[c][on] for c in ("digit", "at", "first", "last", "text"))
                begin = at - (PLACES - 1)
                padded = np.concatenate([np.zeros(PLACES, np.uint8), data, np.zeros(SPAN, np.uint8)])
                rows = np.lib.stride_tricks.sliding_window_view(padded, SPAN)
                for part in np.array_split(np.arange(len(at)), len(at) // STRINGS_HELD + 1):
                    f, n = first[part] - begin[part], last[part] + LENGTH - begin[part]
                    own = rows[begin[part] + PLACES].copy()
                    # Bytes outside the strings stay out, so that equal rows are equal whatever surrounds them.
                    own[(np.arange(SPAN) < f[:, None]) | (np.arange(SPAN) >= n[:, None])] = 0
                    held.append(
                        [
                            digit[part], own, keys[row + text[part]], docs[row + text[part]],
                            begin[part] - bounds[text[part]], f.astype(np.uint8), (n - LENGTH).astype(np.uint8),
                        ]
                    )
                    if sum(len(h[0]) for h in held) >= STRINGS_HELD:
                        yield from sent()
                        held = []
        if held:
            yield from sent()

    def ranges(batches):
        for x in whole_buckets(batches, {name: np.dtype(kind) for name, kind in (kinds | {"settled": np.int64}).items()}):
            settled = x["settled"].reshape(-1, 3)
            row, offset = _later_strings(x["rows"].reshape(-1, SPAN), x["doc"], x["start"], x["first"], x["last"])
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(row))[: len(first)] - 1
            begin = x["start"][row[first]] + offset[first]
            end = x["start"][row[last]] + offset[last] + LENGTH
            found = np.concatenate([np.stack([x["key"][row[first]], begin, end], axis=1), settled])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], names=["key", "begin", "end"])

    return (
        texts.mapInArrow(strings_of, "bucket int, " + ", ".join(f"`{name}` binary" for name in [*kinds, "settled"]))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(ranges, "key long, begin long, end long")
    )


def _kept(text: bytes, begins: list[int], ends: list[int]) -> tuple[bytes, int]:
    """The bytes outside the ranges, and the number of gaps that the ranges leave."""
    kept, at, spans = [], 0, 0
    last = -1
    for begin, end in sorted(zip(begins, ends)):
        if begin > last:
            kept.append(text[at:begin])
            spans += 1
        last = at = max(at, end)
    return b"".join([*kept, text[at:]]), spans


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document's bytes without those in a LENGTH-byte string that also starts earlier.

    Texts are compared as UTF-8 within documents, in order of ``doc_id`` and
    place; a null text is an empty one and a null id comes first.  Strings are
    judged on the input and may overlap.  Rows that share an id are read side by
    side: equal strings at the same place leave each other alone.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, which may end inside a character.
    """
    texts = docs.select(
        same_text_key().alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    digits = checkpointed(repeated_digits(texts))
    # Both left joins read the same shuffle of the texts.
    ranges = repeated_ranges(texts.join(digits, "key", "left"))
    spans = ranges.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                begins, ends = (part.column(c).to_pylist() for c in ("begins", "ends"))
                kept = [_kept(t, b or [], e or []) for t, b, e in zip(texts, begins, ends)]
                size = np.array([len(t) for t in texts], np.int64)
                left = np.array([len(k) for k, _ in kept], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(size), pa.array(size - left),
                        pa.array([n for _, n in kept], pa.int64()), pa.array([k for k, _ in kept], pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    out = texts.join(spans, "key", "left").select(
        "doc_id", "text", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends")
    )
    return out.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(-(1 << 63)))
    )


def repeated_bytes_digest(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of what is left."""
    return without_repeated_bytes(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
