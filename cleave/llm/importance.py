"""Draw the documents that look most like a target collection, in proportion to how much they do.

Every run of words falls into one of a fixed number of buckets.  A bucket gains
by how much commoner it is in the target than in the corpus, and a document
weighs the sum of the gains of its word runs.  Random noise added to the weights
turns taking the highest scores into drawing without replacement.

The scores are ranked by parallel sorting with regular sampling.  Sorted runs
give rows at regular distances, these give the borders of segments of like size,
and the number of rows in the segments before it gives each segment its first
rank.  Segments that lie wholly below the last drawn document are never sorted.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleave.llm.frames import documents, fresh_path, stored
from cleave.sources.parquet import read_table

#: Bytes of a text that are cut into words at once, and words whose bucket a task remembers.
PIECE, REMEMBERED = 1 << 20, 1 << 20
#: Samples taken for each segment, and rows that one is meant to hold at most.
SAMPLES, SEGMENT = 32, 1_000_000
# Words are ASCII letters and digits, A-Z as a-z, and everything beyond ASCII; the rest separates.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class Buckets(dict):
    """The bucket of each word run met so far."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.n
        return bucket


def features(text: bytes, buckets: Buckets, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the buckets of the runs that end in it."""
    letters, at, last = text.translate(_LETTERS), 0, []
    while at < len(letters):
        end = letters.find(b" ", at + PIECE)
        end = len(letters) if end < 0 else end
        new = letters[at:end].split()
        words, found = last + new, list(map(buckets.__getitem__, new))
        for n in range(2, longest + 1):
            found += [buckets[b" ".join(words[i - n : i])] for i in range(max(n, len(last) + 1), len(words) + 1)]
        yield len(new), np.array(found, np.int64)
        at, last = end, words[len(words) - longest + 1 :] if longest > 1 else []


def bucket_counts(texts: DataFrame, n_buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def counted(batches):
        total, buckets = np.zeros(n_buckets, np.int64), Buckets(n_buckets)
        for batch in batches:
            for text in batch.column("text"):
                for _, found in features((text.as_py() or "").encode(), buckets, longest):
                    total += np.bincount(found, minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(counted, "bucket long, n long")
    total = np.zeros(n_buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, both counts smoothed by one."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((x + 1) * (s + n) / ((y + 1) * (t + n)) for x, y in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id, seed: int) -> int:
    """1000 times a draw from the Gumbel distribution that depends on the id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def weighed(batches):
        buckets = Buckets(len(gains))
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for doc_id, text in zip(ids.to_pylist(), batch.column("text")):
                n_words = n_features = weight = 0
                for new, found in features((text.as_py() or "").encode(), buckets, longest):
                    n_words, n_features, weight = n_words + new, n_features + len(found), weight + int(gains[found].sum())
                rows.append((n_words, n_features, weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4))], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(weighed, schema)


def segment_borders(rows: DataFrame, n_rows: int) -> list[tuple[int, bool, object]]:
    """The sort keys with which all segments but the first begin, from regular samples of sorted runs."""
    n_segments = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // SEGMENT))
    # Runs begin to count at different places, so that short ones are sampled as densely as long ones.
    every = max(n_rows // (n_segments * SAMPLES), 1)
    run = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(run.cast("long"), 33)
    runs = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id")
    sampled = runs.withColumn("turn", (place + F.pmod(F.xxhash64(run), F.lit(every))) % every).filter("turn = 0")
    samples = [sort_key(*r) for r in sampled.select("score", "doc_id").collect()]
    samples.sort()
    return [samples[i * len(samples) // n_segments] for i in range(1, n_segments)] if samples else []


def sort_key(score: int, doc_id) -> tuple[int, bool, object]:
    return -score, doc_id is not None, doc_id


def in_segments(rows: DataFrame, borders: list[tuple[int, bool, object]]) -> DataFrame:
    """``rows`` with the number of the ``segment`` in which their place in the order lies."""
    scores = np.array([b[0] for b in borders], np.int64)

    def placed(batches):
        for batch in batches:
            own = -batch.column("score").to_numpy()
            segment, beyond = (np.searchsorted(scores, own, side) for side in ("left", "right"))
            # Where segments begin with the row's own score, its id decides.
            for i in np.flatnonzero(segment < beyond).tolist():
                key = sort_key(-int(own[i]), batch.column("doc_id")[i].as_py())
                segment[i] = bisect.bisect_right(borders, key, int(segment[i]), int(beyond[i]))
            yield batch.append_column("segment", pa.array(segment, pa.int64()))

    return rows.mapInArrow(placed, T.StructType([*rows.schema.fields, T.StructField("segment", T.LongType())]))


def ranked(rows: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest score of the eligible ones, null beyond ``percent`` of them.

    Ties go to the smaller id.  ``rows`` has to be a stored table.
    """
    n_rows = rows.filter(eligible).count()
    drawn = n_rows * percent // 100
    placed = in_segments(rows, segment_borders(rows.filter(eligible), n_rows))
    before, earlier = 0, []
    for segment, size in sorted(placed.filter(eligible).groupBy("segment").count().collect()):
        if before < drawn:
            earlier.append((segment, before))
        before += size
    reached = eligible & (F.col("segment") <= (earlier[-1][0] if earlier else -1))
    offsets = F.broadcast(rows.sparkSession.createDataFrame(earlier, "segment long, earlier long"))
    in_order = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id", "n_features", "weight")
    upper = placed.filter(reached).withColumn("place", F.row_number().over(in_order)).join(offsets, "segment")
    rank = F.col("earlier") + F.col("place")
    upper = upper.select(*rows.columns, F.when(rank <= drawn, rank).alias("rank"))
    return upper.unionByName(placed.filter(~reached).select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    n_buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts, and rank the ``percent`` drawn.

    Features are all runs of up to ``longest`` words, repeats counted.  Only
    documents of ``least_words`` words or more can be drawn.  Returns ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not
    drawn), one row per input row.  A null text has no words and weighs nothing.
    A null id counts as smallest; rows that repeat an id share its noise and are
    ranked each.  Texts are cut into pieces, so only the text itself has to fit
    into a task's memory.
    """
    gains = bucket_gains(bucket_counts(docs, n_buckets, longest), bucket_counts(target, n_buckets, longest))
    rows = stored(scored(docs, gains, longest, seed), fresh_path(docs.sparkSession, "scores"))
    return ranked(rows, F.col("n_words") >= least_words, percent)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, **settings) -> DataFrame:
    """The documents drawn by :func:`importance_ranks`; rows that repeat a drawn id all stay."""
    drawn = importance_ranks(docs, target, percent, **settings).filter("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all documents drawn for their likeness to the benchmark texts."""
    ranks = importance_ranks(documents(spark, root), read_table(spark, root, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
