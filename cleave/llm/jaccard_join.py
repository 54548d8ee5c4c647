"""Near-duplicate documents by exact Jaccard similarity of word runs, found with parity sketches.

Imagine a bit sketch of a document in which each of its word runs flips one of
2**64 bits.  Two sketches differ in at most as many bits as the sets have runs
not in common, and for two similar sets that number is small.  Cut into one
block more than that, plus a few spare ones, the sketches of two similar sets
agree in at least one block that holds two or more runs.  Blocks are kept as
XORs of run hashes, so one equality join per size band finds every similar pair.

What agrees is joined into families.  Short real sketches then split each family
into smaller ones by ruling out most pairs, and inside those the sets decide.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.llm.components import connected_components
from cleave.llm.frames import documents, fresh_path, stored
from cleave.llm.shingles import scrambled, shingle_sets
from cleave.llm.tiles import in_tile_pairs

#: Sizes within a band differ by this factor at most.
BAND = 1.1
#: Spare blocks, as a share of those in which two similar sets can differ.
SPARE = 0.3
#: Block fingerprints sorted together before they leave a task, and sets compared at once.
ENTRIES, TILE = 2_000_000, 2048
#: Bits of the sketch that goes with every set: at least, and at most for very long texts.
SKETCH_BITS, MOST_BITS = 1024, 1 << 17
_NULL_ID = -(1 << 63)


def bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, blocks, spare blocks) that a set of ``size`` runs takes part in.

    A set joins its own band, and every later one in which a set may be similar.
    """
    found = [_band_of(size)]
    while 100 * size >= percent * _first_size(found[-1] + 1):
        found.append(found[-1] + 1)
    return [(b, *_blocks(b, percent)) for b in found if _first_size(b) < _first_size(b + 1)]


@functools.cache
def _first_size(band: int) -> int:
    return math.ceil(BAND**band - 1e-9)


def _band_of(size: int) -> int:
    band = int(math.log(size) / math.log(BAND))
    while _first_size(band + 1) <= size:
        band += 1
    while _first_size(band) > size:
        band -= 1
    return band


@functools.cache
def _blocks(band: int, percent: int) -> tuple[int, int]:
    apart = most_apart(2 * (_first_size(band + 1) - 1), percent)
    spare = math.ceil(SPARE * apart)
    return apart + 1 + spare, spare


def most_apart(both_sizes, percent: int):
    """Runs that two similar sets, of so many runs together, can have not in common."""
    return (100 - percent) * both_sizes // (100 + percent)


def set_id(runs: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    total = np.add.reduce(scrambled(runs), keepdims=True) + np.bitwise_xor.reduce(runs, keepdims=True)
    return int(scrambled(total).view(np.int64)[0])


def block_fingerprints(runs: np.ndarray, percent: int) -> np.ndarray:
    """The set's blocks in each of its bands, each named by its content and place.

    Two similar sets agree in at least one block more than the band has spare
    ones, so as many may be left out as there are spare ones: those of fewer than
    two runs, which say little, or if these are too many, the empty ones, which
    any two sets may share.
    """
    found = []
    for band, blocks, spare in bands(len(runs), percent):
        place = (runs % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(place)
        held = np.bincount(place, minlength=blocks)
        full = held > 0
        content = np.zeros(blocks, np.uint64)
        content[full] = np.bitwise_xor.reduceat(scrambled(runs[order]), (np.cumsum(held) - held)[full])
        names = scrambled(content + np.uint64(band << 32) + np.arange(blocks, dtype=np.uint64))
        left_out = next((held < n for n in (2, 1) if (held < n).sum() <= spare), held < 0)
        found.append(names[~left_out])
    return np.concatenate(found)


def first_of_each(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest owner, and links from every other owner of a key to that one.

    Owners that share many keys mostly have the same smallest one, so few links differ.
    """
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    smallest = np.minimum.reduceat(owners, np.flatnonzero(new))
    first = smallest[np.cumsum(new) - 1]
    apart = owners != first
    links = np.unique(np.stack([owners[apart], first[apart]], 1), axis=0) if apart.any() else np.zeros((0, 2), np.int64)
    return keys[new], smallest, links[:, 0], links[:, 1]


def _candidates(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One pass over the texts: ``kind`` 'doc' (a: doc_id, b: set, n: its size, sketch) and 'link' (sets a and b share a block)."""
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def packed(kind: str, bucket, *columns):
        # Columns that a kind of row does not use stay empty.
        columns += ([np.zeros(0)] * len(bucket),) * (4 - len(columns))
        arrays = [pa.array([c.tobytes() for c in column], pa.binary()) for column in columns]
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(bucket)), pa.array(bucket, pa.int32()), *arrays],
            names=["kind", "bucket", "a", "b", "n", "sketch"],
        )

    def blocks_of(batches):
        turn = TaskContext.get().partitionId()
        keys, owners, held, seen = [], [], 0, set()

        def flushed():
            key, owner, a, b = first_of_each(np.concatenate(keys), np.concatenate(owners))
            bucket = (key % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            yield packed("link", [turn % buckets], [a], [b])
            groups = np.split(order, cuts)
            for at in range(0, len(groups), 64):
                part = groups[at : at + 64]
                yield packed("key", bucket[[g[0] for g in part]], [key[g] for g in part], [owner[g] for g in part])

        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sets, sizes = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            sketches = [np.zeros(SKETCH_BITS // 64, np.uint64)] * len(ids)
            for i, runs in enumerate(shingle_sets(batch.column("text"), n)):
                if not len(runs):
                    continue
                sizes[i], sets[i], sketches[i] = len(runs), set_id(runs), parity_sketch(runs)
                if sets[i] not in seen:
                    seen.add(int(sets[i]))
                    found = block_fingerprints(runs, percent)
                    keys.append(found)
                    owners.append(np.full(len(found), sets[i]))
                    held += len(found)
                if held >= ENTRIES:
                    yield from flushed()
                    keys, owners, held, seen, turn = [], [], 0, set(), turn + 1
            yield packed("doc", [turn % buckets], [ids.astype(np.int64)], [sets], [sizes], [np.concatenate(sketches)])
            turn += 1
        if held:
            yield from flushed()

    def joined(batches):
        def rows(kind, a, b, sizes=None, sketches=None):
            sizes = np.zeros(len(a), np.int64) if sizes is None else sizes
            return pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(sizes), pa.array(sketches or [None] * len(a), pa.binary())],
                names=["kind", "a", "b", "n", "sketch"],
            )

        def linked():
            _, _, a, b = first_of_each(np.concatenate(keys), np.concatenate(owners))
            return rows("link", a, b)

        keys, owners, current = [], [], None
        for batch in batches:
            for row in batch.to_pylist():
                a, b = np.frombuffer(row["a"], np.int64), np.frombuffer(row["b"], np.int64)
                if row["kind"] == "link":
                    yield rows("link", a, b)
                    continue
                if row["kind"] == "doc":
                    sizes = np.frombuffer(row["n"], np.int64)
                    ends = np.cumsum([sketch_bits(int(n)) // 8 for n in sizes]).tolist()
                    sketches = [row["sketch"][start:end] for start, end in zip([0, *ends], ends)]
                    yield rows("doc", a, b, sizes, sketches)
                    continue
                if row["bucket"] != current and keys:
                    yield linked()
                    keys, owners = [], []
                current = row["bucket"]
                keys.append(a)
                owners.append(b)
        if keys:
            yield linked()

    return (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id"), F.col("text").cast("string"))
        .mapInArrow(blocks_of, "kind string, bucket int, a binary, b binary, n binary, sketch binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(joined, "kind string, a long, b long, n long, sketch binary")
    )


def sketch_bits(size: int) -> int:
    """Bits in the sketch of a set of ``size`` runs: with fewer bits than runs, chance would hide how far sets are apart."""
    return min(max(SKETCH_BITS, 1 << (size - 1).bit_length()), MOST_BITS)


def parity_sketch(runs: np.ndarray) -> np.ndarray:
    """A bit sketch in which every run flips one bit: two differ in no more bits than the sets have runs apart."""
    bits = sketch_bits(len(runs))
    flips = np.bincount((runs >> np.uint64(20)) % np.uint64(bits), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has in fewer ``words`` of 64 bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words))


def similar_roots(sizes, sketches, first, second, percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """The components that similar pairs of a ``first`` and a ``second`` set form, by the number of one member.

    Without the ``sets`` themselves, pairs count that their sizes and sketches don't rule out.
    """
    roots = np.arange(len(sizes))
    others = np.flatnonzero(second)
    others = others[np.argsort(sizes[others], kind="stable")]
    widths = np.array([len(sketches[j]) for j in others])
    # By width, the sketches of all sets that have at least that many words, side by side.
    narrowed = {w: np.stack([folded(sketches[j], w) for j in others[widths >= w]], 1) for w in np.unique(widths).tolist()}
    lows = np.searchsorted(100 * sizes[others], percent * sizes)
    highs = np.searchsorted(percent * sizes[others], 100 * sizes, "right")
    for i in np.flatnonzero(first):
        low, high = lows[i], highs[i]
        if low == high:
            continue
        # Larger sets have wider sketches, so the smallest one sets the width.
        width = min(int(widths[low]), len(sketches[i]))
        if width not in narrowed:
            narrowed[width] = np.stack([folded(sketches[j], width) for j in others[widths >= width]], 1)
        before = int((widths < width).sum())
        apart = narrowed[width][:, low - before : high - before] ^ folded(sketches[i], width)[:, None]
        near = others[low:high]
        near = near[np.bitwise_count(apart).sum(0, np.int64) <= most_apart(sizes[near] + sizes[i], percent)]
        near = near[roots[near] != roots[i]]
        if sets is None:
            if len(near):
                roots[np.isin(roots, roots[near])] = roots[i]
            continue
        for j in near:
            if roots[i] != roots[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    roots[roots == roots[j]] = roots[i]
    return roots


def _in_tiles(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Members of each component of ``links``, dealt so that all pairs of like size meet in some group."""
    families = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("family"))
    # Sets are dealt without their sketches, from a table written down, since it is counted twice.
    members = stored(sets.select("set", "n").join(families, "set"), fresh_path(links.sparkSession, "members"))
    # Only families of more than a tile are looked up, so these tables are small, and no family meets in one task.
    large = members.groupBy("family").agg(F.count("*").alias("in_family")).filter(F.col("in_family") > TILE)
    size_class = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    # In a large family a set meets only its own size class and the next.
    classes = F.when(F.col("in_family").isNotNull(), F.array(size_class, size_class + 1)).otherwise(F.array(F.lit(0)))
    classed = members.join(F.broadcast(large), "family", "left").withColumn("class", F.explode(classes))
    in_class = classed.filter("in_family IS NOT NULL").groupBy("family", "class").agg(F.count("*").alias("members"))
    sized = classed.join(F.broadcast(in_class), ["family", "class"], "left").filter("in_family IS NULL OR members > 1")
    dealt = in_tile_pairs(sized, F.coalesce("members", F.lit(1)), F.col("set"), TILE)
    return dealt.drop("n").join(sets, "set")


def _roots_as_links(group: pd.DataFrame, percent: int, sets: list[np.ndarray] | None = None) -> pd.DataFrame:
    first, second = (group["own_tile"].to_numpy() == group[t].iloc[0] for t in ("tile_a", "tile_b"))
    sketches = [np.frombuffer(x, np.uint64) for x in group["sketch"]]
    roots = similar_roots(group["n"].to_numpy(), sketches, first, second, percent, sets)
    names, linked = group["set"].to_numpy(), roots != np.arange(len(roots))
    return pd.DataFrame({"a": names[linked], "b": names[roots[linked]]})


def _similar_sets(docs: DataFrame, sets: DataFrame, links: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that join exactly the sets which similar pairs connect, from links that join at least those."""
    columns = ["family", "class", "tile_a", "tile_b"]

    def not_ruled_out(group: pd.DataFrame) -> pd.DataFrame:
        return _roots_as_links(group, percent)

    def similar(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set")
        return _roots_as_links(group, percent, [np.frombuffer(r, np.uint64) for r in group["runs"]])

    def with_sets(batches):
        for batch in batches:
            found = [r for r in shingle_sets(batch.column("text"), n) if len(r)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(r) for r in found], pa.int64()), pa.array([r.tobytes() for r in found], pa.binary())],
                names=["set", "runs"],
            )

    coarse = _in_tiles(sets, links, percent).select(*columns, "own_tile", "set", "n", "sketch")
    path = fresh_path(docs.sparkSession, "families")
    likely = stored(coarse.groupBy(*columns).applyInPandas(not_ruled_out, "a long, b long"), f"{path}/likely")
    fine = stored(_in_tiles(sets, likely, percent).select(*columns, "own_tile", "set", "n", "sketch", "first_doc"), f"{path}/tiles")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id"), F.col("text").cast("string"))
    wanted = fine.select(F.col("first_doc").alias("doc_id"))
    runs = texts.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(with_sets, "set long, runs binary")
    return fine.drop("first_doc").join(runs, "set").groupBy(*columns).applyInPandas(similar, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose sets of ``words``-word runs have a Jaccard similarity of ``percent`` or more.

    Words are cut at ASCII white space and compared without case of A-Z.  A
    text with fewer words is one run; one without words is empty and links with
    nothing.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  A null id counts as
    smaller than all others; rows that repeat an id are one document to links.
    """
    found = stored(_candidates(docs, words, percent), fresh_path(docs.sparkSession, "candidates"))
    rows = found.filter("kind = 'doc'").select(F.col("a").alias("doc_id"), F.col("b").alias("set"), "n", "sketch")
    sets = rows.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("first_doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    links = found.filter("kind = 'link'").select("a", "b")
    alike = connected_components(_similar_sets(docs, sets, links, words, percent))
    named = sets.join(alike.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "first_doc", F.coalesce("component", "set").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    per_set = named.join(smallest, "component").select("set", "component_id")
    own = F.coalesce(F.when(F.col("n") > 0, F.col("component_id")), F.col("doc_id"))
    return rows.join(per_set, "set", "left").select(
        F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.nullif(own, F.lit(_NULL_ID)).alias("component_id"),
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, and all documents that have none."""
    kept = near_duplicates(docs, words, percent).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")), "left_semi")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(documents(spark, root))
