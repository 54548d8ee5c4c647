"""Fingerprints of which similar texts have similar ones, and a search for those that differ in few bits.

Every pair of neighbouring words of a text votes on each bit of the fingerprint
with the bits of its own hash, once for each time it occurs.  Texts that share
most word pairs agree in most bits; unrelated ones in about half.

The search lays the fingerprints out in several tables, each led by another
choice of blocks of bits.  Two fingerprints that differ in few bits have the same
leading blocks in at least one table, so joins by equality find them all.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a fingerprint; hashes are counted 64 bits at a time.
BITS = 128
# Two counters share one long: bit k of a hash in its lower half, bit k + 32 in its upper half.
_BOTH = 0x0000000100000001
_HALF = 0xFFFFFFFF


def lower_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def neighbours(words: Column) -> Column:
    """All pairs of neighbouring words; the last word stands alone."""
    return F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b")), lambda p: F.concat_ws(" ", p["a"], p["b"]))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row for each combination of the ``keys``, with its text's ``fingerprint`` as hex digits.

    Rows with equal keys have to hold equal texts; they count as one.  Equal
    texts have equal fingerprints.  A null text, or one without words, has no
    votes, and its fingerprint is all zeros.  Keys may be null.
    """
    hashes = [F.xxhash64("pair", F.lit(n)).alias(f"hash{n}") for n in range(BITS // 64)]
    own = [f"key{i}" for i in range(len(keys))]
    words = texts.select(*[F.col(k).alias(o) for k, o in zip(keys, own)], lower_words(F.col(text)).alias("words"))
    terms = words.select(*own, F.explode_outer(neighbours(F.col("words"))).alias("pair")).select(*own, "pair", *hashes)
    counters = [
        F.sum(F.when(F.col("pair").isNotNull(), F.shiftrightunsigned(f"hash{n}", k).bitwiseAND(F.lit(_BOTH)))).alias(f"votes{n}_{k}")
        for n in range(BITS // 64)
        for k in range(32)
    ]
    votes = terms.groupBy(*own).agg(F.count("pair").alias("voters"), *counters)

    def half(n: int, upper: bool) -> Column:
        bits = []
        for k in range(32):
            both = F.col(f"votes{n}_{k}")
            count = F.shiftrightunsigned(both, 32) if upper else both.bitwiseAND(F.lit(_HALF))
            bits.append(F.when(2 * count > F.col("voters"), F.lit("1")).otherwise(F.lit("0")))
        return F.lower(F.lpad(F.conv(F.concat(*bits), 2, 16), 8, "0"))

    parts = [half(n, upper) for n in range(BITS // 64) for upper in (False, True)]
    return votes.select(*[F.col(o).alias(k) for k, o in zip(keys, own)], F.concat(*parts).alias("fingerprint"))


def bits_apart(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""

    def part(x: Column, i: int) -> Column:
        return F.conv(F.substring(x, 8 * i + 1, 8), 16, 10).cast("long")

    differing = [F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(BITS // 32)]
    return sum(differing[1:], differing[0])


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - bits_apart(a, b) / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has a column ``fingerprint``, in which repeats and nulls don't
    matter.  Returns ``a`` < ``b`` and ``apart``, each pair once.  With ``radius``
    + 2 blocks, two blocks of such a pair agree, so a table is led by two blocks.
    """
    digits, blocks = BITS // 4, radius + 2
    if not 0 <= radius <= digits - 2:
        raise ValueError(f"radius must be between 0 and {digits - 2}")
    cuts = [digits * i // blocks for i in range(blocks + 1)]
    block = [F.substring("fingerprint", start + 1, end - start) for start, end in itertools.pairwise(cuts)]
    tables = [F.struct(F.lit(i).alias("table"), F.concat(block[x], block[y]).alias("lead")) for i, (x, y) in enumerate(itertools.combinations(range(blocks), 2))]
    distinct = prints.select("fingerprint").filter("fingerprint IS NOT NULL").distinct()
    rows = distinct.select("fingerprint", F.inline(F.array(*tables)))
    a, b = rows.withColumnRenamed("fingerprint", "a"), rows.withColumnRenamed("fingerprint", "b")
    pairs = a.join(b, ["table", "lead"]).filter("a < b").withColumn("apart", bits_apart(F.col("a"), F.col("b")))
    return pairs.filter(F.col("apart") <= radius).select("a", "b", "apart").distinct()
