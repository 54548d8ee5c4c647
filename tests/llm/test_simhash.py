"""Fingerprints, their likeness, and the search for near ones against all pairs."""

from __future__ import annotations

import random

import made_up
import pytest
from pyspark.sql import functions as F

from cleave.llm import simhash


def test_neighbouring_words(spark):
    df = spark.createDataFrame([("Big  big\nWorld ",), ("one",), (" ",), (None,)], "text string")
    pairs = df.select(simhash.lower_words(F.col("text")).alias("w")).select(simhash.neighbours(F.col("w"))).collect()
    assert [r[0] for r in pairs] == [["big big", "big world", "world"], ["one"], [], None]


def test_equal_texts_agree_and_edited_ones_stay_near(spark):
    rng = random.Random(6)
    base = [made_up.sentence(rng, 200) for _ in range(30)]
    texts = base + base + [t.rsplit(" ", 20)[0] + " " + made_up.sentence(rng, 20) for t in base] + [None, "", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "pair long, text string")
    got = {r["pair"]: r["fingerprint"] for r in simhash.fingerprints(docs, ["pair"]).collect()}
    assert {len(x) for x in got.values()} == {simhash.BITS // 4}
    assert [got[90 + i] for i in range(3)] == ["0" * 32] * 3

    def apart(i: int, j: int) -> int:
        return (int(got[i], 16) ^ int(got[j], 16)).bit_count()

    assert all(apart(i, i + 30) == 0 for i in range(30))
    assert max(apart(i, i + 60) for i in range(30)) < min(apart(i, j) for i in range(30) for j in range(i))


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_near_fingerprints(spark, radius):
    rng = random.Random(radius)
    prints = [rng.getrandbits(simhash.BITS) for _ in range(60)]
    for _ in range(200):
        x = rng.choice(prints)
        for bit in rng.sample(range(simhash.BITS), rng.randint(0, 4)):
            x ^= 1 << bit
        prints.append(x)
    rows = [(f"{x:032x}",) for x in prints] + [(None,)]
    got = {tuple(r) for r in simhash.near_fingerprints(spark.createDataFrame(rows, "fingerprint string"), radius).collect()}
    distinct = sorted(set(prints))
    assert got == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= radius}


def test_likeness_and_empty_tables(spark):
    df = spark.createDataFrame([("0" * 32, "f" * 32, "0" * 31 + "3")], "a string, b string, c string")
    assert tuple(df.select(*[simhash.likeness(F.col("a"), F.col(x)) for x in "abc"]).first()) == (1.0, 0.0, 1 - 2 / 128)
    assert simhash.fingerprints(made_up.empty(spark), ["doc_id"]).count() == 0
    assert simhash.fingerprints(made_up.odd_ids(spark).distinct(), ["doc_id", "text"]).count() == 3
    with pytest.raises(ValueError):
        simhash.near_fingerprints(df.withColumnRenamed("a", "fingerprint"), 31)
