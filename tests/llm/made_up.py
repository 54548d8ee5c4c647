"""Small document tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "light", "table", "green", "walks", "under", "seven", "Paper", "cloud", "été", "naïve", "x"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (str(rng.randint(0, 99)) if rng.random() < 0.5 else "") for _ in range(n))


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): copies, near copies, nulls, empty and long texts, repeated rows."""
    rng = random.Random(seed)
    texts: list = [None, "", " \n\t ", "word", "a b c", "one two three one two three one two three", "same\nsame\n\nsame"]
    shared = sentence(rng, 70)
    for i in range(n):
        kind = i % 6
        if kind == 0 or len(texts) < 12:
            texts.append(sentence(rng, rng.randint(1, 200)))
        elif kind == 1:
            texts.append(rng.choice(texts))
        elif kind == 2:
            words = (rng.choice(texts) or "x y").split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 3:
            texts.append(f"{sentence(rng, 20)}\n{shared}\n{sentence(rng, 30)}")
        elif kind == 4:
            texts.append("\n".join(sentence(rng, 8) for _ in range(12)) + "  two  spaces\r\n\ttab <|endoftext|> end")
        else:
            texts.append("ab" * 150 + " " + sentence(rng, 3))
    texts.append(sentence(rng, 4000))
    out = [
        (i * 7 % 1009, t, "en", None if i % 9 == 0 else f"src{i % 4}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, seed: int = 1, n: int = 60):
    """The rows above, plus a column named like the operators' own outputs."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows(seed, n), SCHEMA).repartition(3).withColumn("size", F.lit("clash"))


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def odd_ids(spark):
    """A null id, and one id with two texts and a repeated row."""
    text = "alpha beta gamma delta " * 20
    return spark.createDataFrame(
        [(None, text, "en", "a", 1), (5, text, None, None, None), (5, text, None, None, None), (5, "other words", "en", "a", 1)],
        SCHEMA,
    )
