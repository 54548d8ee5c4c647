"""Mix sources to target weights by repeating or leaving out whole documents.

Each source's target is its weight's share of all words, no more than a fixed
multiple of what the source holds.  Entropy balancing then gives every document
a rate: among all rates that meet the targets, those closest to one copy of each
document.  They have the form exp(multiplier * words), stopped at the most copies,
with one multiplier per source: a source with too many words gives up long
documents first, and one with too few repeats them first, so that as few documents
as possible are left out or repeated.  Newton steps on the convex dual find all
multipliers at once; each step sums gradient and curvature over the corpus.  The
rates are rounded to whole copies so that each source's total stays near its target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.llm.frames import WORD, checkpointed, documents, text_or_empty
from cleave.operators.ranking import rank_within

#: Weights of sources in order, repeating, and the most copies of a document.
WEIGHTS, MOST_COPIES = (5, 2, 1), 3
#: Documents rounded together; a larger source is dealt into several such groups.
ROUND_TOGETHER = 8192
#: Sources whose multipliers (six numbers each) are broadcast; more are joined.
BROADCAST_SOURCES = 100_000
#: How near the expected words of a source come to its target, and the most Newton steps to get there.
TOLERANCE, STEPS = 1e-5, 100


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``number`` and ``target``, the words to take of it, to one row per source with its ``source_size``.

    Sources are numbered from 0 by code point with null last and weighed in turn by
    ``weights``.  Targets share all words by weight, but stop at ``most`` times
    a source's size; the excess is shared again among the others until no target
    is above.  A source without words has target 0.
    """
    if min(weights) <= 0 or most < 1:
        raise ValueError("weights must be above 0 and most at least 1")
    numbered, _ = rank_within(sizes, [F.col("source").isNull().asc(), F.col("source").asc()], rank_col="number", base=0)
    turn = (F.col("number") % len(weights) + 1).cast("int")
    weight, limit = F.element_at(F.array(*map(F.lit, weights)), turn), F.col("source_size") * most
    level, full = None, F.lit(False)
    while True:
        # Words per unit of weight, once the sources that are full below that level have taken their limit.
        words, taken, open_weight = numbered.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))
        ).first()
        above = ((words or 0) - (taken or 0)) / open_weight if open_weight else math.inf
        if above == level or not open_weight:
            return numbered.withColumn("target", F.least(limit.cast("double"), F.lit(above) * weight))
        level, full = above, limit < F.lit(above) * weight


def copy_rate(size: Column, multiplier: Column, most: int) -> Column:
    """Copies to expect of a document with ``size`` words."""
    return F.exp(F.least(multiplier * size, F.lit(math.log(most))))


def multipliers(histogram: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The ``multiplier`` of each source ``number``, with which its expected words meet its ``target``.

    ``histogram`` counts documents (``n``) per ``number`` and ``size`` above 0.
    Newton steps go by the logarithm of the words; one that leaves the interval known
    to hold the multiplier is replaced by the interval's middle.
    """
    few = targets.count() <= BROADCAST_SOURCES
    top = math.log(most)
    at, low, high, goal = F.col("multiplier"), F.col("low"), F.col("high"), F.col("target")
    full, missing = goal >= F.col("source_size") * most, goal < F.col("source_size")
    # A document has at least one word, so these ends take too few and too many words.
    state = targets.where("source_size > 0").select(
        "number",
        "target",
        F.when(full, top).otherwise(0.0).alias("multiplier"),
        F.when(missing, F.log(goal / F.col("source_size"))).otherwise(0.0).alias("low"),
        F.when(missing, 0.0).otherwise(top).alias("high"),
        F.lit(False).alias("met"),
    )
    for _ in range(STEPS):
        rate = copy_rate(F.col("size"), at, most)
        words = F.col("size") * F.col("n") * rate
        moving = F.when(at * F.col("size") < top, words * F.col("size")).otherwise(0.0)

        def exact(x: Column) -> Column:
            """A sum that doesn't depend on the order of rows, so that reruns agree."""
            return F.sum(x.cast("decimal(38,6)")).cast("double")

        sums = (
            histogram.join(F.broadcast(state) if few else state, "number")
            .groupBy("number", "target", "multiplier", "low", "high")
            .agg(exact(words).alias("words"), exact(moving).alias("slope"))
            .withColumn("low", F.when(F.col("words") < goal, at).otherwise(low))
            .withColumn("high", F.when(F.col("words") > goal, at).otherwise(high))
            .withColumn("met", F.abs(F.col("words") - goal) <= goal * TOLERANCE)
        )
        newton = at - F.try_divide(F.log(F.col("words") / goal) * F.col("words"), F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = checkpointed(
            sums.select("number", "target", F.when(F.col("met"), at).otherwise(step).alias("multiplier"), "low", "high", "met")
        )
        if state.where("not met").isEmpty():
            break
    return state.select("number", "multiplier")


def _round_to_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies from large documents to small ones, each making up for the error so far."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    error, copies = 0.0, []
    for rate, words in zip(rows["rate"].tolist(), (rows["size"] * rows["alike"]).tolist()):
        low, high = math.floor(rate + 1e-9), math.ceil(rate - 1e-9)
        n = min(max(math.floor(rate + (error / words if words else 0) + 0.5), low), high)
        error += (rate - n) * words
        copies.append(n)
    return rows.drop(columns=["salt"]).assign(copies=np.array(copies, np.int32))


def mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per distinct ``doc_id``, ``source`` and ``size`` (words of
    the whole text, 0 for a null one) with ``alike``, the rows that share them
    and get the same copies each, ``source_size``, ``target``, ``rate`` and
    ``copies`` between 0 and ``most``.  A document without words is taken once.  The
    result depends on the rows alone, not on their order or partitions.
    """
    sized = checkpointed(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        )
        .groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("alike"))
    )
    histogram = checkpointed(sized.groupBy("source", "size").agg(F.sum("alike").alias("n")))
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = checkpointed(source_targets(sizes, weights, most).withColumnRenamed("source", "of_source"))
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    counted = checkpointed(histogram.where("size > 0").join(targets, same_source).select("number", "size", "n"))
    rates = targets.join(multipliers(counted, targets, most), "number", "left").select(
        "of_source",
        "source_size",
        "target",
        F.coalesce("multiplier", F.lit(0.0)).alias("multiplier"),
        F.ceil(F.col("n_docs") / ROUND_TOGETHER).alias("groups"),
    )
    return (
        sized.join(rates, same_source)
        .withColumn("rate", copy_rate(F.col("size"), F.col("multiplier"), most))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), "groups"))
        .select("doc_id", "source", "size", "alike", "source_size", "target", "rate", "salt")
        .groupBy("source", "salt")
        .applyInPandas(
            _round_to_copies,
            "doc_id long, source string, size long, alike long, source_size long, target double, rate double, copies int",
        )
    )


def repeat_by_mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents, each as many times as the mix takes it, with all their columns."""
    copies = mix(docs, weights, most).filter("copies > 0").select("doc_id", "source", "size", "copies")
    rows = docs.select(
        F.struct("*").alias("document"), F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("words")
    )
    same = (
        F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
        & F.col("document.source").eqNullSafe(F.col("source"))
        & (F.col("words") == F.col("size"))
    )
    repeated = rows.join(copies, same).select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words the mix takes of it."""
    copies = mix(documents(spark, root)).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("alike"))))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
