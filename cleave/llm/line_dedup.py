"""Delete later copies of passages that repeat line for line.

Documents are sequences of line ids.  Prefix doubling names every run of 1, 2,
4, ... lines from the names of its two halves; a run of any length is then
named by the two such runs that cover it.  The shortest run of enough words
that starts at a line, and the one that ends there, are looked up in the whole
corpus: runs with one name are an interval of suffixes with that prefix in
common.  Together these runs cover exactly the maximal repeated passages of
enough words, and all but the first copy of each is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleave.llm.frames import WORD, checkpointed, documents, same_text_key, text_or_empty

#: Words in the shortest passage that counts.
MIN_WORDS = 50


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with words: its document's ``key``, ``line``, ``id``, and the ``words`` in it."""
    lines = docs.select(
        same_text_key().alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.posexplode(F.split(text_or_empty(), "\n", -1)).alias("line", "text"),
    )
    return lines.select(
        "key", "doc_id", "line", F.xxhash64("text").alias("id"), F.regexp_count("text", F.lit(WORD)).alias("words")
    ).filter("words > 0")


def named_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """For each line the shortest runs of ``min_words`` words that start and that end there.

    Returns ``key``, ``doc_id``, ``start`` and ``end`` (line numbers) and
    ``name``, equal for equal runs.
    """
    levels = range(min_words.bit_length())
    # Rows repeated in the input are one document here.
    rows = lines.repartition("key").dropDuplicates(["key", "line"])
    document = Window.partitionBy("key").orderBy("line")
    rows = rows.select(
        "*",
        F.row_number().over(document).alias("at"),
        F.sum("words").over(document.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.col("id").alias("from0"),
    ).withColumn("before", F.col("after") - F.col("words"))
    for k in levels[1:]:
        half = F.col(f"from{k - 1}")
        rows = rows.withColumn(f"from{k}", F.xxhash64(half, F.lead(half, 2 ** (k - 1)).over(document)))
    rows = rows.select(
        "key", "doc_id", "line", "at", "before", "after",
        F.array(*(F.col(f"from{k}") for k in levels)).alias("starting"),
        F.array(*(F.lag(f"from{k}", 2**k - 1).over(document) for k in levels)).alias("ending"),
    )
    by_before = Window.partitionBy("key").orderBy("before").rangeBetween(0, min_words - 1)
    by_after = Window.partitionBy("key").orderBy("after").rangeBetween(1 - min_words, 0)
    here = F.struct("line", "at", "before", "after", "starting", "ending")
    pairs = rows.select(
        "key", "doc_id", here.alias("here"), F.last(here).over(by_before).alias("last"), F.first(here).over(by_after).alias("first")
    )

    def run(first: Column, last: Column) -> Column:
        length = last["at"] - first["at"] + 1
        level = F.floor(F.log2(length) + 1e-9).cast("int") + 1
        name = F.xxhash64(length, F.get(first["starting"], level - 1), F.get(last["ending"], level - 1))
        enough = last["after"] - first["before"] >= min_words
        return F.when(enough, F.struct(first["line"].alias("start"), last["line"].alias("end"), name.alias("name")))

    both = F.array_distinct(F.array(run(F.col("here"), F.col("last")), run(F.col("first"), F.col("here"))))
    return pairs.select("key", "doc_id", F.inline(F.array_compact(both)))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key`` of each document that repeats an earlier passage, and the ``lines`` to delete there."""
    place = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.col("start"))
    runs = checkpointed(named_runs(document_lines(docs), min_words).select("key", "name", place.alias("place"), "end"))
    first = checkpointed(
        runs.groupBy("name").agg(F.min("place").alias("first"), F.max("place").alias("latest")).filter("first < latest").drop("latest")
    )
    later = runs.join(first, "name").filter("place > first")
    lines = later.select("key", F.explode(F.sequence("place.start", "end")).alias("line"))
    return lines.groupBy("key").agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of passages of ``min_words`` or more words.

    A passage is a run of whole lines with words; lines without any are not
    compared, and may stay where no single run spans them.  The copy in the smallest ``doc_id`` (a null one
    first), or first in its document, stays.  Adds ``n_deleted_lines``; all other
    columns stay as they are, also for documents that end up empty.
    """
    text_type = docs.schema["text"].dataType
    found = repeated_lines(docs, min_words).select(F.col("key").alias("of"), "lines")
    split = docs.select(
        F.struct("*").alias("document"), same_text_key().alias("key"), F.split(text_or_empty(), "\n", -1).alias("all_lines")
    )
    joined = split.join(found, F.col("key") == F.col("of"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), F.col("lines"))
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("all_lines"), i)), "\n")
    )
    columns = [text.cast(text_type).alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("n_deleted_lines"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's remaining text, and how many of its lines were copies."""
    return without_repeated_lines(documents(spark, root)).select("doc_id", "text", "n_deleted_lines")
