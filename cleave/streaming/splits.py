"""Streaming splits: label arriving rows and append each side to its own dataset.

Only stateless methods stream: the rule split and the keyed random split,
whose side depends on the row (or its key) alone and never on batch
boundaries.  Each micro-batch is labelled once, and side A and side B are
written to ``<sink>/batch_id=<n>`` folders, replacing that folder; a batch
re-run after a restart has the same id and the same rows, so it overwrites
its own earlier attempt and output is neither lost nor repeated.  Readers
see the sink as one dataset partitioned by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import job_dir
from cleave.operators import splits
from cleave.plans.credit import PERCENT, SEED, SPLIT_RULE
from cleave.streaming.sources import run_to_end, stream_table

BATCH_COLUMN = "batch_id"


def stream_sides(labelled: DataFrame, path_a: str, path_b: str, checkpoint: str, side_col: str = "side") -> None:
    """Append the two sides of a labelled stream to ``path_a`` and ``path_b``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for side, path in (("a", path_a), ("b", path_b)):
                part = batch.where(F.col(side_col) == F.lit(side)).drop(side_col)
                part.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    run_to_end(labelled.writeStream.foreachBatch(write_batch), checkpoint)


def read_streamed_sides(spark: SparkSession, path_a: str, path_b: str, like: DataFrame) -> DataFrame:
    """Both appended sides as one frame with the side label restored."""
    cols = [c for c in like.columns]
    parts = []
    for side, path in (("a", path_a), ("b", path_b)):
        try:
            df = spark.read.schema(like.schema).parquet(path).select(*cols)
        except Exception as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            df = spark.createDataFrame([], like.schema)
        parts.append(df.withColumn("side", F.lit(side)))
    return parts[0].unionByName(parts[1])


def _split_stream(spark: SparkSession, root: str, name: str, label) -> DataFrame:
    base = job_dir(spark, name, root)
    source = stream_table(spark, root, "loan_applications")
    stream_sides(label(source), f"{base}/a", f"{base}/b", f"{base}/checkpoint")
    like = spark.read.parquet(f"{root.rstrip('/')}/loan_applications.parquet").limit(0)
    return read_streamed_sides(spark, f"{base}/a", f"{base}/b", like)


def credit_rule_split_stream(spark: SparkSession, root: str) -> DataFrame:
    """The rule split over the credit table read as a stream; both sides appended."""
    return _split_stream(spark, root, "rule_split_stream", lambda df: splits.rule_split(df, SPLIT_RULE))


def _id_key(df: DataFrame) -> Column:
    return F.coalesce(F.col("id"), F.lit(""))


def credit_percent_random_keyed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The keyed random split over the credit table read as a stream; both sides appended."""
    return _split_stream(
        spark,
        root,
        "percent_random_keyed_stream",
        lambda df: splits.percent_random(df, PERCENT, SEED, key=_id_key(df)),
    )
