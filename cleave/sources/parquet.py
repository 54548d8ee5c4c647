"""Parquet datasets: scan with an optional input position, and whole-dataset writes.

A dataset is one Parquet folder (or file) replaced whole on every write.
``mode("overwrite")`` through Spark's commit protocol means a rerun after a
stopped job leaves exactly one complete copy; nothing here deletes paths
itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cleave.operators.ranking import INPUT_FILE, INPUT_ROW, drop_input_columns, with_input_columns


def table_path(root: str, name: str) -> str:
    """Where a named table lives under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Read a Parquet dataset with its stored schema.

    With ``with_position=True`` two helper columns carry the file path and row
    index, which define input order (file path, then row within the file) for
    positional splits and previews.
    """
    df = spark.read.parquet(path)
    return with_input_columns(df) if with_position else df


def read_table(spark: SparkSession, root: str, name: str, with_position: bool = False) -> DataFrame:
    return parquet_scan(spark, table_path(root, name), with_position)


def parquet_sink(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    sort_within: Sequence[Column | str] | None = None,
    if_exists: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as a Parquet dataset at ``path``.

    ``if_exists`` is ``"overwrite"`` (replace the dataset whole) or ``"error"``
    (refuse when the destination exists).  ``single_file`` funnels the rows into
    one task and is meant for small outputs only.  Rows keep their partition
    order; ``sort_within`` sorts each output file.  ``partition_by`` makes a folder
    for each combination of values.
    """
    out = drop_input_columns(df)
    if single_file:
        out = out.repartition(1)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    mode = {"overwrite": "overwrite", "error": "errorifexists"}[if_exists]
    out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` into one folder for each value of ``columns``, replacing those folders alone."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


__all__ = [
    "INPUT_FILE",
    "INPUT_ROW",
    "parquet_scan",
    "parquet_sink",
    "read_table",
    "replace_partitions",
    "table_path",
]
