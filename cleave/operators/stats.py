"""Registry statistics of a stored dataset: rows, columns and bytes.

Rows are counted from the files' metadata and bytes from their listing, so no
data column is decoded and files without rows count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dataset_stats(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``num_row``, ``num_column`` and ``data_size`` (bytes of the data files read)."""
    df = spark.read.parquet(path)
    rows = df.agg(F.count(F.lit(1)).alias("num_row"))
    return rows.select(
        "num_row",
        F.lit(len(df.columns)).cast("int").alias("num_column"),
        F.lit(stored_bytes(spark, path)).cast("bigint").alias("data_size"),
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total length of a dataset's data files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
