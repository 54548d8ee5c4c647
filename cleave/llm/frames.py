"""Small helpers that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import shared_dir
from cleave.sources.parquet import read_table

#: White space that separates words: space and the ASCII controls tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later passes reread it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, stem: str) -> str:
    """A path in the shared checkpoint folder that nothing uses yet."""
    return f"{shared_dir(spark)}/{stem}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a compressed table at ``path``, in place of what an earlier call wrote there, and reread.

    Takes less disk than a checkpoint, and later passes read only the columns they use.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_text_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A key of one document that stays apart when an id is repeated with another text."""
    return F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.lit("null")), text_or_empty(text_column))
