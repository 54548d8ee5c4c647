"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it left, and
the folder of tables, and returns a DataFrame that is written as Parquet and
read again for the next stage.  All but the last return documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import shared_dir
from cleave.llm.frames import WORD, documents
from cleave.llm.jaccard_join import one_of_each
from cleave.llm.line_dedup import without_repeated_lines
from cleave.llm.mixing import repeat_by_mix
from cleave.llm.packing import pack
from cleave.llm.quality_rules import keep_by_rules
from cleave.llm.tokens import read_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that a quality rule rejects."""
    return keep_by_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated passages, and the documents that held nothing else."""
    left = without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.filter((F.col("n_deleted_lines") == 0) | F.col("text").rlike(WORD)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return repeat_by_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their ids into sequences of 2048."""
    return pack(docs, read_tokenizer(), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder before the next."""
    docs, folder = documents(spark, sf_dir), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
