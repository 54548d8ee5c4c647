"""Streaming import: convert arriving source rows to the declared schema and append them.

The conversion is the batch import's projection, which is stateless, so each
micro-batch is converted on its own.  The Parquet file sink and its checkpoint
give exactly-once output: a restart after a stop neither loses nor repeats
rows, and readers of the sink see only committed batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cleave.config import job_dir
from cleave.plans.imports import CREDIT_SCHEMA, imported
from cleave.streaming.sources import run_to_end, stream_table


def import_stream(source: DataFrame, schema: Sequence[tuple[str, str]], dest: str, checkpoint: str) -> None:
    """Append the converted rows of a streaming ``source`` to the Parquet dataset at ``dest``."""
    out = imported(source, schema)
    run_to_end(out.writeStream.format("parquet").outputMode("append"), checkpoint, dest)


def credit_import_stream(spark: SparkSession, root: str) -> DataFrame:
    """The credit table read as a stream and imported; returns the appended dataset."""
    base = job_dir(spark, "import_stream", root)
    import_stream(stream_table(spark, root, "loan_applications"), CREDIT_SCHEMA, f"{base}/data", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")
