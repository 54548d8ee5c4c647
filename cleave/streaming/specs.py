"""Streaming validation of import specs as they arrive, against the dataset registry.

The registry is read whole as a static table and joined to each micro-batch
(a stream-static left join), so the checks are those of the batch job.  No
user name or password reaches the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleave.config import job_dir
from cleave.plans.specs import validate_import_specs
from cleave.sources.parquet import read_table
from cleave.streaming.sources import run_to_end, stream_table


def import_spec_validation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Import specs read as a stream and validated; returns the appended results."""
    base = job_dir(spark, "import_spec_stream", root)
    jobs = stream_table(spark, root, "import_jobs")
    checked = validate_import_specs(jobs, read_table(spark, root, "datasets"))
    run_to_end(checked.writeStream.format("parquet").outputMode("append"), f"{base}/checkpoint", f"{base}/data")
    return spark.read.parquet(f"{base}/data")
