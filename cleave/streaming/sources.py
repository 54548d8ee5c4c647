"""Streaming reads of stored tables, and running a stream to completion.

A table stored as ``<root>/<name>.parquet`` may be one file or a folder of
files; both are read as a stream of appended files.  ``run_to_end`` starts a
query with an available-now trigger, so it processes everything present and
stops, and a restart from the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cleave.sources.parquet import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream, with the schema of its current files."""
    path = table_path(root, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, path: str, like: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process all available input with ``checkpoint`` and stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()
