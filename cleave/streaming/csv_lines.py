"""Streaming CSV conversion: uploaded lines arriving in any order, across many batches.

A file's width is the field count of its first kept record, and that record may
arrive last or follow line numbers that never arrive.  So the stream only cleans
and splits lines, exactly as in batch (:mod:`cleave.sources.csv`), and appends
the records; it keeps no state, and the lines of one file spread over many tasks.
Widths come from a small aggregate over the stored records and are joined to them
when the result is read, which therefore equals the batch result over all lines
that have arrived.  The Parquet file sink and the checkpoint store every record
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleave.config import job_dir
from cleave.sources.csv import records, records_to_rows
from cleave.sources.parquet import parquet_sink
from cleave.streaming.sources import run_to_end, stream_table

RECORD_SCHEMA = "file_name string, line_no bigint, n_fields int, fields array<string>"


def store_line_stream(lines: DataFrame, dest: str, checkpoint: str) -> None:
    """Append the records of all uploaded lines that are new since ``checkpoint`` to ``dest``."""
    run_to_end(records(lines).writeStream.format("parquet").outputMode("append"), checkpoint, dest)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The records stored in ``path`` so far, as all-text rows."""
    return records_to_rows(spark.read.schema(RECORD_SCHEMA).parquet(path))


def upload_lines_stream(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines read as a stream and converted; returns the written rows."""
    base = job_dir(spark, "csv_lines_stream", root)
    store_line_stream(stream_table(spark, root, "upload_lines"), f"{base}/records", f"{base}/checkpoint")
    rows = stored_rows(spark, f"{base}/records")
    parquet_sink(rows, f"{base}/data")
    return spark.read.schema(rows.schema).parquet(f"{base}/data")
