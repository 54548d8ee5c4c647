"""Streaming jobs give the batch result across many batches and survive a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from cleave.operators import splits
from cleave.plans.imports import CREDIT_SCHEMA, imported
from cleave.streaming.imports import import_stream
from cleave.streaming.sources import run_to_end, stream_folder, stream_table
from cleave.streaming.splits import read_streamed_sides, stream_sides
from helpers import bag, tables

RULE = "Housing = 'own' AND DurationInMonth > 24"


def _chunked_copy(spark, src, dest, parts):
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(dest)
    return df


def test_import_stream_equals_batch_and_restart_repeats_nothing(spark, scratch):
    raw = _chunked_copy(spark, f"{tables('sf0.001')}/loan_applications.parquet", f"{scratch}/in", 5)
    stream = stream_folder(spark, f"{scratch}/in", raw, max_files_per_trigger=1)
    import_stream(stream, CREDIT_SCHEMA, f"{scratch}/out", f"{scratch}/ck")
    want = bag(imported(raw, CREDIT_SCHEMA).collect())
    assert bag(spark.read.parquet(f"{scratch}/out").collect()) == want
    import_stream(stream, CREDIT_SCHEMA, f"{scratch}/out", f"{scratch}/ck")
    assert bag(spark.read.parquet(f"{scratch}/out").collect()) == want


def test_split_streams_equal_batch(spark, scratch):
    raw = _chunked_copy(spark, f"{tables('sf0.001')}/loan_applications.parquet", f"{scratch}/in", 4)
    key = F.coalesce(F.col("id"), F.lit(""))
    for name, label in (
        ("rule", lambda df: splits.rule_split(df, RULE)),
        ("keyed", lambda df: splits.percent_random(df, 0.35, 10, key=key)),
    ):
        stream = stream_folder(spark, f"{scratch}/in", raw, max_files_per_trigger=1)
        base = f"{scratch}/{name}"
        stream_sides(label(stream), f"{base}/a", f"{base}/b", f"{base}/ck")
        stream_sides(label(stream), f"{base}/a", f"{base}/b", f"{base}/ck")
        got = read_streamed_sides(spark, f"{base}/a", f"{base}/b", raw)
        assert bag(got.collect()) == bag(label(raw).collect())


def test_stream_table_reads_a_single_file_table(spark, scratch):
    root = tables("sf0.001")
    df = stream_table(spark, root, "orders")
    run_to_end(df.writeStream.format("parquet"), f"{scratch}/ck", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(f"{root}/orders.parquet").count()
