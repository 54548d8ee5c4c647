"""Uploaded-CSV conversion against a plain-Python reading of the rules, batch and streaming."""

from __future__ import annotations

import collections
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from cleave.streaming.csv_lines import store_line_stream, stored_rows, upload_lines_stream
from cleave.streaming.sources import stream_folder
from helpers import tables
from csv_expected import convert

# Made-up upload lines with the awkward cases: BOM, CR, blank first line,
# quotes, doubled quotes, short and long records.
ODD_LINES = [
    ("f1", 1, "\ufeffa,b,c\r"),
    ("f1", 2, '"x, y","say ""hi""",'),
    ("f1", 3, ""),
    ("f1", 4, "1,2,3,4,5"),
    ("f1", 5, "only"),
    ("f2", 1, "\r"),
    ("f2", 2, ",,"),
    ("f2", 3, '"unclosed, quote'),
    ("f3", 1, ""),
]


def test_stream_with_lines_out_of_order(spark, scratch):
    # Lines of each file arrive in reverse order, one small file per batch.
    src = pq.read_table(f"{tables('sf0.001')}/upload_lines.parquet").to_pylist()
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in src] + ODD_LINES
    ordered = sorted(rows, key=lambda r: -r[1])
    schema = "file_name string, line_no bigint, line string"
    chunk = max(1, len(ordered) // 6)
    for i in range(0, len(ordered), chunk):
        spark.createDataFrame(ordered[i:i + chunk], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    like = spark.createDataFrame([], schema)
    stream = stream_folder(spark, f"{scratch}/in", like, max_files_per_trigger=1)
    store_line_stream(stream, f"{scratch}/out", f"{scratch}/ck")
    got = collections.Counter(tuple(r) for r in stored_rows(spark, f"{scratch}/out").collect())
    want, _ = convert(rows)
    assert got == collections.Counter(want)
    # A restart with nothing new repeats nothing.
    store_line_stream(stream, f"{scratch}/out", f"{scratch}/ck")
    assert stored_rows(spark, f"{scratch}/out").count() == len(want)


def test_stream_with_missing_line_numbers(spark, scratch):
    # Lines made up for this test: "late" has no line 1 or 3, and its first record arrives last.
    rows = [("late", 5, "a,b,c"), ("late", 4, "d"), ("late", 2, "e,f"), ("whole", 1, "g,h"), ("whole", 2, "i,j,k")]
    schema = "file_name string, line_no bigint, line string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/upload_lines.parquet")
    got = collections.Counter(tuple(r) for r in upload_lines_stream(spark, scratch).collect())
    assert got == collections.Counter(convert(rows)[0])
