"""Token ids as Parquet list columns that can be read selectively.

One row per document: its id, its ids as a dictionary-encoded list column, its
token count, and where it starts in its part.  Rows are sorted by document id,
so page indexes let a reader fetch a range of documents without the rest, and
counts can be read without touching the ids.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.config import shared_dir
from cleave.llm.frames import documents
from cleave.llm.tokens import encoded, read_tokenizer

SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
#: Bytes of a row group and of a page: small pages keep selective reads small.
ROW_GROUP, PAGE = 32 << 20, 256 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text and write its ids at ``path`` in ascending ``doc_id`` order.

    A null text is an empty one; null ids sort first; rows that repeat an id
    are all kept, next to each other.  Other columns are left out.  An existing
    ``path`` is refused.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        for rows, ids in encoded(batches, "text", shared.value, end_id):
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(counts)
            flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), flat)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    lists,
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )
            start += int(counts.sum())

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, SCHEMA)
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", ROW_GROUP)
        .option("parquet.page.size", PAGE)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with ``start``, the ids of all documents before each, and their ``ids``."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(_by_part()) - F.col("total")
    # One row per written part: as many as the write had partitions.
    starts = F.broadcast(parts.select("part", before.alias("part_start")))
    return rows.join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def _by_part():
    from pyspark.sql import Window

    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)


def with_ids_crc32(df: DataFrame) -> DataFrame:
    """Replace ``ids`` by the checksum of its little-endian unsigned 32-bit values."""

    def check(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids = batch.column(at)
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], *batch.columns[at + 1 :], pa.array(sums, pa.int64())],
                names=[*(n for n in batch.schema.names if n != "ids"), "ids_crc32"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "ids")
    return df.mapInArrow(check, f"{kept}, ids_crc32 long")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids, read the files back, and return where each document lies and its checksum."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    write_token_files(documents(spark, root), path, read_tokenizer(), end_id=2)
    return with_ids_crc32(read_token_files(spark, path))
