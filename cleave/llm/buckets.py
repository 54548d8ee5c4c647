"""Send arrays between tasks in packed form: one row per task block and bucket instead of one per value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Buckets per shuffle partition: enough for an even deal, and each small enough to sort at once.
PER_PARTITION = 8


def bucket_count(df: DataFrame) -> int:
    return PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_bucket(keys: np.ndarray, columns: dict[str, np.ndarray], buckets: int, rows: int = 64) -> Iterator[pa.RecordBatch]:
    """Rows of ``bucket`` and the bytes of each column's values whose key falls in that bucket.

    A column may have several dimensions; its first one goes with the keys.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    for at in range(0, len(groups), rows):
        part = groups[at : at + rows]
        packed = [pa.array([values[g].tobytes() for g in part], pa.binary()) for values in columns.values()]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[[g[0] for g in part]]), *packed], names=["bucket", *columns])


def whole_buckets(batches, kinds: dict[str, np.dtype]) -> Iterator[dict[str, np.ndarray]]:
    """All values of one bucket after another, from rows sorted by bucket."""
    held: dict[str, list] = {name: [] for name in kinds}
    current = None

    def values():
        return {name: np.frombuffer(b"".join(held[name]), kind) for name, kind in kinds.items()}

    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in kinds}
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != current and current is not None:
                yield values()
                held = {name: [] for name in kinds}
            current = bucket
            for name in kinds:
                held[name].append(columns[name][i])
    if current is not None:
        yield values()
