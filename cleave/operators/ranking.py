"""Exact positions and ranks without funnelling rows through one task.

Two building blocks serve every positional method:

``input_position``
    The 0-based place of each row of a Parquet scan in input order (file path,
    then row within the file).  Rows per file are counted from the scan's
    ``_metadata`` (no data columns are read), the running offsets form a table
    with one row per file, and each row's position is its file's offset plus
    its ``_metadata.row_index``.  No shuffle of the data at all.

``rank_within``
    The 1-based rank of each row within its group (the whole table when there
    is no group) under a total order, plus the group size.  The table is
    range-sorted by ``(group, order)``, so a group holding a third of the table
    is spread over many tasks.  Each row is tagged with its partition and its
    place inside the partition, and the sorted, tagged table is checkpointed to
    the shared folder so that every later pass sees exactly the same partitions
    (this also survives lost executors).  A small *run table*, one row per
    (partition, group) pair, at most partitions + groups rows, gives each run
    its offset inside the group; a window over it never holds more than one row
    per partition for a group.  It is counted from the checkpoint, so the sort
    runs once and nothing has to be cached.  The run table is broadcast when its
    row count is under a limit and joined by a shuffle otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cleave.config import fresh_name, fresh_names, shared_dir
from cleave.functions.hashing import column, row_fingerprint_col, seeded_hash

# Largest run, file or width table that is broadcast (about 30 MB at most);
# bigger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000

# Helper columns that ``parquet_scan(..., with_position=True)`` adds.
INPUT_FILE = "_cleave_input_file"
INPUT_ROW = "_cleave_input_row"


def with_input_columns(df: DataFrame) -> DataFrame:
    """Expose the file path and row index of a direct Parquet scan as helper columns."""
    if INPUT_FILE in df.columns and INPUT_ROW in df.columns:
        return df
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(INPUT_FILE),
        F.col("_metadata.row_index").alias(INPUT_ROW),
    )


def drop_input_columns(df: DataFrame) -> DataFrame:
    return df.drop(INPUT_FILE, INPUT_ROW)


def input_position(df: DataFrame, name: str = "position") -> tuple[DataFrame, int]:
    """Add the 0-based input position of each row; also return the row count.

    ``df`` must carry the helper columns of :func:`with_input_columns`.
    """
    n_col, off_col, file_col = fresh_names(df, "n", "offset", "file")
    per_file = df.groupBy(INPUT_FILE).agg(F.count(F.lit(1)).alias(n_col))
    ordered = Window.orderBy(INPUT_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        F.col(INPUT_FILE).alias(file_col),
        F.coalesce(F.sum(n_col).over(ordered), F.lit(0)).cast("long").alias(off_col),
        F.col(n_col),
    ).persist()
    stats = offsets.agg(F.count(F.lit(1)).alias("files"), F.sum(n_col).alias("rows")).first()
    n_files, total = int(stats["files"]), int(stats["rows"] or 0)
    side = offsets.drop(n_col)
    if n_files <= BROADCAST_ROWS:
        side = F.broadcast(side)
    out = (
        df.join(side, df[INPUT_FILE] == side[file_col], "inner")
        .withColumn(name, F.col(off_col) + F.col(INPUT_ROW))
        .drop(file_col, off_col)
    )
    return out, total


def first_in_input_order(df: DataFrame, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in input order, with their 0-based position.

    Rows per file come from a metadata-only count; only the files whose offset
    is below ``n`` (at most ``n`` of them) are then read, by a file filter that
    Spark applies before scanning.
    """
    n_col, off_col = fresh_names(df, "n", "offset")
    per_file = df.groupBy(INPUT_FILE).agg(F.count(F.lit(1)).alias(n_col))
    ordered = Window.orderBy(INPUT_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        INPUT_FILE, F.coalesce(F.sum(n_col).over(ordered), F.lit(0)).cast("long").alias(off_col)
    )
    head = offsets.where(F.col(off_col) < F.lit(n)).collect()
    if not head:
        return df.limit(0).withColumn(name, F.lit(None).cast("long"))
    by_file = F.create_map(*[x for r in head for x in (F.lit(r[INPUT_FILE]), F.lit(r[off_col]))])
    position = F.element_at(by_file, F.col(INPUT_FILE)) + F.col(INPUT_ROW)
    picked = df.where(F.col(INPUT_FILE).isin([r[INPUT_FILE] for r in head]))
    return picked.withColumn(name, position).where(F.col(name) < F.lit(n))


def rank_within(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str | Column] = (),
    *,
    rank_col: str = "rank",
    size_col: str | None = None,
    base: int = 1,
    ranges: int | None = None,
) -> tuple[DataFrame, int]:
    """Add each row's rank within its group under ``order_by``; return (frame, rows).

    The frame comes in the order of groups and ranks.

    ``order_by`` should be a total order (end it with a unique tie-break) for a
    repeatable result; tied rows still get distinct, gap-free ranks.  ``base``
    is the rank of the first row (1 for ranks, 0 for positions).  A null group
    value forms a group of its own.  The rows are sorted in ``ranges`` tasks, by
    default as many as Spark shuffles to.
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(p) if isinstance(p, str) else p for p in partition_by]
    key_names = [fresh_name(df, f"group{i}") for i in range(len(keys))]
    salt = fresh_name(df.columns + key_names, "salt")
    # The row tag ends every sort key, so that even a third of the table made of
    # identical copies gets range bounds inside it and spreads over many tasks;
    # copies are interchangeable, so which copy takes which rank does not matter.
    work = df.select(
        "*", *[k.alias(n) for k, n in zip(keys, key_names)], F.monotonically_increasing_id().alias(salt)
    )
    pid, local = fresh_names(work, "pid", "local")
    order = [*[F.col(n).asc_nulls_first() for n in key_names], *order_by, F.col(salt).asc()]
    # A sort whose ranges are not merged again, however few rows they hold.
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = work.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        part.alias(pid),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(local),
    )
    frozen = tagged.checkpoint(eager=True)

    cnt, start, before, total = fresh_names(frozen, "cnt", "start", "before", "total")
    runs = frozen.groupBy(pid, *key_names).agg(
        F.count(F.lit(1)).alias(cnt), F.min(local).alias(start)
    )
    group = Window.partitionBy(*key_names) if key_names else Window.partitionBy()
    runs = runs.select(
        pid,
        *key_names,
        start,
        F.coalesce(
            F.sum(cnt).over(group.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(before),
        F.sum(cnt).over(group).alias(total),
        cnt,
    )
    # The run table is checkpointed too, so that the sorted table is counted only
    # once.  Its size and the row total are observed while it is written.
    sizes = Observation(f"runs-{uuid.uuid4().hex}")
    runs = runs.observe(sizes, F.count(F.lit(1)).alias("runs"), F.sum(cnt).alias("rows")).checkpoint(eager=True)
    stats = sizes.get
    n_runs, n_rows = int(stats["runs"]), int(stats["rows"] or 0)

    r_pid = fresh_name(frozen.columns + runs.columns, "rpid")
    r_keys = [fresh_name(frozen.columns + runs.columns + [r_pid], f"rkey{i}") for i in range(len(key_names))]
    side = runs.select(
        F.col(pid).alias(r_pid),
        *[F.col(k).alias(rk) for k, rk in zip(key_names, r_keys)],
        start,
        before,
        total,
    )
    small = n_runs <= BROADCAST_ROWS
    if small:
        side = F.broadcast(side)
    cond = [frozen[pid] == side[r_pid]] + [frozen[k].eqNullSafe(side[rk]) for k, rk in zip(key_names, r_keys)]
    joined = frozen.join(side, cond, "inner")
    if not small:
        # A join by shuffle loses the order that a broadcast keeps.
        joined = joined.sort(frozen[pid], frozen[local])
    rank = (F.col(before) + F.col(local) - F.col(start) + F.lit(base)).alias(rank_col)
    extra = [rank]
    if size_col:
        extra.append(F.col(total).alias(size_col))
    out = joined.select(*[column(c) for c in df.columns], *extra)
    return out, n_rows


def row_index(df: DataFrame, order_by: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Add the exact 0-based position of each row in the total order ``order_by``."""
    out, _ = rank_within(df, order_by, rank_col=name, base=0)
    return out


def stratum_rank(
    df: DataFrame,
    field: str | Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "stratum_rank",
    size_col: str = "stratum_size",
) -> DataFrame:
    """Add each row's 1-based rank within its stratum and the stratum's size."""
    fields = [field] if isinstance(field, str) else list(field)
    out, _ = rank_within(df, order_by, [column(f) for f in fields], rank_col=rank_col, size_col=size_col)
    return out


def seeded_shuffle(df: DataFrame, seed: int, key: Column | None = None, name: str = "position") -> DataFrame:
    """Put rows in a repeatable random order set by ``seed``; add each row's position.

    The order is by the seeded hash of ``key`` (the row fingerprint by default),
    then the key itself, so it does not depend on partitioning.
    """
    k = key if key is not None else row_fingerprint_col(df)
    key_name = fresh_name(df, "key")
    keyed = df.withColumn(key_name, k)
    out, _ = rank_within(
        keyed,
        [seeded_hash(seed, F.col(key_name)).asc(), F.col(key_name).asc()],
        rank_col=name,
        base=0,
    )
    return out.drop(key_name)
