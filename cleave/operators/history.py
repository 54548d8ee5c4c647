"""What happened before each row: counts of a subject's earlier rows, as features for models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleave.config import fresh_names, shared_dir
from cleave.functions.hashing import column
from cleave.operators.ranking import BROADCAST_ROWS
from cleave.sources.parquet import parquet_sink

HISTORY_COLUMNS = ("previous_rows", "previous_events", "days_since_previous")


def with_history(df: DataFrame, subject: str, date: str, event: Column, names: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """Add to each row how many earlier rows its subject has, in how many ``event`` held, and the days since the latest.

    Earlier means a strictly earlier ``date``, so rows of one day don't see each
    other and no feature looks ahead.  Repeated rows count each time.  Without
    earlier rows the counts are 0 and the days null; all three are null if the
    subject or the date is.

    Rows are counted per subject and day before they are ordered, so a subject that
    holds a large share of all rows costs one row per day.
    """
    taken = [n for n in names if n in df.columns]
    if taken:
        raise ValueError(f"input already has columns named {taken}; pick other names")
    of, on, rows, events, before, happened, days = fresh_names(df, "of", "on", "rows", "events", "before", "happened", "days")
    dated = column(subject).isNotNull() & column(date).isNotNull()
    per_day = (
        df.where(dated)
        .groupBy(column(subject).alias(of), column(date).alias(on))
        .agg(F.count("*").alias(rows), F.count_if(event).alias(events))
    )
    in_order = Window.partitionBy(of).orderBy(on)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select(
        of,
        on,
        F.sum(rows).over(earlier).alias(before),
        F.sum(events).over(earlier).alias(happened),
        F.date_diff(F.col(on), F.lag(on).over(in_order)).alias(days),
    ).where(F.col(before) > 0)
    # Written down, because Spark splits the hot side of a join only if neither side is still to be grouped;
    # as a table, which takes a fraction of a checkpoint's bytes.
    path = f"{shared_dir(df.sparkSession)}/history-{uuid.uuid4().hex[:12]}"
    parquet_sink(history, path)
    known = df.sparkSession.read.schema(history.schema).parquet(path)
    if known.count() > BROADCAST_ROWS:
        # Looked up by hash, since sorting would spill the whole rows; the history has one narrow row per subject and day.
        known = known.hint("shuffle_hash")
    joined = df.join(known, (column(subject) == F.col(of)) & (column(date) == F.col(on)), "left")
    return joined.select(
        *[column(c) for c in df.columns],
        F.when(dated, F.coalesce(F.col(before), F.lit(0))).alias(names[0]),
        F.when(dated, F.coalesce(F.col(happened), F.lit(0))).alias(names[1]),
        F.col(days).alias(names[2]),
    )
