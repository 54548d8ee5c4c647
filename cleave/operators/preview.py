"""Previews and pages of a table.

``table_preview`` shows the first ``n`` rows column by column: one output row
per input column with its type and its values as text, aligned by row.  In
input order only the files holding the first ``n`` rows are read; under any
other order the first rows are a top-k (bounded by ``n``).  The rows are then
flattened with ``unpivot``; values are gathered as (row, value) structs so
that nulls survive the gathering.

``paginate`` serves one page in a fixed order with the page count.  Near
pages use Spark's top-k (``orderBy().offset().limit()``); deep pages, whose
offset would make one task hold too many rows, use the exact distributed row
index and a range filter instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleave.config import fresh_name
from cleave.functions.hashing import column
from cleave.operators.ranking import INPUT_FILE, INPUT_ROW, first_in_input_order, rank_within

# Deepest row (offset + page size) served by a top-k; deeper pages use the row index.
TOP_K_ROWS = 100_000


def table_preview(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column] | None = None,
    with_types: bool = True,
    null_text: str | None = None,
) -> DataFrame:
    """One row per column: ``position``, ``column_name``, optional ``spark_type`` and ``values``.

    The rows shown are the first ``n`` in ``order_by``, or in input order when
    ``df`` carries the input-position helper columns.
    """
    if n < 0:
        raise ValueError("preview size must be at least 0")
    cols = [c for c in df.columns if c not in (INPUT_FILE, INPUT_ROW)]
    types = {f.name: f.dataType for f in df.schema.fields}
    row = fresh_name(df, "row")
    texts = [column(c).cast("string").alias(f"v{i}") for i, c in enumerate(cols)]
    if order_by is None:
        if INPUT_FILE not in df.columns:
            raise ValueError("give order_by, or scan with with_position=True for input order")
        numbered = first_in_input_order(df, n, row).select(row, *texts)
    else:
        top = df.orderBy(*order_by).limit(n) if n > 0 else df.limit(0)
        numbered = top.select(F.row_number().over(Window.orderBy(*order_by)).alias(row), *texts)
    long = numbered.unpivot(row, [f"v{i}" for i in range(len(cols))], "slot", "value")
    gathered = long.groupBy("slot").agg(
        F.array_sort(F.collect_list(F.struct(F.col(row), F.col("value")))).alias("cells")
    )
    values = F.transform("cells", lambda c: c["value"])
    if null_text is not None:
        values = F.transform("cells", lambda c: F.coalesce(c["value"], F.lit(null_text)))
    meta = [(i + 1, c, types[c].simpleString()) for i, c in enumerate(cols)]
    names = df.sparkSession.createDataFrame(meta, "position int, column_name string, spark_type string").withColumn(
        "slot", F.concat(F.lit("v"), (F.col("position") - 1).cast("string"))
    )
    out = names.join(gathered.select("slot", values.alias("values")), "slot", "left").select(
        "position",
        "column_name",
        "spark_type",
        F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"),
    )
    if not with_types:
        out = out.drop("spark_type")
    return out


def paginate(
    df: DataFrame,
    order_by: Sequence[Column],
    page_num: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """One 1-based page in ``order_by`` with ``total_pages``, ``page_size`` and served ``page_num``.

    ``total_pages`` is ``ceil(N / page_size)``, at least 1; the request is
    clamped to ``[1, total_pages]``, so a page past the end serves the last one.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    if not order_by:
        raise ValueError("a page needs an order")
    total = df.count()
    pages = max(1, math.ceil(total / page_size))
    page = min(max(int(page_num), 1), pages)
    start = (page - 1) * page_size
    if start + page_size <= TOP_K_ROWS:
        rows = df.orderBy(*order_by).offset(start).limit(page_size)
    else:
        pos = fresh_name(df, "pos")
        ranked, _ = rank_within(df, order_by, rank_col=pos, base=0)
        rows = ranked.where((F.col(pos) >= start) & (F.col(pos) < start + page_size)).drop(pos)
    return rows.select(
        "*",
        F.lit(pages).cast("int").alias("total_pages"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.lit(page).cast("int").alias("page_num"),
    )
