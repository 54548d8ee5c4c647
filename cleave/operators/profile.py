"""Reports over every column of a table at once.

Each row is turned into one row per column, and counted by column and value.
Spark combines equal values within tasks before it shuffles them, so a value that
a large share of all rows hold costs one row per task, and no column needs a
distinct aggregate of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleave.config import shared_dir
from cleave.functions.hashing import column


def as_exact_text(df: DataFrame, name: str) -> Column:
    """A column as text that is equal exactly where the values are."""
    kind, value = df.schema[name].dataType, column(name)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0)  # Negative zero equals zero.
    if isinstance(kind, T.BinaryType):
        return F.hex(value)
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(value)
    return value.cast("string")


def cells(df: DataFrame, names: Sequence[str], *others: str) -> DataFrame:
    """One row per row and column: ``position`` among ``names``, ``value`` as text, and the ``others``."""
    pairs = [F.struct(F.lit(i).alias("position"), as_exact_text(df, name).alias("value")) for i, name in enumerate(names, 1)]
    return df.select(*others, F.inline(F.array(*pairs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``position``, ``column_name``, ``spark_type``, ``null_values``, exact ``distinct_values``, ``top_rows``.

    ``top_rows`` is the number of rows that hold the commonest value other than
    null.  Every column has a row, in a table without rows too.
    """
    counts = cells(df, df.columns).groupBy("position", "value").agg(F.count("*").alias("n"))
    found = counts.groupBy("position").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_values"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_rows"),
    )
    columns = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
    declared = df.sparkSession.createDataFrame(columns, "position int, column_name string, spark_type string")
    numbers = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("null_values", "distinct_values", "top_rows")]
    return declared.join(found, "position", "left").select("position", "column_name", "spark_type", *numbers)


def side_balance(labelled: DataFrame, names: Sequence[str], side_col: str = "side") -> DataFrame:
    """Per column and value: ``rows_a`` and ``rows_b`` that hold it, and their shares of either side.

    Null is a value of its own.  The shares of a side without rows are null.  The
    labelled rows are read once: every row counts once in each column, so the sizes
    of the sides are the sums of one column's counts.
    """
    shared_dir(labelled.sparkSession)
    counts = cells(labelled, names, side_col).groupBy("position", "value").agg(
        F.count_if(F.col(side_col) == "a").alias("rows_a"), F.count_if(F.col(side_col) == "b").alias("rows_b")
    ).checkpoint()
    sides = counts.where("position = 1").agg(*[F.coalesce(F.sum(f"rows_{side}"), F.lit(0)).alias(side) for side in "ab"]).first()

    def share(side: str) -> Column:
        return (F.col(f"rows_{side}") / F.lit(sides[side]) if sides[side] else F.lit(None).cast("double")).alias(f"share_{side}")

    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position"))
    return counts.select(name.alias("column_name"), "value", "rows_a", "rows_b", share("a"), share("b"))
