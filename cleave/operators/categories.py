"""One spelling per category, so that strata are not torn apart by case or stray white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleave.config import fresh_names
from cleave.functions.hashing import column
from cleave.operators.profile import cells

OUTER_SPACE = " \t\r\n"


def respellings(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The values to replace: ``position`` of the column in ``names`` (from 1), ``value`` and its category's ``spelling``.

    Values are spellings of one category if they are equal without outer white
    space and in lower case.  The commonest one wins, and the first by code point
    among equally common ones.
    """
    counts = cells(df, names).where("value is not null").groupBy("position", "value").agg(F.count("*").alias("n"))
    category = F.lower(F.trim("value", F.lit(OUTER_SPACE)))
    by_use = Window.partitionBy("position", category).orderBy(F.desc("n"), "value")
    return counts.select("position", "value", F.first("value").over(by_use).alias("spelling")).where("value != spelling")


def harmonize(df: DataFrame, names: Sequence[str], respellings_path: str) -> DataFrame:
    """``df`` with every value of the text columns ``names`` in its category's commonest spelling.

    What was replaced by what is written to ``respellings_path``, for review, and
    read from there: from the size of a column's files Spark knows whether it can
    broadcast them.  Columns without other spellings are not joined at all.
    """
    schema = "value string, spelling string, position int"
    respellings(df, names).write.mode("overwrite").partitionBy("position").parquet(respellings_path)
    written = df.sparkSession.read.schema(schema).parquet(respellings_path)
    value, spelling = fresh_names(df, "value", "spelling")
    out = df
    for (position,) in written.select("position").distinct().sort("position").collect():
        name = names[position - 1]
        other = written.where(F.col("position") == position).select(F.col("value").alias(value), F.col("spelling").alias(spelling))
        out = (
            out.join(other, column(name) == F.col(value), "left")
            .withColumn(name, F.coalesce(F.col(spelling), column(name)))
            .drop(value, spelling)
        )
    return out
