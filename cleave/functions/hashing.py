"""Row fingerprints and seeded hashes, all as JVM-side column expressions.

Rows and uploaded files are named by the hex MD5 of their values
joined with ``_``; a missing value is written ``None``.  The same fingerprint
keys whole tables for repeatable random splits and shuffles: ``seeded_hash``
takes 52 bits of the MD5 of ``"<seed>_<key>"``, so a row falls on side A when
that integer is below ``floor(p * 2**52)``.  Any engine with MD5 can recompute
both values, which makes the random methods checkable.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for a missing value inside a fingerprint.
NULL_TEXT = "None"

# Number of low-order bits of the MD5 used by the seeded hash (13 hex digits).
HASH_BITS = 52


def value_text(col: Column, data_type: T.DataType) -> Column:
    """A value as fingerprint text: strings as stored, numbers in plain decimal."""
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")


def fingerprint_of(columns: Iterable[Column]) -> Column:
    """Lower-case hex MD5 of the given text columns joined by ``_``, nulls as ``None``."""
    parts = [F.coalesce(c, F.lit(NULL_TEXT)) for c in columns]
    return F.md5(F.concat_ws("_", *parts))


def row_fingerprint_col(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The fingerprint expression over ``columns`` (all columns by default) of ``df``."""
    names = columns if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return fingerprint_of(value_text(F.col(_quote(n)), types[n]) for n in names)


def row_fingerprint(df: DataFrame, columns: list[str] | None = None, name: str = "row_fingerprint") -> DataFrame:
    """Add the hex MD5 of each row's values joined by ``_`` as column ``name``."""
    return df.withColumn(name, row_fingerprint_col(df, columns))


def seeded_hash(seed: int, key: Column) -> Column:
    """52-bit integer from the MD5 of ``"<seed>_<key>"``; ``key`` must be text."""
    return seeded_hash_by(F.lit(int(seed)), key)


def seeded_hash_by(seed: Column, key: Column) -> Column:
    """:func:`seeded_hash` with the seed of each row in a column."""
    digest = F.md5(F.concat(seed.cast("string"), F.lit("_"), key))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("bigint")


def key_text(col: Column, data_type: T.DataType, null_as: str = "") -> Column:
    """A split key as text: integers in decimal, strings as stored, null as ``null_as``."""
    return F.coalesce(value_text(col, data_type), F.lit(null_as))


def hash_threshold(percent: float | Decimal | str) -> int:
    """``floor(p * 2**52)``, computed exactly from the decimal text of ``p``."""
    p = to_decimal(percent)
    return int((p * (1 << HASH_BITS)).to_integral_value(rounding=ROUND_FLOOR))


def to_decimal(percent: float | Decimal | str) -> Decimal:
    """The exact decimal a caller wrote: 0.35 means 35/100, not the nearest double."""
    if isinstance(percent, Decimal):
        return percent
    return Decimal(str(percent))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A column reference that is safe for names holding dots, spaces or backticks."""
    return F.col(_quote(name))
