"""Conversion of raw source values to declared Spark types.

The import rules are written as JVM-side expressions so
that a whole-table import stays inside whole-stage codegen:

* strings pass unchanged (no trimming, no case change);
* integers and decimals take the nearest value of the declared numeric type,
  and a value out of range becomes null, never a wrapped value;
* text to a fractional type: after trimming white space, a decimal number
  (optional sign, digits, optional point and digits, optional exponent) gives
  its value; anything else (``''``, ``'4,0'``, ``'n/a'``) gives null;
* text to an integral type: after trimming, an integer, or a number with a
  plain fraction cut toward zero (``'35.0'`` -> 35, ``'27.9'`` -> 27);
* text to date: ``'YYYY'`` is January 1 of that year; ``'YYYY-MM-DD'``, alone
  or followed by a space and a time, is that day; impossible dates and other
  layouts give null;
* null stays null.

``on_error="raise"`` refuses a conversion instead of writing null; the import
job checks that before it writes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleave.functions.hashing import column

# Leading and trailing white space removed before numbers are read from text.
_TRIM = r"^\s+|\s+$"
# A decimal number: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An integer, or a number with a plain fraction that is cut toward zero.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# 'YYYY' alone.
YEAR_TEXT = r"^[0-9]{4}$"
# 'YYYY-MM-DD', alone or followed by a space and a time of day.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def parse_type(name: str) -> T.DataType:
    """A Spark type from its SQL name, e.g. ``'bigint'`` or ``'decimal(12,2)'``."""
    return T.DataType.fromDDL(name.strip())


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, _TRIM, "")


def text_to_fractional(col: Column, target: T.DataType) -> Column:
    t = trimmed(col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(target))


def text_to_integral(col: Column, target: T.DataType) -> Column:
    t = trimmed(col)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast(target))


def text_to_date(col: Column) -> Column:
    # Year 0000 has no calendar day (1 BC is followed by AD 1), so it is impossible too.
    year_zero = F.substring(col, 1, 4) == "0000"
    return (
        F.when(year_zero, F.lit(None).cast("date"))
        .when(col.rlike(YEAR_TEXT), F.try_to_date(F.concat(col, F.lit("-01-01")), "yyyy-MM-dd"))
        .when(col.rlike(DAY_TEXT), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
    )


def text_to_timestamp(col: Column, target: T.DataType) -> Column:
    day = text_to_date(col)
    full = F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(full, day.cast("timestamp")).cast(target)


# Types that text can stand for, each with a bit of its own; earlier ones are preferred.
TEXT_TYPES = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def fitting_types(text: Column) -> Column:
    """The bits of all :data:`TEXT_TYPES` that a text without outer white space can stand for; null for null.

    A column's types are what its values' bits have in common, so they can be
    combined in any order with ``bit_and``.
    """
    whole = F.when(text.rlike(r"^[+-]?[0-9]+$"), text)
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$"), text_to_date(F.substring(text, 1, 10)))
    fits = {
        "int": whole.try_cast("int").isNotNull(),
        "bigint": whole.try_cast("bigint").isNotNull(),
        "double": text_to_fractional(text, T.DoubleType()).isNotNull(),
        "date": day.isNotNull() & (F.length(text) == 10),
        "timestamp": day.isNotNull() & (F.length(text) > 10),
    }
    bits = [F.when(fits[name], F.lit(bit)).otherwise(F.lit(0)) for name, bit in TEXT_TYPES.items()]
    return F.when(text.isNotNull(), sum(bits[1:], bits[0]))


def preferred_type(bits: Column) -> Column:
    """The first type among ``bits``, or string."""
    found = [F.when(bits.bitwiseAND(F.lit(bit)) != 0, F.lit(name)) for name, bit in TEXT_TYPES.items()]
    return F.coalesce(*found, F.lit("string"))


def convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Expression converting ``col`` of type ``source`` to ``target`` by the import rules."""
    if source == target:
        return col
    if isinstance(target, T.StringType):
        return col.cast("string")
    if isinstance(source, T.StringType):
        if isinstance(target, (*_FRACTIONAL, T.DecimalType)):
            return text_to_fractional(col, target)
        if isinstance(target, _INTEGRAL):
            return text_to_integral(col, target)
        if isinstance(target, T.DateType):
            return text_to_date(col)
        if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
            return text_to_timestamp(col, target)
        return col.try_cast(target)
    if isinstance(target, _INTEGRAL) and isinstance(source, T.DecimalType):
        return F.round(col).try_cast(target)
    if isinstance(target, T.DateType) and isinstance(source, _INTEGRAL):
        return F.when(col.between(1, 9999), F.make_date(col.cast("int"), F.lit(1), F.lit(1)))
    return col.try_cast(target)


def failed(raw: Column, converted: Column) -> Column:
    """True where a present raw value did not convert."""
    return raw.isNotNull() & converted.isNull()


def declared_columns(df: DataFrame, schema: Sequence[tuple[str, str]]) -> list[tuple[str, Column, Column]]:
    """For each declared ``(field, sparkType)``: name, raw column and converted column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, type_name in schema:
        if name not in types:
            raise ValueError(f"declared column {name!r} is not in the source table")
        raw = column(name)
        out.append((name, raw, convert(raw, types[name], parse_type(type_name))))
    return out


def can_fail(source: T.DataType, target: T.DataType) -> bool:
    """Whether converting ``source`` to ``target`` can turn a present value into null."""
    if source == target or isinstance(target, T.StringType):
        return False
    widening = {
        T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
        T.ShortType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
        T.IntegerType: (T.LongType, T.FloatType, T.DoubleType),
        T.LongType: (T.FloatType, T.DoubleType),
        T.FloatType: (T.DoubleType,),
        T.DecimalType: (T.DoubleType,),
    }
    return not isinstance(target, widening.get(type(source), ()))


def cast_schema(df: DataFrame, schema: Sequence[tuple[str, str]], on_error: str = "null") -> DataFrame:
    """Keep the declared columns in declared order, each converted to its declared type.

    ``on_error="null"`` writes null for a value that does not convert;
    ``on_error="raise"`` makes the query fail on the first such value.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    cols = []
    for name, raw, conv in declared_columns(df, schema):
        if on_error == "raise":
            conv = F.when(
                failed(raw, conv), F.raise_error(F.lit(f"value of column {name} does not convert"))
            ).otherwise(conv)
        cols.append(conv.alias(name))
    return df.select(*cols)


def failure_counts(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per declared column: its declared type and how many present values fail to convert."""
    decl = declared_columns(df, schema)
    types = {f.name: f.dataType for f in df.schema.fields}

    def count(i: int, name: str, type_name: str, raw: Column, conv: Column) -> Column:
        if not can_fail(types[name], parse_type(type_name)):
            return F.lit(0).cast("bigint").alias(f"c{i}")
        return F.count_if(failed(raw, conv)).alias(f"c{i}")

    sums = df.agg(*[count(i, n, t, raw, conv) for i, ((n, t), (_, raw, conv)) in enumerate(zip(schema, decl))])
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(parse_type(t).simpleString()).alias("declared_type"),
                F.col(f"c{i}").alias("failed_values"),
            )
            for i, ((name, t), _) in enumerate(zip(schema, decl))
        ]
    )
    return sums.select(F.inline(entries))
