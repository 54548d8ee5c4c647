"""Convert an imported table to the canonical types its source columns map to.

The source catalog (rows shaped like ``source_columns``) reports each
column's driver type; :mod:`cleave.functions.typemap` suggests a canonical
Spark type by the MySQL or Oracle rules, and the import conversion rules cast
the data.  Columns without a suggestion are kept as they are, dropped, or make
the job refuse, by option.  Only one table's catalog rows (its column list)
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleave.functions.convert import cast_schema
from cleave.functions.typemap import suggest_type, suggest_type_value

UNSUPPORTED_CHOICES = ("keep", "drop", "error")


class UnsupportedColumns(ValueError):
    """Some columns of the table have no canonical Spark type."""


def suggested_schema(catalog: DataFrame, source_id: int, schema_name: str | None, table_name: str) -> list[tuple[str, str | None]]:
    """``(column, suggested type or None)`` in ordinal order for one source table."""
    rows = (
        catalog.where(
            (F.col("source_id") == F.lit(source_id))
            & F.col("schema_name").eqNullSafe(F.lit(schema_name))
            & (F.col("table_name") == F.lit(table_name))
        )
        .select(
            "ordinal",
            "column_name",
            suggest_type(F.col("dialect"), F.col("type_name"), F.col("scale")).alias("t"),
        )
        .distinct()
        .orderBy("ordinal", "column_name")
        .collect()
    )
    seen: dict[str, str | None] = {}
    for r in rows:
        seen.setdefault(r["column_name"], r["t"])
    return list(seen.items())


def reported_schema(reported: DataFrame) -> list[tuple[str, str | None]]:
    """``(column, suggested type or None)`` in ordinal order from the driver's report of one table."""
    suggested = suggest_type(F.col("dialect"), F.col("type_name"), F.col("scale")).alias("suggested")
    return [(r[1], r[2]) for r in reported.select("ordinal", "column_name", suggested).distinct().sort("ordinal").collect()]


def suggested_from_jdbc_metadata(df: DataFrame, dialect: str) -> list[tuple[str, str | None]]:
    """Suggestions from the source type names and scales that a JDBC read keeps in field metadata."""
    out = []
    for f in df.schema.fields:
        meta = f.metadata or {}
        type_name = meta.get("jdbcClientType") or meta.get("typeName")
        scale = meta.get("scale")
        out.append((f.name, suggest_type_value(dialect, type_name, scale) if type_name else None))
    return out


def normalize_types(
    df: DataFrame,
    suggested: list[tuple[str, str | None]],
    unsupported: str = "keep",
) -> DataFrame:
    """Cast each column of ``df`` to its suggested type; handle columns without one by ``unsupported``."""
    if unsupported not in UNSUPPORTED_CHOICES:
        raise ValueError(f"unsupported must be one of {UNSUPPORTED_CHOICES}")
    types = dict(suggested)
    missing = [c for c in df.columns if types.get(c) is None]
    if missing and unsupported == "error":
        raise UnsupportedColumns(f"no canonical Spark type for: {', '.join(missing)}")
    declared = []
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for c in df.columns:
        t = types.get(c)
        if t is not None:
            declared.append((c, t))
        elif unsupported == "keep":
            declared.append((c, current[c]))
    return cast_schema(df, declared)
