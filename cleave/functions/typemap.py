"""Suggested Spark types for source database columns, by MySQL and Oracle rules.

A column's suggestion depends only on its dialect, its driver-reported type
name (matched whole, ignoring case) and, for DECIMAL and NUMBER, its scale:
scale 0 suggests ``bigint``, any other scale (a null scale included)
``double``.  Precision never matters.  Unknown names and other dialects get no
suggestion (null).  The mapping is a literal map looked up per row, so it
stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six canonical Spark types a source column can be imported as.
CANONICAL_TYPES = ("int", "bigint", "double", "string", "date", "timestamp")

# MySQL type names (upper case) and the Spark type each suggests.
MYSQL_TYPES = {
    "INT": "int",
    "MEDIUMINT": "int",
    "SMALLINT": "int",
    "TINYINT": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "FLOAT": "double",
    "CHAR": "string",
    "VARCHAR": "string",
    "TINYTEXT": "string",
    "TEXT": "string",
    "MEDIUMTEXT": "string",
    "LONGTEXT": "string",
    "DATE": "date",
    "YEAR": "date",
    "DATETIME": "timestamp",
}

# Oracle type names (upper case) and the Spark type each suggests.
ORACLE_TYPES = {
    "BIGINT": "bigint",
    "INT": "bigint",
    "SMALLINT": "bigint",
    "DOUBLE": "double",
    "FLOAT": "double",
    "REAL": "double",
    "CHAR": "string",
    "NCHAR": "string",
    "VARCHAR": "string",
    "VARCHAR2": "string",
    "NVARCHAR": "string",
    "NVARCHAR2": "string",
    "DATE": "date",
}

# The type name whose suggestion depends on scale, per dialect.
SCALED_TYPES = {"mysql": "DECIMAL", "oracle": "NUMBER"}

SUPPORTED_DIALECTS = ("mysql", "oracle")


def normalized_dialect(dialect: Column) -> Column:
    """Dialect text trimmed and lower-cased."""
    return F.lower(F.trim(dialect))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*pairs), key)


def suggest_type(dialect: Column, type_name: Column, scale: Column) -> Column:
    """The suggested Spark type name for one source column, or null."""
    d = normalized_dialect(dialect)
    name = F.upper(type_name)
    scaled = F.when(scale == 0, F.lit("bigint")).otherwise(F.lit("double"))
    mysql = F.when(name == SCALED_TYPES["mysql"], scaled).otherwise(_lookup(MYSQL_TYPES, name))
    oracle = F.when(name == SCALED_TYPES["oracle"], scaled).otherwise(_lookup(ORACLE_TYPES, name))
    return F.when(d == "mysql", mysql).when(d == "oracle", oracle)


def suggest_type_value(dialect: str, type_name: str, scale: int | None) -> str | None:
    """The same rule for one value on the driver (used for declared schemas)."""
    d = dialect.strip().lower()
    if d not in SUPPORTED_DIALECTS:
        return None
    name = type_name.upper()
    if name == SCALED_TYPES[d]:
        return "bigint" if scale == 0 else "double"
    return (MYSQL_TYPES if d == "mysql" else ORACLE_TYPES).get(name)
