"""Source catalog jobs: type suggestions, table search and proposed import schemas.

The input is a column catalog of source databases, one row per column as a
database driver reports it (``source_columns``).  Repeated rows count once.
All three jobs are aggregations keyed by table, so a connection holding a
third of all tables still spreads over many tasks: no group is larger than
one table's column list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.functions.typemap import SUPPORTED_DIALECTS, normalized_dialect, suggest_type
from cleave.sources.parquet import read_table

TABLE_KEY = ["source_id", "schema_name", "table_name"]


def suggest_spark_types(columns: DataFrame) -> DataFrame:
    """Each distinct catalog row with its suggested Spark type (or null)."""
    return (
        columns.distinct()
        .select(
            "source_id",
            "schema_name",
            "table_name",
            "column_name",
            "ordinal",
            "type_name",
            suggest_type(F.col("dialect"), F.col("type_name"), F.col("scale")).alias("suggested_type"),
        )
    )


def source_preview(reported: DataFrame, shown: DataFrame) -> DataFrame:
    """A database table before import: what the driver reports of each column, and its first values.

    ``reported`` has one row per column (repeated rows count once), ``shown`` is a
    :func:`~cleave.operators.preview.table_preview` of rows that the database
    limited, as :func:`~cleave.sources.jdbc.jdbc_preview` reads them.  Raises
    ``ValueError`` for a dialect other than MySQL and Oracle.
    """
    dialects = {r[0] for r in reported.select(normalized_dialect(F.col("dialect"))).distinct().collect()}
    if dialects - set(SUPPORTED_DIALECTS):
        raise ValueError(f"unsupported database types: {sorted(map(str, dialects - set(SUPPORTED_DIALECTS)))}")
    values = shown.select("column_name", F.col("values").alias("sample_data"))
    return reported.distinct().join(values, "column_name", "left").select(
        F.col("ordinal").alias("position"),
        "column_name",
        F.col("type_name").alias("source_type"),
        "precision",
        "scale",
        suggest_type(F.col("dialect"), F.col("type_name"), F.col("scale")).alias("suggested_type"),
        "sample_data",
    )


def search_tables(columns: DataFrame, query_str: str | None) -> DataFrame:
    """Base tables of supported sources whose name contains ``query_str``; blank lists all.

    MySQL names match ignoring case, Oracle names case-sensitively (as its
    catalog stores them).  ``n_columns`` counts distinct ordinals.
    """
    d = normalized_dialect(F.col("dialect"))
    rows = columns.where((F.col("table_type") == "TABLE") & d.isin(*SUPPORTED_DIALECTS))
    q = (query_str or "").strip()
    if q:
        rows = rows.where(
            F.when(d == "mysql", F.lower(F.col("table_name")).contains(q.lower())).otherwise(
                F.col("table_name").contains(q)
            )
        )
    # A table's ordinals are few, so a per-table set counts them in one
    # aggregate, without the row expansion and extra shuffle of count_distinct.
    return rows.groupBy(*TABLE_KEY).agg(F.size(F.collect_set("ordinal")).cast("bigint").alias("n_columns"))


def table_schemas(columns: DataFrame) -> DataFrame:
    """Per table of a supported source: columns, importable columns and the proposed schema.

    ``schema`` lists ``{field, sparkType}`` by ascending ordinal for the
    columns with a suggested type.
    """
    d = normalized_dialect(F.col("dialect"))
    rows = columns.where(d.isin(*SUPPORTED_DIALECTS)).distinct()
    typed = rows.select(
        *TABLE_KEY,
        "ordinal",
        "column_name",
        suggest_type(F.col("dialect"), F.col("type_name"), F.col("scale")).alias("t"),
    )
    entry = F.struct(
        F.col("ordinal").alias("o"),
        F.col("column_name").alias("field"),
        F.col("t").alias("sparkType"),
    )
    grouped = typed.groupBy(*TABLE_KEY).agg(
        F.size(F.collect_set("ordinal")).cast("int").alias("n_columns"),
        F.array_sort(F.collect_list(F.when(F.col("t").isNotNull(), entry))).alias("cells"),
    )
    schema = F.transform("cells", lambda c: F.struct(c["field"].alias("field"), c["sparkType"].alias("sparkType")))
    return grouped.select(
        *TABLE_KEY,
        "n_columns",
        F.size("cells").cast("int").alias("n_supported"),
        schema.alias("schema"),
    )


def catalog_suggest_spark_types(spark: SparkSession, root: str) -> DataFrame:
    """Suggested Spark type of every distinct source column."""
    return suggest_spark_types(read_table(spark, root, "source_columns"))


def catalog_table_search(spark: SparkSession, root: str) -> DataFrame:
    """Base tables whose name contains 'apply', as the import form's search lists them."""
    return search_tables(read_table(spark, root, "source_columns"), "apply")


def catalog_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Proposed import schema of every table of a supported source."""
    return table_schemas(read_table(spark, root, "source_columns"))


# DuckDB statements that state what the queries above return.

_SUGGEST_SQL = """
CASE lower(trim(dialect))
  WHEN 'mysql' THEN CASE
    WHEN upper(type_name) IN ('INT', 'MEDIUMINT', 'SMALLINT', 'TINYINT') THEN 'int'
    WHEN upper(type_name) = 'BIGINT' THEN 'bigint'
    WHEN upper(type_name) = 'DECIMAL' THEN CASE WHEN scale = 0 THEN 'bigint' ELSE 'double' END
    WHEN upper(type_name) IN ('DOUBLE', 'FLOAT') THEN 'double'
    WHEN upper(type_name) IN ('CHAR', 'VARCHAR', 'TINYTEXT', 'TEXT', 'MEDIUMTEXT', 'LONGTEXT') THEN 'string'
    WHEN upper(type_name) IN ('DATE', 'YEAR') THEN 'date'
    WHEN upper(type_name) = 'DATETIME' THEN 'timestamp' END
  WHEN 'oracle' THEN CASE
    WHEN upper(type_name) IN ('BIGINT', 'INT', 'SMALLINT') THEN 'bigint'
    WHEN upper(type_name) = 'NUMBER' THEN CASE WHEN scale = 0 THEN 'bigint' ELSE 'double' END
    WHEN upper(type_name) IN ('DOUBLE', 'FLOAT', 'REAL') THEN 'double'
    WHEN upper(type_name) IN ('CHAR', 'NCHAR', 'VARCHAR', 'VARCHAR2', 'NVARCHAR', 'NVARCHAR2') THEN 'string'
    WHEN upper(type_name) = 'DATE' THEN 'date' END
END"""

SUGGEST_SPARK_TYPES_SQL = f"""
SELECT source_id, schema_name, table_name, column_name, ordinal, type_name, {_SUGGEST_SQL} AS suggested_type
FROM (SELECT DISTINCT * FROM source_columns)
"""

SOURCE_TABLE_SEARCH_SQL = """
SELECT source_id, schema_name, table_name, count(DISTINCT ordinal) AS n_columns
FROM source_columns
WHERE table_type = 'TABLE' AND (
  (lower(trim(dialect)) = 'mysql' AND contains(lower(table_name), 'apply'))
  OR (lower(trim(dialect)) = 'oracle' AND contains(table_name, 'apply')))
GROUP BY ALL
"""

SOURCE_TABLE_SCHEMAS_SQL = f"""
SELECT source_id, schema_name, table_name,
       count(DISTINCT ordinal)::INTEGER AS n_columns,
       count(t)::INTEGER AS n_supported,
       coalesce(list({{'field': column_name, 'sparkType': t}} ORDER BY ordinal, column_name, t)
                FILTER (WHERE t IS NOT NULL), []) AS schema
FROM (SELECT source_id, schema_name, table_name, ordinal, column_name, {_SUGGEST_SQL} AS t
      FROM (SELECT DISTINCT * FROM source_columns) WHERE lower(trim(dialect)) IN ('mysql', 'oracle'))
GROUP BY ALL
"""
