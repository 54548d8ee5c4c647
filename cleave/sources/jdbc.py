"""JDBC sources: MySQL and Oracle tables read in parallel ranges.

``jdbc_scan`` reads the named columns of one table in the given order.  Names
are quoted for the dialect (backticks for MySQL, double quotes for Oracle,
with the quote character doubled inside a name), and the select list goes to
the database as a subquery, so only the declared columns cross the wire.
With a numeric ``partition_by`` column the read is split into
``num_partitions`` ranges between its bounds, each read by its own task.
When no bounds are given they are read first with one small ``MIN``/``MAX``
query.

Credentials travel only in the connection properties handed to Spark; they
are never logged, printed or stored by this module, and ``JdbcSource`` hides
them from its text form.

``matching_tables`` lists the base tables of a source from its catalog view
(``information_schema.tables`` for MySQL, ``user_tables`` for Oracle) whose
name contains a query text, and ``import_matching_tables`` imports each one
and reports the rows written per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cleave.sources.parquet import parquet_sink

DRIVERS = {"mysql": "com.mysql.cj.jdbc.Driver", "oracle": "oracle.jdbc.OracleDriver"}
URL_PREFIXES = {"mysql": "jdbc:mysql://", "oracle": "jdbc:oracle:thin:@"}
QUOTES = {"mysql": "`", "oracle": '"'}


@dataclass(frozen=True)
class JdbcSource:
    """A database connection: dialect, URL and credentials (hidden from ``repr``)."""

    dialect: str
    url: str
    user: str = field(repr=False)
    password: str = field(repr=False)

    def __post_init__(self):
        d = self.dialect.strip().lower()
        if d not in DRIVERS:
            raise ValueError(f"unsupported database type {self.dialect!r}; expected mysql or oracle")
        if not self.url.startswith(URL_PREFIXES[d]):
            raise ValueError(f"a {d} URL must begin {URL_PREFIXES[d]!r}")
        object.__setattr__(self, "dialect", d)

    def properties(self) -> dict[str, str]:
        return {"user": self.user, "password": self.password, "driver": DRIVERS[self.dialect]}


def quote_name(dialect: str, name: str) -> str:
    """A column or table name quoted for the dialect."""
    q = QUOTES[dialect.strip().lower()]
    return q + name.replace(q, q + q) + q


def select_query(source: JdbcSource, table: str, columns: Sequence[str]) -> str:
    """The subquery that selects ``columns`` of ``table`` in order, names quoted."""
    cols = ", ".join(quote_name(source.dialect, c) for c in columns)
    return f"(SELECT {cols} FROM {quote_name(source.dialect, table)}) src"


def preview_query(source: JdbcSource, table: str, rows: int = 100) -> str:
    """The subquery that selects at most ``rows`` rows of ``table``: the database stops there, not Spark."""
    if rows < 1:
        raise ValueError("a preview shows one row or more")
    end = {"mysql": f"LIMIT {int(rows)}", "oracle": f"WHERE ROWNUM <= {int(rows)}"}[source.dialect]
    return f"(SELECT * FROM {quote_name(source.dialect, table)} {end}) src"


def jdbc_preview(spark: SparkSession, source: JdbcSource, table: str, rows: int = 100) -> DataFrame:
    """At most ``rows`` rows of a database table, in no set order."""
    options = {"url": source.url, "dbtable": preview_query(source, table, rows), **source.properties()}
    return spark.read.format("jdbc").options(**options).load()


def bounds_query(source: JdbcSource, table: str, column: str) -> str:
    c = quote_name(source.dialect, column)
    return f"(SELECT MIN({c}) lo, MAX({c}) hi FROM {quote_name(source.dialect, table)}) b"


def read_options(
    source: JdbcSource,
    table: str,
    columns: Sequence[str],
    partition_by: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options for ``spark.read.format('jdbc')`` that read ``columns`` in parallel ranges."""
    opts = {
        "url": source.url,
        "dbtable": select_query(source, table, columns),
        "fetchsize": str(fetch_size),
        **source.properties(),
    }
    if partition_by is not None and num_partitions > 1:
        if partition_by not in columns:
            raise ValueError("the partition column must be one of the columns read")
        if bounds is None:
            raise ValueError("give bounds for a partitioned read")
        lo, hi = bounds
        opts.update(
            partitionColumn=quote_name(source.dialect, partition_by),
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(num_partitions),
        )
    return opts


def jdbc_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str],
    partition_by: str | None = None,
    num_partitions: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``columns`` of ``table`` in order, in ``num_partitions`` ranges of ``partition_by``."""
    parts = num_partitions or spark.sparkContext.defaultParallelism
    if partition_by is not None and parts > 1 and bounds is None:
        row = (
            spark.read.format("jdbc")
            .options(url=source.url, dbtable=bounds_query(source, table, partition_by), **source.properties())
            .load()
            .first()
        )
        if row is None or row[0] is None:
            parts = 1
        else:
            bounds = (int(row[0]), int(row[1]))
    opts = read_options(source, table, columns, partition_by if parts > 1 else None, bounds, parts)
    return spark.read.format("jdbc").options(**opts).load()


def catalog_query(source: JdbcSource, query_str: str | None) -> str:
    """Catalog subquery listing base tables whose name contains ``query_str`` (blank: all)."""
    q = (query_str or "").strip().replace("'", "''")
    if source.dialect == "mysql":
        cond = "table_type = 'BASE TABLE' AND table_schema = DATABASE()"
        if q:
            cond += f" AND table_name LIKE '%{_escape_like(q)}%' ESCAPE '!'"
        return f"(SELECT table_name FROM information_schema.tables WHERE {cond}) t"
    cond = "1 = 1"
    if q:
        cond = f"table_name LIKE '%{_escape_like(q)}%' ESCAPE '!'"
    return f"(SELECT table_name FROM user_tables WHERE {cond}) t"


def _escape_like(text: str) -> str:
    return text.replace("!", "!!").replace("%", "!%").replace("_", "!_")


def matching_tables(spark: SparkSession, source: JdbcSource, query_str: str | None) -> DataFrame:
    """Base tables of the source whose name contains ``query_str``; blank lists all."""
    return (
        spark.read.format("jdbc")
        .options(url=source.url, dbtable=catalog_query(source, query_str), **source.properties())
        .load()
        .select(F.col("table_name").cast("string").alias("table_name"))
    )


def import_matching_tables(
    spark: SparkSession,
    source: JdbcSource,
    query_str: str | None,
    dest_root: str,
) -> DataFrame:
    """Import every matching table whole into ``<dest_root>/<table>``; one row per table with rows written."""
    names = [r["table_name"] for r in matching_tables(spark, source, query_str).collect()]
    results: list[tuple[str, int]] = []
    for name in names:
        df = spark.read.format("jdbc").options(
            url=source.url, dbtable=quote_name(source.dialect, name), **source.properties()
        ).load()
        obs = Observation(f"import-{uuid.uuid4().hex}")
        parquet_sink(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{dest_root.rstrip('/')}/{name}")
        results.append((name, int(obs.get["n"])))
    return spark.createDataFrame(results, "table_name string, num_row bigint")
