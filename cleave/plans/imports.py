"""Database import jobs: project, convert, write a typed Parquet dataset.

An import takes a source table (a JDBC read, or any DataFrame standing for
one), keeps the declared columns in declared order, converts each to its
declared Spark type by the rules of :mod:`cleave.functions.convert`, and
writes one Parquet dataset that replaces the destination whole.

Strict imports count failed conversions first (one aggregate over the
converted columns only) and refuse before anything is written.  Row counts
for the dataset registry are observed during the write itself, so registering
costs no extra pass, and the registry record is written only after the data
write has succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cleave.functions.convert import cast_schema, failure_counts
from cleave.sources.jdbc import JdbcSource, jdbc_scan
from cleave.operators.stats import stored_bytes
from cleave.sources.parquet import parquet_sink

# The credit table's declared import schema: (field, Spark type), in order.
CREDIT_SCHEMA = (
    ("id", "string"),
    ("Target", "string"),
    ("AccountStatus", "string"),
    ("DurationInMonth", "bigint"),
    ("CreditHistory", "string"),
    ("Purpose", "string"),
    ("CreditAmount", "double"),
    ("SavingsAccount", "string"),
    ("Employment", "string"),
    ("InstallmentRate", "double"),
    ("PersonalStatus", "string"),
    ("OtherDebtors", "string"),
    ("PresentResidenceSince", "double"),
    ("Property", "string"),
    ("Age", "int"),
    ("OtherInstallmentPlans", "string"),
    ("Housing", "string"),
    ("NumberOfCreditsInBank", "double"),
    ("Job", "string"),
    ("NumberOfPeopleMaintenance", "double"),
    ("Telephone", "string"),
    ("ForeignWorker", "string"),
    ("year1", "date"),
)


class ImportRefused(ValueError):
    """A strict import found values that do not convert; nothing was written."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        listed = ", ".join(f"{k} ({v})" for k, v in failures.items())
        super().__init__(f"import refused: values that do not convert in {listed}")


@dataclass(frozen=True)
class ImportResult:
    num_row: int
    num_column: int


def imported(source: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """The converted table: declared columns, declared order, import conversion rules."""
    return cast_schema(source, schema, on_error="null")


def check_strict(source: DataFrame, schema: Sequence[tuple[str, str]]) -> None:
    """Raise :class:`ImportRefused` when any declared value fails to convert."""
    counts = failure_counts(source, schema).where(F.col("failed_values") > 0).collect()
    if counts:
        raise ImportRefused({r["column_name"]: int(r["failed_values"]) for r in counts})


def import_job(
    source: DataFrame,
    schema: Sequence[tuple[str, str]],
    dest_path: str,
    strict: bool = False,
) -> ImportResult:
    """Import ``source`` into ``dest_path``, replacing it; return rows and columns written."""
    if strict:
        check_strict(source, schema)
    out = imported(source, schema)
    obs = Observation(f"import-{uuid.uuid4().hex}")
    parquet_sink(out.observe(obs, F.count(F.lit(1)).alias("num_row")), dest_path)
    return ImportResult(int(obs.get["num_row"]), len(out.columns))


def import_from_database(
    spark: SparkSession,
    db_type: str,
    url: str,
    user: str,
    password: str,
    table: str,
    schema: Sequence[tuple[str, str]],
    dest_path: str,
    partition_by: str | None = None,
    num_partitions: int | None = None,
    strict: bool = False,
) -> ImportResult:
    """Import the declared columns of a MySQL or Oracle table into ``dest_path``.

    The columns are read in declared order (names quoted for the dialect), in
    parallel ranges of ``partition_by`` when given, then converted and written
    as one Parquet dataset replacing the destination.
    """
    source = JdbcSource(db_type, url, user, password)
    names = [name for name, _ in schema]
    df = jdbc_scan(spark, source, table, names, partition_by, num_partitions)
    return import_job(df, schema, dest_path, strict=strict)


def register_import(
    spark: SparkSession,
    result: ImportResult,
    registry_path: str,
    data_id: int,
    data_path: str,
) -> DataFrame:
    """Record an import that has succeeded: status ``ready`` with its counts and bytes.

    The registry keeps one record per dataset; a new import replaces its own only.
    """
    schema = "status string, data_size bigint, num_column int, num_row bigint, data_id bigint"
    record = [("ready", stored_bytes(spark, data_path), result.num_column, result.num_row, data_id)]
    (
        spark.createDataFrame(record, schema)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("data_id")
        .parquet(registry_path)
    )
    columns = ["data_id", "status", "data_size", "num_column", "num_row"]
    return spark.read.schema(schema).parquet(registry_path).select(*columns)


def import_and_register(
    spark: SparkSession,
    source: DataFrame,
    schema: Sequence[tuple[str, str]],
    dest_path: str,
    registry_path: str,
    data_id: int,
) -> DataFrame:
    """Import, then mark the dataset ready with its counts, only once the write succeeded."""
    result = import_job(source, schema, dest_path)
    record = register_import(spark, result, registry_path, data_id, dest_path)
    return record.filter(F.col("data_id") == data_id).select(F.col("num_row").cast("bigint"), F.col("num_column").cast("int"))
