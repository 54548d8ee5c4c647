"""Hand a typed table over as headerless CSV, and read such a hand-over back.

Platforms that only take uploads get a table as CSV text; reading it back gives
the all-text columns that an upload of the same files would have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleave.config import job_dir
from cleave.sources.csv import read_csv_text, write_csv
from cleave.sources.parquet import read_table


def customer_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer table as headerless CSV; return what an upload of it reads."""
    base = job_dir(spark, "customer_csv", root)
    customer = read_table(spark, root, "customer").select("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")
    write_csv(customer, f"{base}/csv")
    return read_csv_text(spark, f"{base}/csv", 5)
