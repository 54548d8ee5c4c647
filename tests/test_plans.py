"""Physical plans: no Python evaluation, no single-partition exchange over the data,
filters and column lists pushed into the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from cleave.plans import catalog, credit, registry
from helpers import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    credit.cast_failure_report,
    credit.credit_row_fingerprint,
    credit.credit_row_index,
    credit.credit_stratum_rank,
    credit.credit_seeded_shuffle,
    credit.credit_rule_filter,
    credit.credit_layered_split_hot_stratum,
    credit.credit_sort_split_hot_ties,
    catalog.catalog_table_schemas,
    registry.registry_dataset_schema_validation,
]


# A one-partition exchange is fine over a table of one row per file (input
# offsets) or a one-row aggregate, never over the data itself.
SMALL_SINGLE_PARTITION = {credit.cast_failure_report}


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_single_partition_exchange(spark, query):
    text = plan_text(query(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text or query in SMALL_SINGLE_PARTITION


def test_input_offsets_window_sees_one_row_per_file(spark):
    from pyspark.sql import functions as F

    from cleave.operators.ranking import INPUT_FILE, with_input_columns

    df = with_input_columns(spark.read.parquet(f"{tables('sf0.001')}/lineitem.parquet"))
    per_file = df.groupBy(INPUT_FILE).agg(F.count(F.lit(1)).alias("n"))
    assert per_file.count() == len(df.inputFiles())


def test_dataset_stats_reads_no_data_columns(spark):
    text = plan_text(credit.credit_dataset_stats(spark, tables("sf0.001")))
    assert "ReadSchema: struct<>" in text
