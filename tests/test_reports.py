"""Column profiles, side balance, type drift, previews and upload types against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cleave.operators.profile import column_profile, side_balance
from cleave.operators.splits import rule_split
from cleave.plans import catalog, credit
from helpers import duck, tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_of_the_imported_table(spark, scale):
    columns = duck(scale).sql(credit.IMPORT_LOAN_APPLICATIONS_SQL)
    values = dict(zip(columns.columns, zip(*columns.fetchall())))
    for r in credit.imported_dataset_profile(spark, tables(scale)).collect():
        counts = collections.Counter(values[r["column_name"]])
        nulls = counts.pop(None, 0)
        assert (r["null_values"], r["distinct_values"], r["top_rows"]) == (nulls, len(counts), max(counts.values(), default=0))


def test_profile_of_odd_tables(spark):
    df = spark.createDataFrame([(0.0, [1]), (-0.0, [1]), (None, None)], "x double, l array<int>")
    assert [tuple(r)[2:] for r in column_profile(df).sort("position").collect()] == [("double", 1, 1, 2), ("array<int>", 1, 1, 2)]
    assert [tuple(r)[3:] for r in column_profile(df.limit(0)).collect()] == [(0, 0, 0)] * 2


def test_split_after_import_reads_the_imported_rows(spark, scratch):
    rows = spark.range(20).select(*[F.col("id").cast("string").alias(name) for name, _ in credit.CREDIT_SCHEMA])
    rows.write.parquet(f"{scratch}/loan_applications.parquet")
    labelled = credit._imported_test_and_train(spark, scratch, "import_once")
    assert labelled.count() == 20
    assert all("/imported/" in f for f in labelled.inputFiles())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_balance_of_the_sides(spark, scale):
    rel = duck(scale).sql(credit.IMPORT_THEN_LAYERED_SPLIT_SQL)
    rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    got = {(r["column_name"], r["value"]): r for r in credit.split_balance_report(spark, tables(scale)).collect()}
    sides = collections.Counter(r["side"] for r in rows)
    names = {name for name, _ in got}
    assert len(names) == 14 and "id" not in names
    for name in names:
        counts = collections.Counter((r[name], r["side"]) for r in rows)
        assert {v for n, v in got if n == name} == {v for v, _ in counts}
        # Which of several equal keys a side takes is open, so only Target's quotas and the sums are exact.
        for value in {v for v, _ in counts}:
            r = got[name, value]
            assert r["rows_a"] + r["rows_b"] == counts[value, "a"] + counts[value, "b"]
            assert r["share_a"] == r["rows_a"] / sides["a"] and r["share_b"] == r["rows_b"] / sides["b"]
            assert name != "Target" or r["rows_a"] == counts[value, "a"]


def test_a_side_without_rows_has_no_shares(spark):
    df = spark.createDataFrame([("x", "b"), (None, "b")], "c string, side string")
    assert {tuple(r) for r in side_balance(df, ["c"]).collect()} == {("c", "x", 0, 1, None, 0.5), ("c", None, 0, 1, None, 0.5)}


def test_balance_reads_the_labelled_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def side(i):
        read.add(1)
        return "ab"[i % 2]

    df = spark.range(0, 100, 1, 4).select(F.lit("x").alias("c"), side("id").alias("side"))
    assert [tuple(r) for r in side_balance(df, ["c"]).collect()] == [("c", "x", 50, 50, 1.0, 1.0)]
    assert read.value == 100


def test_joined_labels_are_computed_once_for_both_sides(spark, tmp_path, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(target):
        read.add(1)
        return target

    # Made-up applications: every third applicant defaulted.
    rows = spark.range(0, 90, 1, 4).select(F.col("id").cast("string").alias("id"), F.when(F.col("id") % 3 == 0, "1").otherwise("0").alias("Target"))
    rows.write.parquet(f"{tmp_path}/loan_applications.parquet")
    split = credit.splits.rule_split

    def counted(*args, **kwargs):
        return split(*args, **kwargs).withColumn("Target", seen("Target"))

    monkeypatch.setattr(credit.splits, "rule_split", counted)
    out = credit.credit_rule_split_past_defaulters(spark, str(tmp_path))
    assert {r["side"]: r["count"] for r in out.groupBy("side").count().collect()} == {"a": 30, "b": 60}
    assert read.value == 90


def test_preview_of_a_database_table(spark):
    root = tables("sf0.001")
    got = {r["column_name"]: r for r in credit.database_table_preview(spark, root).collect()}
    reported = {r["column_name"]: r for r in pq.read_table(f"{root}/loan_source_columns.parquet").to_pylist()}
    shown = {r["column_name"]: r["values"] for r in credit.credit_table_preview(spark, root).collect()}
    assert set(got) == set(reported)
    for name, r in got.items():
        assert (r["position"], r["source_type"], r["precision"], r["scale"]) == tuple(reported[name][k] for k in ("ordinal", "type_name", "precision", "scale"))
        assert r["sample_data"] == shown[name]
    other = spark.read.parquet(f"{root}/loan_source_columns.parquet").withColumn("dialect", F.lit("postgresql"))
    with pytest.raises(ValueError):
        catalog.source_preview(other, credit.credit_table_preview(spark, root))


def fits(kind: str, v: str) -> bool:
    def is_day(text: str) -> bool:
        try:
            return bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", text, re.ASCII)) and bool(dt.date.fromisoformat(text))
        except ValueError:
            return False

    if kind in ("int", "bigint"):
        limit = 2 ** (31 if kind == "int" else 63)
        return bool(re.fullmatch("[+-]?[0-9]+", v)) and -limit <= int(v) < limit
    if kind == "double":
        return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v))
    if kind == "date":
        return is_day(v)
    return is_day(v[:10]) and bool(re.fullmatch(r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", v[10:], re.ASCII))


# Made-up lines for each type, with one file whose first line is not kept.
TYPED_LINES = [
    ("t", 2, "1,+5,1.5,2024-02-29,2024-02-29 23:59:59,,2147483648, 7 ,2023-02-29"),
    ("t", 3, "-2,99999999999999999999,1e3,2024-01-01,2024-01-01 00:00:00,,5,8,2024-01-01,extra"),
    ("t", 1, ""),
    ("t", 4, "7"),
    ("u", 1, ""),
    ("1e10", 1, "2024-01-01 24:00:00, ,١"),
]
