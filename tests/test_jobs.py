"""Whole jobs: split writes, imports, registry records, previews and pages."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cleave.operators.preview import TOP_K_ROWS, paginate, table_preview
from cleave.operators.stats import dataset_stats
from cleave.plans import credit
from cleave.plans.imports import CREDIT_SCHEMA, ImportRefused, import_and_register, import_job
from cleave.plans.split_jobs import METHODS, split_job
from cleave.sources.parquet import parquet_scan
from helpers import tables

LOAN = "loan_applications.parquet"


@pytest.mark.parametrize(
    "method,params",
    [
        ("percent_split", {"percent": 0.35}),
        ("percent_random", {"percent": 0.35, "seed": 10, "key": "id"}),
        ("percent_layered", {"percent": 0.35, "field": "Target"}),
        ("percent_layered_random", {"percent": 0.35, "field": "Purpose", "seed": 10}),
        ("rule_split", {"rule_sql": "Housing = 'own' AND DurationInMonth > 24"}),
        ("sort_split", {"percent": 0.35, "field": "CreditAmount", "order": 0}),
    ],
)
def test_split_job_writes_both_sides(spark, scratch, method, params):
    src = f"{tables('sf0.001')}/{LOAN}"
    counts = split_job(spark, method, src, f"{scratch}/a", f"{scratch}/b", **params)
    n = spark.read.parquet(src).count()
    assert counts.a + counts.b == n
    a = spark.read.parquet(f"{scratch}/a")
    assert a.columns == spark.read.parquet(src).columns
    both = collections.Counter(tuple(r) for r in a.unionByName(spark.read.parquet(f"{scratch}/b")).collect())
    assert both == collections.Counter(tuple(r) for r in spark.read.parquet(src).collect())
    again = split_job(spark, method, src, f"{scratch}/a", f"{scratch}/b", **params)
    assert again == counts


def test_split_job_refuses_bad_spec(spark, scratch):
    src = f"{tables('sf0.001')}/{LOAN}"
    with pytest.raises(ValueError):
        split_job(spark, "percent_split", src, f"{scratch}/a", f"{scratch}/a", percent=0.3)
    with pytest.raises(ValueError):
        split_job(spark, "coin_flip", src, f"{scratch}/a", f"{scratch}/b", percent=0.3)


def test_sort_split_sides_written_in_split_order(spark, scratch):
    import glob

    src = f"{tables('sf0.01')}/{LOAN}"
    split_job(spark, "sort_split", src, f"{scratch}/a", f"{scratch}/b", percent=0.35, field="CreditAmount", order=1)
    for side in ("a", "b"):
        values = []
        for f in sorted(glob.glob(f"{scratch}/{side}/part-*.parquet")):
            values.extend(pq.read_table(f, columns=["CreditAmount"]).column("CreditAmount").to_pylist())
        keyed = [(v is not None, v if v is not None else 0) for v in values]
        assert keyed == sorted(keyed), side
    a_max = max(v for v in pq.read_table(f"{scratch}/a").column("CreditAmount").to_pylist() if v is not None)
    b_min = min(v for v in pq.read_table(f"{scratch}/b").column("CreditAmount").to_pylist() if v is not None)
    assert a_max <= b_min


def test_import_and_register(spark, scratch):
    src = parquet_scan(spark, f"{tables('sf0.001')}/{LOAN}")
    out = import_and_register(spark, src, CREDIT_SCHEMA, f"{scratch}/data", f"{scratch}/registry", 7)
    row = out.first()
    assert (row["num_row"], row["num_column"]) == (src.count(), 23)
    rec = spark.read.parquet(f"{scratch}/registry").first()
    assert rec["status"] == "ready" and rec["data_id"] == 7 and rec["data_size"] > 0
    imported = spark.read.parquet(f"{scratch}/data")
    assert [f.name for f in imported.schema.fields] == [n for n, _ in CREDIT_SCHEMA]
    assert [f.dataType.simpleString() for f in imported.schema.fields] == [t for _, t in CREDIT_SCHEMA]


def test_strict_import_writes_nothing(spark, scratch):
    src = parquet_scan(spark, f"{tables('sf0.001')}/{LOAN}")
    with pytest.raises(ImportRefused):
        import_job(src, CREDIT_SCHEMA, f"{scratch}/strict", strict=True)
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/strict").count()
    clean = src.where("Age RLIKE '^[0-9]{1,3}$'").where("InstallmentRate RLIKE '^[0-9]+$'").where("year1 RLIKE '^[0-9]{4}$'")
    result = import_job(clean, CREDIT_SCHEMA, f"{scratch}/strict", strict=True)
    assert result.num_row == clean.count()


def test_dataset_stats(spark):
    path = f"{tables('sf0.001')}/{LOAN}"
    row = dataset_stats(spark, path).first()
    meta = pq.ParquetFile(path).metadata
    assert (row["num_row"], row["num_column"]) == (meta.num_rows, 23)
    import os

    assert row["data_size"] == os.path.getsize(path)


def test_table_preview_matches_first_rows(spark):
    path = f"{tables('odd')}/{LOAN}"
    rows = pq.read_table(path).slice(0, 100).to_pylist()
    got = {r["column_name"]: r for r in credit.credit_table_preview(spark, tables("odd")).collect()}
    assert len(got) == 23
    for pos, name in enumerate(rows[0].keys(), start=1):
        want = [None if r[name] is None else str(r[name]) for r in rows]
        assert got[name]["position"] == pos
        assert got[name]["values"] == want
    assert got["CreditAmount"]["spark_type"] == "decimal(12,2)"
    unrouted = {r["column_name"]: r["values"] for r in credit.credit_table_preview_unrouted(spark, tables("odd")).collect()}
    assert unrouted["id"] == ["null" if r["id"] is None else r["id"] for r in rows]


def test_table_preview_of_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    out = table_preview(df, 5, order_by=[F.col("a")]).orderBy("position").collect()
    assert [(r["column_name"], r["values"]) for r in out] == [("a", []), ("b", [])]


def test_paginate_edges_and_deep_pages(spark):
    df = spark.range(TOP_K_ROWS + 250).withColumn("g", F.col("id") % 3)
    order = [F.col("g").asc(), F.col("id").desc()]
    deep = paginate(df, order, page_num=10**9, page_size=100)
    expected = sorted(range(TOP_K_ROWS + 250), key=lambda i: (i % 3, -i))[-50:]
    rows = deep.collect()
    assert sorted(r["id"] for r in rows) == sorted(expected)
    assert {(r["total_pages"], r["page_size"], r["page_num"]) for r in rows} == {(1003, 100, 1003)}
    empty = paginate(spark.range(0), [F.col("id")], page_num=0, page_size=10)
    assert empty.count() == 0
    first = paginate(spark.range(5), [F.col("id")], page_num=-3, page_size=2).collect()
    assert [r["id"] for r in first] == [0, 1] and first[0]["page_num"] == 1


def test_split_job_from_spec(spark, scratch):
    import json

    from cleave.plans.split_jobs import split_job_from_spec

    src = f"{tables('sf0.001')}/{LOAN}"
    spec = json.dumps({"percent_layered_random": {"input_path": src, "percent": 0.2, "seed": 10, "rule_sql": "_c0 = 31",
                                                   "order": 0, "field": "Target", "output_path_a": f"{scratch}/a",
                                                   "output_path_b": f"{scratch}/b"}})
    counts = split_job_from_spec(spark, spec)
    assert counts.a + counts.b == spark.read.parquet(src).count()
    with pytest.raises(ValueError):
        split_job_from_spec(spark, '{"a": {}, "b": {}}')


def test_outputs_go_to_the_configured_shared_folder(spark):
    from cleave.config import job_dir, shared_dir

    configured = spark.conf.get("spark.checkpoint.dir")
    folder = shared_dir(spark)
    assert folder.replace("file:", "").startswith(configured.replace("file:", ""))
    assert job_dir(spark, "x").startswith(folder + "/cleave-jobs/x-")
    assert job_dir(spark, "x") != job_dir(spark, "x")
    assert job_dir(spark, "x", "/data/") == job_dir(spark, "x", "/data") != job_dir(spark, "x", "/other")


def test_a_rerun_replaces_its_copy(spark):
    from cleave.streaming.csv_lines import upload_lines_stream

    root = tables("sf0.001")
    for job in (credit.credit_rule_split, upload_lines_stream):
        first, again = job(spark, root), job(spark, root)
        assert set(again.inputFiles()).isdisjoint(first.inputFiles())
        assert again.count() == job(spark, root).count()
        folders = {f.rsplit("/", 1)[0] for f in first.inputFiles()}
        assert folders == {f.rsplit("/", 1)[0] for f in again.inputFiles()}


def test_same_or_nested_folders_are_refused(spark, scratch):
    from cleave.plans.split_jobs import split_job

    spark.range(10).write.parquet(f"{scratch}/in")
    for a in (f"{scratch}/in/", f"{scratch}//in", f"file:{scratch}/in", f"{scratch}/in/a", scratch):
        with pytest.raises(ValueError):
            split_job(spark, "percent_split", f"{scratch}/in", a, f"{scratch}/b", percent=0.5)
    assert spark.read.parquet(f"{scratch}/in").count() == 10


def test_unkeyed_random_sides_reunite_whatever_the_scan_layout(spark, scratch):
    from cleave.operators.splits import percent_random
    from cleave.sources.parquet import parquet_scan

    spark.range(4000).repartition(5).write.parquet(f"{scratch}/in")
    sides = []
    for side, size in (("a", "1k"), ("b", "128m")):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        labelled = percent_random(parquet_scan(spark, f"{scratch}/in", with_position=True), 0.3, 4)
        sides += [r["id"] for r in labelled.filter(f"side = '{side}'").select("id").collect()]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(sides) == list(range(4000))


def test_registry_keeps_one_record_per_dataset(spark, scratch):
    from cleave.plans.imports import import_and_register

    rows = spark.createDataFrame([("1",), ("2",)], "a string")
    for data_id in (1, 2, 1):
        import_and_register(spark, rows, (("a", "int"),), f"{scratch}/d{data_id}", f"{scratch}/registry", data_id)
    assert sorted(r["data_id"] for r in spark.read.parquet(f"{scratch}/registry").collect()) == [1, 2]


def test_every_split_method_meets_its_quota(spark):
    root = tables("sf0.001")
    rows = pq.read_table(f"{root}/{LOAN}").to_pylist()
    found = {r["method"]: (r["n_a"], r["n_b"]) for r in credit.split_method_counts(spark, root).collect()}
    assert set(found) == set(METHODS)
    assert all(a + b == len(rows) for a, b in found.values())
    assert found["rule_split"][0] == sum(r["Housing"] == "own" and (r["DurationInMonth"] or 0) > 24 for r in rows)
    first = len(rows) * 35 // 100
    assert found["percent_split"][0] == found["sort_split"][0]
    assert found["percent_layered"] == found["percent_layered_random"]
    assert abs(found["percent_split"][0] - first) <= 1
