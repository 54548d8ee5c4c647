"""All stored split specs run together, against plain versions of the methods."""

from __future__ import annotations

import collections
import hashlib
import json
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cleave.plans import stored_splits

DATA = ["row_id", "_c0", "_c1", "_c2", "_c3", "Target", "Purpose", "CreditAmount"]


def fingerprint(row: dict) -> str:
    return hashlib.md5("_".join("None" if row[c] is None else str(row[c]) for c in DATA).encode()).hexdigest()


def side_a(method: str, p: dict, rows: list[dict]) -> set[int] | None:
    """The ids on side A; None where only their number is set."""
    percent = Decimal(str(p["percent"])) if method != "rule_split" else None
    if method == "rule_split":
        return {r["row_id"] for r in rows if re.fullmatch(r"\s*\+?0*31(\.\d*)?\s*", r["_c0"] or "")}
    rows = sorted(rows, key=lambda r: r["row_id"])
    if method == "percent_split":
        return {r["row_id"] for r in rows[: int(len(rows) * percent)]}
    if method == "sort_split":
        null_first = p["order"] == 1
        some = [r for r in rows if r[p["field"]] is not None]
        some.sort(key=fingerprint)
        some.sort(key=lambda r: r[p["field"]] if not isinstance(r[p["field"]], str) else r[p["field"]].encode(), reverse=not null_first)
        none = sorted((r for r in rows if r[p["field"]] is None), key=fingerprint)
        ordered = none + some if null_first else some + none
        return {r["row_id"] for r in ordered[: int(len(rows) * percent)]}
    if method == "percent_layered":
        strata = collections.defaultdict(list)
        for r in rows:
            strata[r[p["field"]]].append(r["row_id"])
        return {i for ids in strata.values() for i in ids[len(ids) - int(len(ids) * percent) :]}
    return None


def test_specs_without_a_method_are_left_out(spark):
    requests = [(1, "{}"), (2, ""), (3, "[]"), (4, '{"rule_split": {}}')]
    jobs = stored_splits.split_jobs(spark.createDataFrame(requests, "request_id long, config string"))
    assert jobs.where("field IS NOT NULL").count() == jobs.count() == 0


def test_specs_that_do_not_fit_are_refused(spark):
    inputs = spark.createDataFrame([("in", 1, "x")], "path string, row_id long, v string")
    base = {"input_path": "in", "output_path_a": "a", "output_path_b": "b", "percent": 0.5, "order": 1}
    for method, extra in (("sort_split", {"field": "missing"}), ("rule_split", {"rule_sql": "missing = 1"})):
        requests = spark.createDataFrame([(1, json.dumps({method: base | extra}))], "request_id long, config string")
        with pytest.raises(ValueError):
            stored_splits.labelled_rows(stored_splits.split_jobs(requests), inputs)


def test_small_sides_are_written_without_files_beside_them(spark, scratch):
    schema = "request_id long, side string, row_id long, amount decimal(12,2), text string"
    rows = [(i % 40, "ab"[i % 3 == 0], i, Decimal(i) / 4 if i % 5 else None, None if i % 7 == 0 else f"é{i}") for i in range(25_000)]
    rows += [(40, "a", i, None, "x") for i in range(25_000)]
    for part in (rows, rows[5:]):
        stored_splits.write_job_sides(spark.createDataFrame(part, schema).repartition(3), f"file:{scratch}/out")
        written = spark.read.schema(schema).parquet(f"{scratch}/out").select("request_id", "side", "row_id", "amount", "text")
        assert collections.Counter(map(tuple, written.collect())) == collections.Counter(part)
    files = [f for f in Path(scratch, "out").rglob("*") if f.is_file() and f.parent.name.startswith("side=")]
    assert len(files) >= 81 and all(f.name.startswith("part-") for f in files)
    assert Path(scratch, "out", "_SUCCESS").exists()
