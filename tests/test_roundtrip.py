"""A table handed over as CSV and read back, and a table in its canonical types."""

from __future__ import annotations

import pyarrow.parquet as pq

from cleave.plans import credit
from cleave.plans.roundtrip import customer_csv_roundtrip
from helpers import tables


def test_customer_roundtrip_is_exact(spark):
    root = tables("sf0.01")
    out = {r["_c0"]: r for r in customer_csv_roundtrip(spark, root).collect()}
    src = pq.read_table(f"{root}/customer.parquet").to_pylist()
    assert len(out) == len(src)
    for c in src:
        r = out[str(c["c_custkey"])]
        assert r["_c1"] == (c["c_name"] or None)
        assert r["_c2"] == (None if c["c_nationkey"] is None else str(c["c_nationkey"]))
        assert (None if r["_c3"] is None else float(r["_c3"])) == c["c_acctbal"]
        assert r["_c4"] == (c["c_mktsegment"] or None)


def test_normalize_types_casts_by_suggested_types(spark):
    root = tables("sf0.001")
    df = credit.normalize_credit_types(spark, root)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["CreditAmount"] == "double"
    assert types["DurationInMonth"] == "bigint"
    assert types["Age"] == "string"
    assert types["PresentResidenceSince"] == "int"
    assert df.count() == pq.ParquetFile(f"{root}/loan_applications.parquet").metadata.num_rows
