"""Import conversion rules, including the cast cases that differ between engines."""

from __future__ import annotations

import datetime as dt

import pytest

from cleave.functions.convert import cast_schema, failure_counts
from cleave.plans.imports import ImportRefused, check_strict


def convert_one(spark, value, source, target):
    df = spark.createDataFrame([(value,)], f"v {source}")
    return cast_schema(df, [("v", target)]).first()["v"]


@pytest.mark.parametrize(
    "value,target,expected",
    [
        ("abc", "int", None),
        ("1.9", "int", 1),
        ("-1.9", "int", -1),
        ("35.0", "int", 35),
        (" 42", "int", 42),
        ("3000000000", "int", None),
        ("forty", "int", None),
        ("", "int", None),
        ("4,0", "double", None),
        ("n/a", "double", None),
        (" 3", "double", 3.0),
        ("4 ", "double", 4.0),
        ("2.5", "double", 2.5),
        ("1e3", "double", 1000.0),
        ("2018", "date", dt.date(2018, 1, 1)),
        ("2019-10-14", "date", dt.date(2019, 10, 14)),
        ("2021-03-12 22:07:24", "date", dt.date(2021, 3, 12)),
        ("0000-00-00", "date", None),
        ("2021-02-30", "date", None),
        ("27/05/2024", "date", None),
        ("", "date", None),
        (None, "date", None),
        ("  keep me ", "string", "  keep me "),
    ],
)
def test_text_conversions(spark, value, target, expected):
    assert convert_one(spark, value, "string", target) == expected


def test_numeric_conversions(spark):
    assert convert_one(spark, 1.9, "double", "int") == 1
    assert convert_one(spark, 3000000000, "bigint", "int") is None
    assert convert_one(spark, 7, "int", "double") == 7.0


def test_declared_order_and_missing_column(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    out = cast_schema(df, [("b", "string"), ("a", "int")])
    assert out.columns == ["b", "a"] and out.first()["a"] == 1
    with pytest.raises(ValueError):
        cast_schema(df, [("zz", "int")])


def test_failure_counts_and_strict_refusal(spark):
    df = spark.createDataFrame([("1", "2020"), ("x", "bad"), (None, None)], "n string, d string")
    counts = {r["column_name"]: r["failed_values"] for r in failure_counts(df, [("n", "int"), ("d", "date")]).collect()}
    assert counts == {"n": 1, "d": 1}
    with pytest.raises(ImportRefused) as refused:
        check_strict(df, [("n", "int"), ("d", "date")])
    assert refused.value.failures == {"n": 1, "d": 1}
