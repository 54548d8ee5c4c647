"""Earlier records, whole-group splits and harmonized spellings over small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cleave.operators import history
from cleave.operators.categories import harmonize
from cleave.operators.history import with_history
from cleave.operators.splits import percent_grouped

DAY = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]


def test_history_sees_earlier_days_only(spark):
    rows = [("x", DAY[0], 1), ("x", DAY[0], 1), ("x", DAY[2], 0), ("x", DAY[2], None), ("x", DAY[7], 1), ("X", DAY[8], 1), (None, DAY[8], 1), ("x", None, 1)]
    df = spark.createDataFrame(rows, "who string, `on.day` date, hit int")
    got = sorted((str(r[0]), str(r[1]), str(r[2]), *r[3:]) for r in with_history(df, "who", "on.day", F.col("hit") == 1).collect())
    expected = [(0, 0, None), (0, 0, None), (2, 2, 2), (2, 2, 2), (4, 2, 5), (0, 0, None), (None,) * 3, (None,) * 3]
    assert got == sorted((str(a), str(b), str(c), *e) for (a, b, c), e in zip(rows, expected))
    assert with_history(df.limit(0), "who", "on.day", F.col("hit") == 1).count() == 0
    with pytest.raises(ValueError):
        with_history(df.withColumn("previous_rows", F.lit(1)), "who", "on.day", F.col("hit") == 1)


def test_long_history_is_joined_without_sorting(spark, monkeypatch):
    df = spark.createDataFrame([(f"p{i % 9}", DAY[i % 5], i % 2) for i in range(90)], "who string, day date, hit int")
    short = with_history(df, "who", "day", F.col("hit") == 1)
    monkeypatch.setattr(history, "BROADCAST_ROWS", 3)
    long = with_history(df, "who", "day", F.col("hit") == 1)
    assert sorted(map(str, long.collect())) == sorted(map(str, short.collect()))
    plan = long._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_groups_stay_whole(spark):
    rows = [(f"g{i % 40}", i % 40 < 15 and i >= 40) for i in range(120)] + [("g0", True)] * 50 + [(None, True)] * 9
    df = spark.createDataFrame(rows, "g string, bad boolean")

    def held_out(frame):
        labelled = percent_grouped(frame, 0.2, "g", F.count_if("bad") > 0, 7)
        sides = {}
        for r in labelled.collect():
            sides.setdefault(r["g"], set()).add(r["side"])
        assert all(len(s) == 1 for s in sides.values()) and sides.get(None, {"b"}) == {"b"}
        return {g for g, s in sides.items() if s == {"a"}}

    first = held_out(df)
    assert sum(int(g[1:]) < 15 for g in first) == 3 and len(first) == 8
    assert held_out(df.distinct().repartition(5)) == first
    assert held_out(df.limit(0)) == set()


def test_spellings_become_one(spark, scratch):
    rows = [("own", "É"), ("own", "é"), ("Own ", "é"), ("\tOWN", " É"), ("o wn", "1"), (None, "1.0"), ("b", None), ("B", ""), ("", " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    out = harmonize(df, ["a", "b"], f"{scratch}/first")
    expected = [("own", "é"), ("own", "é"), ("own", "é"), ("own", "é"), ("o wn", "1"), (None, "1.0"), ("B", None), ("B", ""), ("", "")]
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected))
    again = harmonize(out, ["a", "b"], f"{scratch}/second")
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))
    assert spark.read.schema("value string").parquet(f"{scratch}/second").count() == 0
    assert harmonize(df.limit(0), ["a"], f"{scratch}/third").count() == 0
