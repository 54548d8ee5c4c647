"""Split methods on small built tables: edge cases, exact quotas and invariants."""

from __future__ import annotations

import collections
import hashlib
import pathlib
import urllib.parse

import pytest
from pyspark.sql import functions as F

from cleave.config import shared_dir
from cleave.operators import splits
from cleave.operators.ranking import rank_within

EDGE_ROWS = [(0, "x", 50), (1, "x", 10), (2, "x", 40), (3, "x", 10), (4, "y", None), (5, None, 30), (6, None, 20)]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "id int, grp string, score int").repartition(7)


def side_a(df, key="id"):
    return sorted(r[key] for r in df.where("side = 'a'").select(key).collect())


def test_percent_split_takes_first_rows_on_many_partitions(spark, edge):
    assert side_a(splits.percent_split(edge, 0.5, ["id"])) == [0, 1, 2]


def test_percent_layered_last_rows_null_stratum_lone_row(spark, edge):
    assert side_a(splits.percent_layered(edge, 0.5, "grp", ["id"])) == [2, 3, 6]


def test_sort_split_nulls_first_ascending(spark, edge):
    assert side_a(splits.sort_split(edge, 0.5, "score", order=1, tie_break=["id"])) == [1, 3, 4]


def test_sort_split_nulls_last_descending(spark, edge):
    assert side_a(splits.sort_split(edge, 0.5, "score", order=0, tie_break=["id"])) == [0, 2, 5]


def test_rule_split_null_goes_to_b(spark, edge):
    out = splits.rule_split(edge, "score >= 30")
    assert side_a(out) == [0, 2, 5]
    assert out.where("side = 'b'").count() == 4


def test_rule_split_distinct_rest(spark, edge):
    no_id = edge.drop("id")
    full = splits.rule_split(no_id, "score >= 30")
    literal = splits.rule_split(no_id, "score >= 30", distinct_rest=True)
    assert full.where("side = 'b'").count() == 4
    assert literal.where("side = 'b'").count() == 3
    assert literal.where("side = 'a'").count() == 3


def test_distinct_rest_of_copies_and_many_rows(spark, monkeypatch):
    monkeypatch.setattr(splits, "DISTINCT_ROWS", 100)
    rows = [(i % 900, None if i % 7 == 0 else 0.5) for i in range(1800)] + [(5, -0.0)] * 700 + [(5, 0.0)] * 700 + [(None, None)] * 600
    df = spark.createDataFrame(rows, "n int, x double").repartition(5)
    rest = splits.rule_split(df, "n < 0", distinct_rest=True).drop("side")
    assert sorted(map(str, rest.collect())) == sorted(map(str, df.distinct().collect()))
    # Rows are dealt to as many tasks as they need before any task gathers distinct ones.
    assert "REPARTITION_BY_NUM, " in rest._jdf.queryExecution().toString()


def test_quota_is_exact_decimal(spark):
    df = spark.range(100).repartition(5)
    assert splits.percent_split(df, 0.29, ["id"]).where("side = 'a'").count() == 29
    assert splits.quota(100, 0.29) == 29


@pytest.mark.parametrize("p,expected", [(0, 0), (1, 7), (0.0, 0)])
def test_percent_bounds(spark, edge, p, expected):
    assert splits.percent_split(edge, p, ["id"]).where("side = 'a'").count() == expected


@pytest.mark.parametrize("p", [-0.1, 1.5, True, float("nan")])
def test_percent_out_of_range_refused(spark, edge, p):
    with pytest.raises(ValueError):
        splits.percent_split(edge, p, ["id"])


def test_empty_input(spark):
    empty = spark.createDataFrame([], "id int, grp string")
    assert splits.percent_split(empty, 0.5, ["id"]).count() == 0
    assert splits.percent_layered(empty, 0.5, "grp", ["id"]).count() == 0
    assert splits.sort_split(empty, 0.5, "id").count() == 0
    assert splits.percent_layered_random(empty, 0.5, "grp", 10).count() == 0


def test_side_column_clash_is_refused(spark):
    df = spark.createDataFrame([(1, "x")], "id int, side string")
    with pytest.raises(ValueError):
        splits.percent_random(df, 0.5, 1)
    out = splits.percent_random(df, 0.5, 1, side_col="split_side")
    assert out.columns == ["id", "side", "split_side"]


def test_awkward_names_and_nested_columns_pass_through(spark):
    df = spark.createDataFrame(
        [(i, f"v{i}", [i, i + 1], {"k": i}) for i in range(20)],
        "`a.b` int, `c d` string, arr array<int>, m map<string,int>",
    ).withColumnRenamed("c d", "c`d")
    for out in (
        splits.sort_split(df, 0.35, "a.b"),
        splits.percent_layered_random(df, 0.35, "c`d", 3),
        splits.percent_split(df, 0.35, ["a.b"]),
        splits.rule_split(df, "`a.b` > 5"),
    ):
        assert out.columns == ["a.b", "c`d", "arr", "m", "side"]
        assert out.count() == 20


def test_sides_reunite_to_input_and_quotas_are_exact(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 7}", i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, grp string, v int").repartition(9)
    out = splits.percent_layered_random(df, 0.35, "grp", 7)
    got = collections.Counter(tuple(r) for r in out.drop("side").collect())
    assert got == collections.Counter(rows)
    sizes = collections.Counter(r[1] for r in rows)
    a = collections.Counter(r["grp"] for r in out.where("side = 'a'").collect())
    for g, n in sizes.items():
        assert a.get(g, 0) == splits.quota(n, 0.35)


def test_keyed_results_survive_repartition_and_seed_matters(spark):
    df = spark.range(2000).withColumn("grp", (F.col("id") % 4).cast("string"))
    key = F.col("id").cast("string")

    def members(frame, seed):
        return {r["id"] for r in splits.percent_layered_random(frame, 0.35, "grp", seed, key=key).where("side='a'").collect()}

    assert members(df, 10) == members(df.repartition(13), 10)
    assert members(df, 10) != members(df, 11)
    keyed = {r["id"] for r in splits.percent_random(df, 0.35, 10, key=key).where("side='a'").collect()}
    keyed2 = {r["id"] for r in splits.percent_random(df.repartition(3), 0.35, 10, key=key).where("side='a'").collect()}
    assert keyed == keyed2


def test_unkeyed_random_is_near_the_share(spark):
    n = 20000
    a = splits.percent_random(spark.range(n), 0.35, 10).where("side = 'a'").count()
    assert abs(a - 0.35 * n) <= 5 * (0.35 * 0.65 * n) ** 0.5


def test_no_helper_column_leaks(spark, edge):
    for out in (
        splits.percent_split(edge, 0.5, ["id"]),
        splits.percent_layered(edge, 0.5, "grp", ["id"]),
        splits.percent_layered_random(edge, 0.5, "grp", 1),
        splits.sort_split(edge, 0.5, "score"),
    ):
        assert out.columns == ["id", "grp", "score", "side"]


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_layered_random_ranks_few_rows(spark, monkeypatch, broadcast_rows):
    # One large stratum, one of copies, many small ones, and rows without a key.
    rows = [(i, "hot") for i in range(4000)] + [(-1, "same")] * 300 + [(i, f"g{i % 150}") for i in range(900)]
    rows += [(i, None) for i in range(40)] + [(None, "hot"), (None, "g1")]
    df = spark.createDataFrame(rows, "id long, grp string").repartition(7)
    ranked = []

    def counted(part, *args, **kwargs):
        ranked.append(part.count())
        return rank_within(part, *args, **kwargs)

    monkeypatch.setattr(splits, "rank_within", counted)
    monkeypatch.setattr(splits, "BROADCAST_ROWS", broadcast_rows)
    got = splits.percent_layered_random(df, 0.35, "grp", 10, key=F.col("id").cast("string")).collect()
    strata = collections.defaultdict(list)
    for i, group in rows:
        h = -1 if i is None else int(hashlib.md5(f"10_{i}".encode()).hexdigest()[:13], 16)
        strata[group].append((h, str(i), i))
    want = collections.Counter((i, g) for g, found in strata.items() for _, _, i in sorted(found, key=lambda x: x[:2])[: splits.quota(len(found), 0.35)])
    assert collections.Counter((r["id"], r["grp"]) for r in got if r["side"] == "a") == want
    assert collections.Counter((r["id"], r["grp"]) for r in got) == collections.Counter(rows)
    assert sum(ranked) < 600


@pytest.mark.parametrize("order", [0, 1])
@pytest.mark.parametrize("percent", [0, 0.003, 0.35, 0.6, 1])
def test_sort_split_over_more_rows_than_are_sampled(spark, order, percent):
    n = 30_000
    # Null in a tenth of the rows, one value in a third of them.
    score = F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") * 7919 % 1000)
    df = spark.range(0, n, 1, 6).withColumn("score", score)
    out = splits.sort_split(df, percent, "score", order=order, tie_break=["id"]).collect()
    rank = sorted(out, key=lambda r: ((r.score is not None, r.score or 0) if order else (r.score is None, -(r.score or 0)), r.id))
    assert out == rank
    assert [r.side for r in rank] == ["a"] * splits.quota(n, percent) + ["b"] * (n - splits.quota(n, percent))


def test_few_ranked_rows_add_few_partitions_to_a_sorted_split(spark, monkeypatch):
    # Rows come twice, and some have no layer or no key.
    number = F.col("id") % 5000
    df = spark.range(0, 10_000, 1, 4).select(F.when(number % 9 > 0, number).alias("n"), F.when(number % 7 > 0, number % 3).alias("layer"))
    sorted_parts, in_order = [], splits._in_order
    monkeypatch.setattr(splits, "_in_order", lambda labelled, order: sorted_parts.append(labelled.rdd.getNumPartitions()) or in_order(labelled, order))
    out = splits.percent_layered_random(df, 0.35, "layer", 10, in_order=True).collect()
    sizes = collections.Counter(r.layer for r in out)
    assert collections.Counter(r.layer for r in out if r.side == "a") == {k: splits.quota(n, 0.35) for k, n in sizes.items()}
    assert collections.Counter((r.n, r.layer) for r in out) == collections.Counter(map(tuple, df.collect()))
    assert sorted_parts == [5]


def test_exact_splits_do_not_store_the_sorted_table(spark):
    df = spark.range(0, 40_000, 1, 4).select("id", (F.col("id") % 5).alias("layer"))
    stored = spark.sparkContext._jsc.getPersistentRDDs
    folder = pathlib.Path(urllib.parse.urlparse(spark.sparkContext.getCheckpointDir() or shared_dir(spark)).path)

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    whole = size()
    rank_within(df, [F.col("id").asc()])
    whole, before, kept = size() - whole, size(), len(stored())
    splits.sort_split(df, 0.35, "id", tie_break=["id"])
    splits.percent_layered_random(df, 0.35, "layer", 10, key=F.col("id").cast("string"), in_order=True)
    assert size() - before < whole / 4
    assert len(stored()) <= kept
