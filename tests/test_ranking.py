"""Exact positions and ranks against brute force, with a hot group and many partitions."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cleave.operators import splits
from cleave.operators.ranking import rank_within, row_index, seeded_shuffle
from cleave.sources.parquet import parquet_scan
from helpers import tables


def test_rank_within_hot_group_matches_brute_force(spark):
    # One group holds a third of the rows; ranks must still be exact and gap-free.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"g{i % 13}"), (i * 7919) % 1000) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, grp string, v int").repartition(11)
    out, n = rank_within(df, [F.col("v").desc(), F.col("id").asc()], ["grp"], rank_col="r", size_col="s")
    assert n == len(rows)
    got = {r["id"]: (r["r"], r["s"]) for r in out.collect()}
    groups = collections.defaultdict(list)
    for i, g, v in rows:
        groups[g].append((-v, i))
    for g, members in groups.items():
        members.sort()
        for rank, (_, i) in enumerate(members, start=1):
            assert got[i] == (rank, len(members))


def test_row_index_is_gap_free_with_ties(spark):
    df = spark.createDataFrame([(i % 5,) for i in range(1000)], "k int").repartition(6)
    idx = sorted(r["row_index"] for r in row_index(df, [F.col("k").asc()]).collect())
    assert idx == list(range(1000))


def test_ranking_caches_no_rows(spark, monkeypatch):
    # Rows come twice, and some have no group or no value.
    rows = [(None if i % 5 == 0 else f"g{i % 3}", None if i % 7 == 0 else i % 40) for i in range(500)] * 2
    df = spark.createDataFrame(rows, "grp string, v int").repartition(6)
    cached = []
    monkeypatch.setattr(type(df), "persist", lambda self, *args: cached.append(self) or self)
    out, n = rank_within(df, [F.col("v").asc_nulls_first()], ["grp"], rank_col="r", size_col="s")
    got = [tuple(r) for r in out.collect()]
    assert not cached and n == len(rows)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
    sizes, ranks = collections.Counter(g for g, _ in rows), collections.Counter()
    for (g, v), row in zip(want, got, strict=True):
        ranks[g] += 1
        assert row == (g, v, ranks[g], sizes[g])


def test_seeded_shuffle_is_repeatable_and_partition_free(spark):
    df = spark.range(500).withColumn("t", F.col("id").cast("string"))
    a = {r["id"]: r["position"] for r in seeded_shuffle(df, 10).collect()}
    b = {r["id"]: r["position"] for r in seeded_shuffle(df.repartition(7), 10).collect()}
    c = {r["id"]: r["position"] for r in seeded_shuffle(df, 11).collect()}
    assert a == b and a != c and sorted(a.values()) == list(range(500))


def test_input_order_split_follows_file_order(spark, scratch):
    # Several files: input order is file path, then row within the file.
    src = spark.read.parquet(f"{tables('sf0.001')}/lineitem.parquet")
    src.repartition(5).write.parquet(f"{scratch}/li")
    df = parquet_scan(spark, f"{scratch}/li", with_position=True)
    out = splits.percent_split(df, 0.35, splits.INPUT_ORDER)
    files = sorted(spark.read.parquet(f"{scratch}/li").inputFiles())
    ordered = [r for f in files for r in pq.read_table(f.replace("file:", "")).to_pylist()]
    k = splits.quota(len(ordered), 0.35)
    want = collections.Counter(tuple(r.values()) for r in ordered[:k])
    got = collections.Counter(tuple(r)[:-1] for r in out.where("side = 'a'").collect())
    assert got == want
    assert out.count() == len(ordered)


def test_percent_layered_input_order_matches_brute_force(spark):
    path = f"{tables('odd')}/loan_applications.parquet"
    df = parquet_scan(spark, path, with_position=True)
    out = splits.percent_layered(df, 0.35, "Target", splits.INPUT_ORDER)
    rows = pq.read_table(path).to_pylist()
    strata = collections.defaultdict(list)
    for pos, r in enumerate(rows):
        strata[r["Target"]].append(pos)
    a_positions = set()
    for members in strata.values():
        q = splits.quota(len(members), 0.35)
        a_positions.update(members[len(members) - q:])
    want = collections.Counter(tuple(rows[p].values()) for p in a_positions)
    got = collections.Counter(tuple(r)[:-1] for r in out.where("side = 'a'").collect())
    assert got == want


def test_a_third_of_identical_copies_spreads_over_tasks(spark):
    # A third of the rows are one repeated row; the range sort must still split them.
    copies = [(7, "same", 1)] * 3000
    others = [(i, f"v{i}", i % 5) for i in range(6000)]
    df = spark.createDataFrame(copies + others, "id int, t string, v int").repartition(8)
    out, n = rank_within(df, [F.col("v").asc(), F.col("t").asc()], rank_col="r", base=0)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert n == 9000 and sum(sizes) == 9000
    assert max(sizes) < 2400
    assert sorted(r["r"] for r in out.collect()) == list(range(9000))


def test_first_rows_in_input_order_read_only_their_files(spark, scratch):
    from cleave.operators.ranking import first_in_input_order, with_input_columns

    spark.range(1000).repartition(10).write.parquet(f"{scratch}/t")
    df = with_input_columns(spark.read.parquet(f"{scratch}/t"))
    first = first_in_input_order(df, 5)
    assert sorted(r["position"] for r in first.collect()) == [0, 1, 2, 3, 4]
    assert first.rdd.getNumPartitions() < df.rdd.getNumPartitions()
    files = sorted(spark.read.parquet(f"{scratch}/t").inputFiles())
    want = pq.read_table(files[0].replace("file:", "")).column("id").to_pylist()[:5]
    assert sorted(r["id"] for r in first.collect()) == sorted(want)
