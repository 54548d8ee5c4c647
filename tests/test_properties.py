"""Property checks of ranks and quotas on generated tables, against brute force."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cleave.operators import splits
from cleave.operators.ranking import rank_within

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=0,
    max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, percent=st.sampled_from([0, 0.1, 0.29, 0.35, 0.5, 1]), parts=st.integers(1, 9))
def test_layered_quotas_and_ranks(spark, rows, percent, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, grp string, v int").repartition(parts)
    out = splits.percent_layered(df, percent, "grp", order_by=["v", "id"])
    got = {r["id"]: r["side"] for r in out.collect()}
    assert sorted(got) == [d[0] for d in data]
    groups = collections.defaultdict(list)
    for i, g, v in data:
        groups[g].append((v is not None, v if v is not None else 0, i))
    for members in groups.values():
        members.sort()
        q = splits.quota(len(members), percent)
        winners = {i for _, _, i in members[len(members) - q:]}
        assert {i for _, _, i in members if got[i] == "a"} == winners

    ranked, n = rank_within(df, [F.col("v").asc_nulls_first(), F.col("id").asc()], ["grp"], rank_col="r", size_col="s")
    assert n == len(data)
    by_id = {r["id"]: (r["r"], r["s"]) for r in ranked.collect()}
    for members in groups.values():
        for rank, (_, _, i) in enumerate(members, start=1):
            assert by_id[i] == (rank, len(members))
