"""Similar documents, similar vectors and components against all pairs."""

from __future__ import annotations

import collections
import random
import re

import made_up
import numpy as np
import pytest

from cleave.llm import components, embedding_dedup, jaccard_join, tiles
from cleave.llm.components import connected_components
from cleave.llm.frames import stored


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def runs(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("hub", [10_000, 5])
def test_components(spark, monkeypatch, hub):
    monkeypatch.setattr(components, "HUB_LINKS", hub)
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 420)]
    links += [(500, i) for i in range(501, 540)] + [(600, i) for i in range(560, 600)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: c for n, c in expected.items() if n in got}
    assert all(n == c for n, c in expected.items() if n not in got)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_component_plans_stay_small(spark, monkeypatch):
    joins = []

    def counted(df, path):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stored(df, path)

    monkeypatch.setattr(components, "stored", counted)
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")).count()
    assert max(joins) <= 5, joins


@pytest.mark.parametrize("words, percent, tile", [(4, 85, 2048), (5, 80, 2048), (3, 60, 4)])
def test_similar_documents(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    docs = made_up.documents(spark, seed=words, n=160)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs, words, percent).collect()}
    sets = {r[0]: runs(r[1], words) for r in made_up.rows(seed=words, n=160)}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component = smallest_reachable(sets, links)
    assert got == {d: (len(s), component[d]) for d, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_sets_rarely_become_candidates(percent):
    rng = np.random.default_rng(4)
    sets = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in rng.integers(8, 250, 2500)]
    owners = {}
    for i, runs in enumerate(sets):
        for key in jaccard_join.block_fingerprints(runs, percent).tolist():
            owners.setdefault(key, i)
    links = [(i, owners[k]) for i, runs in enumerate(sets) for k in jaccard_join.block_fingerprints(runs, percent).tolist()]
    families = collections.Counter(smallest_reachable(range(len(sets)), links).values())
    assert max(families.values()) < len(sets) / 20


def test_sketches_tell_long_sets_apart():
    rng = np.random.default_rng(6)
    sets = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in (900, 1100, 2040, 2050, 4000, 4200, 5000, 5100)]
    # Similar to the third and the fifth set, with sketches of another width and of the same.
    sets += [np.concatenate([sets[i], rng.integers(0, 1 << 63, 90, dtype=np.uint64)]) for i in (2, 4)]
    everyone = np.ones(len(sets), bool)
    sizes, sketches = np.array([len(x) for x in sets]), [jaccard_join.parity_sketch(x) for x in sets]
    roots = jaccard_join.similar_roots(sizes, sketches, everyone, everyone, 80).tolist()
    assert roots[2] == roots[8] and roots[4] == roots[9] and len(set(roots)) == 8


def test_one_document_of_each_group_stays(spark):
    docs = made_up.documents(spark)
    kept = jaccard_join.one_of_each(docs)
    assert kept.schema == docs.schema
    groups = {r["component_id"] for r in jaccard_join.near_duplicates(docs, 5, 80).collect()}
    assert {r["doc_id"] for r in kept.collect()} == groups


def test_odd_and_empty_documents(spark):
    rows = jaccard_join.near_duplicates(made_up.odd_ids(spark)).collect()
    assert len(rows) == 4 and {r["component_id"] for r in rows if r["doc_id"] is None} == {None}
    assert jaccard_join.near_duplicates(made_up.empty(spark)).count() == 0


@pytest.mark.parametrize("tile", [2048, 16])
def test_similar_vectors(spark, tile):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:25] + rng.normal(scale=0.1, size=(25, 16)), base[:6], 3 * base[:6], base[:20] + rng.normal(scale=0.3, size=(20, 16))])
    vectors = vectors.astype(np.float32)
    labels = [int(i % 3) for i in range(40)]
    labels += labels[:25] + labels[:6] + labels[:6] + labels[:20]
    rows = [(i * 3, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None), (905, [None, 1.0], 1), (906, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.near_duplicate_vectors(df, tile=tile).collect()}
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    component = smallest_reachable([r[0] for r in rows], [(3 * a, 3 * b) for a, b in zip(*np.nonzero(near))])
    for i, (vec_id, *_) in enumerate(rows):
        assert got[vec_id] == (near[i].sum(), component[vec_id], component[vec_id] == vec_id)
    assert all(got[r[0]] == (0, r[0], True) for r in odd)
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_rounding_bounds_hold():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(300, 24)), rng.normal(size=(200, 24))
    b[:100] = a[:100] + rng.normal(scale=0.35, size=(100, 24))
    exact = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    assert (embedding_dedup.links_between(a, b, 0.93) == (exact >= 0.93)).all()


def test_link_matrix_components():
    links = np.zeros((4, 5), bool)
    links[0, 1] = links[2, 1] = links[2, 4] = links[3, 0] = True
    rows, columns = tiles.linked_roots(links)
    assert rows.tolist() == [0, -1, 0, 3] and columns.tolist() == [3, 0, -1, -1, 0]
