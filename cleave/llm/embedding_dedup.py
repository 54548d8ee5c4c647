"""Near-duplicate embeddings by quantised products with exact error bounds.

Vectors of one label are compared in square tiles.  Each unit vector is rounded
to 8-bit integers, and the length of what rounding took away bounds the error
of every product with it.  Products that are surely above or below the
threshold are settled by the integers; only pairs in between are recomputed in
double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleave.llm.components import connected_components
from cleave.llm.frames import checkpointed
from cleave.llm.tiles import in_tile_pairs, linked_roots
from cleave.sources.parquet import read_table

#: Distinct vectors in a tile.
TILE = 2048


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of each rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the cosine of each row of ``a`` with each row of ``b`` reaches ``threshold``."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # Single precision holds sums of 8-bit products exactly up to 1,000 dimensions; beyond, use double.
    kind = np.float32 if a.shape[1] <= 1000 else np.float64
    near = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None] * sb
    bound = ea[:, None] + (1 + ea[:, None]) * eb + 1e-9
    links = near - bound >= threshold
    i, j = np.nonzero((near + bound >= threshold) & ~links)
    lengths = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    for at in range(0, len(i), 100_000):
        x, y = i[at : at + 100_000], j[at : at + 100_000]
        links[x, y] = np.einsum("ij,ij->i", a[x], b[y]) / (lengths[0][x] * lengths[1][y]) >= threshold
    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept``, true for one row of each component.  Rows with a
    null id or label, or a vector that is null, empty, zero or holds a null or
    non-finite component, link with nothing.  Vectors of different length link
    with nothing either.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding")
    ).withColumn("same", F.when(usable, F.xxhash64("label", "embedding")))
    copies = (
        rows.filter(F.col("same").isNotNull())
        .groupBy("label", "same")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("dims", F.size("embedding"))
    )
    distinct = checkpointed(copies)
    sizes = distinct.groupBy("label", "dims").agg(F.count("*").alias("members"))
    tiled = in_tile_pairs(distinct.join(sizes, ["label", "dims"]), F.col("members"), F.col("same"), tile)

    def compare(pairs: pd.DataFrame) -> pd.DataFrame:
        one_tile = pairs["tile_a"].iloc[0] == pairs["tile_b"].iloc[0]
        first = pairs["own_tile"] == pairs["tile_a"]
        a, b = pairs[first], pairs if one_tile else pairs[~first]
        found = []
        if len(a) and len(b):
            links = links_between(np.stack(a["embedding"]), np.stack(b["embedding"]), threshold)
            if one_tile:
                np.fill_diagonal(links, False)
            ids = np.concatenate([a["vec_id"], b["vec_id"]])
            roots = np.concatenate(linked_roots(links))
            least = pd.Series(ids[roots >= 0]).groupby(roots[roots >= 0]).min()
            counts = [links @ b["copies"].to_numpy(), links.T @ a["copies"].to_numpy()]
            for side, root, n in ((a, roots[: len(a)], counts[0]), (b, roots[len(a) :], counts[1]))[: 1 if one_tile else 2]:
                on = root >= 0
                found.append(
                    pd.DataFrame(
                        {"same": side["same"][on], "vec_id": side["vec_id"][on], "n": n[on], "root": least.loc[root[on]].to_numpy()}
                    )
                )
        return pd.concat(found) if found else pd.DataFrame({"same": [], "vec_id": [], "n": [], "root": []}, dtype="int64")

    linked = checkpointed(
        tiled.select("label", "dims", "tile_a", "tile_b", "own_tile", "same", "vec_id", "copies", "embedding")
        .groupBy("label", "dims", "tile_a", "tile_b")
        .applyInPandas(compare, "same long, vec_id long, n long, root long")
    )
    components = connected_components(linked.select("vec_id", "root"))
    per_vector = (
        distinct.select("same", "copies", F.col("vec_id").alias("node"))
        .join(linked.groupBy("same").agg(F.sum("n").alias("n")), "same", "left")
        .join(components, "node", "left")
        .select(
            "same",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", "same")
        .join(per_vector, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
