"""Compare all members of a group in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tile_pairs(members: DataFrame, size: Column, key: Column, tile: int) -> DataFrame:
    """Deal the members of each group into tiles, and every member to each pair of tiles that has its own.

    ``size`` is the group's number of members and ``key`` what a member is dealt
    by.  Adds ``tile_a`` <= ``tile_b`` and ``own_tile``; each two members meet in
    exactly one pair of tiles.
    """
    tiles = F.ceil(size / tile).cast("int")
    return (
        members.withColumn("own_tile", F.pmod(F.xxhash64(key, F.lit(17)), tiles).cast("int"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("tile_a", F.least("own_tile", "other_tile"))
        .withColumn("tile_b", F.greatest("own_tile", "other_tile"))
        .drop("other_tile")
    )


def linked_roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the rows and columns of a link matrix, -1 where there is no link."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for start in np.flatnonzero(links.any(1)):
        if rows[start] >= 0:
            continue
        frontier = np.array([start])
        while len(frontier):
            rows[frontier] = start
            reached = np.flatnonzero(links[frontier].any(0) & (columns < 0))
            columns[reached] = start
            frontier = np.flatnonzero(links[:, reached].any(1) & (rows < 0))
    return rows, columns
