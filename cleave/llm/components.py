"""Connected components of a link table, without gathering a component anywhere.

Links are rewritten round by round until every node points straight at the
smallest node of its component.  Each round aggregates links by node, combined
within tasks first, and joins them to the result.  Hubs, the few nodes that hold
a large share of all links, are joined by broadcast, so that their links stay
spread over the tasks.  Rounds write to two folders in turn, and what is half done
to a third, so that plans stay small: only the last two rounds stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleave.llm.frames import fresh_path, stored


#: A hub holds at least this many links, and one in this many of all links.
HUB_LINKS, HUB_SHARE = 10_000, 1_000


def _with_least(rows: DataFrame, n_links: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``least``, the smallest neighbour of each row's node; and that of each node."""
    smallest = rows.groupBy("node").agg(F.min("low").alias("least"), F.count("*").alias("n"))
    # Two rows for a link at most, so at most 2 * HUB_SHARE nodes are hubs.
    is_hub = F.col("n") > max(HUB_LINKS, n_links // HUB_SHARE)
    hubs = F.broadcast(smallest.filter(is_hub).select("node", F.col("least").alias("hub_least")))
    marked = rows.join(hubs, "node", "left")
    of_hubs = marked.filter("hub_least IS NOT NULL").select("node", "low", F.col("hub_least").alias("least"))
    others = marked.filter("hub_least IS NULL").select("node", "low").join(smallest.filter(~is_hub).drop("n"), "node")
    return of_hubs.unionByName(others), smallest


def _to_smallest(links: DataFrame, n_links: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    placed, _ = _with_least(both, n_links)
    return placed.filter("low > node").select(F.col("low").alias("node"), F.least("least", "node").alias("low"))


def _to_smaller(links: DataFrame, n_links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    placed, smallest = _with_least(links, n_links)
    moved = placed.filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("node", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with a link.

    ``links`` has two columns of the same orderable type; direction, repeats,
    links to itself and nulls don't matter.
    """
    a, b = links.columns
    rows = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    path = fresh_path(links.sparkSession, "links")
    rows, before, turn = stored(rows.distinct(), f"{path}/0"), None, 0
    while True:
        found = rows.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            break
        before, turn = found, 1 - turn
        # Each half names its input many times over, so a plan of both would be many times as large for the driver.
        half = stored(_to_smallest(rows, found[0]).distinct(), f"{path}/half")
        rows = stored(_to_smaller(half, found[0]).distinct(), f"{path}/{turn}")
    nodes = rows.select("node", F.col("low").alias("component"))
    return nodes.unionByName(rows.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
