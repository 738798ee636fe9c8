"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014).  Only pairs of ids move; every intermediate table is written to the
session's checkpoint folder, so a lost executor costs one step, and joins can
split the neighbours of a very large node over several tasks.  The joins are
merge joins: no step builds a table on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import stored


def _with_smallest(pairs: DataFrame, own: bool) -> DataFrame:
    """Adds m, the smallest neighbour of u (or u itself if ``own``), to pairs (u, v)."""
    smallest = F.least(F.min("v"), F.col("u")) if own else F.min("v")
    return pairs.join(stored(pairs.groupBy("u").agg(smallest.alias("m")), "components").hint("merge"), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _with_smallest(both, own=True).where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    linked = _with_smallest(edges, own=False)
    return linked.select(
        F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
    ).select("e.u", "e.v")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (src, dst).

    ``component`` is the smallest id reachable.  Edges have no direction;
    loops, repeated edges and edges with a null end are ignored.
    """
    current = stored(_tidy(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(
        edges["src"].isNotNull() & edges["dst"].isNotNull()
    )), "components")
    before = None
    while True:
        # Every node hangs on its component's smallest node once nothing changes.
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_tidy(_small_star(_tidy(_large_star(current)))), "components")
    members = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)
