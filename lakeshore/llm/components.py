"""Connected components of a graph held as a table of edges, by alternating large-star and small-star."""

from __future__ import annotations

import math

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeshore.session import work_dir

#: Edges for which a round is stored in one more partition, once there is one for each core.
PARTITION_EDGES = 1_000_000


def _hubs(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``hub``, the smallest node among u and its neighbours."""
    hubs = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("hub"))
    return edges.join(hubs, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _hubs(both).filter("v > u").select(F.col("v").alias("u"), F.col("hub").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _hubs(down)
    pairs = linked.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("hub").alias("v")),
                                            F.struct(F.col("u"), F.col("hub").alias("v")))).alias("e")).select("e.*")
    return pairs.filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another; ``root`` is the smallest node it reaches.

    ``edges`` has long columns ``u`` and ``v``; loops and rows with a NULL are
    ignored, repeated edges are fine.  No node's neighbours are ever gathered:
    each step is a minimum per node joined back to the edges.  Every round is
    checkpointed to the shared folder, so a lost executor costs one round.  Its
    files go by the number of edges, not of shuffle partitions: rounds are many
    and most graphs small.
    """
    work_dir(edges.sparkSession)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    current = edges.select("u", "v").filter("u != v").distinct().checkpoint()
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        partitions = max(cores, math.ceil(state[0] / PARTITION_EDGES))
        current = _small_star(_large_star(current)).coalesce(partitions).checkpoint()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(current.select("v", "v")).distinct()
