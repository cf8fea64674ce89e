"""Connected components of a graph stored as an edge table.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") link every node to the smallest id it can
reach. A node's neighbours are only ever aggregated to their minimum and joined
back, so a node with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.stored import stored


def _linked_to_minimum(arcs: DataFrame) -> DataFrame:
    """Pair every neighbour ``v`` of ``u`` with the least of ``u`` and its neighbours."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(least, "u")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one ``v`` and no ``v`` is itself a ``u``."""
    roles = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), "v"))
    return roles.groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most")).where("least <> most").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with ``edges(a, b)``.

    Returns ``(node, component)``, one row for each node with an edge to another
    node; ``component`` is the smallest node reachable. Ids may have any type
    that orders. Edges with a null end and loops count as no edge; repeated
    edges count once. An empty edge table gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .distinct(), "components")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_linked_to_minimum(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _linked_to_minimum(stored(large, "components"))
        edges = stored(small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                      F.struct("u", F.col("m").alias("v")))).alias("e"))
                       .select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct(), "components")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
