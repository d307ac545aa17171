"""Connected components of a bipartite node-hub graph (e.g. roles and IPs).

Two nodes are linked when they share a hub. Links first become edges from
each node to the smallest node of each of its hubs, so a hub of n nodes
gives n - 1 edges, never all pairs. Then two steps alternate until the
edges stop changing:

- large star: every node hands its larger neighbours to its smallest one
- small star: every node hands its smaller neighbours to its smallest one

Both keep the components, never add edges, and end with every node linked
to the smallest node of its component. Chains shorten by half or more per
round. There is no round cap, so the result is exact.

Every grouped minimum is a partial aggregation. It is written to the work
folder before it is joined, so both sides of the join are plain scans and
adaptive execution can split the key of a hot hub or a giant component. The
edges are written each round too, so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.sinks.tables import stage


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component, size``: component = smallest node id in it.

    ``nodes`` has a ``node`` column (every node, linked or not); ``links``
    has ``node, hub`` pairs. Node ids must be orderable (e.g. BIGINT).
    """
    links = stage(links.select("node", "hub").where("node IS NOT NULL AND hub IS NOT NULL").distinct(),
                  "components_links")
    # A hub with a single node links nothing.
    hubs = stage(links.groupBy("hub").agg(F.min("node").alias("_least"), F.count(F.lit(1)).alias("_nodes"))
                 .where("_nodes >= 2").drop("_nodes"), "components_hubs")
    edges = links.join(hubs, "hub").where("node > _least").select("node", F.col("_least").alias("to"))
    roots = component_roots(edges)
    labels = stage(nodes.select("node").distinct().join(roots, "node", "left")
                   .select("node", F.coalesce("root", "node").alias("component")), "components_labels")
    sizes = stage(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "components_sizes")
    return labels.join(sizes, "component").select("node", "component", "size")


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the smallest of its component.

    ``edges`` has ``node, to`` pairs in any direction; self-links and nulls
    are ignored.
    """
    edges = stage(edges.where("node <> to").select(F.greatest("node", "to").alias("node"),
                                                   F.least("node", "to").alias("to")).distinct(),
                  "components_edges")
    before = _fingerprint(edges)
    while before[0]:
        edges = _small_star(_large_star(edges))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("to").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to")),
                           F.bit_xor(F.xxhash64("to", "node"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = stage(both.groupBy("node").agg(F.min("to").alias("_least"))
                  .select("node", F.least("node", "_least").alias("_least")), "components_least")
    return stage(both.join(least, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("_least").alias("to")).distinct(), "components_edges")


def _small_star(edges: DataFrame) -> DataFrame:
    least = stage(edges.groupBy("node").agg(F.min("to").alias("_least")), "components_least")
    handed = (edges.join(least, "node").where("to > _least")
              .select(F.col("to").alias("node"), F.col("_least").alias("to")))
    return stage(handed.unionByName(least.withColumnRenamed("_least", "to")).distinct(), "components_edges")
