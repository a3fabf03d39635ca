"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    min_by,
    xxhash64,
)

from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Measured, store
from reelrank.sources.scratch import release


def contract_components(edges: Measured) -> Measured:
    """Map each ``node`` to the ``root`` of its component, given materialized edges between ``a`` and ``b``.

    Every node merges into a leader chosen from itself and its neighbours, and the graph of leaders is
    contracted recursively. Leaders are chosen by hash, so even a long chain of consecutive ids shrinks by
    a constant factor each round.
    """
    endpoints = edges.frame.select(
        explode(array("a", "b")).alias("node"), array("a", "b").alias("ends")
    )
    neighbours = endpoints.select("node", explode("ends").alias("near"))
    roots = leaders = store(
        neighbours.groupBy("node").agg(component_leader("near").alias("root"))
    )
    contracted = edges.frame
    for endpoint in ("a", "b"):
        contracted = lookup_join(
            contracted,
            leaders.renamed(node=endpoint, root=f"{endpoint}_root"),
            endpoint,
        )
    contracted = contracted.select(
        least("a_root", "b_root").alias("a"), greatest("a_root", "b_root").alias("b")
    )
    remaining_edges = store(contracted.filter("a != b").distinct())
    if remaining_edges.rows:
        leader_roots = contract_components(remaining_edges)
        joined = lookup_join(
            leaders.frame,
            leader_roots.renamed(root="later_root").renamed(node="root"),
            "root",
            "left",
        )
        roots = store(
            joined.select("node", coalesce("later_root", "root").alias("root"))
        )
        release(leaders.frame, leader_roots.frame)
    release(remaining_edges.frame)
    return roots


def component_leader(node_column: str) -> Column:
    """Return an aggregate expression that picks the node with the lowest hash as the group's leader."""
    return min_by(node_column, xxhash64(node_column))
