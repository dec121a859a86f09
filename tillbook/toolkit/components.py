"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.reshape import explode_rows
from tillbook.toolkit.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the edge list ``(a, b)``, with its ``component`` label.

    Each iteration contracts nodes into their representatives, which shrinks any graph by a constant
    factor on average. A chain of n nodes therefore takes about log n iterations of decreasing
    size. Nodes that have only self-loops are omitted.
    """
    edges = _simplify_edges(edges)
    contractions = []
    while not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        relabelled = lookup_join(edges, representatives.toDF("a", "leader_a"), "a")
        relabelled = lookup_join(
            relabelled, representatives.toDF("b", "leader_b"), "b", keys_from=edges
        )
        edges = _simplify_edges(
            relabelled.select("leader_a", "leader_b").toDF("a", "b")
        )

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for representatives in reversed(contractions):
        labels = lookup_join(
            representatives, labels.toDF("leader", "component"), "leader"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then materialize to keep the query plan from growing."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("holder")
        )

    min_key = least(build_sort_key("a"), build_sort_key("b"))
    candidates = edges.select(
        explode_rows(("node", "ticket"), [(col("a"), min_key), (col("b"), min_key)])
    )
    return candidates.groupBy("node").agg(F.min("ticket")["holder"].alias("leader"))
