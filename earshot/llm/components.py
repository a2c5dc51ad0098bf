"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from earshot.operators.hot_keys import join_evenly
from earshot.scratch import materialize, materialize_with_aggregates


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration hooks every node to its smallest neighbour, shortcuts parent pointers to grandparents, and moves
    the other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, edges are
    deduplicated, and a chain converges in a logarithmic number of iterations. Edges of high-degree nodes are spread
    across all tasks to avoid skew. Edges with a null endpoint are ignored.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("lower"),
    )
    edges = materialize(oriented.filter("node != lower").distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("lower").alias("root")))
        edges_with_parent = join_evenly(edges.select("node", "lower"), parents, "node")
        updated_edges = (
            join_evenly(
                edges_with_parent,
                parents.toDF("lower", "above"),
                "lower",
                "left",
                sketched=edges,
            )
            .selectExpr(
                "node",
                "root",
                "lower = root as is_hook",
                "coalesce(above, lower) as other",
            )
            .filter("is_hook or root != other")
            .selectExpr(
                "if(is_hook, node, greatest(root, other)) as node",
                "least(root, other) as lower",
                "root != other as has_moved",
            )
            .groupBy("node", "lower")
            .agg(bool_or("has_moved").alias("has_moved"))
        )
        edges, n_changed = materialize_with_aggregates(
            updated_edges, "count_if(has_moved)"
        )
        if not n_changed:
            return parents
