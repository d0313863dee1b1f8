"""Connected components over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators.columns import aggregate, select_columns
from shelfrank.operators.joins import join_lookup
from shelfrank.storage.scratch import stage, unstage


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, returned as edges to each component's smallest node.

    Input edges must satisfy ``high`` > ``low``. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    and each iteration roughly halves path lengths. A node's neighbours are only ever aggregated, so
    a high-degree node does not overload a single task.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        # Large-star: repoint each edge from its lower endpoint to that node's smallest neighbour.
        min_neighbours = select_columns(_min_neighbours(edges), "smallest", low="high")
        large_star_edges = stage(
            select_columns(
                join_lookup(edges, min_neighbours, ["low"]),
                "high",
                low="nvl(smallest, low)",
            )
        )
        unstage(edges)
        # Small-star: connect each node and all its lower neighbours to the smallest among them.
        edges_with_min = join_lookup(
            large_star_edges, _min_neighbours(large_star_edges), ["high"], "inner"
        )
        edges = stage(
            select_columns(
                edges_with_min, high="if(low = smallest, high, low)", low="smallest"
            ).distinct()
        )
        unstage(large_star_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], {"smallest": "min(low)"})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS upper), struct(low AS node, false AS upper)))"
    )
    return (
        aggregate(endpoints, ["node"], {"crowded": "bool_or(upper) AND count(*) > 1"})
        .filter("crowded")
        .isEmpty()
    )
