"""Triangle counting and triangle-based clustering measures.

Edge direction, weights, duplicate edges and self-loops are ignored. Every edge is oriented towards
its higher-degree endpoint. This bounds the out-degree at ``sqrt(2 * edges)``, even for hubs,
so out-neighbours fit in an array, and the triangles on an edge are the intersection of its two
endpoints' arrays (Schank and Wagner, 2005). Neighbour pairs are never enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.functions.measures import UNDEFINED_CLUSTERING, clustering, pair_count
from knotwork.operators.degrees import weighted_degrees
from knotwork.operators.prepare import (
    CANONICAL_PAIR_EXPRS,
    SimpleGraph,
    clean_edges,
    checkpoint_pairs,
    undirected_edges,
)
from knotwork.plans.ranking import with_prefix_sum
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join, join_endpoint_attributes
from knotwork.plans.snapshots import Snapshot, snapshot


def higher_neighbors(graph: SimpleGraph) -> Snapshot:
    """Return ``id, higher``: the sorted neighbours that follow each vertex in ``(degree, id)`` order.

    The snapshot's ``rows`` counts array elements, so the broadcast threshold applies to them too.
    """
    endpoints_expr = "struct(src_degree AS degree, src AS id), struct(dst_degree AS degree, dst AS id)"
    with shuffle_partitions_for(graph.spark, graph.edges.rows):
        oriented_edges = join_endpoint_attributes(
            graph.edges.df, graph.vertices, "degree"
        ).selectExpr(
            f"least({endpoints_expr}).id AS id", f"greatest({endpoints_expr}) AS high"
        )
        neighbor_lists = oriented_edges.groupBy("id").agg(
            expr("sort_array(collect_list(high)).id AS higher")
        )
        return Snapshot(snapshot(neighbor_lists).df, graph.edges.rows)


def triangle_fans(
    neighbor_lists: Snapshot, edge_filter: str = "true", carried: Sequence[str] = ()
) -> DataFrame:
    """Return each triangle once, as ``low, mid, highs``: an edge and the vertices that close a triangle with it.

    ``edge_filter`` is a SQL predicate on ``low`` and ``mid`` that selects the edges to process. Any ``carried``
    columns of ``neighbor_lists`` are passed through as ``low_<column>`` and ``mid_<column>``. In that case the
    output also includes ``position`` (the index of ``mid`` in the list of ``low``), ``beyond_mid`` (the remainder
    of that list) and ``higher`` (the list of ``mid``).
    """
    low_cols, mid_cols = (
        [f"{name} AS {endpoint}_{name}" for name in carried]
        for endpoint in ("low", "mid")
    )
    edges = neighbor_lists.df.selectExpr(
        "id AS low", "higher", "posexplode(higher) AS (position, mid)", *carried
    )
    candidates = edges.where(
        f"position + 1 < size(higher) AND {edge_filter}"
    ).selectExpr(
        "low",
        "mid",
        "slice(higher, position + 2, size(higher) - position - 1) AS beyond_mid",
        "position",
        *low_cols,
    )
    joined = lookup_join(
        candidates, neighbor_lists.select("id AS mid", "higher", *mid_cols), "mid"
    )
    fans = joined.selectExpr("*", "array_intersect(beyond_mid, higher) AS highs")
    return fans if carried else fans.select("low", "mid", "highs")


def count_triangles_per_corner(fans: DataFrame) -> DataFrame:
    """Return ``low, mid, id, triangles``: the number of triangles in each fan that contain vertex ``id``."""
    corners = fans.selectExpr(
        "low",
        "mid",
        "size(highs) AS n",
        "posexplode(concat(array(low, mid), highs)) AS (position, id)",
    )
    return corners.selectExpr(
        "low", "mid", "id", "bigint(if(position < 2, n, 1)) AS triangles"
    )


def vertex_triangles(graph: SimpleGraph) -> DataFrame:
    """Return ``id, degree, wedges, triangles`` for every vertex."""
    corner_counts = count_triangles_per_corner(
        triangle_fans(higher_neighbors(graph))
    ).selectExpr("id", "0L AS degree", "triangles")
    return (
        corner_counts.unionByName(
            graph.vertices.df.selectExpr("id", "degree", "0L AS triangles")
        )
        .groupBy("id")
        .agg(expr("sum(degree) AS degree"), expr("sum(triangles) AS triangles"))
        .selectExpr("id", "degree", f"{pair_count('degree')} AS wedges", "triangles")
    )


def edge_triangles(graph: SimpleGraph) -> DataFrame:
    """Return ``src < dst, triangles, src_degree, dst_degree`` for every edge."""
    triangles = triangle_fans(higher_neighbors(graph)).selectExpr(
        "low", "mid", "explode(highs) AS high"
    )
    triangle_edges = triangles.selectExpr(
        "stack(3, low, mid, low, high, mid, high) AS (src, dst)"
    )
    edges = join_endpoint_attributes(
        graph.edges.df, graph.vertices, "degree"
    ).selectExpr("*", "0L AS triangles")
    return (
        edges.unionByName(
            triangle_edges.selectExpr(*CANONICAL_PAIR_EXPRS, "1L AS triangles"),
            allowMissingColumns=True,
        )
        .groupBy("src", "dst")
        .agg(
            expr("sum(triangles) AS triangles"),
            expr("max(src_degree) AS src_degree"),
            expr("max(dst_degree) AS dst_degree"),
        )
    )


def local_structure(graph: SimpleGraph) -> DataFrame:
    """Return :func:`vertex_triangles` plus ``neighbor_degree``, the mean neighbour degree (null if isolated)."""
    arcs = lookup_join(
        graph.arcs().df, graph.vertices.select("id AS neighbor", "degree"), "neighbor"
    )
    mean_degrees = arcs.groupBy("id").agg(expr("avg(degree) AS neighbor_degree"))
    return vertex_triangles(graph).join(mean_degrees, "id", "left")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``id, triangles`` for every vertex, including those with no triangles."""
    return vertex_triangles(SimpleGraph.of(edges)).select("id", "triangles")


def clustering_coefficient(
    edges: DataFrame, undefined: float | None = UNDEFINED_CLUSTERING
) -> DataFrame:
    """Return ``id, wedges, triangles, clustering``, with wedges counted over edge rows.

    Duplicate edges and self-loops add wedges but no triangles, so they lower the score. A vertex without
    wedges scores ``undefined``. See :func:`simple_clustering_coefficient` for the standard definition.
    """
    pair_counts = checkpoint_pairs(undirected_edges(clean_edges(edges).drop("weight")))
    wedges = weighted_degrees(pair_counts.df).selectExpr(
        "id", f"{pair_count('node_weight')} AS wedges"
    )
    counts = wedges.join(
        vertex_triangles(SimpleGraph.of_pairs(pair_counts)).select("id", "triangles"),
        "id",
    )
    return counts.selectExpr(
        "*", f"{clustering('triangles', 'wedges', undefined)} AS clustering"
    )


def simple_clustering_coefficient(
    edges: DataFrame, undefined: float | None = UNDEFINED_CLUSTERING
) -> DataFrame:
    """Return ``id, degree, wedges, clustering``: the fraction of neighbour pairs that are adjacent."""
    clustering_expr = f"{clustering('triangles', 'wedges', undefined)} AS clustering"
    return vertex_triangles(SimpleGraph.of(edges)).selectExpr(
        "id", "degree", "wedges", clustering_expr
    )


def edge_embeddedness(edges: DataFrame) -> DataFrame:
    """Return ``src < dst, triangles, overlap``. An edge without triangles is a local bridge.

    ``overlap`` is the Jaccard similarity of the endpoints' neighbour sets, excluding the endpoints themselves.
    """
    overlap_expr = (
        "try_divide(triangles, src_degree + dst_degree - 2 - triangles) AS overlap"
    )
    return edge_triangles(SimpleGraph.of(edges)).selectExpr(
        "src", "dst", "triangles", overlap_expr
    )


def clustering_by_degree(edges: DataFrame) -> DataFrame:
    """Return ``degree, n_vertices, share_at_least, mean_clustering, mean_neighbor_degree``."""
    graph = SimpleGraph.of(edges)
    degree_stats = (
        local_structure(graph)
        .groupBy("degree")
        .agg(
            expr("count(*) AS n_vertices"),
            expr("avg(try_divide(triangles, wedges)) AS mean_clustering"),
            expr("avg(neighbor_degree) AS mean_neighbor_degree"),
        )
    )
    n_vertices = graph.vertices.rows
    return with_prefix_sum(
        snapshot(degree_stats).df, "n_vertices", "degree DIV 65536", "degree"
    ).selectExpr(
        "degree",
        "n_vertices",
        f"try_divide({n_vertices} - total_before, {n_vertices}) AS share_at_least",
        "mean_clustering",
        "mean_neighbor_degree",
    )
