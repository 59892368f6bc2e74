"""Common neighbours of given pairs of vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators.prepare import CANONICAL_PAIR_EXPRS, SimpleGraph
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import (
    salted_grid_join,
    lookup_join,
    join_endpoint_attributes,
    prefilter_by_keys,
)
from knotwork.plans.snapshots import Snapshot, snapshot


def common_neighbors(pairs: Snapshot, arcs: Snapshot) -> DataFrame:
    """Return ``src, dst, neighbor`` for each vertex that is adjacent to both endpoints of a pair.

    Only the neighbours of the lower-degree endpoint are enumerated and checked against the other
    endpoint, so the cost of a pair is bounded by its smaller degree even if it includes a hub.

    Args:
        pairs: distinct ``src, dst`` with ``src_degree, dst_degree``.
        arcs: distinct ``id, neighbor``, covering at least the endpoints of ``pairs``.
    """
    pivots = pairs.select("src", "dst", "if(src_degree <= dst_degree, src, dst) AS id")
    wedges = salted_grid_join(
        pivots, prefilter_by_keys(arcs, pivots.distinct("id")), "id"
    )
    candidates = snapshot(
        wedges.selectExpr("src", "dst", "if(id = src, dst, src) AS id", "neighbor")
    )
    closing_arcs = prefilter_by_keys(arcs, candidates.distinct("id", "neighbor"))
    return lookup_join(
        candidates.df, closing_arcs, ["neighbor", "id"], "left_semi"
    ).select("src", "dst", "neighbor")


def score_pairs(graph: SimpleGraph, pairs: DataFrame) -> DataFrame:
    """Score the rows of ``pairs`` with ``src != dst``, canonicalized to ``src < dst``.

    Adds ``src_degree, dst_degree, adjacent, common_neighbors, jaccard, adamic_adar`` and
    ``resource_allocation``. Scores are computed once per distinct pair and joined back to the rows.
    """
    passthrough_cols = [
        f"`{name}`" for name in pairs.columns if name not in ("src", "dst")
    ]
    valid_pairs = pairs.where("src != dst").selectExpr(
        *CANONICAL_PAIR_EXPRS, *passthrough_cols
    )
    distinct_pairs = snapshot(valid_pairs.select("src", "dst").distinct())
    with shuffle_partitions_for(
        graph.spark, 2 * graph.edges.rows + distinct_pairs.rows
    ):
        pair_degrees = snapshot(
            join_endpoint_attributes(
                distinct_pairs.df, graph.vertices, "degree", how="left"
            ).fillna(0)
        )
        shared_neighbors = snapshot(common_neighbors(pair_degrees, graph.arcs())).df
        neighbor_degrees = lookup_join(
            shared_neighbors,
            graph.vertices.select("id AS neighbor", "degree"),
            "neighbor",
        )
        adjacent_pairs = lookup_join(
            graph.edges.df, distinct_pairs, ["src", "dst"], "left_semi"
        ).selectExpr("*", "true AS is_edge")
        scores = (
            pair_degrees.df.unionByName(neighbor_degrees, allowMissingColumns=True)
            .unionByName(adjacent_pairs, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(
                expr("max(src_degree) AS src_degree"),
                expr("max(dst_degree) AS dst_degree"),
                expr("count(is_edge) > 0 AS adjacent"),
                expr("count(neighbor) AS common_neighbors"),
                expr(
                    "count(neighbor) / greatest(max(src_degree + dst_degree) - count(neighbor), 1) AS jaccard"
                ),
                expr("coalesce(sum(1 / ln(degree)), 0) AS adamic_adar"),
                expr("coalesce(sum(1 / degree), 0) AS resource_allocation"),
            )
        )
        return lookup_join(valid_pairs, snapshot(scores), ["src", "dst"])


def pair_neighbor_overlap(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute common-neighbour similarity scores for each ``pair_id, src, dst``.

    Returns ``pair_id, common_neighbors, jaccard, adamic_adar`` for pairs with ``src != dst``.
    An id that is not in the graph is treated as having no neighbours.
    """
    scores = score_pairs(SimpleGraph.of(edges), pairs.select("pair_id", "src", "dst"))
    return scores.select("pair_id", "common_neighbors", "jaccard", "adamic_adar")


def count_incident_triangles(
    edges: DataFrame, arcs: Snapshot, degrees: Snapshot
) -> DataFrame:
    """Count, for each vertex ``id``, its ``triangles`` that contain at least one of ``edges``.

    These are the triangles created by adding those edges, or destroyed by removing them.

    Args:
        edges: distinct ``src < dst``.
        arcs: distinct ``id, neighbor``, covering at least the endpoints of ``edges``.
        degrees: ``id, degree`` for those endpoints. Only used to choose which endpoint to search from.
    """
    pairs = snapshot(join_endpoint_attributes(edges, degrees, "degree"))
    sorted_vertex_exprs = (
        "least(src, neighbor) AS a",
        "greatest(src, least(dst, neighbor)) AS b",
        "greatest(dst, neighbor) AS c",
    )
    triangles = (
        common_neighbors(pairs, arcs).selectExpr(*sorted_vertex_exprs).distinct()
    )
    return (
        triangles.selectExpr("explode(array(a, b, c)) AS id")
        .groupBy("id")
        .agg(expr("count(*) AS triangles"))
    )


def compute_triangle_deltas(arcs: Snapshot, degrees: Snapshot) -> DataFrame:
    """Return ``id, delta``, the net change in each vertex's triangle count.

    Added and removed triangles are found in a single search.

    Args:
        arcs: distinct ``id, neighbor``, covering at least the endpoints of the changed edges, with flags for
            whether each arc exists ``before`` and ``after`` the change.
        degrees: see :func:`count_incident_triangles`.
    """
    changed_edges = arcs.df.where("before != after AND id < neighbor")
    pairs = join_endpoint_attributes(
        changed_edges.selectExpr("id AS src", "neighbor AS dst", "after AS added"),
        degrees,
        "degree",
    )
    src_is_pivot = "src_degree <= dst_degree"
    in_same_version = "if(added, after, before)"
    pivots = snapshot(
        pairs.selectExpr(
            f"if({src_is_pivot}, src, dst) AS id",
            f"if({src_is_pivot}, dst, src) AS other",
            "added",
        )
    )
    wedges = salted_grid_join(
        pivots, prefilter_by_keys(arcs, pivots.distinct("id")), "id"
    ).where(in_same_version)
    candidates = snapshot(
        wedges.selectExpr("other AS id", "id AS other", "neighbor", "added")
    )
    closing_arcs = prefilter_by_keys(arcs, candidates.distinct("id", "neighbor"))
    closed_wedges = lookup_join(candidates.df, closing_arcs, ["neighbor", "id"]).where(
        in_same_version
    )
    triangles = closed_wedges.selectExpr(
        "sort_array(array(id, other, neighbor)) AS corners", "added"
    ).distinct()
    triangle_vertices = triangles.selectExpr("explode(corners) AS id", "added")
    return triangle_vertices.groupBy("id").agg(expr("sum(if(added, 1, -1)) AS delta"))
