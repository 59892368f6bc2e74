"""Overlapping community detection using k-truss communities (Huang et al., 2014).

The k-truss is the largest subgraph in which every edge is in at least ``k - 2`` triangles. Edges connected
through triangles that share an edge form a community, so a vertex can belong to several communities or none.

Triangles are enumerated once, without generating a hub's neighbour pairs. Each peeling iteration flags triangles
that lost an edge and shuffles only their edges. Late iterations, which remove few edges, only scan the triangles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from knotwork.operators.components import with_component_representatives
from knotwork.operators.prepare import CANONICAL_PAIR_EXPRS, SimpleGraph
from knotwork.operators.triangles import higher_neighbors, triangle_fans
from knotwork.plans import skew
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join, with_group_totals
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot

_SIDES = ("first", "second", "third")


def _assign_edge_ids(graph: SimpleGraph) -> Snapshot:
    """Return ``id, higher, start``. Edges to a vertex's higher neighbours get consecutive ids from ``start``."""
    exploded = higher_neighbors(graph).df.selectExpr(
        "*", "posexplode(higher) AS (position, neighbor)"
    )
    first_entries = exploded.withColumn("start", monotonically_increasing_id()).where(
        "position = 0"
    )
    return Snapshot(
        loop_snapshot(first_entries.select("id", "higher", "start")).df,
        graph.edges.rows,
    )


def _enumerate_triangles(neighbor_lists: Snapshot) -> Snapshot:
    """Return each triangle as three edge ids, derived from the edges' positions in the neighbour lists."""
    triangles = triangle_fans(neighbor_lists, carried=["start"]).selectExpr(
        "*", "explode(highs) AS high"
    )
    return snapshot(
        triangles.selectExpr(
            "low_start + position AS first",
            "low_start + position + array_position(beyond_mid, high) AS second",
            "mid_start + array_position(higher, high) - 1 AS third",
        )
    )


def _count_triangles_per_edge(triangles: DataFrame, count_col: str) -> DataFrame:
    edge_ids = triangles.selectExpr(f"explode(array({', '.join(_SIDES)})) AS id")
    return edge_ids.groupBy("id").agg(expr(f"count(*) AS {count_col}"))


def _flag_broken_triangles(triangles: DataFrame, pruned_edges: Snapshot) -> DataFrame:
    """Add a ``broken`` flag that is true for triangles with an edge in ``pruned_edges``."""
    flagged = triangles
    for side in _SIDES:
        pruned_flags = pruned_edges.select(f"id AS {side}", f"true AS {side}_lost")
        flagged = lookup_join(
            flagged, pruned_flags, side, "left", keys_like=triangles.select(side)
        )
    return flagged.selectExpr(
        *_SIDES,
        f"coalesce({', '.join(f'{side}_lost' for side in _SIDES)}, false) AS broken",
    )


def _find_edges_to_prune(
    triangles: DataFrame, edges: Snapshot, min_support: int
) -> Snapshot:
    """Return edges below ``min_support``, cascading the removals while they are small enough to broadcast."""
    pruned_edges = Snapshot(
        edges.df.where(f"support < {min_support}"), edges.metrics["n_weak"]
    )
    prev_count = 0
    # A pruned edge is in fewer than min_support triangles, which bounds the number of edges that lose support.
    while (
        pruned_edges.rows > prev_count
        and (max_affected := 3 * (min_support - 1) * pruned_edges.rows)
        <= skew.MAX_BROADCAST_ROWS
    ):
        support_losses = Snapshot(
            _count_triangles_per_edge(
                _flag_broken_triangles(triangles, pruned_edges).where("broken"), "loss"
            ),
            max_affected,
        )
        below_threshold = lookup_join(edges.df, support_losses, "id").where(
            f"support - loss < {min_support}"
        )
        pruned_edges, prev_count = (
            loop_snapshot(below_threshold.select("id")),
            pruned_edges.rows,
        )
    return pruned_edges


def _peel_low_support_edges(
    triangles: Snapshot, min_support: int
) -> tuple[Snapshot, Snapshot]:
    """Prune edges until none is below ``min_support``, and return the remaining triangles and edge ids."""
    spark = triangles.df.sparkSession
    metrics = {"n_weak": f"count_if(support < {min_support})"}
    with shuffle_partitions_for(spark, 3 * triangles.rows):
        edges = snapshot(_count_triangles_per_edge(triangles.df, "support"), **metrics)
    while edges.metrics["n_weak"]:
        with shuffle_partitions_for(spark, triangles.rows + edges.rows):
            flagged = _flag_broken_triangles(
                triangles.df, _find_edges_to_prune(triangles.df, edges, min_support)
            )
            flagged_snapshot = loop_snapshot(flagged, n_broken="count_if(broken)")
            support_losses = Snapshot(
                _count_triangles_per_edge(flagged_snapshot.df.where("broken"), "loss"),
                3 * flagged_snapshot.metrics["n_broken"],
            )
            supported_edges = lookup_join(
                edges.df.where(f"support >= {min_support}"),
                support_losses,
                "id",
                "left",
            )
            remaining_edges = supported_edges.selectExpr(
                "id", "support - zeroifnull(loss) AS support"
            ).where("support > 0")
            triangles, edges = flagged_snapshot.where("NOT broken").select(
                *_SIDES
            ), snapshot(remaining_edges, **metrics)
    return triangles, edges.select("id")


def truss_edges(edges: DataFrame, k: int = 4) -> DataFrame:
    """Return ``src < dst, community_src, community_dst`` for the edges of the ``k``-truss.

    Each community is identified by its smallest edge. Edge direction, weights, duplicate edges and
    self-loops are ignored.
    """
    if k < 3:
        raise ValueError(f"k must be at least 3, not {k}")
    graph = SimpleGraph.of(edges)
    with shuffle_partitions_for(graph.spark, graph.edges.rows):
        neighbor_lists = _assign_edge_ids(graph)
        exploded = neighbor_lists.df.selectExpr(
            "id AS src", "start", "posexplode(higher) AS (position, dst)"
        )
        indexed_edges = exploded.selectExpr(
            *CANONICAL_PAIR_EXPRS, "start + position AS id"
        )
        triangles, truss_edge_ids = _peel_low_support_edges(
            _enumerate_triangles(neighbor_lists), k - 2
        )
        edge_links = triangles.df.selectExpr(
            "first AS src", "explode(array(second, third)) AS dst"
        )
        components = with_component_representatives(
            lookup_join(indexed_edges, truss_edge_ids, "id", "left_semi"),
            Snapshot(edge_links, 2 * triangles.rows),
        )
        labeled = with_group_totals(
            components, truss_edge_ids.rows, ["leader"], name="min(struct(src, dst))"
        )
        return snapshot(
            labeled.selectExpr(
                "src", "dst", "name.src AS community_src", "name.dst AS community_dst"
            )
        ).df


def overlapping_communities(edges: DataFrame, k: int = 4) -> DataFrame:
    """Return ``community_src, community_dst, id, inner_degree, n_members`` for the members of :func:`truss_edges`.

    ``inner_degree`` is the member's degree within the community, and ``n_members`` is the community's vertex count.
    """
    community_cols = ["community_src", "community_dst"]
    endpoints = truss_edges(edges, k).selectExpr(
        *community_cols, "explode(array(src, dst)) AS id"
    )
    members = snapshot(
        endpoints.groupBy(*community_cols, "id").agg(expr("count(*) AS inner_degree"))
    )
    return with_group_totals(
        members.df, members.rows, community_cols, n_members="count(*)"
    )
