"""Exact vertex and edge betweenness (Brandes, 2001 and 2008), and Girvan-Newman community detection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from knotwork.functions.measures import TIE_TOLERANCE
from knotwork.operators.all_pairs import Sources
from knotwork.operators.paths import select_root_vertices, route_loads
from knotwork.operators.prepare import SimpleGraph, both_ways
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join, with_group_totals
from knotwork.plans.snapshots import loop_snapshot


def compute_vertex_betweenness(sources: Sources) -> DataFrame:
    """Return ``id, betweenness``. Undirected scores are halved because each pair is searched from both ends."""
    score_expr = "load" if sources.graph.directed else "load / 2"
    return sources.vertex_loads().selectExpr("id", f"{score_expr} AS betweenness")


def format_edge_betweenness(
    loads: DataFrame, both_directions: bool = True, halve: bool = False
) -> DataFrame:
    """Convert ``src, dst, load`` rows with ``src < dst`` to ``src, dst, betweenness``."""
    scores = loads.selectExpr(
        "src", "dst", f"{'load / 2' if halve else 'load'} AS betweenness"
    )
    return both_ways(scores, "betweenness") if both_directions else scores


def vertex_betweenness(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Compute the betweenness centrality of each vertex.

    This is the fraction of shortest paths through the vertex, summed over all pairs of other vertices.
    Pairs are ordered if ``directed`` and unordered otherwise. Returns ``id, betweenness``,
    unnormalized and including zero scores.
    """
    return compute_vertex_betweenness(
        Sources.every_vertex(SimpleGraph.of(edges, directed))
    )


def k_betweenness(edges: DataFrame, k: int, directed: bool = False) -> DataFrame:
    """Like :func:`vertex_betweenness`, restricted to pairs at most ``k`` hops apart."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return compute_vertex_betweenness(
        Sources.every_vertex(SimpleGraph.of(edges, directed), max_depth=k)
    )


def edge_betweenness(
    edges: DataFrame, both_directions: bool = True, halve: bool = False
) -> DataFrame:
    """Compute the fraction of shortest paths that use each edge, summed over all ordered vertex pairs.

    Returns ``src, dst, betweenness`` for both orientations of each edge, or only for ``src < dst`` if
    ``both_directions`` is false. ``halve`` counts unordered pairs instead, matching the standard definition.
    """
    return format_edge_betweenness(
        Sources.every_vertex(SimpleGraph.of(edges)).edge_loads(), both_directions, halve
    )


def edge_betweenness_from_roots(
    edges: DataFrame,
    roots: DataFrame,
    both_directions: bool = True,
    halve: bool = False,
) -> DataFrame:
    """Like :func:`edge_betweenness`, restricted to paths that start at ``roots``. Unused edges are omitted."""
    graph = SimpleGraph.of(edges)
    return format_edge_betweenness(
        route_loads(graph, select_root_vertices(graph, roots)), both_directions, halve
    )


def girvan_newman_split(edges: DataFrame, n_cuts: int) -> DataFrame:
    """Remove the highest-betweenness edges from every component, for ``n_cuts`` iterations.

    Scores are recomputed in each iteration, and tied edges are removed together. Returns
    ``id, component, community``: the minimum id in the vertex's component before and after the cuts.
    """
    if n_cuts < 0:
        raise ValueError(f"n_cuts must not be negative, not {n_cuts}")
    sources = Sources.every_vertex(SimpleGraph.of(edges))
    initial_components = sources.members.df.select("id", "component")
    for _ in range(n_cuts):
        graph = sources.graph
        if not graph.edges.rows:
            break
        loads = sources.edge_loads()
        with shuffle_partitions_for(graph.spark, graph.edges.rows):
            scored_edges = lookup_join(
                loop_snapshot(loads).df,
                sources.members.select("id AS src", "component"),
                "src",
            )
            with_max_load = with_group_totals(
                scored_edges, graph.edges.rows, ["component"], top_load="max(load)"
            )
            remaining_edges = loop_snapshot(
                with_max_load.where(f"load < top_load * (1 - {TIE_TOLERANCE})").select(
                    "src", "dst"
                )
            )
        # Stale degrees are safe to reuse: they only size the work, and removing edges cannot increase them.
        sources = Sources.every_vertex(replace(graph, edges=remaining_edges))
    return initial_components.join(
        sources.members.df.selectExpr("id", "component AS community"), "id"
    )
