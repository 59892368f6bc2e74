"""Shortest paths by multi-source breadth-first search (BFS), with one join and one aggregation per hop.

Paths are unweighted and of any length. ``roots`` is a table with an ``id`` column, or ``None`` for
every vertex; ids that are null or not in the graph produce no rows. State is stored as narrow ``root, id`` rows,
so row and task sizes stay bounded regardless of graph size or root count. Large undirected graphs with
a bounded number of roots use :mod:`knotwork.operators.block_search`, which shuffles far less data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators import block_search
from knotwork.operators.prepare import CANONICAL_PAIR_EXPRS, SimpleGraph
from knotwork.plans.adjacency import Adjacency, cached_adjacency
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot, union_all

logger = logging.getLogger(__name__)

# Number of hops per Spark job and checkpoint.
HOPS_PER_SEGMENT = 4


@dataclass(frozen=True)
class _BfsSegment:
    """The ``root, id, dist, n_paths`` rows with ``dist`` between ``first`` and ``last``, inclusive."""

    reached: Snapshot
    first: int
    last: int


def select_root_vertices(graph: SimpleGraph, roots: DataFrame | None) -> Snapshot:
    """Return the ``id`` of each graph vertex in ``roots``, or of every vertex if ``roots`` is ``None``."""
    if roots is None:
        return graph.vertices.select("id")
    return snapshot(
        graph.vertices.df.select("id").join(
            roots.select("id").distinct(), "id", "left_semi"
        )
    )


def cached_search_adjacency(
    graph: SimpleGraph, rows_per_vertex: int, backward: bool = False
) -> AbstractContextManager[Adjacency]:
    """Cache the graph's adjacency for a search with up to ``rows_per_vertex`` state rows per vertex."""
    return cached_adjacency(
        graph.arcs(backward), graph.vertices, graph.max_degree, rows_per_vertex
    )


def _expand_frontier(state: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Advance the BFS frontier by one hop. ``lag`` is the number of hops a row is behind the frontier."""
    messages = adjacency.send(state, ["root"], when="lag = 0", new_paths="n_paths")
    return messages.groupBy("root", "id").agg(
        expr("coalesce(max(lag) + 1, 0) AS lag"),
        expr("coalesce(max(n_paths), sum(new_paths)) AS n_paths"),
    )


def _backpropagate_credit(state: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Move the frontier back one hop, splitting its credit among predecessors in proportion to their path counts."""
    messages = adjacency.send(
        state, ["root"], when="lag = 0", per_path="credit / n_paths"
    )
    return messages.groupBy("root", "id").agg(
        expr("max(lag) - 1 AS lag"),
        expr("max(n_paths) AS n_paths"),
        expr(
            "max(credit) + if(max(lag) = 1, coalesce(max(n_paths) * sum(per_path), 0), 0) AS credit"
        ),
    )


def _search(
    roots: Snapshot, adjacency: Adjacency, directed: bool, max_depth: int | None
) -> list[_BfsSegment]:
    """Run BFS from ``roots``. ``n_paths`` is a double because it can grow exponentially."""
    state = roots.df.selectExpr("id AS root", "id", "0 AS lag", "1D AS n_paths")
    segments, start_depth = [], 0
    while True:
        depth = (
            start_depth + HOPS_PER_SEGMENT
            if max_depth is None
            else min(start_depth + HOPS_PER_SEGMENT, max_depth)
        )
        for _ in range(start_depth, depth):
            state = _expand_frontier(state, adjacency)
        checkpoint = snapshot(state, least_lag=f"coalesce(min(lag), {depth})")
        logger.info("searched %d hops from %d roots", depth, roots.rows)
        reached = checkpoint.select(
            "root", "id", f"{depth} - lag AS dist", "n_paths"
        ).where(f"dist >= {start_depth}")
        if checkpoint.metrics["least_lag"] > 0 or depth == max_depth:
            return [
                *segments,
                _BfsSegment(
                    reached, start_depth, depth - checkpoint.metrics["least_lag"]
                ),
            ]
        segments.append(
            _BfsSegment(reached.where(f"dist < {depth}"), start_depth, depth - 1)
        )
        # An undirected edge leads back at most one BFS level, so earlier levels can be dropped from the state.
        state = checkpoint.df if directed else checkpoint.df.where("lag <= 1")
        start_depth = depth


def _with_credit(
    segments: Sequence[_BfsSegment], adjacency: Adjacency
) -> list[_BfsSegment]:
    """Add ``credit``, the flow from the root that ends at or passes through the vertex (Brandes, 2001)."""
    credited_segments = []
    for segment in reversed(segments):
        segment_df = segment.reached.df.selectExpr("*", "1D AS credit")
        depth = segment.last
        if credited_segments:
            depth += 1
            segment_df = segment_df.unionByName(
                credited_segments[-1].reached.df.where(f"dist = {depth}")
            )
        state = segment_df.selectExpr(
            "root", "id", f"{depth} - dist AS lag", "n_paths", "credit"
        )
        for _ in range(segment.first, depth):
            state = _backpropagate_credit(state, adjacency)
        checkpoint = snapshot(state).select(
            "root", "id", f"{segment.first} - lag AS dist", "n_paths", "credit"
        )
        credited_segments.append(
            _BfsSegment(
                checkpoint.where(f"dist <= {segment.last}"), segment.first, segment.last
            )
        )
    return credited_segments


def reach(
    graph: SimpleGraph,
    roots: Snapshot,
    max_depth: int | None = None,
    credit: bool = False,
) -> Snapshot:
    """Return ``root, id, dist, n_paths``, and optionally ``credit``, for every vertex reachable from a root."""
    if block_search.should_use_blocks(graph, roots):
        return block_search.run_bfs(graph, roots, max_depth, credit)
    with cached_search_adjacency(graph, roots.rows) as adjacency:
        segments = _search(roots, adjacency, graph.directed, max_depth)
        if credit and not graph.directed:
            segments = _with_credit(segments, adjacency)
    if credit and graph.directed:
        with cached_search_adjacency(graph, roots.rows, backward=True) as adjacency:
            segments = _with_credit(segments, adjacency)
    return Snapshot(
        union_all(segment.reached.df for segment in segments),
        sum(segment.reached.rows for segment in segments),
    )


def route_edges(graph: SimpleGraph, reached: Snapshot, *columns: str) -> DataFrame:
    """Return ``root, src, dst`` for the edges on shortest paths, oriented away from the root.

    The given ``columns`` of ``reached`` are included in two structs: ``near`` for ``src`` and ``far`` for ``dst``.
    """
    edges = graph.edges.df
    state_expr = f"struct({', '.join(['id', 'dist', *columns])})"
    src_state, dst_state = (
        reached.select("root", f"id AS {endpoint}", f"{state_expr} AS at_{endpoint}")
        for endpoint in ("src", "dst")
    )
    joined = lookup_join(
        lookup_join(edges, src_state, "src"),
        dst_state,
        ["dst", "root"],
        keys_like=edges.select("dst"),
    )
    is_forward = "at_src.dist < at_dst.dist"
    oriented = joined.where(
        is_forward if graph.directed else "at_src.dist != at_dst.dist"
    ).selectExpr(
        "root",
        f"if({is_forward}, at_src, at_dst) AS near",
        f"if({is_forward}, at_dst, at_src) AS far",
    )
    return oriented.selectExpr("root", "near.id AS src", "far.id AS dst", "near", "far")


def shortest_path_flows(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None = None
) -> DataFrame:
    """Return ``root, src, dst, path_share, flow`` for the edges on shortest paths."""
    if block_search.should_use_blocks(graph, roots):
        return block_search.shortest_path_edges(graph, roots, max_depth, flows=True)
    path_edges = route_edges(
        graph, reach(graph, roots, max_depth, credit=True), "n_paths", "credit"
    )
    share_expr = "near.n_paths / far.n_paths"
    return path_edges.selectExpr(
        "root",
        "src",
        "dst",
        f"{share_expr} AS path_share",
        f"{share_expr} * far.credit AS flow",
    )


def route_loads(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None = None
) -> DataFrame:
    """Sum the flows over all roots into ``src, dst, load``, with edges oriented as in ``graph.edges``."""
    endpoint_exprs = ("src", "dst") if graph.directed else CANONICAL_PAIR_EXPRS
    if block_search.should_use_blocks(graph, roots):
        loads = block_search.arc_loads(graph, roots, max_depth, first_unit=True)
        flows = loads.selectExpr("id AS src", "neighbor AS dst", "load AS flow")
    else:
        flows = shortest_path_flows(graph, roots, max_depth)
    return (
        flows.selectExpr(*endpoint_exprs, "flow")
        .groupBy("src", "dst")
        .agg(expr("sum(flow) AS load"))
    )


def shortest_path_counts(
    edges: DataFrame, roots: DataFrame | None, directed: bool = False
) -> DataFrame:
    """Return ``root, id, dist, n_paths`` for every vertex reachable from a root, including the root itself."""
    graph = SimpleGraph.of(edges, directed)
    return reach(graph, select_root_vertices(graph, roots)).df


def shortest_path_dag(
    edges: DataFrame, roots: DataFrame | None, directed: bool = False
) -> DataFrame:
    """Return ``root, src, dst`` for every edge whose ``dst`` is one hop farther from the root than its ``src``."""
    graph = SimpleGraph.of(edges, directed)
    root_vertices = select_root_vertices(graph, roots)
    if block_search.should_use_blocks(graph, root_vertices):
        return block_search.shortest_path_edges(graph, root_vertices, None, flows=False)
    return route_edges(graph, reach(graph, root_vertices)).select("root", "src", "dst")


def vertex_dependencies(
    edges: DataFrame, roots: DataFrame | None, directed: bool = False
) -> DataFrame:
    """Return ``root, id, credit``, where each root sends one unit of flow to every reachable vertex, including itself.

    Each unit is split equally among the shortest paths. ``credit`` is the flow that ends at or passes through ``id``.
    """
    graph = SimpleGraph.of(edges, directed)
    return reach(graph, select_root_vertices(graph, roots), credit=True).df.select(
        "root", "id", "credit"
    )


def edge_dependencies(
    edges: DataFrame, roots: DataFrame | None, directed: bool = False
) -> DataFrame:
    """Return ``root, src, dst, path_share, flow`` for every edge on a shortest path from a root.

    ``path_share`` is the fraction of the shortest paths to ``dst`` that use this edge, and
    ``flow`` is the total flow from the root along the edge.
    """
    graph = SimpleGraph.of(edges, directed)
    return shortest_path_flows(graph, select_root_vertices(graph, roots))
