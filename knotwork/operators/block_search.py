"""Shortest paths and path loads in a large undirected graph, from a bounded number of roots.

Implements the searches of :mod:`knotwork.operators.paths`, with the same results, on the blocks of
:mod:`knotwork.plans.blocks`. Each BFS hop shuffles only the frontier, and each layer is checkpointed once
instead of being carried forward. Output rows are built last, after summing all roots' loads within each block.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.blocks import (
    MAX_ROOTS,
    Blocks,
    cached_blocks,
    figure,
    named,
    suits_blocks,
)
from knotwork.plans.snapshots import Snapshot, snapshot, union_all
from knotwork.tasks import fronts

logger = logging.getLogger(__name__)


def should_use_blocks(graph: SimpleGraph, roots: Snapshot) -> bool:
    """Return whether block-based search is preferable to join-based search for this input."""
    return (
        not graph.directed
        and 0 < roots.rows <= MAX_ROOTS
        and suits_blocks(graph.arcs(), graph.max_degree)
    )


def _cached_graph_blocks(graph: SimpleGraph) -> AbstractContextManager[Blocks]:
    return cached_blocks(graph.arcs(), graph.vertices.select("id"))


def _compute_bfs_layers(
    blocks: Blocks, roots: np.ndarray, max_depth: int | None, credit: bool
) -> Snapshot:
    """Return the block messages of all BFS layers. The snapshot's ``rows`` counts reached (root, vertex) pairs."""

    def propagate(
        layer: DataFrame, dist: int, task: Callable, target_dist: int, state: DataFrame
    ) -> DataFrame:
        messages = blocks.step(layer, partial(fronts.send, dist=dist, width=len(roots)))
        return blocks.step(
            messages.union(state),
            partial(task, dist=target_dist, width=len(roots)),
            arcs=True,
        )

    frontier = blocks.step(blocks.nothing(), partial(fronts.start, roots=roots))
    layers = []
    n_cells = 0
    while max_depth is None or len(layers) <= max_depth:
        checkpoint = snapshot(frontier, n_reached=figure("n_reached"))
        if layers and not checkpoint.metrics["n_reached"]:
            break
        layers.append(checkpoint.df.where("name != 'seen'"))
        n_cells += int(checkpoint.metrics["n_reached"])
        frontier = propagate(
            layers[-1],
            len(layers) - 1,
            fronts.outward,
            len(layers),
            named(checkpoint.df, "seen"),
        )
    depth = len(layers) - 1
    logger.info("searched %d hops from %d roots", depth, len(roots))
    if credit:
        deepest_credits = blocks.step(
            layers[depth],
            partial(fronts.inward, dist=depth, width=len(roots)),
            arcs=True,
        )
        layers[depth] = layers[depth].union(snapshot(deepest_credits).df)
        for dist in reversed(range(depth)):
            layer_credits = propagate(
                layers[dist + 1], dist + 1, fronts.inward, dist, layers[dist]
            )
            layers[dist] = layers[dist].union(snapshot(layer_credits).df)
    return Snapshot(union_all(layers).coalesce(blocks.n_blocks), n_cells)


def run_bfs(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None, credit: bool
) -> Snapshot:
    """Run BFS from each root and return ``root, id, dist, n_paths``, plus ``credit`` if requested."""
    schema = (
        "root bigint, id bigint, dist int, n_paths double" + ", credit double" * credit
    )
    batch_dfs, n_rows = [], 0
    with _cached_graph_blocks(graph) as blocks:
        for batch in blocks.batches(roots):
            layers = _compute_bfs_layers(blocks, batch, max_depth, credit)
            batch_dfs.append(
                blocks.stream(layers.df, partial(fronts.reached, roots=batch), schema)
            )
            n_rows += layers.rows
    return Snapshot(union_all(batch_dfs), n_rows)


def compute_distance_arrays(graph: SimpleGraph, roots: Snapshot) -> list[Snapshot]:
    """Return ``id, dists`` for each batch of roots, with a negative distance where a root does not reach the vertex.

    Each snapshot's ``rows`` counts array elements, so that the broadcast threshold accounts for array size.
    """
    batch_snapshots = []
    with _cached_graph_blocks(graph) as blocks:
        for batch in blocks.batches(roots):
            masks = _compute_bfs_layers(blocks, batch, None, credit=False).df.where(
                "startswith(name, 'at')"
            )
            build_arrays = partial(fronts.distance_lists, width=len(batch))
            distances = snapshot(
                blocks.stream(masks, build_arrays, "id bigint, dists array<int>")
            )
            batch_snapshots.append(Snapshot(distances.df, distances.rows * len(batch)))
    return batch_snapshots


def shortest_path_edges(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None, flows: bool
) -> DataFrame:
    """Return ``root, src, dst`` for the edges on shortest paths, plus ``path_share, flow`` if requested."""
    schema = (
        "root bigint, src bigint, dst bigint"
        + ", path_share double, flow double" * flows
    )
    batch_dfs = []
    with _cached_graph_blocks(graph) as blocks:
        id_messages = blocks.step(blocks.nothing(), fronts.offer_ids)
        for batch in blocks.batches(roots):
            layers = _compute_bfs_layers(blocks, batch, max_depth, flows).df
            path_messages = blocks.step(
                layers, partial(fronts.offer_paths, width=len(batch))
            )
            messages = union_all(
                [layers, snapshot(path_messages.union(id_messages)).df]
            )
            batch_dfs.append(
                blocks.stream(
                    messages, partial(fronts.steps, roots=batch), schema, arcs=True
                )
            )
    return union_all(batch_dfs)


def vertex_loads(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None
) -> DataFrame:
    """Return ``id, load, reached_by, hops``: each vertex's load, the roots reaching it and their total distance."""
    with _cached_graph_blocks(graph) as blocks:
        totals = blocks.nothing()
        for batch in blocks.batches(roots):
            layers = _compute_bfs_layers(blocks, batch, max_depth, credit=True).df
            totals = snapshot(
                blocks.step(
                    layers.union(totals),
                    partial(fronts.add_vertex_loads, width=len(batch)),
                )
            ).df
        return blocks.stream(
            totals,
            fronts.vertex_loads,
            "id bigint, load double, reached_by bigint, hops bigint",
        )


def _sum_arc_flows(
    blocks: Blocks,
    batches: Sequence[np.ndarray],
    max_depth: int | None,
    first_unit: bool,
) -> DataFrame:
    totals = blocks.nothing()
    for batch in batches:
        layers = _compute_bfs_layers(blocks, batch, max_depth, credit=True).df
        path_messages = blocks.step(
            layers, partial(fronts.offer_paths, width=len(batch))
        )
        accumulate_loads = partial(
            fronts.add_arc_loads, width=len(batch), first_unit=first_unit
        )
        totals = snapshot(
            blocks.step(
                union_all([layers, path_messages, totals]), accumulate_loads, arcs=True
            )
        ).df
    return totals


def arc_loads(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None, first_unit: bool
) -> DataFrame:
    """Return ``id, neighbor, n_users, load, squares``: each arc's root count, total flow and sum of squared flows.

    If ``first_unit`` is false, the unit of flow from a root to its direct neighbour is excluded.
    """
    schema = "id bigint, neighbor bigint, n_users bigint, load double, squares double"
    with _cached_graph_blocks(graph) as blocks:
        totals = _sum_arc_flows(blocks, blocks.batches(roots), max_depth, first_unit)
        id_messages = snapshot(blocks.step(blocks.nothing(), fronts.offer_ids)).df
        return blocks.stream(
            totals.union(id_messages), fronts.arc_loads, schema, arcs=True
        )


def inter_community_edge_loads(
    graph: SimpleGraph, roots: Snapshot, memberships: Snapshot
) -> DataFrame:
    """Return ``src, dst, src_community, dst_community, load`` for the inter-community arcs that carry load.

    ``memberships`` has ``id, community`` for every vertex. Arcs are labelled within their block to avoid a join.
    """
    schema = "src bigint, dst bigint, src_community bigint, dst_community bigint, load double"
    with cached_blocks(graph.arcs(), memberships) as blocks:
        *earlier_batches, last_batch = blocks.batches(roots)
        totals = _sum_arc_flows(blocks, earlier_batches, None, first_unit=True)
        layers = _compute_bfs_layers(blocks, last_batch, None, credit=True).df
        messages = union_all(
            [
                layers,
                blocks.step(
                    layers, partial(fronts.offer_members, width=len(last_batch))
                ),
                totals,
            ]
        )
        return blocks.table(
            messages,
            partial(fronts.bridge_loads, width=len(last_batch)),
            schema,
            arcs=True,
        )
