"""K-core decomposition: compute the core number of each vertex.

A vertex's core number is the largest ``h`` for which it has ``h`` neighbours with a core number of at
least ``h``. Starting from the degrees as upper bounds, repeating this h-index update converges to the exact values
(Montresor, De Pellegrini and Miorandi, 2013). All cores are peeled simultaneously, so the iteration count
does not depend on the number of cores. Neighbour bounds are aggregated into one count per distinct value,
so a hub's neighbours are never collected into a single row. A large graph can need hundreds of iterations,
so it uses the block-partitioned execution in :mod:`knotwork.plans.blocks`.

The floor is the smallest bound that decreased in the last iteration; no bound can later drop below it. Bounds at
or below the floor are therefore exact, and their vertices belong to no higher core. Once those vertices account
for most of the arcs, they are pruned from subsequent iterations.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators.components import with_component_representatives
from knotwork.operators.paths import HOPS_PER_SEGMENT
from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.adjacency import Adjacency, cached_adjacency
from knotwork.plans.blocks import Blocks, cached_blocks, figure, named, suits_blocks
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join, join_endpoint_attributes, with_group_totals
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot
from knotwork.tasks import bounds as block_bounds

# An iteration peels only one vertex from each end of a chain, so whole chains are collapsed at this interval.
STEPS_PER_COLLAPSE = 24

# Multiplier for the collapse interval in block mode, where iterations are cheap relative to the joins of a collapse.
_PACKED_STEPS_PER_STEP = 8

# Rebuild the blocks from the vertices above the floor once that shrinks the graph by at least this factor.
_MIN_SHRINKAGE = 4


def _update_bounds(bounds: DataFrame, adjacency: Adjacency, floor: int) -> Snapshot:
    """Run one h-index update. No bound can drop below ``floor``, so bounds at or below it need not be sent."""
    messages = adjacency.send(bounds, when=f"bound > {floor}", offered="bound")
    state_aggs = [expr(f"max({name}) AS {name}") for name in ("degree", "bound")]
    histogram = messages.groupBy("id", "offered").agg(
        *state_aggs, expr("count(offered) AS n")
    )
    cumulative = histogram.selectExpr(
        "*", "sum(n) OVER (PARTITION BY id ORDER BY offered DESC) AS n_at_least"
    )
    h_index = expr(
        f"greatest(max(if(n > 0, least(offered, n_at_least), 0)), {floor}) AS supported"
    )
    aggregated = cumulative.groupBy("id").agg(*state_aggs, h_index)
    updated = aggregated.selectExpr(
        "id", "degree", "least(bound, supported) AS bound", "supported < bound AS fell"
    )
    return snapshot(updated, floor="min(if(fell, bound, NULL))")


def _collapse_chains(graph: SimpleGraph, bounds: Snapshot) -> Snapshot:
    """Decrement the bounds of entire chains in one pass.

    A supporter is a neighbour with an equal or higher bound. A vertex is critical if it has no more supporters
    than its bound, so losing one lowers that bound. In a connected component of critical vertices with the same
    bound, one vertex with too few supporters therefore lowers the bound of all of them.
    """
    edges = join_endpoint_attributes(graph.edges.df, bounds, "bound")
    endpoints = edges.selectExpr(
        "stack(2, src, dst_bound >= src_bound, dst, src_bound >= dst_bound) AS (id, supported)"
    )
    support = lookup_join(
        endpoints.groupBy("id").agg(expr("count_if(supported) AS n_supporters")),
        bounds,
        "id",
    )
    critical = loop_snapshot(support.where("n_supporters <= bound"))
    chains = (
        join_endpoint_attributes(graph.edges.df, critical, "bound")
        .where("src_bound = dst_bound")
        .select("src", "dst")
    )
    components = with_component_representatives(critical.df, loop_snapshot(chains))
    flagged = with_group_totals(
        components, critical.rows, ["leader"], falls="bool_or(n_supporters < bound)"
    )
    joined = lookup_join(
        bounds.df, snapshot(flagged.select("id", "falls")), "id", "left"
    )
    updated = joined.selectExpr(
        "id", "degree", "bound - if(falls, 1, 0) AS bound", "falls"
    )
    return loop_snapshot(
        updated, floor=f"least(min(if(falls, bound, NULL)), {bounds.metrics['floor']})"
    )


def _refine_bounds_in_blocks(
    graph: SimpleGraph, bounds: Snapshot, blocks: Blocks
) -> tuple[Snapshot, int | None]:
    """Update the bounds until they converge or few arcs remain above the floor.

    Returns ``id, degree, bound`` and the floor, which is ``None`` if all bounds have converged.
    """
    floor = 0
    while True:
        state = blocks.step(
            blocks.pack(bounds.df.selectExpr("id", "int(bound) AS bound")),
            block_bounds.offer,
        )
        for _ in range(
            0, STEPS_PER_COLLAPSE * _PACKED_STEPS_PER_STEP, HOPS_PER_SEGMENT
        ):
            for _ in range(HOPS_PER_SEGMENT):
                state = blocks.step(
                    state, partial(block_bounds.lower, floor=floor), arcs=True
                )
            checkpoint = snapshot(
                state,
                n_fallen=figure("n_fallen"),
                n_open=figure("n_open"),
                floor=figure("lowest", "min"),
            )
            state = checkpoint.df
            floor = max(floor, int(checkpoint.metrics["floor"]))
            converged = not checkpoint.metrics["n_fallen"]
            should_prune = (
                blocks.n_blocks > 1
                and _MIN_SHRINKAGE * checkpoint.metrics["n_open"]
                <= 2 * graph.edges.rows
            )
            if converged or should_prune:
                break
        unpacked = blocks.table(
            named(state, "bound"),
            block_bounds.rows,
            "id bigint, degree bigint, bound bigint",
        )
        bounds = loop_snapshot(unpacked, floor="coalesce(min(bound), 0)")
        if converged or should_prune:
            return bounds, None if converged else floor
        bounds = _collapse_chains(graph, bounds)


def _converge_bounds_in_blocks(
    graph: SimpleGraph, bounds: Snapshot, n_blocks: int | None = None
) -> DataFrame:
    """Iterate ``bounds`` to convergence and return ``id, degree, bound``."""
    with cached_blocks(graph.arcs(), graph.vertices, n_blocks) as blocks:
        bounds, floor = _refine_bounds_in_blocks(graph, bounds, blocks)
    if floor is None:
        return bounds.df
    with shuffle_partitions_for(graph.spark, _count_graph_rows(graph)):
        active = snapshot(bounds.df.where(f"bound > {floor}"))
        if not active.rows:
            return bounds.df
        subgraph = SimpleGraph(
            loop_snapshot(join_endpoint_attributes(graph.edges.df, active)),
            active.select("id", "degree"),
        )
    # Use fewer blocks for the subgraph, without increasing block size, so that more neighbours share a block.
    subgraph_bounds = _converge_bounds_in_blocks(
        subgraph,
        active,
        max(
            1,
            math.ceil(
                blocks.n_blocks * _count_graph_rows(subgraph) / _count_graph_rows(graph)
            ),
        ),
    )
    clamped = subgraph_bounds.withColumn("bound", expr(f"greatest(bound, {floor})"))
    return bounds.df.where(f"bound <= {floor}").unionByName(clamped)


def _count_graph_rows(graph: SimpleGraph) -> int:
    return 2 * graph.edges.rows + graph.vertices.rows


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``id, degree, core_number`` for every vertex.

    ``core_number`` is the largest ``k`` for which the vertex belongs to a subgraph with minimum degree ``k``.
    Direction, weights and duplicate edges are ignored. A vertex with only a self-loop has degree and core number 0.
    """
    graph = SimpleGraph.of(edges)
    if suits_blocks(graph.arcs(), graph.max_degree):
        exact_bounds = _converge_bounds_in_blocks(
            graph, graph.vertices.select("id", "degree AS bound")
        )
        return exact_bounds.withColumnRenamed("bound", "core_number")
    bounds = graph.vertices.select("id", "degree", "degree AS bound")
    floor = 1
    with cached_adjacency(
        graph.arcs(), graph.vertices, graph.max_degree, single_rows=True
    ) as adjacency:
        for step in count(1):
            bounds = _update_bounds(
                bounds.df.select("id", "degree", "bound"), adjacency, floor
            )
            if bounds.metrics["floor"] is None:
                return bounds.df.selectExpr("id", "degree", "bound AS core_number")
            if step % STEPS_PER_COLLAPSE == 0:
                bounds = _collapse_chains(graph, bounds)
            floor = bounds.metrics["floor"]
