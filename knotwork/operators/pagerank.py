"""PageRank (Brin and Page, 1998), with a guaranteed relative error bound for every vertex."""

from __future__ import annotations

import logging
from collections.abc import Generator
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators.paths import HOPS_PER_SEGMENT
from knotwork.operators.prepare import merge_parallel_edges, checkpoint_pairs
from knotwork.plans.adjacency import cached_adjacency
from knotwork.plans.blocks import cached_blocks, figure, suits_blocks
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot
from knotwork.tasks import visits

logger = logging.getLogger(__name__)


def _iterate_with_joins(
    arcs: Snapshot, vertices: Snapshot, state: DataFrame
) -> Generator[Snapshot, None, None]:
    """Yield a snapshot of ``id, visits`` every ``HOPS_PER_SEGMENT`` iterations.

    Its metrics are the ``total`` visits and the maximum absolute ``change`` in the last iteration.
    """
    with cached_adjacency(
        arcs, vertices, vertices.metrics["max_degree"], single_rows=True
    ) as adjacency:
        while True:
            for _ in range(HOPS_PER_SEGMENT):
                messages = adjacency.send(
                    state.select("id", "visits"), arrivals="visits * share"
                ).groupBy("id")
                state = messages.agg(
                    expr("1 + coalesce(sum(arrivals), 0) AS visits"),
                    expr("max(visits) AS before"),
                )
            checkpoint = snapshot(
                state,
                change="coalesce(max(abs(visits - before)), 0)",
                total="coalesce(sum(visits), 1)",
            )
            state = checkpoint.df
            yield checkpoint


def _iterate_in_blocks(
    arcs: Snapshot, vertices: Snapshot, state: DataFrame
) -> Generator[Snapshot, None, None]:
    """Block-partitioned version of :func:`_iterate_with_joins` for large graphs.

    Each iteration shuffles only one number per vertex and neighbouring block.
    """
    with cached_blocks(arcs, vertices.select("id")) as blocks:
        state = blocks.pack(state)
        while True:
            state = blocks.step(state, visits.offer)
            for remaining in reversed(range(1, HOPS_PER_SEGMENT)):
                state = blocks.step(
                    state, partial(visits.pass_on, remember=remaining == 1), arcs=True
                )
            updated = blocks.step(state, visits.settle, arcs=True)
            checkpoint = snapshot(
                updated, change=figure("change", "max"), total=figure("total")
            )
            state = checkpoint.df
            yield Snapshot(
                blocks.stream(state, visits.rows, "id bigint, visits double"),
                vertices.rows,
                checkpoint.metrics,
            )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``id, pagerank``, the stationary probability of a random walk at each vertex.

    With probability ``damping`` the walk follows an outgoing edge, chosen in proportion to its weight. Otherwise,
    or at a dangling vertex, it teleports to a random vertex. Weights of duplicate edges are summed, and self-loops
    are treated as ordinary edges.

    Teleportation is uniform, so the scores are proportional to the expected visit counts when one walk starts
    at each vertex and stops at its first teleport. Iterating these counts needs no global sum. Once no count
    changes by more than ``e`` in an iteration, each is within relative error ``e`` of its limit, which
    is used to guarantee the relative ``tolerance`` for every score.
    """
    if not 0 <= damping < 1 or not 0 < tolerance < 1:
        raise ValueError("damping and tolerance must lie between 0 and 1")
    pairs = checkpoint_pairs(merge_parallel_edges(edges))
    endpoints = pairs.df.selectExpr(
        "stack(2, src, weight, dst, 0L) AS (id, weight)"
    ).groupBy("id")
    with shuffle_partitions_for(edges.sparkSession, pairs.rows):
        degrees = endpoints.agg(
            expr("sum(double(weight)) AS out_weight"), expr("count(*) AS degree")
        )
        vertices = snapshot(degrees, max_degree="coalesce(max(degree), 0)")
        weighted_arcs = lookup_join(
            pairs.df.selectExpr("src AS id", "dst AS neighbor", "weight"),
            vertices,
            "id",
        )
    arcs = Snapshot(
        weighted_arcs.selectExpr(
            "id", "neighbor", f"{damping}D * weight / out_weight AS share"
        ),
        pairs.rows,
    )
    state = vertices.df.selectExpr("id", f"{1 / (1 - damping)}D AS visits")
    iterate = (
        _iterate_in_blocks
        if suits_blocks(arcs, vertices.metrics["max_degree"])
        else _iterate_with_joins
    )
    with closing(iterate(arcs, vertices, state)) as checkpoints:
        while True:
            checkpoint = next(checkpoints)
            logger.info(
                "the visits changed by at most %g", checkpoint.metrics["change"]
            )
            # Tighten the threshold because the normalizing total has the same relative error as its terms.
            if checkpoint.metrics["change"] <= tolerance / (2 + tolerance):
                return checkpoint.df.selectExpr(
                    "id", f"visits / {checkpoint.metrics['total']}D AS pagerank"
                )
