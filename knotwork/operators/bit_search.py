"""Bit-parallel BFS for hop distances to many targets, using one bit per target (Then et al., 2014).

When only distances are needed, 256 searches share a single row per vertex. This shuffles a small
fraction of the data that :mod:`knotwork.operators.paths` would for the same targets. For large graphs,
packed bitsets rather than per-vertex rows are exchanged between the blocks of :mod:`knotwork.plans.blocks`.

``targets`` has an ``id`` and a ``rank`` from 1 to ``n_ranks`` that is unique within the target's
component. Ranks 1 to 256 map to the bits of block 0, the next 256 to those of block 1, and so on.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators.paths import cached_search_adjacency
from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.blocks import Blocks, cached_blocks, figure, named, suits_blocks
from knotwork.plans.snapshots import Snapshot, snapshot, union_all
from knotwork.tasks import bits

# The 64-bit columns that store one block's bitset.
WORD_COLUMNS = ("word0", "word1", "word2", "word3")
BLOCK_BITS = 64 * len(WORD_COLUMNS)

ANY_BIT_SET = f"({' | '.join(WORD_COLUMNS)}) != 0"


def _initial_state(targets: DataFrame) -> DataFrame:
    bit_index_expr = f"(rank - 1) % {BLOCK_BITS}"
    bitmask_exprs = (
        f"if({bit_index_expr} DIV 64 = {word_index}, shiftleft(1L, int({bit_index_expr} % 64)), 0L) AS {prefix}{word}"
        for prefix in ("", "seen_")
        for word_index, word in enumerate(WORD_COLUMNS)
    )
    return targets.selectExpr(
        "id", f"(rank - 1) DIV {BLOCK_BITS} AS block", *bitmask_exprs
    )


def _expand_frontier(
    state: DataFrame, adjacency: Adjacency, directed: bool
) -> DataFrame:
    """Advance the BFS one hop by sending frontier bits to neighbors and masking out those already seen.

    In an undirected graph a bit can only return within two hops, so older bits are discarded and
    a vertex is dropped from the state once all searches have moved past it.
    """
    messages = adjacency.send(
        state,
        ["block"],
        when=ANY_BIT_SET,
        **{f"offered_{word}": word for word in WORD_COLUMNS},
    )
    aggregated = messages.groupBy("id", "block").agg(
        *(
            expr(
                f"coalesce(bit_or(offered_{word}), 0) & ~coalesce(bit_or(seen_{word}), 0) AS {word}"
            )
            for word in WORD_COLUMNS
        ),
        *(
            expr(
                f"coalesce(bit_or({f'seen_{word}' if directed else word}), 0) AS old_{word}"
            )
            for word in WORD_COLUMNS
        ),
    )
    state = aggregated.selectExpr(
        "id",
        "block",
        *WORD_COLUMNS,
        *(f"{word} | old_{word} AS seen_{word}" for word in WORD_COLUMNS),
    )
    return state.where(" OR ".join(f"seen_{word} != 0" for word in WORD_COLUMNS))


def _count_targets_by_joins(
    graph: SimpleGraph, targets: Snapshot, n_ranks: int, max_depth: int | None
) -> DataFrame:
    layers = [_initial_state(targets.df)]
    with cached_search_adjacency(
        graph, len(WORD_COLUMNS) * math.ceil(n_ranks / BLOCK_BITS), backward=True
    ) as adjacency:
        while max_depth is None or len(layers) <= max_depth:
            next_layer = snapshot(
                _expand_frontier(layers[-1], adjacency, graph.directed),
                advanced=f"bool_or({ANY_BIT_SET})",
            )
            if not next_layer.metrics["advanced"]:
                break
            layers.append(next_layer.df)
    count_expr = (
        " + ".join(f"bit_count({word})" for word in WORD_COLUMNS) + " AS n_targets"
    )
    layer_counts = (
        layer.selectExpr("id", f"{dist} AS dist", count_expr)
        for dist, layer in enumerate(layers)
    )
    return union_all(layer_counts).where("n_targets > 0")


def _count_targets_in_blocks(
    blocks: Blocks, targets: Snapshot, ranks: range, max_depth: int | None
) -> DataFrame:
    batch_targets = targets.df.selectExpr("id", f"rank - {ranks.start} AS bit").where(
        f"bit >= 0 AND bit < {len(ranks)}"
    )
    layers = [
        snapshot(
            blocks.step(
                blocks.pack(batch_targets),
                partial(bits.start, n_words=math.ceil(len(ranks) / 64)),
            )
        ).df
    ]
    while max_depth is None or len(layers) <= max_depth:
        messages = blocks.step(named(layers[-1], "front", "active"), bits.send).union(
            named(layers[-1], "seen")
        )
        next_state = blocks.step(
            messages, partial(bits.receive, dist=len(layers)), arcs=True
        )
        next_layer = snapshot(next_state, n_active=figure("n_active"))
        if not next_layer.metrics["n_active"]:
            break
        layers.append(next_layer.df)
    counts = union_all(
        named(layer, f"counts{dist}") for dist, layer in enumerate(layers)
    )
    return blocks.stream(
        counts,
        partial(bits.counts, n_layers=len(layers)),
        "id bigint, dist int, n_targets int",
    )


def count_targets_by_distance(
    graph: SimpleGraph, targets: Snapshot, n_ranks: int, max_depth: int | None = None
) -> DataFrame:
    """Count the targets at each hop distance from each vertex.

    Returns ``id, dist, n_targets``. The count for one ``id, dist`` may be split across several rows.
    """
    arcs = graph.arcs(backward=True)
    ranks = range(1, max(1, n_ranks) + 1)
    if not suits_blocks(arcs, graph.max_degree):
        return _count_targets_by_joins(graph, targets, n_ranks, max_depth)
    with cached_blocks(arcs, graph.vertices.select("id")) as blocks:
        batch_size = 64 * blocks.width
        batches = (
            ranks[offset : offset + batch_size]
            for offset in range(0, len(ranks), batch_size)
        )
        return union_all(
            _count_targets_in_blocks(blocks, targets, batch, max_depth)
            for batch in batches
        )
