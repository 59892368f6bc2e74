"""Per-block steps of k-core decomposition, which lower each vertex's upper bound to its core number."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from knotwork.tasks.blocks import Block, BlockMessage

# Maximum h-index passes per step with a single block. With more blocks, few neighbours are local, so passes help less.
LOCAL_PASSES = 16


def offer(block: Block) -> Iterator[BlockMessage]:
    """Send each vertex's ``bound`` to its neighbours."""
    bounds = block["bound"] if len(block) else np.zeros(0, np.int32)
    yield block.keep(bound=bounds)
    yield from block.offer(offered=bounds)


def _lower_bounds_to_h_index(
    bounds: np.ndarray, targets: np.ndarray, arc_bounds: np.ndarray
) -> np.ndarray:
    """Lower each bound in place to the h-index of its neighbours' bounds, and return a mask of those that decreased."""
    decreased = (
        np.bincount(targets[arc_bounds >= bounds[targets]], minlength=len(bounds))
        < bounds
    )
    arcs = np.flatnonzero(decreased[targets])
    arcs = arcs[np.argsort((targets[arcs].astype(np.int64) << 32) - arc_bounds[arcs])]
    ranks = np.arange(1, len(arcs) + 1) - np.searchsorted(targets[arcs], targets[arcs])
    bounds[decreased] = 0
    np.maximum.at(
        bounds, targets[arcs], np.minimum(arc_bounds[arcs], ranks).astype(bounds.dtype)
    )
    return decreased


def lower(block: Block, floor: int) -> Iterator[BlockMessage]:
    """Lower the bounds and send the updated values to the neighbours.

    Reports the minimum updated bound as ``lowest``, and the number of arcs whose source has a bound
    above ``floor`` as ``n_open``.
    """
    bounds = block["bound"]
    source_bounds = block["offered"]
    updated = np.zeros(len(block), bool)
    local_route = np.split(block["route"], block["route_ends"][:-1])[block.number]
    local_offset = sum(block.sizes("offered")[: block.number])
    for _ in range(max(1, LOCAL_PASSES // block.n_blocks**2)):
        decreased = _lower_bounds_to_h_index(
            bounds, block["arc_target"], block.along_arcs(source_bounds)
        )
        if not decreased.any():
            break
        updated |= decreased
        source_bounds[local_offset : local_offset + len(local_route)] = bounds[
            local_route
        ]
    yield block.keep(
        bound=bounds,
        n_fallen=updated.sum(),
        n_open=block["arc_counts"][source_bounds > floor].sum(),
    )
    if updated.any():
        yield block.keep(lowest=bounds[updated].min())
    yield from block.offer(offered=bounds)


def rows(block: Block) -> pa.Table:
    """Return ``id, degree, bound``."""
    return pa.table(
        {
            "id": block["id"],
            "degree": block["degree"],
            "bound": block["bound"].astype(np.int64),
        }
    )
