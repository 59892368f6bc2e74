"""Per-block steps of a bit-parallel breadth-first search, with one bit per target in rows of 64-bit words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from knotwork.tasks.blocks import Block, BlockMessage


def _process_frontier(
    block: Block, frontier: np.ndarray, visited: np.ndarray, dist: int
) -> Iterator[BlockMessage]:
    bit_counts = np.bitwise_count(frontier).sum(axis=1, dtype=np.int32)
    active_indices = np.flatnonzero(bit_counts)
    yield block.keep(
        front=frontier[active_indices],
        active=bit_counts > 0,
        seen=visited,
        n_active=len(active_indices),
    )
    yield block.keep(**{f"counts{dist}": bit_counts})


def start(block: Block, n_words: int) -> Iterator[BlockMessage]:
    """Initialize the frontier by setting the assigned ``bit`` of each ``member`` vertex."""
    frontier = np.zeros((len(block), n_words), np.uint64)
    if "member" in block:
        member_indices, vertex_indices = block.places(block["member"])
        word_index, bit_offset = np.divmod(block["bit"][member_indices], 64)
        frontier[vertex_indices, word_index] = np.uint64(1) << bit_offset.astype(
            np.uint64
        )
    return _process_frontier(block, frontier, frontier, 0)


def send(block: Block) -> Iterator[BlockMessage]:
    """Send each active vertex's frontier bits to its neighbours."""
    return block.spread(block["front"], np.flatnonzero(block["active"]))


def receive(block: Block, dist: int) -> Iterator[BlockMessage]:
    """Build the next frontier from the received bits that each vertex has not seen before."""
    visited = block["seen"]
    frontier = block.gathered(np.bitwise_or, visited.shape[1], np.uint64) & ~visited
    return _process_frontier(block, frontier, visited | frontier, dist)


def counts(block: Block, n_layers: int) -> Iterator[pa.RecordBatch]:
    """Yield the number of targets at each distance from each vertex, as ``id, dist, n_targets``."""
    for dist in range(n_layers):
        (n_targets,) = block.parts(f"counts{dist}")
        indices = np.flatnonzero(n_targets)
        yield pa.record_batch(
            {
                "id": block["id"][indices],
                "dist": np.full(len(indices), dist, np.int32),
                "n_targets": n_targets[indices],
            }
        )
