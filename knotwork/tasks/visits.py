"""Per-block tasks for computing random-walk visit counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from knotwork.tasks.blocks import Block, BlockMessage, sum_by_group


def _compute_visits(block: Block) -> np.ndarray:
    return 1 + sum_by_group(
        block["arc_target"],
        block.along_arcs(block["offered"]) * block["arc_share"],
        len(block),
    )


def offer(block: Block) -> Iterator[BlockMessage]:
    """Send the stored ``visits`` to neighbouring blocks."""
    return block.offer(offered=block["visits"] if len(block) else np.zeros(0))


def pass_on(block: Block, remember: bool) -> Iterator[BlockMessage]:
    """Run one iteration and send the updated visits. If ``remember`` is set, store them for the next convergence check."""
    visits = _compute_visits(block)
    yield from block.offer(offered=visits)
    if remember:
        yield block.keep(before=visits)


def settle(block: Block) -> Iterator[BlockMessage]:
    """Run one iteration and store the ``visits``, their ``total`` and their maximum absolute ``change``."""
    visits = _compute_visits(block)
    yield block.keep(
        visits=visits,
        total=visits.sum(),
        change=np.abs(visits - block["before"]).max(initial=0),
    )


def rows(block: Block) -> Iterator[pa.RecordBatch]:
    """Yield ``id, visits``."""
    yield pa.record_batch({"id": block["id"], "visits": block["visits"]})
