"""Per-block tasks for forward shortest-path counting and backward dependency accumulation (Brandes, 2001).

Searches run as a batch, one in each of the ``width`` columns of a matrix with a row per vertex. The cells at
distance ``d`` are stored once, as a BFS level: the mask ``at<d>``, their ``paths<d>`` and later their ``credit<d>``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from knotwork.tasks.blocks import MAX_VISITS_PER_BATCH, Block, BlockMessage

# Sentinel distance for unreached cells, chosen so that it is never one hop from a valid distance.
_UNREACHED = -2


def _unpack_mask(block: Block, name: str, width: int) -> np.ndarray:
    return (
        np.unpackbits(block[name], count=len(block) * width)
        .view(bool)
        .reshape(-1, width)
    )


def _process_frontier(
    block: Block, frontier: np.ndarray, visited: np.ndarray | bool, dist: int
) -> Iterator[BlockMessage]:
    level_mask = (frontier > 0) & np.logical_not(visited)
    yield block.keep(
        seen=np.packbits(visited | level_mask), n_reached=np.count_nonzero(level_mask)
    )
    yield block.keep(
        **{f"at{dist}": np.packbits(level_mask), f"paths{dist}": frontier[level_mask]}
    )


def start(block: Block, roots: np.ndarray) -> Iterator[BlockMessage]:
    """Initialize level 0 with a path count of 1 for each root."""
    frontier = np.zeros((len(block), len(roots)))
    root_idx, vertex_idx = block.places(roots)
    frontier[vertex_idx, root_idx] = 1
    return _process_frontier(block, frontier, False, 0)


def send(block: Block, dist: int, width: int) -> Iterator[BlockMessage]:
    """Send a level's path counts to its neighbours, or its credit per path once credit has been computed."""
    level_mask = _unpack_mask(block, f"at{dist}", width)
    n_paths = block[f"paths{dist}"]
    vertex_idx = np.flatnonzero(level_mask.any(axis=1))
    if f"credit{dist}" in block:
        values = block[f"credit{dist}"] / n_paths
    else:
        values = (
            n_paths.astype(np.uint16) if n_paths.max(initial=0) < 2**16 else n_paths
        )
    frontier = np.zeros((len(vertex_idx), width), values.dtype)
    frontier[level_mask[vertex_idx]] = values
    return block.spread(frontier, vertex_idx)


def outward(block: Block, dist: int, width: int) -> Iterator[BlockMessage]:
    """Run a forward step: build a new level from the unvisited cells that received path counts."""
    return _process_frontier(
        block,
        block.gathered(np.add, width, np.float64),
        _unpack_mask(block, "seen", width),
        dist,
    )


def inward(block: Block, dist: int, width: int) -> Iterator[BlockMessage]:
    """Run a backward step: set each cell's credit to 1 plus its share of the next level's credit."""
    credit_per_path = block.gathered(np.add, width, np.float64)[
        _unpack_mask(block, f"at{dist}", width)
    ]
    yield block.keep(**{f"credit{dist}": 1 + block[f"paths{dist}"] * credit_per_path})


def _merge_layers(block: Block, width: int, *names: str) -> list[np.ndarray]:
    """Merge all levels into a dense distance matrix and one matrix for each of ``names``."""
    dists = np.full(
        (len(block), width),
        _UNREACHED,
        np.min_scalar_type(_UNREACHED - block.count("at")),
    )
    matrices = [np.zeros(dists.shape) for _ in names]
    for dist in range(block.count("at")):
        cell_idx = np.flatnonzero(_unpack_mask(block, f"at{dist}", width))
        dists.put(cell_idx, dist)
        for name, matrix in zip(names, matrices):
            matrix.put(cell_idx, *block.parts(f"{name}{dist}"))
    return [dists, *matrices]


def reached(block: Block, roots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield ``root, id, dist, n_paths`` for each reached cell, plus ``credit`` if it has been computed."""
    for dist in range(block.count("at")):
        vertex_idx, root_idx = np.nonzero(_unpack_mask(block, f"at{dist}", len(roots)))
        columns = {
            "root": roots[root_idx],
            "id": block["id"][vertex_idx],
            "dist": np.full(len(vertex_idx), dist, np.int32),
        }
        credit_column = {"credit": block[f"credit{dist}"]} if "credit0" in block else {}
        yield pa.record_batch(
            {**columns, "n_paths": block[f"paths{dist}"], **credit_column}
        )


def distance_lists(block: Block, width: int) -> Iterator[pa.RecordBatch]:
    """Yield ``id, dists`` for vertices reached by at least one root. Roots that do not reach it get a negative distance."""
    (dists,) = _merge_layers(block, width)
    vertex_idx = np.flatnonzero((dists >= 0).any(axis=1))
    offsets = np.arange(len(vertex_idx) + 1, dtype=np.int32) * width
    dist_arrays = pa.ListArray.from_arrays(
        offsets, dists[vertex_idx].ravel().astype(np.int32)
    )
    yield pa.record_batch({"id": block["id"][vertex_idx], "dists": dist_arrays})


def add_vertex_loads(block: Block, width: int) -> Iterator[BlockMessage]:
    """Accumulate in ``sums`` each vertex's load, the number of roots that reach it and their total distance."""
    dists, credit = _merge_layers(block, width, "credit")
    terms = [
        (credit - 1).sum(axis=1, where=dists > 0),
        (dists >= 0).sum(axis=1),
        dists.sum(axis=1, where=dists > 0),
    ]
    yield block.keep(sums=sum(block.parts("sums"), np.array(terms)))


def vertex_loads(block: Block) -> Iterator[pa.RecordBatch]:
    """Yield the accumulated vertex ``sums`` as ``id, load, reached_by, hops``."""
    load = block["sums"][0]
    counts = block["sums"][1:].astype(np.int64)
    yield pa.record_batch(
        [block["id"], load, *counts], ["id", "load", "reached_by", "hops"]
    )


def offer_ids(block: Block) -> Iterator[BlockMessage]:
    """Send vertex ids to neighbouring blocks so they can identify the sources of their arcs."""
    return block.offer(near_id=block["id"])


def offer_paths(block: Block, width: int) -> Iterator[BlockMessage]:
    """Send each vertex's distances and path counts to neighbouring blocks."""
    dists, n_paths = _merge_layers(block, width, "paths")
    downcast_paths = (
        n_paths.astype(np.uint32) if n_paths.max(initial=0) < 2**32 else n_paths
    )
    return block.offer(near_dist=dists, near_paths=downcast_paths)


def _iter_shortest_path_arcs(
    block: Block, dists: np.ndarray, n_paths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the arcs on shortest paths, their target cells, and the fraction of each cell's paths that use the arc."""
    width = dists.shape[1]
    source_offset = 0
    arc_offset = 0
    batch_size = max(1, MAX_VISITS_PER_BATCH // width)
    for source_dists, source_paths in zip(
        block.parts("near_dist"), block.parts("near_paths")
    ):
        sources = np.repeat(
            np.arange(len(source_dists)),
            block["arc_counts"][source_offset:][: len(source_dists)],
        )
        for batch_start in range(0, len(sources), batch_size):
            source = sources[batch_start : batch_start + batch_size]
            target = block["arc_target"][arc_offset + batch_start :][
                : len(source)
            ].astype(np.int64)
            arc_idx, root_idx = np.divmod(
                np.flatnonzero(source_dists[source] + 1 == dists[target]), width
            )
            target_cells = target[arc_idx] * width + root_idx
            source_cells = source[arc_idx] * width + root_idx
            yield arc_offset + batch_start + arc_idx, target_cells, source_paths.take(
                source_cells
            ) / n_paths.take(target_cells)
        source_offset = source_offset + len(source_dists)
        arc_offset = arc_offset + len(sources)


def steps(block: Block, roots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield ``root, src, dst`` for the arcs on shortest paths, plus ``path_share, flow`` if credit has been computed."""
    dists, n_paths, *credit = _merge_layers(
        block, len(roots), "paths", *["credit"] * ("credit0" in block)
    )
    src_ids = block.along_arcs(block["near_id"])
    for arcs, target_cells, path_share in _iter_shortest_path_arcs(
        block, dists, n_paths
    ):
        vertex_idx, root_idx = np.divmod(target_cells, len(roots))
        flow_columns = (
            {
                "path_share": path_share,
                "flow": path_share * credit[0].take(target_cells),
            }
            if credit
            else {}
        )
        yield pa.record_batch(
            {
                "root": roots[root_idx],
                "src": src_ids[arcs],
                "dst": block["id"][vertex_idx],
                **flow_columns,
            }
        )


def _sum_arc_flows(block: Block, width: int, first_unit: bool) -> np.ndarray:
    dists, n_paths, credit = _merge_layers(block, width, "paths", "credit")
    if not first_unit:
        credit[dists == 1] -= 1
    sums = sum(block.parts("sums"), np.zeros((3, len(block["arc_target"]))))
    for arcs, target_cells, path_share in _iter_shortest_path_arcs(
        block, dists, n_paths
    ):
        flow = path_share * credit.take(target_cells)
        for total, term in zip(sums, (1.0, flow, flow * flow)):
            np.add.at(total, arcs, term)
    return sums


def add_arc_loads(block: Block, width: int, first_unit: bool) -> Iterator[BlockMessage]:
    """Accumulate in ``sums`` the number of roots that use each arc, their flows and their squared flows.

    If ``first_unit`` is false, flows exclude the unit that a root sends to each direct neighbour.
    """
    yield block.keep(sums=_sum_arc_flows(block, width, first_unit))


def arc_loads(block: Block) -> Iterator[pa.RecordBatch]:
    """Yield the accumulated arc ``sums`` as ``id, neighbor, n_users, load, squares``, skipping unused arcs."""
    n_users, *moments = block["sums"]
    endpoints = [block.along_arcs(block["near_id"]), block["id"][block["arc_target"]]]
    loads = pa.table(
        [*endpoints, n_users.astype(np.int64), *moments],
        ["id", "neighbor", "n_users", "load", "squares"],
    )
    yield from loads.filter(n_users > 0).to_batches(MAX_VISITS_PER_BATCH)


def offer_members(block: Block, width: int) -> Iterator[BlockMessage]:
    """Send each vertex's id, ``community``, distances and path counts to neighbouring blocks."""
    yield from offer_paths(block, width)
    yield from block.offer(near_id=block["id"], near_community=block["community"])


def bridge_loads(block: Block, width: int) -> pa.Table:
    """Add the final batch of flows to ``sums`` and return the inter-community arcs with a positive load."""
    load = _sum_arc_flows(block, width, first_unit=True)[1]
    target = block["arc_target"]
    source = block.along_arcs(np.arange(len(block["near_id"]), dtype=np.int32))
    arcs = np.flatnonzero(
        (load > 0) & (block["near_community"][source] != block["community"][target])
    )
    source, target = source[arcs], target[arcs]
    labels = {
        "src_community": block["near_community"][source],
        "dst_community": block["community"][target],
    }
    return pa.table(
        {
            "src": block["near_id"][source],
            "dst": block["id"][target],
            **labels,
            "load": load[arcs],
        }
    )
