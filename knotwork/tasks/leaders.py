"""Map-side combiner for connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_EDGES = 2_000_000


def local_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the lowest-ranked vertex connected to it by this task's edges.

    Reads ``src, dst, src_rank, dst_rank``, where ranks are unique per vertex, and yields
    ``id, leader``. Edges are processed in chunks, so a vertex may appear in several rows.
    """
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= CHUNK_EDGES:
            yield _find_representatives(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _find_representatives(pa.Table.from_batches(chunk))


def _index_vertices(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Assign dense indices to the vertices in rank order.

    Returns one position of each vertex in the concatenated ``src`` and ``dst`` columns, and the indices of both
    endpoints of every edge. An in-place sort with 32-bit indices uses far less memory than ``np.unique``.
    """
    ranks = np.concatenate([*edges["src_rank"].chunks, *edges["dst_rank"].chunks])
    order = np.argsort(ranks).astype(np.int32)
    ranks.sort()
    is_first = np.r_[True, ranks[1:] != ranks[:-1]]
    endpoints = np.empty(len(order), np.int32)
    endpoints[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], endpoints.reshape(2, -1)


def _find_representatives(edges: pa.Table) -> pa.RecordBatch:
    vertex_positions, endpoints = _index_vertices(edges)
    ids = np.concatenate([*edges["src"].chunks, *edges["dst"].chunks])[vertex_positions]
    parent = np.arange(len(ids), dtype=np.int32)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"id": ids, "leader": ids[parent]})
