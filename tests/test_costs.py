"""Tests for the shuffle, storage and memory costs of large-graph plans, and the correctness of their results."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from knotwork.operators import (
    distances,
)
from knotwork.operators.communities import CommunityGraph
from knotwork.plans import blocks
from knotwork.tasks.leaders import local_leaders
from tests.graphs import clique_ring


@pytest.fixture
def in_three_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "MIN_PACKED_ARCS", 1)
    monkeypatch.setattr(blocks, "partitions_for", lambda *_: 3)


def make_weak_communities(n_vertices):
    """Build ten-vertex communities with many cross edges, some self-loops and a hub, so convergence takes several passes."""
    rng = random.Random(1)
    internal_edges = [
        (v, v // 10 * 10 + rng.randrange(10), rng.randint(1, 9))
        for v in range(n_vertices)
        for _ in range(2)
    ]
    return internal_edges + [
        (v, rng.choice([0, rng.randrange(n_vertices)]), rng.randint(1, 5))
        for v in range(n_vertices)
    ]


def make_cliques_with_sparse_ids(n_vertices):
    """Build a ring of ten-vertex cliques with random, incompressible vertex IDs."""
    rng = random.Random(0)
    vertex_ids = [rng.getrandbits(62) for _ in range(n_vertices)]
    return [
        (vertex_ids[src], vertex_ids[dst])
        for src, dst in clique_ring(n_vertices // 10, size=10)
    ]


@pytest.fixture
def no_labelled_edges(monkeypatch):
    monkeypatch.setattr(
        CommunityGraph,
        "labelled_edges",
        lambda _: pytest.fail("labels were joined to the edges"),
    )


def test_local_leaders_uses_bounded_memory_per_edge():
    src = 2 * np.random.default_rng(0).permutation(200_000)
    edges = pa.record_batch(
        {"src": src, "dst": src + 1, "src_rank": -src, "dst_rank": -src - 1}
    )
    tracemalloc.start()
    try:
        (leaders,) = local_leaders([edges])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(leaders) == 2 * len(src) and np.array_equal(
        leaders["leader"], leaders["id"].to_numpy() | 1
    )
    assert peak_bytes < 80 * len(src)
