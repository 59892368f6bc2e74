"""Properties of the NumPy routines that run inside tasks, on random graphs."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from knotwork.tasks.leaders import local_leaders
from knotwork.tasks.searches import ComponentSources
from tests import brute_force

vertices = st.integers(-3, 8)
simple_graphs = st.lists(
    st.tuples(vertices, vertices).filter(lambda pair: pair[0] != pair[1]),
    min_size=1,
    unique_by=frozenset,
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def batches_to_rows(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@deterministic_settings
@given(simple_graphs, st.booleans(), st.none() | st.integers(1, 4), st.data())
def test_a_share_of_sources_agrees_with_a_listing_of_all_paths(
    edges, directed, max_depth, data
):
    neighbors = brute_force.build_adjacency(edges, directed)
    sources = data.draw(st.lists(st.sampled_from(sorted(neighbors)), unique=True))
    packs = [
        {"edges": [end for edge in pack for end in edge]}
        for pack in (edges[::2], edges[1::2])
    ]
    schema = pa.schema({"edges": pa.list_(pa.int64()), "source": pa.int64()})
    table = pa.Table.from_pylist(
        [packs[0], *({"source": source} for source in sources), packs[1]], schema
    )
    share = ComponentSources(table, directed, max_depth)

    reached = [
        (root, vertex, dist)
        for root in sources
        for vertex, dist in brute_force.distances(neighbors, root).items()
        if max_depth is None or dist <= max_depth
    ]
    assert sorted(batches_to_rows(share.distances())) == sorted(reached)
    counts = {
        (root, dist): n_vertices
        for root, dist, n_vertices in batches_to_rows(share.distance_counts())
    }
    assert counts == Counter((root, dist) for root, _, dist in reached)

    through, along = brute_force.path_loads(neighbors, sources, max_depth)
    routes = {
        vertex: [dist for _, end, dist in reached if end == vertex]
        for vertex in sorted(neighbors)
    }
    expected = [
        (vertex, pytest.approx(through[vertex]), len(hops), sum(hops))
        for vertex, hops in routes.items()
    ]
    assert batches_to_rows(share.vertex_loads()) == expected
    used = {edge: load for edge in edges if (load := along[edge] + along[edge[::-1]])}
    assert {
        (src, dst): load for src, dst, load in batches_to_rows(share.edge_loads())
    } == pytest.approx(used)


@deterministic_settings
@given(simple_graphs)
def test_the_leader_is_the_lowest_ranked_vertex_of_the_component(edges):
    src, dst = zip(*edges)
    batch = pa.record_batch({"src": src, "dst": dst, "src_rank": src, "dst_rank": dst})
    assert dict(batches_to_rows(local_leaders([batch]))) == brute_force.components(
        brute_force.build_adjacency(edges)
    )
