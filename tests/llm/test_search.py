"""Tests for exact and approximate top-k search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm import queries, search
from knotwork.llm.tasks import layout, prefix_forest
from knotwork.llm.tasks.ball_tree import BallTree
from knotwork.llm.tasks.leaderboard import TopKAccumulator
from knotwork.llm.tasks.prefix_forest import PrefixForest
from tests.llm.corpora import read_sample_rows, with_conflicting_columns

INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def make_embeddings_df(spark, rows, element_type=pa.float64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_top_k(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, start=1)
        ]
    return sorted(rows)


def make_leaderboard(matrix, query_rows, k, bar=-np.inf):
    thresholds = np.full(len(query_rows), bar)
    return TopKAccumulator(
        np.array(query_rows),
        matrix[query_rows],
        thresholds,
        np.arange(len(matrix)),
        matrix,
        k,
    )


def forest_matches(matrix, query_rows, k):
    """Search each tree as one shard, using the kth-best scores so far as thresholds for the next tree."""
    forest = PrefixForest.fit(
        matrix,
        len(matrix),
        np.linalg.norm(matrix, axis=1).max(),
        0.9,
        n_trees=8,
        seed=0,
    )
    results = []
    thresholds = np.full(len(query_rows), -np.inf)
    for keys in forest.place(matrix)[0].T:
        top_k = make_leaderboard(matrix, query_rows, k, thresholds)
        forest.search(
            top_k,
            forest.locate(top_k.queries, top_k.query_ids, None),
            **forest.index(matrix, keys)
        )
        results = results + matches(top_k)
        thresholds = top_k.bar
    return results


def compute_recall(actual, expected):
    """Return the fraction of expected ``(query_id, rank, vec_id, score)`` rows retrieved with a matching score."""
    return len(
        {(row[0], *row[-2:]) for row in actual}
        & {(row[0], *row[-2:]) for row in expected}
    ) / len(expected)


def matches(top_k):
    return [tuple(row.values()) for row in top_k.table().to_pylist()]


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((32, 16))
    centroids /= np.linalg.norm(centroids, axis=1)[:, None]
    return centroids[np.arange(n_rows) % 32] + rng.normal(0, 0.02, (n_rows, 16))


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60),
    st.integers(1, 5),
    st.integers(1, 8),
)
def test_ball_tree_matches_brute_force_with_tied_scores(rows, k, leaf_size):
    matrix = np.array(rows)
    top_k = make_leaderboard(matrix, list(range(len(rows))), k)
    BallTree.build(matrix, leaf_size).search(top_k)
    assert matches(top_k) == [
        (query_id, *rest)
        for query_id, _, *rest in brute_force_top_k(
            dict(enumerate(matrix)), range(len(rows)), k
        )
    ]


def test_bounds_prune_most_leaves_and_high_initial_threshold_prunes_all(monkeypatch):
    matrix = make_clustered_vectors(4096)
    visits = []
    original_scan = BallTree._scan
    monkeypatch.setattr(
        BallTree, "_scan", lambda *args: visits.extend(args[-1]) or original_scan(*args)
    )
    tree = BallTree.build(matrix, leaf_size=16)
    tree.search(make_leaderboard(matrix, list(range(50)), k=5, bar=5.0))
    assert not visits
    tree.search(make_leaderboard(matrix, list(range(50)), k=5))
    assert 0 < len(visits) < 0.25 * 50 * 256


@pytest.mark.parametrize("spread", [0.0, 1.0], ids=["equal lengths", "varied lengths"])
def test_forest_meets_recall_target_on_unclustered_vectors(spread):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 48)) * rng.lognormal(0, spread, (3000, 1))
    results = forest_matches(matrix, list(range(60)), k=20)
    assert (
        compute_recall(
            results, brute_force_top_k(dict(enumerate(matrix)), range(60), 20)
        )
        >= 0.9
    )


def test_forest_scans_few_candidates_on_clustered_vectors(monkeypatch):
    matrix = make_clustered_vectors(4096)
    candidate_counts = []
    original_screened = prefix_forest._screened
    monkeypatch.setattr(
        prefix_forest,
        "_screened",
        lambda *args: candidate_counts.append(args[-1].sum())
        or original_screened(*args),
    )
    assert (
        compute_recall(
            forest_matches(matrix, list(range(50)), k=5),
            brute_force_top_k(dict(enumerate(matrix)), range(50), 5),
        )
        >= 0.9
    )
    assert sum(candidate_counts) / 8 < 0.025 * 50 * 4096


def test_rejects_integers_that_could_overflow():
    matrix = np.full((2, 2), 2**31)
    with pytest.raises(OverflowError):
        BallTree.build(matrix, leaf_size=1).search(make_leaderboard(matrix, [0], k=1))
