"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm import counting, queries
from knotwork.llm.jaccard import JaccardJoin
from knotwork.llm.tasks.cells import (
    Signatures,
    generate_candidate_pairs,
    rebatch_by_cell,
)
from knotwork.llm.tasks.shingles import compute_parity_signature
from tests.llm.corpora import extract_shingles, read_sample_rows


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_overlapping_texts(n_docs):
    """Generate mostly similar texts from a small vocabulary, so pairs fall on both sides of any threshold."""
    rng = random.Random(3)
    return {
        i - 5: " ".join(rng.sample("abcdefghijklmn", rng.randint(5, 9)))
        for i in range(n_docs)
    }


def make_templated_texts(n_docs, n_slots=20):
    """Generate texts from a 300-word template, filling each slot with one of four words."""
    rng = random.Random(5)
    slots = range(7, 7 + 14 * n_slots, 14)
    word_lists = (
        [
            f"w{pos}-{rng.randrange(4)}" if pos in slots else f"w{pos}"
            for pos in range(300)
        ]
        for _ in range(n_docs)
    )
    return dict(enumerate(map(" ".join, word_lists)))


def make_cell_rows(sets, threshold):
    """Build a pivot and a non-pivot row for each ``(cell, shared hashes, unshared hash count)``, sorted by cell."""
    rows = [
        {
            "cell": cell,
            "doc_id": doc_id,
            "component": doc_id,
            "size": len(shared) + n_unshared,
            "n_shared": len(shared),
            "reach": 10**9,
            "segment_sizes": [len(shared)],
            "signature": compute_parity_signature(
                np.array(list(shared)), len(shared) + n_unshared, threshold
            ),
            "pivot": is_pivot,
        }
        for doc_id, (cell, shared, n_unshared) in enumerate(sets)
        for is_pivot in (True, False)
    ]
    return pa.Table.from_pylist(rows).sort_by("cell")


def collect_candidate_pairs(rows, threshold):
    return sorted(
        tuple(row.values())
        for pairs in generate_candidate_pairs(rows, threshold)
        for row in pairs.to_pylist()
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=2),
    st.sampled_from([1, 4]),
)
def test_signature_distance_never_exceeds_symmetric_difference_at_any_width(sets, fold):
    signatures = pa.chunked_array(
        [
            [
                compute_parity_signature(
                    np.array(list(hashes)), len(hashes), Fraction(1, 2)
                )
                for hashes in sets
            ]
        ]
    )
    assert Signatures(signatures).differences(
        np.array([0]), np.array([1]), fold
    ) <= len(sets[0] ^ sets[1])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 4), st.integers(5, 45), st.integers(0, 2)
        ),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
    st.sampled_from([1, 10]),
)
def test_oversized_cells_yield_same_candidates_without_false_negatives(
    ranges, threshold, pair_limit
):
    sets = [
        (cell, set(range(start, stop)), n_unshared)
        for cell, start, stop, n_unshared in ranges
    ]
    rows = make_cell_rows(sets, threshold)
    with patch("knotwork.llm.tasks.cells.CROWDED_PAIRS", pair_limit):
        candidates = collect_candidate_pairs(rows, threshold)
    assert candidates == collect_candidate_pairs(rows, threshold)
    assert {pair[:2] for pair in candidates} >= {
        (left_id, right_id)
        for (left_id, (left_cell, left, n_left_only)), (
            right_id,
            (right_cell, right, n_right_only),
        ) in combinations(enumerate(sets), 2)
        if left_cell == right_cell
        and len(left & right)
        >= threshold * (len(left | right) + n_left_only + n_right_only)
    }


def test_cell_of_templated_texts_compares_fewer_pairs_than_rows(monkeypatch):
    shingle_ids = {}
    threshold = Fraction(9, 10)
    compared_pairs = []
    original_differences = Signatures.differences

    def record_comparisons(signatures, left, right, fold):
        compared_pairs.extend(zip(left, right))
        return original_differences(signatures, left, right, fold)

    monkeypatch.setattr(Signatures, "differences", record_comparisons)
    doc_shingles = (
        sorted(extract_shingles(text, 3)) for text in make_templated_texts(600).values()
    )
    sets = [
        (
            0,
            {shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles},
            0,
        )
        for shingles in doc_shingles
    ]
    rows = make_cell_rows([*sets, sets[0]], threshold)
    assert (0, 600) in {pair[:2] for pair in collect_candidate_pairs(rows, threshold)}
    assert len(set(compared_pairs)) < len(rows)


def test_rebatching_keeps_each_cell_in_one_batch():
    batches = [
        pa.record_batch({"cell": pa.array(cells, "i8")})
        for cells in ([1, 2], [2], [], [3], [3, 4, 5], [5])
    ]
    assert [rows["cell"].to_pylist() for rows in rebatch_by_cell(batches)] == [
        [1],
        [2, 2],
        [3, 3, 4],
        [5, 5],
    ]
