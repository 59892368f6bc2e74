"""Tests that sequence packing includes every token exactly once and limits padding."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm import packing, queries
from knotwork.llm.tasks.differencing import largest_differencing, plan_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
)


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def contiguous_length(spans):
    """Assert that the ``(start, length)`` spans are contiguous from 0 and return their total length."""
    starts, lengths = zip(*sorted(spans))
    assert min(lengths) > 0 and list(starts) == [0, *accumulate(lengths)][:-1]
    return sum(lengths)


def sequence_lengths(chunks, ids_by_doc):
    """Assert that chunks cover each document and sequence without gaps or overlaps, and return the sequence lengths."""
    doc_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        doc_spans[chunk.doc_id].append((chunk.start, chunk.length))
        sequence_spans[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert {
        doc_id: contiguous_length(spans) for doc_id, spans in doc_spans.items()
    } == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    return [contiguous_length(spans) for spans in sequence_spans.values()]


@pytest.mark.parametrize(
    ("n_windows", "totals"), [(2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_largest_differencing_matches_known_partitions(n_windows, totals):
    windows = largest_differencing(
        [(length, 0) for length in (8, 7, 6, 5, 4)], n_windows
    )
    assert [total for total, _ in windows] == totals


@pytest.mark.parametrize("n_windows", [2, 3, 7, 40])
def test_largest_differencing_matches_reference_implementation(n_windows):
    lengths = np.random.default_rng(n_windows).integers(1, 10**12, 90).tolist()
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert [
        total
        for total, _ in largest_differencing(
            [(length, 0) for length in lengths], n_windows
        )
    ] == partitions[0]


def test_adds_windows_up_to_padding_limit_then_splits_documents():
    offsets = [0, 6, 12, 18]
    assert [total for total, _ in plan_windows(offsets, 10, max_padding=0.5)] == [
        6,
        6,
        6,
    ]
    assert [total for total, _ in plan_windows(offsets, 10, max_padding=0.1)] == [8, 10]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 70), min_size=1, max_size=60),
    st.integers(1, 32),
    st.sampled_from([0, 0.05, 0.6]),
)
def test_packs_arbitrary_lengths_within_padding_limit(lengths, capacity, max_padding):
    windows = plan_windows([0, *accumulate(lengths)], capacity, max_padding)
    assert contiguous_length(
        (start, length) for _, chunks in windows for length, start in chunks
    ) == sum(lengths)
    assert all(
        total == sum(length for length, _ in chunks) <= capacity
        for total, chunks in windows
    )
    assert len(windows) <= max(
        -(-sum(lengths) // capacity), sum(lengths) / (capacity * (1 - max_padding))
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(
    spark, vocabulary, tokenizer
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(generate_words(seed, seed)) for seed in range(40)),
            ]
        )
    ) | {None: "no id"}
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in texts.items()
    }
    docs_df = make_documents_df(spark, texts.items())
    packed_df = packing.pack_documents(
        docs_df, vocabulary, end_id=1, capacity=64, lot_bytes=150_000
    )
    chunks = packed_df.collect()
    assert max(sequence_lengths(chunks, ids_by_doc)) == 64
    assert all(
        chunk.ids == as_bytes(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )

    repacked_df = packing.pack_documents(
        docs_df.repartition(3), vocabulary, end_id=1, capacity=64, lot_bytes=150_000
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_padded_sequences(
            repacked_df, pad_id=7, capacity=64
        ).collect()
    }
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    assert all(
        row.ids[4 * row.n_tokens :] == as_bytes([7] * (64 - row.n_tokens))
        for row in sequences.values()
    )


@pytest.mark.parametrize(("text", "n_ids"), [("a b c", 4), ("a b", 2048)])
def test_padding_can_be_skipped_for_power_of_two_lengths(
    spark, vocabulary, text, n_ids
):
    packed_df = packing.pack_documents(
        make_documents_df(spark, [(5, text)]), vocabulary, end_id=1
    )
    assert (
        len(
            packing.build_padded_sequences(packed_df, pad_id=1, spare_powers=True)
            .first()
            .ids
        )
        == 4 * n_ids
    )


def test_job_keeps_padding_within_one_percent(spark, larger_data_dir, tokenizer):
    texts = read_sample_rows(larger_data_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in texts
    }
    chunks = queries.sequence_packing(spark, larger_data_dir).collect()
    lengths = sequence_lengths(chunks, ids_by_doc)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)
    assert all(
        row.ids_crc32
        == zlib.crc32(as_bytes(ids_by_doc[row.doc_id][row.start :][: row.length]))
        for row in chunks
    )
