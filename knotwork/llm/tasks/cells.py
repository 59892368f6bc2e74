"""Candidate pair generation for a set similarity join, pruning pairs within each grid cell before they are emitted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from knotwork.llm.tasks.arrays import (
    get_string_buffers,
    expand_ranges,
    lists_to_matrix,
    lengths_to_offsets,
    run_offsets,
)

_PAIR_BATCH_SIZE = 1 << 16
_WORD_BATCH_SIZE = 1 << 20

# Most pairs are dissimilar enough to be pruned by signatures XOR-folded to a quarter of their width.
_FOLD_FACTORS = (4, 1)

# At or above this many pairs, comparing a cell's signatures as a matrix is cheaper than enumerating the pairs.
CROWDED_PAIRS = 20_000

Pairs = tuple[np.ndarray, np.ndarray]


def rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that no cell is split across output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start or (pending and pending[0]["cell"][0].as_py() != cells[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_cell_start]])
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield pa.Table.from_batches(pending)


class Signatures:
    """Bitmap signatures with power-of-two widths. Each bit is the parity of the shingles that hash to it.

    The Hamming distance between two signatures is therefore a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020). XORing a signature's halves gives the signature of half the width.
    """

    def __init__(self, column: pa.ChunkedArray):
        data, offsets = get_string_buffers(column.combine_chunks())
        words = data.copy().view(np.uint64)
        starts = offsets[:-1] // 8
        widths = np.diff(offsets) // 8

        @cache
        def fold_to_width(width: int) -> tuple[np.ndarray, np.ndarray]:
            positions = np.cumsum(widths >= width) - 1
            matrix = np.empty((positions[-1] + 1, width), np.uint64)
            for source_width in np.unique(widths[widths >= width]).tolist():
                rows = np.flatnonzero(widths == source_width)
                parts = words[starts[rows, None] + np.arange(source_width)].reshape(
                    len(rows), -1, width
                )
                matrix[positions[rows]] = np.bitwise_xor.reduce(parts, axis=1)
            return matrix, positions

        self.widths, self._folded = widths, fold_to_width

    def differences(
        self, left: np.ndarray, right: np.ndarray, fold_factor: int
    ) -> np.ndarray:
        """Return the Hamming distance of each row pair, at the pair's smaller width divided by ``fold_factor``."""
        widths = np.maximum(
            1, np.minimum(self.widths[left], self.widths[right]) // fold_factor
        )
        distances = np.empty(len(left), np.int64)
        for width in np.flatnonzero(np.bincount(widths)).tolist():
            (matrix, positions), pairs = self._folded(width), np.flatnonzero(
                widths == width
            )
            for chunk in np.array_split(
                pairs, -(-len(pairs) * width // _WORD_BATCH_SIZE)
            ):
                diff_bits = matrix.take(positions[left[chunk]], axis=0) ^ matrix.take(
                    positions[right[chunk]], axis=0
                )
                distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, budgets: np.ndarray, fold_factor: int
    ) -> Iterator[Pairs]:
        """Yield the (left, right) row pairs whose :meth:`differences` are at most the sum of their two budgets."""
        for left_rows, right_rows in product(
            self._by_width(left), self._by_width(right)
        ):
            matrix, positions = self._folded(
                max(
                    1,
                    min(self.widths[left_rows[0]], self.widths[right_rows[0]])
                    // fold_factor,
                )
            )
            right_words = matrix[positions[right_rows]].T.copy()
            right_budgets = budgets[right_rows]
            for chunk in np.array_split(
                left_rows, -(-len(left_rows) * len(right_rows) // _PAIR_BATCH_SIZE)
            ):
                slack = budgets[chunk, None] + right_budgets
                for left_word, right_word in zip(
                    matrix[positions[chunk]].T, right_words
                ):
                    slack -= np.bitwise_count(left_word[:, None] ^ right_word)
                if len(matches := np.flatnonzero(slack >= 0)):
                    yield chunk[matches // len(right_rows)], right_rows[
                        matches % len(right_rows)
                    ]

    def _by_width(self, rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[self.widths[rows] == width] for width in np.unique(self.widths[rows])
        ]


def _generate_pivot_pairs(
    cells: np.ndarray, is_pivot: np.ndarray, signatures: Signatures, budgets: np.ndarray
) -> Iterator[Pairs]:
    """Pair each pivot with the non-pivot rows of its cell, prefiltering by signature distance in large cells."""
    pivots = np.flatnonzero(is_pivot)
    non_pivots = np.flatnonzero(~is_pivot)
    starts = np.searchsorted(cells[non_pivots], cells[pivots])
    lengths = np.searchsorted(cells[non_pivots], cells[pivots], side="right") - starts
    cell_offsets = run_offsets(cells[pivots])
    for cell in np.flatnonzero(
        np.diff(cell_offsets) * lengths[cell_offsets[:-1]] >= CROWDED_PAIRS
    ):
        first, stop = cell_offsets[cell : cell + 2]
        cell_rows = non_pivots[starts[first] : starts[first] + lengths[first]]
        yield from signatures.close_pairs(
            pivots[first:stop], cell_rows, budgets, _FOLD_FACTORS[0]
        )
        lengths[first:stop] = 0
    for first, stop in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // _PAIR_BATCH_SIZE).tolist()
    ):
        chunk = slice(first, stop)
        yield np.repeat(pivots[chunk], lengths[chunk]), non_pivots[
            expand_ranges(starts[chunk], lengths[chunk])
        ]


def generate_candidate_pairs(
    rows: pa.Table, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of a ``pivot`` and a non-pivot row in the same cell that pass every pruning filter.

    The threshold caps the symmetric difference of two matching sets. Shingles unique to one document
    always count towards it. The remainder has two lower bounds: the per-fragment differences in segment
    size, and the signature distance. ``slack`` is the budget left after subtracting the signature distance.
    """
    cells, ids, components, sizes, n_shared, max_partner_sizes, is_pivot = (
        rows[name].to_numpy()
        for name in (
            "cell",
            "doc_id",
            "component",
            "size",
            "n_shared",
            "reach",
            "pivot",
        )
    )
    segment_sizes = lists_to_matrix(rows["segment_sizes"])
    signatures = Signatures(rows["signature"])
    numer, denom = threshold.as_integer_ratio()
    # Each set's share of a pair's difference budget, rounded up so that two shares never sum to less than the total.
    budgets = (
        -(-sizes * (denom - numer) // (denom + numer)) - (sizes - n_shared)
    ).astype(np.int32)
    for left, right in _generate_pivot_pairs(cells, is_pivot, signatures, budgets):
        passes_size_filter = (sizes[left] <= max_partner_sizes[right]) & (
            sizes[right] <= max_partner_sizes[left]
        )
        mask = passes_size_filter & (components[left] != components[right])
        left, right = left[mask], right[mask]
        total_size = sizes[left] + sizes[right]
        max_diff = total_size * (denom - numer) // (denom + numer) - (
            total_size - n_shared[left] - n_shared[right]
        )
        for fold_factor in _FOLD_FACTORS:
            slack = max_diff - signatures.differences(left, right, fold_factor)
            left, right, max_diff, slack = (
                column[slack >= 0] for column in (left, right, max_diff, slack)
            )
        mask = (
            np.abs(segment_sizes[left] - segment_sizes[right]).sum(axis=1) <= max_diff
        )
        left, right = np.where(ids[left] < ids[right], (left, right), (right, left))[
            :, mask
        ]
        if len(left):
            columns = [
                ids[left],
                ids[right],
                components[left],
                components[right],
                slack[mask],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "other_id", "component", "other_component", "slack"]
            )
