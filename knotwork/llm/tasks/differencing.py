"""Balanced sequence packing using the multiway largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from knotwork.llm.tasks.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

# A piece is (length, start offset in the concatenated tokens of all documents). A window is (total length, pieces).
Piece = tuple[int, int]
Window = tuple[int, list[Piece]]


def largest_differencing(
    pieces: Sequence[Piece], n_windows: int, initial_windows: Sequence[Window] = ()
) -> list[Window]:
    """Distribute pieces over ``n_windows`` windows with nearly equal totals, and return the non-empty windows.

    Each piece starts as its own partial partition, and ``initial_windows`` forms one more. The two
    partitions with the largest spread between their fullest and emptiest window are merged, pairing the
    fullest of one with the emptiest of the other, until one remains. A partition stores only its non-empty
    windows, in ascending order.
    """

    def make_heap_entry(
        partition_id: int, windows: list[Window]
    ) -> tuple[int, int, list[Window]]:
        min_total = windows[0][0] if len(windows) == n_windows else 0
        return min_total - windows[-1][0], partition_id, windows

    partitions = [sorted(initial_windows), *([(piece[0], [piece])] for piece in pieces)]
    heap = sorted(
        make_heap_entry(partition_id, windows)
        for partition_id, windows in enumerate(partitions)
        if windows
    )
    while len(heap) > 1:
        (_, partition_id, windows), (_, _, other_windows) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        n_paired = max(0, len(windows) + len(other_windows) - n_windows)
        for idx, (total, window_pieces) in enumerate(reversed(windows[:n_paired])):
            other_windows[idx] = (
                total + other_windows[idx][0],
                window_pieces + other_windows[idx][1],
            )
        del windows[:n_paired]
        for window in other_windows:
            bisect.insort(windows, window)
        heapq.heappush(heap, make_heap_entry(partition_id, windows))
    return heap[0][2] if heap else []


def _trim_overflow(window: Window, capacity: int) -> tuple[Window, list[Piece]]:
    """Trim a window to capacity and return it with the overflow, truncating the shortest piece that covers the excess."""
    excess = window[0] - capacity
    pieces = sorted(window[1])
    overflow = []
    while excess > 0:
        length, start = pieces.pop(
            min(bisect.bisect(pieces, (excess,)), len(pieces) - 1)
        )
        new_length = max(0, length - excess)
        pieces += [(new_length, start)] if new_length else []
        overflow.append((length - new_length, start + new_length))
        excess -= length - new_length
    return (min(window[0], capacity), pieces), overflow


def plan_windows(
    offsets: Sequence[int], capacity: int, max_padding: float
) -> list[Window]:
    """Pack the documents delimited by ``offsets`` into windows of at most ``capacity`` tokens.

    Documents are first split into full windows, and the remainders are balanced by largest differencing.
    The window count starts at the minimum and grows while any window overflows. Once growing it would
    exceed the ``max_padding`` ratio, the overflow is split off and redistributed instead.
    """
    pieces = [
        (min(capacity, end - pos), pos)
        for start, end in pairwise(offsets)
        for pos in range(start, end, capacity)
    ]
    full_windows = [(capacity, [piece]) for piece in pieces if piece[0] == capacity]
    remainders = [piece for piece in pieces if piece[0] < capacity]
    n_windows = -(-offsets[-1] // capacity) - len(full_windows)
    step = 1
    max_windows = int(offsets[-1] / (capacity * (1 - max_padding))) - len(full_windows)
    windows = largest_differencing(remainders, n_windows)
    while windows and windows[-1][0] > capacity:
        if n_windows < max_windows:
            n_windows = min(n_windows + step, max_windows)
            step = 2 * step
            windows = largest_differencing(remainders, n_windows)
        else:
            trimmed, overflows = zip(
                *(_trim_overflow(window, capacity) for window in windows)
            )
            windows = largest_differencing(
                [piece for overflow in overflows for piece in overflow],
                n_windows,
                trimmed,
            )
    return full_windows + windows


def pack_group(
    doc_ids: pa.Array,
    token_ids: pa.ListArray,
    end_id: int,
    capacity: int,
    max_padding: float,
) -> pa.Table:
    """Pack one or more tokenized documents and return one row per piece, with windows numbered from 0."""
    ends = token_ids.offsets.to_numpy()[1:]
    tokens = np.insert(token_ids.values.to_numpy(), ends, end_id).astype("<u4")
    offsets = lengths_to_offsets(np.diff(ends, prepend=0) + 1)
    totals, pieces_by_window = zip(
        *plan_windows(offsets.tolist(), capacity, max_padding)
    )
    lengths, starts = np.array(
        [piece for pieces in pieces_by_window for piece in pieces]
    ).T
    window_idx = lengths_to_parent_indices([len(pieces) for pieces in pieces_by_window])
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    boundaries = np.append(np.sort(starts), len(tokens))
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - offsets[doc_idx],
            "length": lengths,
            "ids": binary_array(tokens, boundaries * tokens.itemsize)
            .take(np.searchsorted(boundaries, starts))
            .cast(pa.binary()),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "window": window_idx,
            "offset": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(totals)[window_idx],
        }
    )
