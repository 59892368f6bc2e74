"""Array-based utilities for batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.tasks.arrays import lengths_to_offsets, run_offsets

# Per-row overhead added to the text size, so that a byte limit also limits the row count.
ROW_BYTES = 128


def bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into evenly sized slices, each exceeding ``max_bytes`` by at most one text."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )
    n_slices = -(-offsets[-1] // max_bytes)
    for start, stop in pairwise(
        run_offsets(offsets[:-1] * n_slices // max(1, offsets[-1])).tolist()
    ):
        yield slice(start, stop)


def map_characters(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Apply ``func`` to every character of a text, evaluating it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points.max(initial=0) + 1, dtype)
    lookup_table[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup_table[code_points]


def join_as_lines(texts: pa.Array) -> tuple[str, np.ndarray]:
    """Join texts with a newline before and after each, and return the result with their start offsets.

    Nulls are treated as empty strings.
    """
    lines = texts.fill_null("").to_pylist()
    return (
        "\n".join(["", *lines, ""]),
        lengths_to_offsets([len(line) + 1 for line in lines]) + 1,
    )
