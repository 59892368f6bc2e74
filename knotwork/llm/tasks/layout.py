"""Mapping from the cells of a vector index to its shards."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from knotwork.llm.tasks.arrays import mix64

# Factor by which the search range around a query's first shard grows with each search round.
WAVE_GROWTH = 16


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of cells into equal-sized shards: adjacent cells share a shard and a hot cell spans many.

    An index may hold several consecutive replicas of the table's ``n_rows`` rows, each in ``per_copy`` shards.

    Attributes:
        offsets: the position of each cell's first row.
        radii: the distance from each cell's centre to its rows, if it has a centre.
    """

    offsets: np.ndarray
    radii: np.ndarray
    n_rows: int
    per_copy: int

    @property
    def n_shards(self) -> int:
        return int(self.offsets[-1]) // self.n_rows * self.per_copy

    @property
    def reaches(self) -> list[int]:
        """The maximum number of shards per replica that each search round may span, from one to all."""
        shard_limits = [1]
        while shard_limits[-1] < self.per_copy:
            shard_limits.append(min(shard_limits[-1] * WAVE_GROWTH, self.per_copy))
        return shard_limits

    def shard_at(self, positions: np.ndarray) -> np.ndarray:
        replicas, local_positions = np.divmod(positions, self.n_rows)
        return replicas * self.per_copy + local_positions // -(
            -self.n_rows // self.per_copy
        )

    def deal(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Assign each id to one of its cell's shards by hashing the id. The cells must be non-empty."""
        sizes = (self.offsets[cells + 1] - self.offsets[cells]).astype(np.uint64)
        return self.shard_at(
            self.offsets[cells]
            + (mix64(ids.astype(np.uint64)) % sizes).astype(np.int64)
        )
