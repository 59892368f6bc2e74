"""Approximate maximum inner-product search with an LSH forest of hash prefixes (Bawa et al., 2005).

Vectors are scaled by the largest norm in the table and mapped onto the unit sphere with one extra coordinate,
so the largest inner product becomes the smallest angle (Neyshabur and Srebro, 2015). Each hash bit records
the side of a random hyperplane, and two vectors agree on it with probability ``1 - angle / pi``.

Each tree is the whole table sorted by hash, so the rows that share a prefix form a contiguous range, as does
each shard. A key is the tree index followed by the hash bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from knotwork.llm.tasks.arrays import expand_ranges, run_offsets
from knotwork.llm.tasks.layout import ShardLayout
from knotwork.llm.tasks.leaderboard import ROUNDING_TOLERANCE, TopKAccumulator

_BITS = 32

# Queries that scan the same range share one matrix product if the range has at least this many rows.
_SHARED_RANGE_ROWS = 8
_PRODUCTS_AT_ONCE = 1 << 20


def _prefix_range(
    keys: np.ndarray, depth: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest and largest keys that share the first ``depth`` hash bits with each key."""
    suffix_mask = (1 << (_BITS - np.asarray(depth, np.int64))) - 1
    return keys & ~suffix_mask, keys | suffix_mask


@dataclass(frozen=True)
class PrefixForest:
    """An LSH forest, defined by the hyperplanes of each tree and the start key of each cell."""

    planes: np.ndarray
    scale: float
    recall: float
    cell_starts: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_rows: int,
        scale: float,
        recall: float,
        n_trees: int,
        seed: int,
    ) -> PrefixForest:
        """Draw random hyperplanes and use the keys of the sample as cell boundaries."""
        planes = np.random.default_rng(seed).standard_normal(
            (n_trees, sample.shape[1] + 1, _BITS)
        )
        root_keys = np.arange(n_trees) << _BITS
        forest = cls(planes, scale, recall, root_keys)
        return replace(
            forest,
            cell_starts=np.union1d(
                root_keys, np.sort(forest.place(sample)[0], axis=0)[1:]
            ),
        )

    @property
    def n_cells(self) -> int:
        return len(self.cell_starts)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's key in every tree and its distance to the cell centre, which is 0 as cells have none."""
        scaled = vectors / self.scale
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled))
        )
        return self._keys(np.column_stack((scaled, extra_coordinate))), np.zeros(
            len(vectors)
        )

    def cells_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cell_starts, keys, side="right") - 1

    def locate(
        self, queries: np.ndarray, ids: np.ndarray, layout: ShardLayout
    ) -> np.ndarray:
        """Return each query's key in every tree."""
        return self._keys(queries)

    def route(
        self,
        queries: np.ndarray,
        query_keys: np.ndarray,
        bar: np.ndarray,
        n_levels: np.ndarray,
        layout: ShardLayout,
        reach: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the next shards to search by ascending all trees to the same depth.

        The ascent goes as far as the score threshold ``bar`` requires, but spans at most ``reach`` shards.
        ``n_levels`` is the number of depths that each query has already searched, starting from the longest prefix.
        """
        min_depth = (
            _BITS
            if reach == 1 < layout.per_copy
            else (layout.per_copy // reach).bit_length() - 1
        )
        new_n_levels = np.maximum(
            n_levels, _BITS + 1 - np.maximum(self._depth_for(bar, queries), min_depth)
        )
        first, stop = self._shards(query_keys, _BITS + 1 - new_n_levels, layout)
        visited_first, visited_stop = self._shards(
            query_keys, np.minimum(_BITS + 1 - n_levels, _BITS), layout
        )
        visited_stop = np.where(n_levels[:, None] > 0, visited_stop, visited_first)
        starts = np.hstack((first, visited_stop))
        lengths = np.hstack((visited_first - first, stop - visited_stop))
        return (
            lengths.sum(axis=1),
            expand_ranges(starts.ravel(), lengths.ravel()),
            new_n_levels,
        )

    def index(self, vectors: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Index a shard by sorting its rows by hash key."""
        rows = np.argsort(keys, kind="stable")
        return {"keys": keys[rows], "rows": rows.astype(np.int32)}

    def search(
        self,
        board: TopKAccumulator,
        query_keys: np.ndarray,
        keys: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Search a shard from each query's longest matching prefix, ascending until the recall target is met."""
        probes = query_keys[:, keys[0] >> _BITS]
        points = board.vectors[rows]
        low = np.searchsorted(keys, probes)
        high = low.copy()
        # In a sorted array, the longest prefix match is adjacent to the probe's insertion point.
        match_depths = (
            _BITS
            - np.frexp((keys.take([low - 1, low], mode="clip") ^ probes).min(axis=0))[1]
        )
        max_error = (
            ROUNDING_TOLERANCE * self.scale * np.linalg.norm(board.queries, axis=1)
        )
        for depth in range(match_depths.max(), -1, -1):
            active = np.flatnonzero(
                (match_depths >= depth)
                & (self._depth_for(board.bar, board.queries) <= depth)
            )
            first, last = _prefix_range(probes[active], depth)
            new_low = np.searchsorted(keys, first)
            new_high = np.searchsorted(keys, last, side="right")
            starts = np.concatenate((new_low, high[active]))
            lengths = np.concatenate((low[active] - new_low, new_high - high[active]))
            low[active], high[active] = new_low, new_high
            for query_idx, positions in _screened(
                board, max_error, points, np.tile(active, 2), starts, lengths
            ):
                board.offer(query_idx, rows[positions])

    def _keys(self, points: np.ndarray) -> np.ndarray:
        sign_bits = (points @ normals[: points.shape[1]] > 0 for normals in self.planes)
        hashes = np.column_stack(
            [np.packbits(bits, axis=1).view(">u4") for bits in sign_bits]
        ).astype(np.int64)
        return np.arange(len(self.planes)) << _BITS | hashes

    def _depth_for(self, bar: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the longest prefix length that a row scoring ``bar`` matches in some tree with probability ``recall``."""
        cosines = np.clip(bar / (self.scale * np.linalg.norm(queries, axis=1)), -1, 1)
        collision_prob = np.clip(
            1 - np.arccos(cosines) / np.pi, ROUNDING_TOLERANCE, 1 - ROUNDING_TOLERANCE
        )
        per_tree_recall = 1 - (1 - self.recall) ** (1 / len(self.planes))
        return np.minimum(
            np.log(per_tree_recall) / np.log(collision_prob), _BITS
        ).astype(np.int64)

    def _shards(
        self, query_keys: np.ndarray, depths: np.ndarray, layout: ShardLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of shards that holds each query's prefix in each tree."""
        first, last = map(self.cells_of, _prefix_range(query_keys, depths[:, None]))
        tree_starts = np.arange(len(self.planes)) * layout.n_rows
        start = np.minimum(layout.offsets[first], tree_starts + layout.n_rows - 1)
        return (
            layout.shard_at(start),
            layout.shard_at(np.maximum(layout.offsets[last + 1] - 1, tree_starts)) + 1,
        )


def _screened(
    board: TopKAccumulator,
    slack: np.ndarray,
    points: np.ndarray,
    asking: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate (query index, position) pairs that may meet the query's score threshold.

    ``asking`` holds the query index of each range of ``points`` given by ``starts`` and ``lengths``.
    """
    is_short = lengths < _SHARED_RANGE_ROWS
    query_idx = np.repeat(asking[is_short], lengths[is_short])
    positions = expand_ranges(starts[is_short], lengths[is_short])
    is_candidate = (
        np.einsum("ij,ij->i", board.queries[query_idx], points[positions])
        >= (board.bar - slack)[query_idx]
    )
    candidates = [(query_idx[is_candidate], positions[is_candidate])]
    n_candidates = 0

    range_keys = starts << _BITS | lengths
    long_ranges = np.flatnonzero(~is_short)[np.argsort(range_keys[~is_short])]
    for group in np.split(long_ranges, run_offsets(range_keys[long_ranges])[:-1])[1:]:
        start = starts[group[0]]
        length = lengths[group[0]]
        for batch in np.array_split(
            asking[group], -(-len(group) * length // _PRODUCTS_AT_ONCE)
        ):
            scores = board.queries[batch] @ points[start : start + length].T
            hit_rows, hit_cols = np.nonzero(
                scores >= board.raised_bar(batch, scores, slack[batch])[:, None]
            )
            candidates.append((batch[hit_rows], start + hit_cols))
            if (n_candidates := n_candidates + len(hit_cols)) > _PRODUCTS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*candidates)))
                candidates, n_candidates = [], 0
    if candidates:
        yield tuple(map(np.concatenate, zip(*candidates)))
