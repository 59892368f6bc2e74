"""Exact maximum inner-product search by branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from knotwork.llm.tasks.arrays import expand_ranges, run_offsets, run_start_mask
from knotwork.llm.tasks.layout import ShardLayout
from knotwork.llm.tasks.leaderboard import ROUNDING_TOLERANCE, TopKAccumulator

# The directory is sent to every task, so its size is capped. Larger tables get more rows per cell instead.
MAX_CELLS = 4096

_SAMPLE_ROWS_PER_CELL = 8
_KMEANS_ITERATIONS = 3
_PRODUCT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree in heap order. Node ``i`` holds the rows ``order[spans[i, 0] : spans[i, 1]]``."""

    order: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, leaf_size: int) -> BallTree:
        """Build the tree by median splits along the axis between two distant points. Duplicates may be split up."""
        points = vectors.astype(float)
        order = np.arange(len(vectors))
        n_leaves = 1 << max(0, (len(points) // leaf_size).bit_length() - 1)
        spans, centres, radii = [(0, len(points))], [], []
        for node in range(2 * n_leaves - 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < n_leaves - 1:
                from_farthest = node_points - node_points[distances.argmax()]
                axis = from_farthest[np.linalg.norm(from_farthest, axis=1).argmax()]
                order[start:stop] = order[start:stop][np.argsort(node_points @ axis)]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(order, np.array(spans), np.array(centres), np.array(radii))

    def search(self, top_k: TopKAccumulator) -> None:
        """Run a best-first search for each query until no node's upper bound reaches its kth best score.

        A ball's scores are bounded by ``query . centre + |query| * radius``. Queries advance in
        lockstep, so those that visit the same leaf share one matrix product.
        """
        queries = top_k.queries.astype(float)
        points = top_k.vectors[self.order].astype(float)
        norms = np.linalg.norm(queries, axis=1)
        max_scores = norms * np.linalg.norm(points, axis=1).max()
        if top_k.vectors.dtype.kind == "i" and max_scores.max() >= 2.0**63:
            raise OverflowError(
                "these integer vectors are too long for 64-bit inner products"
            )
        tolerance = ROUNDING_TOLERANCE * max_scores
        first_leaf = len(self.radii) // 2
        frontier_bounds = np.full((len(queries), len(self.radii)), -np.inf)
        frontier_bounds[:, 0] = np.inf
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier_bounds[active].argmax(axis=1)
            bounds = frontier_bounds[active, nodes]
            can_improve = (bounds > -np.inf) & (
                bounds + tolerance[active] >= top_k.bar[active]
            )
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier_bounds[active, nodes] = -np.inf
            is_inner = nodes < first_leaf
            for children in (2 * nodes[is_inner] + 1, 2 * nodes[is_inner] + 2):
                centre_scores = np.einsum(
                    "ij,ij->i", queries[active[is_inner]], self.centres[children]
                )
                frontier_bounds[active[is_inner], children] = (
                    centre_scores + norms[active[is_inner]] * self.radii[children]
                )
            if not is_inner.all():
                top_k.offer(
                    *self._scan(
                        queries,
                        points,
                        top_k.bar - tolerance,
                        active[~is_inner],
                        nodes[~is_inner],
                    )
                )

    def _scan(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        thresholds: np.ndarray,
        query_idx: np.ndarray,
        leaves: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's leaf and return the (query, row) pairs that meet the query's score threshold."""
        leaf_order = np.argsort(leaves)
        matched_queries = []
        matched_rows = []
        for group in np.split(leaf_order, run_offsets(leaves[leaf_order])[1:-1]):
            (start, stop), leaf_queries = self.spans[leaves[group[0]]], query_idx[group]
            query_pos, row_pos = np.nonzero(
                queries[leaf_queries] @ points[start:stop].T
                >= thresholds[leaf_queries, None]
            )
            matched_queries.append(leaf_queries[query_pos])
            matched_rows.append(start + row_pos)
        return np.concatenate(matched_queries), self.order[np.concatenate(matched_rows)]


def _chunk_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(1, _PRODUCT_BATCH_SIZE // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    half_sq_norms = np.einsum("ij,ij->i", centres, centres) / 2
    cells = np.zeros(len(points), np.int64)
    for rows in _chunk_slices(len(points), len(centres)):
        cells[rows] = (points[rows] @ centres.T - half_sq_norms).argmax(axis=1)
    return cells, np.linalg.norm(points - centres[cells], axis=1)


@dataclass(frozen=True)
class BallDirectory:
    """Top-level index over the per-shard ball trees. Each row is assigned to the cell of its nearest centre."""

    centres: np.ndarray
    scale: float
    leaf_size: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_rows: int, scale: float, leaf_size: int
    ) -> BallDirectory:
        """Fit centres by k-means with k-means++ style seeding, and order them so that nearby centres are adjacent."""
        points = sample.astype(float)
        rng = np.random.default_rng(0)
        n_cells = min(
            n_rows // leaf_size, len(points) // _SAMPLE_ROWS_PER_CELL, MAX_CELLS
        )
        centres = points[:1]
        while (
            len(centres) < n_cells
            and (sq_dists := _find_nearest_centres(points, centres)[1] ** 2).any()
        ):
            n_new = min(
                len(centres), n_cells - len(centres), np.count_nonzero(sq_dists)
            )
            centres = np.vstack(
                (
                    centres,
                    rng.choice(
                        points, n_new, replace=False, p=sq_dists / sq_dists.sum()
                    ),
                )
            )
        for _ in range(_KMEANS_ITERATIONS):
            cells = _find_nearest_centres(points, centres)[0]
            offsets = run_offsets(np.sort(cells))
            centres = (
                np.add.reduceat(points[np.argsort(cells)], offsets[:-1])
                / np.diff(offsets)[:, None]
            )
        return cls(
            centres[BallTree.build(centres, leaf_size=1).order], scale, leaf_size
        )

    @property
    def n_cells(self) -> int:
        return len(self.centres)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's single partition key (its cell) and its distance from the cell's centre."""
        cells, distances = _find_nearest_centres(vectors.astype(float), self.centres)
        return cells[:, None], distances

    def cells_of(self, keys: np.ndarray) -> np.ndarray:
        return keys

    def locate(
        self, queries: np.ndarray, ids: np.ndarray, layout: ShardLayout
    ) -> np.ndarray:
        """Return each query's home shard, chosen from the non-empty cell whose centre scores highest."""
        occupied = np.flatnonzero(np.diff(layout.offsets))
        best = np.zeros(len(queries), np.int64)
        for rows in _chunk_slices(len(queries), len(occupied)):
            best[rows] = (queries[rows] @ self.centres[occupied].T).argmax(axis=1)
        return layout.deal(occupied[best], ids)[:, None]

    def route(
        self,
        queries: np.ndarray,
        home_shards: np.ndarray,
        thresholds: np.ndarray,
        min_hops: np.ndarray,
        layout: ShardLayout,
        hop_limit: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of shards each query should probe next, their ids, and the query's next ``min_hops``.

        A shard is selected if its distance from the home shard is in ``[min_hops, hop_limit)`` and it
        holds part of a cell whose upper bound meets the query's score threshold.
        """
        occupied = np.flatnonzero(np.diff(layout.offsets))
        first_shards = layout.shard_at(layout.offsets[occupied])
        n_spanned = layout.shard_at(layout.offsets[occupied + 1] - 1) + 1 - first_shards
        radii = layout.radii[occupied] + ROUNDING_TOLERANCE * self.scale
        pairs = []
        for rows in _chunk_slices(len(queries), len(occupied) + layout.n_shards):
            bounds = queries[rows] @ self.centres[occupied].T + np.outer(
                np.linalg.norm(queries[rows], axis=1), radii
            )
            query_idx, cells = np.nonzero(bounds >= thresholds[rows, None])
            query_idx = rows.start + np.repeat(query_idx, n_spanned[cells])
            shards = expand_ranges(first_shards[cells], n_spanned[cells])
            hops = np.abs(shards - home_shards[query_idx, 0])
            selected = (
                (run_start_mask(query_idx) | run_start_mask(shards))
                & (hops >= min_hops[query_idx])
                & (hops < hop_limit)
            )
            pairs.append((query_idx[selected], shards[selected]))
        query_idx, shards = map(np.concatenate, zip(*pairs))
        return (
            np.bincount(query_idx, minlength=len(queries)),
            shards,
            np.full(len(queries), hop_limit),
        )

    def index(self, vectors: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Build the ball tree for one shard and return its arrays."""
        return vars(BallTree.build(vectors, self.leaf_size))

    def search(
        self, top_k: TopKAccumulator, home_shards: np.ndarray, **tree: np.ndarray
    ) -> None:
        BallTree(**tree).search(top_k)
