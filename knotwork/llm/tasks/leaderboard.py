"""Running top-k matches for a block of queries within one shard of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from knotwork.llm.tasks.arrays import expand_ranges, run_offsets

_PAIR_BATCH_SIZE = 1 << 14

# Upper bound on the rounding error of an inner product, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-9


def upcast_floats(matrix: np.ndarray) -> np.ndarray:
    """Cast a floating-point matrix to double precision; return an integer matrix unchanged."""
    return matrix.astype(float, copy=False) if matrix.dtype.kind == "f" else matrix


class TopKAccumulator:
    """Tracks each query's top ``k`` matches in ``vectors``, sorted by ascending ``ids``. The smaller id wins ties.

    ``bar`` is the minimum score for a match: the query's kth best score in this shard or an earlier one.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        bar: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.bar = bar.copy()
        self.ids, self.vectors, self.k = ids, vectors, k
        self.rows = np.full((len(bar), k), -1)
        self.scores = np.zeros((len(bar), k), vectors.dtype)

    def raised_bar(
        self, query_idx: np.ndarray, scores: np.ndarray, max_error: np.ndarray
    ) -> np.ndarray:
        """Return the pruning threshold for each query's row of ``scores``, which are accurate to ``max_error``."""
        thresholds = self.bar[query_idx] - max_error
        if scores.shape[1] > self.k and np.count_nonzero(
            scores >= thresholds[:, None]
        ) > 4 * self.k * len(query_idx):
            # Use the (k + 1)th best score, since one of the top matches may be the query itself.
            return np.maximum(
                thresholds,
                np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1]
                - 2 * max_error,
            )
        return thresholds

    def offer(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        """Score new candidate pairs exactly, summing the products from left to right, and update the top k."""
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch_idx = query_idx[start : start + _PAIR_BATCH_SIZE]
            batch_rows = rows[start : start + _PAIR_BATCH_SIZE]
            scores = np.cumsum(
                self.queries[batch_idx] * self.vectors[batch_rows], axis=1
            )[:, -1]
            is_match = (scores >= self.bar[batch_idx]) & (
                self.query_ids[batch_idx] != self.ids[batch_rows]
            )
            self._merge(batch_idx[is_match], batch_rows[is_match], scores[is_match])

    def _merge(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_idx)
        affected_idx, old_ranks = np.nonzero(self.rows[affected] >= 0)
        query_idx = np.concatenate((query_idx, affected[affected_idx]))
        rows = np.concatenate((rows, self.rows[affected[affected_idx], old_ranks]))
        scores = np.concatenate(
            (scores, self.scores[affected[affected_idx], old_ranks])
        )
        order = np.lexsort((rows, -scores, query_idx))
        ranks = expand_ranges(0, np.diff(run_offsets(query_idx[order])))
        order = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.rows[query_idx[order], ranks], self.scores[query_idx[order], ranks] = (
            rows[order],
            scores[order],
        )
        kth = order[ranks == self.k - 1]
        self.bar[query_idx[kth]] = scores[kth]

    def table(self) -> pa.Table:
        query_idx, ranks = np.nonzero(self.rows >= 0)
        vec_ids = self.ids[self.rows[query_idx, ranks]]
        return pa.table(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": vec_ids,
                "score": self.scores[query_idx, ranks],
            }
        )
