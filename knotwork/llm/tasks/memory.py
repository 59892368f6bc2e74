"""Cache of per-word results, reused across the batches of a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The whole cache is cleared once its words and results exceed this size.
REMEMBERED_BYTES = 32 << 20


class WordCache:
    """Memoizes ``compute_fn``, which maps an array of distinct words to one result per word."""

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ):
        self.work_out = compute_fn
        self.words = pa.array([], pa.large_binary())
        self.results = pa.array([], result_type)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the results for distinct ``words``, computing only the cache misses."""
        if self.words.nbytes + self.results.nbytes > REMEMBERED_BYTES:
            self.words, self.results = self.words[:0], self.results[:0]
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        if len(misses := np.flatnonzero(indices < 0)):
            indices[misses] = len(self.words) + np.arange(len(misses))
            self.words = pa.concat_arrays([self.words, words.take(misses)])
            self.results = pa.concat_arrays(
                [self.results, self.work_out(words.take(misses))]
            )
        return self.results.take(indices)
