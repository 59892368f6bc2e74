"""N-gram probability estimates for the tokens of a block, and their interpolation weights."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from knotwork.llm.tasks.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from knotwork.llm.tasks.words import UNCOUNTED, Block, extend_ngram_hashes

_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)

# Number of power-of-two buckets for context counts.
_N_BANDS = 16

# Tuning quantizes the ratios between a token's estimates to half powers of two, down to 2 ** -15.
_STEPS_PER_OCTAVE = 2
_N_STEPS = 32


def compute_ngram_keys(block: Block, order: int) -> np.ndarray:
    """Return the keys of the n-grams ending at each token, one row per n-gram length. Only unigram keys are odd."""
    words, starts = block.spaced(order)
    words[starts + block.lengths] = _END_TOKEN_HASH
    token_positions = expand_ranges(starts, block.lengths + 1)
    ngrams = words
    keys = np.empty((order, len(token_positions)), np.uint64)
    keys[0] = words[token_positions] | np.uint64(1)
    for row in range(1, order):
        ngrams = extend_ngram_hashes(ngrams, words)
        keys[row] = ngrams[token_positions] & ~np.uint64(1)
    return keys


def lookup_ngram_counts(block: Block, key_counts: np.ndarray, order: int) -> np.ndarray:
    """Return the counts of the n-grams ending at each token, given the counts of the block's distinct keys."""
    return key_counts[
        np.unique(compute_ngram_keys(block, order).ravel(), return_inverse=True)[1]
    ].reshape(order, -1)


@dataclass(frozen=True)
class Corpus:
    """Size statistics of the corpus that the n-grams were counted on."""

    order: int
    n_docs: int
    n_tokens: int
    n_types: int

    @property
    def cells(self) -> tuple[int, ...]:
        """The shape of the tuning histogram: one axis for the bucket and one for each estimate's quantized ratio."""
        return self.order * _N_BANDS, *[_N_STEPS] * (self.order + 1)

    def estimates(
        self, counts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the uniform and maximum-likelihood estimates of each token, and its bucket.

        A bucket encodes the length and frequency of the longest observed context. A context's count is that
        of the shorter n-gram ending one token earlier, or the number of documents at the start of a document.
        """
        estimates = np.empty((self.order + 1, counts.shape[1]))
        estimates[0], estimates[1] = 1 / (self.n_types + 1), counts[0] / max(
            1, self.n_tokens
        )
        buckets = np.zeros(counts.shape[1], np.intp)
        for length in range(1, self.order):
            context_counts = np.roll(counts[length - 1], 1)
            context_counts[lengths_to_offsets(lengths + 1)[:-1]] = self.n_docs
            estimates[length + 1] = counts[length] / np.maximum(1, context_counts)
            bands = np.minimum(np.frexp(context_counts)[1], _N_BANDS) - 1
            buckets = np.where(context_counts > 0, length * _N_BANDS + bands, buckets)
        return estimates, buckets

    def histogram(self, block: Block, key_counts: np.ndarray) -> pa.Table:
        """Count held-out tokens by bucket and quantized estimate ratios, the only statistics that tuning needs."""
        estimates, buckets = self.estimates(
            lookup_ngram_counts(block, key_counts, self.order), block.lengths
        )
        ratios = np.maximum(
            estimates / estimates.max(axis=0), 2 ** ((1 - _N_STEPS) / _STEPS_PER_OCTAVE)
        )
        steps = np.rint(-_STEPS_PER_OCTAVE * np.log2(ratios, out=ratios)).astype(
            np.uint8
        )
        cells, counts = np.unique(
            np.ravel_multi_index((buckets, *steps), self.cells), return_counts=True
        )
        return pa.table({"cell": cells, "n": counts})

    def scores(
        self, block: Block, key_counts: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        counts = lookup_ngram_counts(block, key_counts, self.order)
        doc_idx = lengths_to_parent_indices(block.lengths + 1)
        estimates, buckets = self.estimates(counts, block.lengths)
        interpolated = sum(
            estimate * weight[buckets] for estimate, weight in zip(estimates, weights.T)
        )
        smoothed = (counts[0] + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))
        columns = {
            "doc_id": block.doc_ids,
            "in_training": np.full(len(block.lengths), block.role != UNCOUNTED),
            "n_tokens": block.lengths + 1,
            "n_known": np.bincount(doc_idx, counts[0] > 0).astype(np.int64),
            "unigram_score": np.bincount(doc_idx, np.log10(smoothed)),
            "score": np.bincount(doc_idx, np.log10(interpolated)),
        }
        return pa.table(columns)

    def tuned_weights(self, cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Fit one row of interpolation weights per bucket. Estimates with an unseen context get zero weight."""
        buckets, *steps = np.unravel_index(cells, self.cells)
        ratios = 2 ** (-np.stack(steps, axis=1) / _STEPS_PER_OCTAVE)
        weights = np.zeros((self.cells[0], self.order + 1))
        for bucket, row in enumerate(weights):
            n_usable = bucket // _N_BANDS + 2 if self.n_tokens else 1
            row[:n_usable] = expectation_maximization(
                ratios[buckets == bucket, :n_usable], counts[buckets == bucket]
            )
        return weights


def expectation_maximization(
    likelihoods: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Estimate the mixture weights of the columns of ``likelihoods``, where each row was observed ``counts`` times.

    One pseudocount, split evenly across the components, keeps every weight positive and makes the optimum unique.
    """
    n_components = likelihoods.shape[1]
    weights = np.full(n_components, 1 / n_components)
    prev_weights = np.zeros(n_components)
    while np.abs(weights - prev_weights).max() > tolerance:
        expected_counts = weights * (counts / (likelihoods @ weights) @ likelihoods)
        weights, prev_weights = (expected_counts + 1 / n_components) / (
            counts.sum() + 1
        ), weights
    return weights
