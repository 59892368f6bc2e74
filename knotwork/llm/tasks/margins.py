"""Character n-gram profiles and the linear support vector machines that classify them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import regex

from knotwork.llm.tasks.arrays import run_start_mask
from knotwork.llm.tasks.texts import join_as_lines, map_characters

_FEATURE_BITS = 14
N_FEATURES = 1 << _FEATURE_BITS
_MAX_GRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Sigmoid slope that maps a margin to a confidence: 0.5 on the decision boundary and 0.95 at the support vectors.
_CONFIDENCE_SLOPE = 3.0

# Sparse feature vector of a text, as (indices, values).
Profile = tuple[np.ndarray, np.ndarray]


def _folded(character: str) -> int:
    """Return a case-insensitive code: 0 for a separator, even for a combining mark and odd for a letter."""
    match = regex.match(r"(\p{L})|\p{M}", character)
    return 2 * ord(character.lower()[0]) + bool(match[1]) if match else 0


def compute_ngram_profiles(texts: pa.Array) -> Iterator[Profile]:
    """Yield the square roots of each text's n-gram frequencies as a unit vector, empty if the text has no letters."""
    joined, offsets = join_as_lines(texts)
    char_codes = map_characters(joined, _folded, np.uint32)
    for start, stop in pairwise(offsets.tolist()):
        codes = char_codes[start - 1 : stop]
        codes = (
            codes[(codes > 0) | run_start_mask(codes)]
            if (codes & 1).any()
            else codes[:0]
        )
        ngrams = [(codes + 1) * _HASH_FACTOR]
        for length in range(1, _MAX_GRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] + codes[length:] + 1) * _HASH_FACTOR)
        features, counts = np.unique(
            np.concatenate(ngrams) >> (32 - _FEATURE_BITS), return_counts=True
        )
        yield features.astype(np.int32), np.sqrt(counts / max(1, counts.sum())).astype(
            np.float32
        )


def cluster_by_cosine(vectors: np.ndarray, max_size: int) -> list[list[int]]:
    """Cluster rows agglomeratively by average-linkage cosine similarity, with at most ``max_size`` per cluster."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = (unit_vectors @ unit_vectors.T).astype(float).round(5)
    sizes = np.ones(len(vectors), int)
    np.fill_diagonal(cosines, -np.inf)
    clusters = {row: [row] for row in range(len(vectors))}
    while (
        candidates := np.where(sizes[:, None] + sizes <= max_size, cosines, -np.inf)
    ).max() > -np.inf:
        dst, src = sorted(divmod(int(candidates.argmax()), len(sizes)))
        cosines[dst] = cosines[:, dst] = np.average(
            cosines[[dst, src]], axis=0, weights=sizes[[dst, src]]
        )
        cosines[src] = cosines[:, src] = -np.inf
        sizes[dst] += sizes[src]
        clusters[dst] += clusters.pop(src)
    return [sorted(cluster) for cluster in clusters.values()]


def fit_svm(
    examples: Sequence[Profile],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit a class-balanced linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The problem is strongly convex, so the loop always converges to within ``tolerance``.
    """
    weights = np.zeros(N_FEATURES)
    duals = np.zeros(len(labels))
    regularization = (
        np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0)) / cost
    )
    rng, violation = np.random.default_rng(0), np.inf
    while violation > tolerance:
        violation = 0.0
        for row in rng.permutation(len(labels)).tolist():
            features, values = examples[row]
            gradient = (
                labels[row] * (weights.take(features) @ values)
                - 1
                + regularization[row] * duals[row]
            )
            if gradient < 0 or duals[row] > 0:
                step = max(-duals[row], -gradient / (1 + regularization[row]))
                duals[row] += step
                weights[features] += step * labels[row] * values
                violation = max(violation, abs(gradient))
    return weights.astype(np.float32)


def _one_vs_one_vote(margins: np.ndarray, n_classes: int) -> tuple[int, float]:
    """Return the class with the most votes and the confidence of its minimum margin, which also breaks ties."""
    votes = [0] * n_classes
    min_margins = [np.inf] * n_classes
    for (first, second), margin in zip(
        combinations(range(n_classes), 2), margins.tolist()
    ):
        votes[first if margin >= 0 else second] += 1
        min_margins[first], min_margins[second] = min(min_margins[first], margin), min(
            min_margins[second], -margin
        )
    best_class = max(
        range(n_classes),
        key=lambda class_idx: (votes[class_idx], min_margins[class_idx]),
    )
    return (
        best_class,
        (1 + np.tanh(_CONFIDENCE_SLOPE * min_margins[best_class] / 2)) / 2,
    )


@dataclass(frozen=True)
class Choice:
    """One-vs-one classifier over sorted class ``names``.

    ``weights`` has one column per pair of classes; a positive margin favours the first of the pair.
    """

    names: list[str]
    weights: np.ndarray

    def decide(self, profile: Profile) -> tuple[str, float]:
        best_class, confidence = _one_vs_one_vote(
            profile[1] @ self.weights.take(profile[0], axis=0), len(self.names)
        )
        return self.names[best_class], confidence


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical classifier that predicts the language family, then the language within that family."""

    families: Choice
    languages: dict[str, Choice]

    def predict(self, texts: pa.Array) -> pa.Array:
        fields = [
            ("family", pa.string()),
            ("lang", pa.string()),
            ("score", pa.float64()),
        ]
        return pa.array(
            [self._predict_one(profile) for profile in compute_ngram_profiles(texts)],
            pa.struct(fields),
        )

    def _predict_one(self, profile: Profile) -> tuple[str, str, float]:
        if not (len(profile[0]) and self.languages):
            return "und", "und", 0.0
        family, family_confidence = self.families.decide(profile)
        language, language_confidence = self.languages[family].decide(profile)
        return family, language, family_confidence * language_confidence
