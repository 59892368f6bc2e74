"""Variable-length gram indexing of words, with an upper bound on the number of grams one edit can affect."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash

# Boundary markers that distinguish prefix and suffix grams from interior ones.
WORD_START, WORD_END = "^", "$"

MIN_GRAM_LENGTH = 2

# Probe grams must be within this many characters of either end, which limits the postings of very long words.
_END_ZONE_LENGTH = 32

POSTINGS_SCHEMA = pa.schema(
    {
        "list": pa.int64(),
        "word": pa.string(),
        "signature": pa.int64(),
        "affected": pa.int32(),
        "probe": pa.bool_(),
    }
)

Span = tuple[int, int]


def max_affected_grams(spans: list[Span]) -> int:
    """Return the maximum number of grams covering any position, which bounds how many one edit can affect."""
    deltas = [0] * (spans[-1][1] + 1)
    for start, stop in spans:
        deltas[start] += 1
        deltas[stop] -= 1
    return max(accumulate(deltas))


@dataclass(frozen=True)
class GramDictionary:
    """Counts of the grams that are too ``frequent`` to index and are extended to longer grams instead.

    Whether a substring is a gram depends only on that substring. A gram untouched by an edit is
    therefore also a gram of the edited word, regardless of the dictionary's contents.
    """

    frequent: Mapping[str, int]
    longest: int

    def spans(self, padded_word: str, length_bucket: int) -> list[Span]:
        """Return the ordered spans of the shortest substrings that are infrequent or at the maximum gram length.

        Two words are compared in the ``length_bucket`` of the shorter one. Grams are capped at half that
        word's padded length, so every word has two non-overlapping grams and its bound is never vacuous.
        """
        max_length = min(self.longest, length_bucket // 2 + 1)
        spans = []
        for start in range(len(padded_word)):
            stop = start + min(MIN_GRAM_LENGTH, max_length)
            while (
                stop - start < max_length and padded_word[start:stop] in self.frequent
            ):
                stop += 1
            if stop <= len(padded_word):
                while spans and spans[-1][1] >= stop:
                    spans.pop()
                spans.append((start, stop))
        return spans

    def probes(self, padded_word: str, spans: list[Span]) -> set[str]:
        """Return the least frequent pair of non-overlapping grams. A single edit leaves at least one intact."""
        grams = [padded_word[start:stop] for start, stop in spans]
        costs = [self.frequent.get(gram, 0) for gram in grams]
        prefix_min = list(accumulate(zip(costs, grams), min))
        n_before = 0
        pairs = []
        for (start, _), cost, gram in zip(spans, costs, grams):
            while spans[n_before][1] <= start:
                n_before += 1
            if n_before:
                earlier_cost, earlier_gram = prefix_min[n_before - 1]
                pairs.append((earlier_cost + cost, earlier_gram, gram))
        return set(min(pairs)[1:])

    def postings(self, words: pa.Array) -> pa.RecordBatch:
        """Build inverted index postings for each word's grams, in its own length bucket and the one below.

        ``signature`` is a bitmask of the word's hashed gram keys in that bucket.
        """
        rows = []
        for word in words.to_pylist():
            padded_word = f"{WORD_START}{word}{WORD_END}"
            for length_bucket in (len(word), len(word) - 1):
                spans = self.spans(padded_word, length_bucket)
                grams = (padded_word[start:stop] for start, stop in spans)
                keys = {
                    gram: xxhash.xxh3_64_intdigest(f"{length_bucket}:{gram}".encode())
                    >> 1
                    for gram in grams
                }
                signature = sum({1 << key % 63 for key in keys.values()})
                max_affected = max_affected_grams(spans)
                probe_grams = (
                    self.probes(
                        padded_word, _spans_near_ends(spans, len(padded_word), 0)
                    )
                    if length_bucket == len(word)
                    else ()
                )
                for gram in {
                    padded_word[start:stop]
                    for start, stop in _spans_near_ends(spans, len(padded_word), 1)
                }:
                    rows.append(
                        (keys[gram], word, signature, max_affected, gram in probe_grams)
                    )
        return pa.record_batch(
            list(zip(*rows)) or [[]] * len(POSTINGS_SCHEMA), POSTINGS_SCHEMA
        )


def _spans_near_ends(spans: list[Span], length: int, shift: int) -> list[Span]:
    """Return the spans close enough to either end to be probes, or to match a probe that an insertion moved by ``shift``."""
    return [
        (start, stop)
        for start, stop in spans
        if min(start, length - stop) < _END_ZONE_LENGTH + shift
    ]
