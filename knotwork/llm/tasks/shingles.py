"""Shingle sets for a block of documents, sorted in the global order and partitioned into fragments."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from knotwork.llm.tasks.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_offsets,
    run_start_mask,
)
from knotwork.llm.tasks.words import Block, extend_ngram_hashes

_SEGMENT_TYPE = pa.struct([("fragment", pa.int32()), ("grams", pa.list_(pa.int64()))])

# Minimum number of signature bits for each shingle by which a set may differ from a matching set.
_BITS_PER_DIFFERENCE = 16


def compute_shingle_sets(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes in ascending order, and their offsets."""
    words, starts = block.spaced(n - 1)
    shingles = words
    for _ in range(n - 1):
        shingles = extend_ngram_hashes(shingles, words)
    # A text with fewer than n words has a single shingle, which extends into the trailing zero padding.
    counts = np.where(block.lengths > 0, np.maximum(block.lengths - n + 1, 1), 0)
    shingles = shingles[expand_ranges(starts + n - 1, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_parity_signature(
    shingles: np.ndarray, set_size: int, threshold: Fraction
) -> bytes:
    """Return a bitmap with the parity of the ``shingles`` hashed to each bit, sized for a set of ``set_size``."""
    n_bits = 1 << max(
        6,
        (
            math.ceil(_BITS_PER_DIFFERENCE * set_size * (1 - threshold) / threshold) - 1
        ).bit_length(),
    )
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1).tobytes()


def ordered_sets(
    block: Block, totals: np.ndarray, n: int, threshold: Fraction, band_bits: int
) -> pa.Table:
    """Build one row per document's shingle set. ``totals`` has the document frequency of each distinct shingle.

    The global order is by frequency, then by hash, and a fragment is a frequency band spanning ``band_bits``
    powers of two. Shingles unique to one document cannot contribute to an overlap and are dropped. A document
    with too few shared shingles to meet ``threshold`` gets no fingerprint. Identical sets are deduplicated:
    only the document with the smallest id gets a prefix, segments and a signature.
    """
    shingles, offsets = compute_shingle_sets(block, n)
    frequencies = totals[np.unique(shingles, return_inverse=True)[1]]
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    candidate_docs = np.flatnonzero(
        (sizes > 0) & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    )
    fingerprints, prefixes, segments, segment_sizes, signatures = (
        [None] * len(sizes) for _ in range(5)
    )
    seen_fingerprints = set()
    for doc in candidate_docs[
        np.argsort(block.doc_ids.to_numpy()[candidate_docs])
    ].tolist():
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        fingerprints[doc] = xxhash.xxh3_128_digest(shingles[doc_slice])
        if fingerprints[doc] in seen_fingerprints:
            continue
        seen_fingerprints.add(fingerprints[doc])
        order = np.argsort(frequencies[doc_slice], kind="stable")[-n_shared[doc] :]
        shared, fragments = (
            shingles[doc_slice][order].view(np.int64),
            np.frexp(frequencies[doc_slice][order])[1] // band_bits,
        )
        prefixes[doc] = shared[
            : len(shared) - math.ceil(threshold * int(sizes[doc])) + 1
        ]
        segments[doc] = [
            (fragments[start], shared[start:stop])
            for start, stop in pairwise(run_offsets(fragments))
        ]
        segment_sizes[doc] = np.bincount(fragments).astype(np.int32)
        signatures[doc] = compute_parity_signature(shared, int(sizes[doc]), threshold)
    columns = {
        "doc_id": block.doc_ids,
        "size": sizes,
        "n_shared": n_shared,
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "segments": pa.array(segments, pa.list_(_SEGMENT_TYPE)),
        "segment_sizes": pa.array(segment_sizes, pa.list_(pa.int32())),
        "signature": pa.array(signatures, pa.binary()),
    }
    return pa.table(columns)
