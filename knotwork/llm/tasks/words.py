"""Hashed-word encoding of document blocks, and the requests and responses used to look up corpus-wide counts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from knotwork.llm.tasks.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    run_offsets,
)

# Block roles. A tuning block contributes to the counts, and also receives totals that exclude all tuning blocks.
COUNTED, TUNING, UNCOUNTED = range(3)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress mostly small non-negative integers by splitting them into byte planes and applying zstd."""
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), level=1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.stack(planes, axis=1).view(f"<u{data[0]}").ravel().astype(np.int64)


def unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    """Decompress a column of packed integers into a single array."""
    return np.concatenate([np.zeros(0, np.int64), *map(unpacked, column.to_pylist())])


def encode_block(doc_ids: pa.Array, texts: pa.Array, role: int) -> pa.RecordBatch:
    """Lowercase A-Z, tokenize on ASCII whitespace, and dictionary-encode words as indices into an array of hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()
    is_word = codes != vocabulary.index(b"").as_py()
    lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), "<u8"
    )
    return pa.record_batch(
        {
            "role": [role],
            "n_words": [lengths.sum()],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": [pack_integers(lengths)],
            "codes": [pack_integers(codes[is_word])],
            "hashes": [hashes.tobytes()],
        }
    )


@dataclass(frozen=True)
class Block:
    """A block of documents: ``words`` holds the 64-bit word hashes and ``lengths`` each document's word count."""

    role: int
    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def at(cls, rows: pa.Table | pa.RecordBatch, index: int = 0) -> Block:
        role, lengths, codes, hashes = (
            rows[name][index].as_py() for name in ("role", "lengths", "codes", "hashes")
        )
        return cls(
            role,
            rows["doc_ids"][index].values,
            unpacked(lengths),
            np.frombuffer(hashes, "<u8")[unpacked(codes)],
        )

    def spaced(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``padding`` zeros around every document, and each document's start offset."""
        starts = lengths_to_offsets(self.lengths + padding) + padding
        words = np.zeros(starts[-1], np.uint64)
        words[expand_ranges(starts[:-1], self.lengths)] = self.words
        return words, starts[:-1]


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Compute the hash of the (n+1)-gram ending at each position from the n-gram hashes."""
    return mix64(np.roll(ngram_hashes, 1) + np.uint64(1)) + word_hashes


def build_count_requests(
    block_id: int, role: int, keys: np.ndarray, n_shards: int, shards: range
) -> pa.Table:
    """Range-partition a block's distinct keys and their counts into requests to ``shards``.

    Keys outside those shards are skipped. If ``shards`` has a step, each entry covers all shards up to the next.
    """
    shard_width = -(-(2**64) // n_shards)
    in_range = (keys >= shards.start * shard_width) & (
        keys <= min(shards.stop * shard_width, 2**64) - 1
    )
    keys, counts = np.unique(keys[in_range], return_counts=True)
    return _build_request_table(
        block_id, role, keys, counts * (role != UNCOUNTED), n_shards, shards
    )


def merge_count_requests(asked: pa.Table, n_shards: int, shards: range) -> pa.Table:
    """Merge the requests of several senders with the same role, using their shared ``relay`` as the new sender."""
    keys, key_indices = _distinct_keys(asked)
    counts = np.bincount(key_indices, unpack_column(asked["counts"]))
    return _build_request_table(
        asked["relay"][0].as_py(),
        asked["role"][0].as_py(),
        keys,
        counts,
        n_shards,
        shards,
    )


def answers(asked: pa.Table) -> pa.Table:
    """Sum the counts per key for one shard, and return each sender's totals in request order.

    The first response also reports how many odd keys were counted, so the lowest bit can flag a key type.
    """
    (keys, key_indices), counts = _distinct_keys(asked), unpack_column(asked["counts"])
    is_tuning = np.repeat(
        asked["role"].to_numpy() == TUNING, _count_request_keys(asked)
    )
    totals = np.bincount(key_indices, counts)
    non_tuning_totals = np.bincount(key_indices, counts * ~is_tuning)
    return _build_response_table(
        asked,
        key_indices,
        totals,
        non_tuning_totals,
        np.count_nonzero(keys[totals > 0] & 1),
    )


def passed_back(asked: pa.Table, answered: pa.Table) -> pa.Table:
    """Split a relay's responses (``answered``) among the senders of the original requests (``asked``)."""
    answered = answered.sort_by("shard")
    totals = unpack_column(answered["totals"])
    non_tuning_totals = unpack_column(answered["totals_without_tuning"].drop_null())
    return _build_response_table(
        asked,
        _distinct_keys(asked)[1],
        totals,
        non_tuning_totals,
        pc.sum(answered["n_odd_keys"]).as_py(),
    )


def _count_request_keys(asked: pa.Table) -> np.ndarray:
    return pc.binary_length(asked["keys"]).to_numpy() // 8


def _distinct_keys(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.frombuffer(b"".join(asked["keys"].to_pylist()), "<u8"), return_inverse=True
    )


def _build_request_table(
    sender: int,
    role: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
    shards: range,
) -> pa.Table:
    key_shards = (
        (keys // -(-(2**64) // n_shards)).astype(int)
        if n_shards > 1
        else np.zeros(len(keys), int)
    )
    target_shards = key_shards - (key_shards - shards.start) % shards.step
    runs = list(pairwise(run_offsets(target_shards).tolist()))
    columns = {
        "shard": pa.array([int(target_shards[start]) for start, _ in runs], pa.int32()),
        "block": [sender] * len(runs),
        "role": [role] * len(runs),
        "keys": [keys[start:stop].astype("<u8").tobytes() for start, stop in runs],
        "counts": [pack_integers(counts[start:stop]) for start, stop in runs],
    }
    return pa.table(columns)


def _build_response_table(
    asked: pa.Table,
    key_indices: np.ndarray,
    totals: np.ndarray,
    non_tuning_totals: np.ndarray,
    n_odd_keys: int,
) -> pa.Table:
    indices_by_sender = np.split(
        key_indices, np.cumsum(_count_request_keys(asked))[:-1]
    )
    tuning_mask = asked["role"].to_numpy() == TUNING
    packed_non_tuning = [
        pack_integers(non_tuning_totals[indices]) if is_tuning else None
        for indices, is_tuning in zip(indices_by_sender, tuning_mask)
    ]
    columns = {
        "shard": asked["shard"],
        "block": asked["block"],
        "role": asked["role"],
        "totals": [pack_integers(totals[indices]) for indices in indices_by_sender],
        "totals_without_tuning": pa.array(packed_non_tuning, pa.binary()),
        "n_odd_keys": [n_odd_keys] + [0] * (len(asked) - 1),
    }
    return pa.table(columns)
