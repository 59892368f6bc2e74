"""Batched byte-pair encoding (BPE), using an inverted index of token pair positions."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.tasks.arrays import (
    binary_array,
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from knotwork.llm.tasks.pieces import piece_offsets

# Ranks start at 1, so 0 is free to mark a pair with no merge rule.
_NO_RANK = 0
_ABSORBED = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        byte_ids: the token id of each single byte.
        merges: the ids ``left, right, merged`` of each merge rule, ordered by rank.
        specials: the ids of the special tokens, which are never split or merged.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]


class _RulesBySide:
    """Merge rules indexed by their left or right token, for looking up the ranks of pairs that share that token."""

    def __init__(self, vocabulary: Vocabulary, side: int):
        merges = vocabulary.merges
        n_tokens = len(vocabulary.tokens)
        order = np.argsort(merges[:, side])
        self.offsets = lengths_to_offsets(
            np.bincount(merges[:, side], minlength=n_tokens)
        ).tolist()
        self.partners = merges[order, 1 - side].astype(np.intp)
        self.ranks = order + 1
        self.by_partner = np.full(n_tokens, _NO_RANK, np.min_scalar_type(len(merges)))

    def ranks_with(self, token: int, partners: np.ndarray) -> np.ndarray:
        rules = slice(self.offsets[token], self.offsets[token + 1])
        self.by_partner[self.partners[rules]] = self.ranks[rules]
        ranks = self.by_partner.take(partners)
        self.by_partner[self.partners[rules]] = _NO_RANK
        return ranks


class _PairIndex:
    """Pieces stored as doubly linked lists of tokens, with the positions of all mergeable pairs indexed by rank.

    A token's position is that of its first byte, and a pair's is that of its left token. The position
    lists are append-only: stale entries are detected through ``pair_ranks`` and skipped.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.as_left = _RulesBySide(vocabulary, 0)
        self.as_right = _RulesBySide(vocabulary, 1)
        self.tokens = vocabulary.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[offsets[:-1]] = self.after[offsets[1:] - 1] = -1
        byte_pair_ranks = np.stack(
            [
                self.as_left.ranks_with(left, vocabulary.byte_ids)
                for left in vocabulary.byte_ids
            ]
        )
        self.pair_ranks = byte_pair_ranks.ravel()[
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        ]
        self.pair_ranks[offsets[1:] - 1] = _NO_RANK
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(positions, self.pair_ranks)

    def merge_all(self) -> np.ndarray:
        """Apply the pending merges in ascending rank order and return the token at each position."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            candidates = np.concatenate(self.lists.pop(rank), dtype=np.intp)
            positions = candidates[self.pair_ranks[candidates] == rank]
            if len(positions):
                left, right, merged_id = self.merges[rank - 1].tolist()
                self._merge(
                    self._without_overlaps(positions) if left == right else positions,
                    merged_id,
                )
        return self.tokens

    def _enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")[len(ranks) - np.count_nonzero(ranks) :]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        runs = run_offsets(ranks)
        for rank, start, stop in zip(
            ranks[runs[:-1]].tolist(), runs.tolist(), runs[1:].tolist()
        ):
            if rank not in self.lists:
                heapq.heappush(self.active_ranks, rank)
            self.lists.setdefault(rank, []).append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair in a run of equal tokens, starting from the left."""
        positions, indices = np.sort(positions), np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(self.before[positions] == np.roll(positions, 1), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self.after[positions].astype(np.intp)
        self.tokens[positions], self.tokens[right_positions] = merged_id, _ABSORBED
        self.pair_ranks[right_positions] = _NO_RANK
        self.after[positions] = next_positions = self.after[right_positions]
        has_next = next_positions >= 0
        positions_with_next = positions[has_next]
        next_positions = next_positions[has_next].astype(np.intp)
        self.before[next_positions] = positions_with_next
        prev_positions = self.before[positions]
        prev_positions = prev_positions[prev_positions >= 0]
        # Index a pair of two newly merged tokens only once, through its left token.
        prev_positions = prev_positions[self.tokens.take(prev_positions) != merged_id]
        changed_positions = np.concatenate(
            (prev_positions, positions_with_next), dtype=np.int32
        )
        prev_pair_ranks = self.as_right.ranks_with(
            merged_id, self.tokens.take(prev_positions)
        )
        ranks = np.concatenate(
            (
                prev_pair_ranks,
                self.as_left.ranks_with(merged_id, self.tokens[next_positions]),
            )
        )
        self.pair_ranks[changed_positions] = ranks
        self._enter(changed_positions, ranks)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text, treating null as empty. Pieces are deduplicated before merging."""
    data, text_offsets = get_string_buffers(texts.fill_null(""))
    boundaries = piece_offsets(data, text_offsets, vocabulary.specials)
    pieces = binary_array(data, boundaries).dictionary_encode()
    distinct_data, distinct_offsets = get_string_buffers(pieces.dictionary)
    tokens = _PairIndex(distinct_data, distinct_offsets, vocabulary).merge_all()
    for special, token_id in vocabulary.specials.items():
        if (piece_idx := pieces.dictionary.index(special).as_py()) >= 0:
            tokens[distinct_offsets[piece_idx] : distinct_offsets[piece_idx + 1]] = (
                _ABSORBED
            )
            tokens[distinct_offsets[piece_idx]] = token_id
    token_starts = np.flatnonzero(tokens != _ABSORBED)
    piece_tokens = list_array(
        tokens[token_starts], np.searchsorted(token_starts, distinct_offsets)
    ).take(pieces.indices)
    return list_array(
        piece_tokens.values,
        piece_tokens.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text. Null lists, null ids and unknown ids decode to the empty string."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.tokens)
    tokens = pa.concat_arrays(
        [vocabulary.tokens, pa.array([b""], vocabulary.tokens.type)]
    )
    data, offsets = get_string_buffers(
        tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    joined = binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
