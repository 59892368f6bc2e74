"""Byte-pair encoding and decoding implemented as SQL queries on a task-local DuckDB database."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.tasks.arrays import (
    binary_array,
    get_string_buffers,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from knotwork.llm.tasks.memory import WordCache
from knotwork.llm.tasks.pieces import piece_offsets
from knotwork.llm.tasks.texts import bounded_slices

# Each row holds a token, its byte range within a word, and the next token. Each iteration merges every
# word's leftmost lowest-rank pair by dropping the pair's left row and extending the right one. A word
# with no mergeable pair has reached its fixpoint.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM single_bytes
    UNION ALL
    SELECT
        tokens.word,
        if(tokens.start = pair.stop, pair.start, tokens.start),
        tokens.stop,
        if(tokens.start = pair.stop, pair.rank, token),
        if(tokens.stop = pair.start, pair.rank, following),
        pair.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, min(rank) AS rank, arg_min(start, turn) AS start, arg_min(stop, turn) AS stop
        FROM (SELECT *, (rank::BIGINT << 32) + start AS turn FROM tokens JOIN merges USING (token, following))
        WHERE NOT settled
        GROUP BY word
    ) AS pair ON pair.word = tokens.word
    WHERE NOT settled AND tokens.start IS DISTINCT FROM pair.start
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

# Tokens may not be valid UTF-8 and string_agg only accepts text, so they are concatenated as hex.
JOIN_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY position)) AS bytes
FROM placed_ids JOIN spellings USING (token)
GROUP BY text
"""

# Merging is quadratic in word length, so longer words are processed in windows of this size.
WINDOW_BYTES = 64
WINDOW_OVERLAP = 16

_IDS = pa.list_(pa.int32())
_CONTRACT_BYTES = 4 << 20
_DECODE_IDS = 1 << 18


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary in which a token's id is also the rank of every merge that produces it.

    Attributes:
        tokens: the bytes of each token, indexed by id; unused ids have no bytes.
        byte_ids: the token id of each single byte.
        merges: ``token, following, rank`` for every pair of tokens whose concatenation is also a token.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: pa.Table


class RankCoder:
    """Encodes and decodes the batches of one partition using a single-threaded, in-memory database."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.sizes = pc.binary_length(ranks.tokens).to_pylist()
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(ranks.merges).create("merges")
        tokens = pa.table(
            {
                "token": np.arange(len(ranks.tokens), dtype=np.int32),
                "bytes": ranks.tokens,
            }
        )
        self.database.from_arrow(tokens).project("token, hex(bytes) AS digits").create(
            "spellings"
        )
        self.memory = WordCache(self._encoded, _IDS)

    def close(self) -> None:
        self.database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty. Repeated words are encoded only once."""
        data, text_offsets = get_string_buffers(texts.fill_null(""))
        word_offsets = piece_offsets(data, text_offsets, {})
        words = binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self.memory.recall(words.dictionary).take(words.indices)
        return list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids produce no bytes."""
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        parts = [np.zeros(0, np.uint8)]
        lengths = np.zeros(len(ids), np.int64)
        for start in range(0, len(flat_ids), _DECODE_IDS):
            tokens = flat_ids[start : start + _DECODE_IDS]
            text_idx = lengths_to_parent_indices(
                np.diff(offsets.clip(start, start + len(tokens)))
            ).astype(np.int32)
            token_table = pa.table(
                {
                    "text": text_idx,
                    "position": np.arange(len(tokens), dtype=np.int32),
                    "token": tokens,
                }
            )
            decoded = self._query(JOIN_TOKENS_SQL, "placed_ids", token_table).sort_by(
                "text"
            )
            data, byte_offsets = get_string_buffers(decoded["bytes"].combine_chunks())
            lengths[decoded["text"].to_numpy()] += np.diff(byte_offsets)
            parts.append(data)
        return binary_array(np.concatenate(parts), lengths_to_offsets(lengths)).cast(
            pa.binary()
        )

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.database.register(name, rows)
        return self.database.sql(sql).to_arrow_table()

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        """Encode words with BPE. A word in the vocabulary maps directly to its id, even if no merges produce it."""
        vocab_ids = pc.index_in(words, self.ranks.tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        is_long = pc.binary_length(words).to_numpy() > WINDOW_BYTES
        direct_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & ~is_long, ~is_token & is_long)
        )
        encoded = [
            list_array(vocab_ids[direct_idx], np.arange(len(direct_idx) + 1)),
            self._contracted(words.take(short_idx)),
            self._contracted_in_windows(words.take(long_idx).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate((direct_idx, short_idx, long_idx)))
        )

    def _contracted(self, words: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _IDS)]
        for rows in bounded_slices(words, _CONTRACT_BYTES):
            data, offsets = get_string_buffers(words[rows])
            lengths = np.diff(offsets)
            tokens = self.ranks.byte_ids[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            word_idx = lengths_to_parent_indices(lengths).astype(np.int32)
            starts = expand_ranges(0, lengths).astype(np.int32)
            single_bytes = pa.table(
                {
                    "word": word_idx,
                    "start": starts,
                    "token": tokens,
                    "following": next_tokens,
                }
            )
            merged = self._query(CONTRACT_PAIRS_SQL, "single_bytes", single_bytes)
            parts.append(
                list_array(
                    merged["token"].to_numpy(),
                    lengths_to_offsets(np.bincount(merged["word"])),
                )
            )
        return pa.concat_arrays(parts)

    def _contracted_in_windows(self, words: Sequence[bytes]) -> pa.ListArray:
        windows = list(
            {
                word[start : start + WINDOW_BYTES]
                for word in words
                for start in _window_starts(word)
            }
        )
        ids_by_window = dict(
            zip(
                windows,
                self._contracted(pa.array(windows, pa.large_binary())).to_pylist(),
            )
        )
        return pa.array([self._spliced(word, ids_by_window) for word in words], _IDS)

    def _spliced(self, word: bytes, ids_by_window: dict[bytes, list[int]]) -> list[int]:
        """Splice the tokens of a word's overlapping windows into the exact encoding of the whole word.

        A token sequence is a fixpoint if every adjacent pair in it is, so two windows can be spliced at a
        shared token. If there is none, the window is re-encoded from progressively earlier token boundaries.
        """
        ids, starts = [], []
        for start in _window_starts(word):
            stop, lookback = start + WINDOW_BYTES, 1
            while True:
                window = word[start:stop]
                if window not in ids_by_window:
                    ids_by_window[window] = self._contracted(
                        pa.array([window], pa.large_binary())
                    )[0].as_py()
                new_ids = ids_by_window[window]
                new_starts = list(
                    accumulate(
                        (self.sizes[token] for token in new_ids[:-1]), initial=start
                    )
                )
                if merge_point := _find_merge_point(ids, starts, new_ids, new_starts):
                    break
                start = starts[max(0, len(starts) - lookback)]
                lookback = 2 * lookback
            n_kept, n_skipped = merge_point
            ids[n_kept:], starts[n_kept:] = new_ids[n_skipped:], new_starts[n_skipped:]
        return ids


def _window_starts(word: bytes) -> range:
    return range(0, len(word) - WINDOW_OVERLAP, WINDOW_BYTES - WINDOW_OVERLAP)


def _find_merge_point(
    ids: list[int], starts: list[int], new_ids: list[int], new_starts: list[int]
) -> tuple[int, int] | None:
    """Return the index of a shared token in each sequence, or None. A window starting at byte 0 returns ``(0, 0)``."""
    if not new_starts[0]:
        return 0, 0
    for new_idx, (token, start) in enumerate(zip(new_ids, new_starts)):
        idx = bisect_left(starts, start)
        if idx < len(starts) and (starts[idx], ids[idx]) == (start, token):
            return idx, new_idx
    return None
