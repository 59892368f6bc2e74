"""Alignment of two tokenizations of the same texts by merging byte intervals into groups and linking overlaps."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from knotwork.llm.tasks.arrays import (
    binary_array,
    get_string_buffers,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)
from knotwork.llm.tasks.memory import WordCache
from knotwork.llm.tasks.merging import Vocabulary, encode_texts
from knotwork.llm.tasks.texts import bounded_slices

# Encode in large batches to deduplicate repeated words, and align in small batches that fit in the CPU cache.
ENCODE_BYTES = 4 << 20
ALIGN_BYTES = 128 << 10

# Groups never cross a word boundary, so a long text can be counted and scored in windows of this many words.
WINDOW_WORDS = 1 << 16

_ENCODED_WORD_TYPE = pa.struct(
    {"a": pa.list_(pa.int32()), "b": pa.list_(pa.int32()), "exact": pa.bool_()}
)


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts: token ``ids``, byte ``bounds``, and per-text token ``offsets``."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        ids_by_word: pa.ListArray,
        text_offsets: np.ndarray,
        token_sizes: np.ndarray,
    ) -> Tokens:
        """Flatten per-word token ids, given the word offset of each text and the byte length of each token id."""
        ids = ids_by_word.flatten().to_numpy()
        return cls(
            ids,
            lengths_to_offsets(token_sizes[ids]),
            ids_by_word.offsets.to_numpy()[text_offsets].astype(np.int64),
        )

    def spans(self) -> pa.ListArray:
        """Return each text's tokens as ``id, start, end``, with byte offsets relative to the start of the text."""
        text_starts = np.repeat(self.bounds[self.offsets[:-1]], np.diff(self.offsets))
        return _build_struct_lists(
            self.offsets,
            id=self.ids,
            start=self.bounds[:-1] - text_starts,
            end=self.bounds[1:] - text_starts,
        )


def _build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    columns = [pa.array(values, pa.int32()) for values in fields.values()]
    return list_array(pa.StructArray.from_arrays(columns, list(fields)), offsets)


@dataclass(frozen=True)
class Alignment:
    """The token groups and links for a batch of texts.

    Group ``g`` spans the tokens from ``group_a[g]`` and ``group_b[g]`` up to the start of the next group.
    Link ``i`` connects tokens ``link_a[i]`` and ``link_b[i]``. Both are sorted by byte offset.
    """

    a: Tokens
    b: Tokens
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Alignment:
        """Merge the overlapping intervals of both sides. Tokens never cross a text boundary, so neither do groups."""
        starts = np.concatenate((a.bounds[:-1], b.bounds[:-1]))
        ends = np.concatenate((a.bounds[1:], b.bounds[1:]))
        is_a = np.arange(len(starts)) < len(a.ids)
        order = np.lexsort((is_a, starts))
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_a = is_a[order]
        is_group_start = np.ones(len(order) + 1, bool)
        is_group_start[1:-1] = starts[1:] >= max_ends[:-1]
        n_b_before = lengths_to_offsets(~is_a)
        group_starts = np.flatnonzero(is_group_start)

        # B sorts first on a tie, so an A token overlaps the preceding B token and all B tokens up to
        # the next A token. The last of these is excluded if it starts the next group.
        a_positions = np.flatnonzero(np.append(is_a, True))
        first_b = n_b_before[a_positions[:-1]] - 1
        n_links = (
            n_b_before[a_positions[1:]] - is_group_start[a_positions[1:] - 1] - first_b
        )
        group_b = n_b_before[group_starts]
        return cls(
            a,
            b,
            group_starts - group_b,
            group_b,
            lengths_to_parent_indices(n_links),
            expand_ranges(first_b, n_links),
        )

    @property
    def group_offsets(self) -> np.ndarray:
        return np.searchsorted(self.group_a, self.a.offsets)

    @property
    def link_offsets(self) -> np.ndarray:
        return np.searchsorted(self.link_a, self.a.offsets)

    def id_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct linked pairs, packed as ``a_id << 32 | b_id``, and each link's index into them."""
        encoded = pa.array(
            self.a.ids[self.link_a].astype(np.int64) << 32 | self.b.ids[self.link_b]
        ).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def details(self) -> pa.StructArray:
        """Return each text's tokens, groups and links, with token indices relative to the start of the text."""
        (group_offsets, link_offsets), (a_offsets, b_offsets) = (
            self.group_offsets,
            self.link_offsets,
        ), (self.a.offsets, self.b.offsets)
        group_to_text = lengths_to_parent_indices(np.diff(group_offsets))
        link_to_text = lengths_to_parent_indices(np.diff(link_offsets))
        groups = _build_struct_lists(
            group_offsets,
            a_first=self.group_a[:-1] - a_offsets[group_to_text],
            n_a=np.diff(self.group_a),
            b_first=self.group_b[:-1] - b_offsets[group_to_text],
            n_b=np.diff(self.group_b),
        )
        links = _build_struct_lists(
            link_offsets,
            a=self.link_a - a_offsets[link_to_text],
            b=self.link_b - b_offsets[link_to_text],
        )
        columns = {
            "a": self.a.spans(),
            "b": self.b.spans(),
            "groups": groups,
            "links": links,
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def notation(self, id_strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Serialize the groups as ``a1,a2|b1;a3|b2,b3;`` and return the bytes with each text's offset.

        ``id_strings`` maps each token id to its decimal form followed by a comma.
        """
        ids = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        ids[
            np.arange(len(self.a.ids))
            + np.repeat(self.group_b[:-1], np.diff(self.group_a))
        ] = self.a.ids
        ids[
            np.arange(len(self.b.ids))
            + np.repeat(self.group_a[1:], np.diff(self.group_b))
        ] = self.b.ids
        data, byte_offsets = get_string_buffers(id_strings.take(ids))
        data = data.copy()
        data[byte_offsets[self.group_a[1:] + self.group_b[:-1]] - 1] = ord("|")
        data[byte_offsets[self.group_a[1:] + self.group_b[1:]] - 1] = ord(";")
        return data, byte_offsets[self.a.offsets + self.b.offsets]


def pair_counts(windows: Iterable[Alignment]) -> Iterator[pa.Table]:
    """Yield ``pair, n_docs`` for each window. A text is counted once per pair, in the first window that links it."""
    last_text, seen_pairs = -1, np.zeros(0, np.int64)
    for window in windows:
        pairs, link_to_pair = window.id_pairs()
        if not len(pairs):
            continue
        text_pair_keys = np.sort(
            lengths_to_parent_indices(np.diff(window.link_offsets)) << 32 | link_to_pair
        )
        text_pair_keys = text_pair_keys[run_start_mask(text_pair_keys)]
        text_idx = text_pair_keys >> 32
        pair_idx = text_pair_keys & 0xFFFFFFFF
        is_new = text_idx != last_text
        is_new[~is_new] = ~np.isin(pairs[pair_idx[~is_new]], seen_pairs)
        yield pa.table(
            {
                "pair": pairs,
                "n_docs": np.bincount(pair_idx[is_new], minlength=len(pairs)),
            }
        )
        if text_idx[-1] != last_text:
            last_text = text_idx[-1]
            seen_pairs = seen_pairs[:0]
        seen_pairs = np.append(
            seen_pairs, pairs[pair_idx[is_new & (text_idx == last_text)]]
        )


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE ``a`` without special tokens, and a SentencePiece model ``b`` with the bytes of its tokens.

    If no token of B crosses a word boundary, ``by_word`` is set and each distinct word is encoded only once.
    """

    a: Vocabulary
    b: SentencePieceProcessor
    b_tokens: pa.Array
    by_word: bool

    def align(self, texts: pa.Array) -> Iterator[Alignment]:
        """Align texts in order, in small batches. A text that fails to round-trip in either tokenizer gets no tokens."""
        return chain.from_iterable(self.align_in_windows(texts, sys.maxsize))

    def align_in_windows(
        self, texts: pa.Array, window_words: int = WINDOW_WORDS
    ) -> Iterator[Iterator[Alignment]]:
        """Like :meth:`align`, but yield each batch as consecutive windows, each with offsets for all of its texts."""
        cache = WordCache(self._encoded, _ENCODED_WORD_TYPE)
        token_sizes = {
            "a": pc.binary_length(self.a.tokens).to_numpy(),
            "b": pc.binary_length(self.b_tokens).to_numpy(),
        }
        for batch_slice in bounded_slices(texts, ENCODE_BYTES):
            batch = texts[batch_slice].cast(pa.string())
            prefixed_texts = pc.if_else(
                pc.equal(batch, ""), "", pc.binary_join_element_wise("", batch, " ")
            ).fill_null("")
            words, first_words = self._words(prefixed_texts)
            encoded = cache.recall(words.dictionary)
            word_idx = words.indices.to_numpy()
            is_exact = (
                np.diff(
                    lengths_to_offsets(~np.asarray(encoded.field("exact"))[word_idx])[
                        first_words
                    ]
                )
                == 0
            )
            for rows in bounded_slices(prefixed_texts, ALIGN_BYTES):
                n_words = np.diff(first_words[rows.start : rows.stop + 1])
                valid_idx = word_idx[first_words[rows.start] : first_words[rows.stop]][
                    np.repeat(is_exact[rows], n_words)
                ]
                yield _align_windows(
                    encoded,
                    valid_idx,
                    lengths_to_offsets(n_words * is_exact[rows]),
                    token_sizes,
                    window_words,
                )

    def numerals(self) -> pa.Array:
        """Return the serialized form of each token id, for use by :meth:`Alignment.notation`."""
        return pa.array(
            [
                b"%d," % id_
                for id_ in range(max(len(self.a.tokens), len(self.b_tokens)))
            ],
            pa.large_binary(),
        )

    def _words(self, prefixed_texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts where both tokenizers are guaranteed to, and return the words and each text's word offset."""
        data, text_offsets = get_string_buffers(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            # The first space in a run starts a word, unless it may be surrounded by other whitespace or ends the text.
            is_space = data == ord(" ")
            is_visible = (data > ord(" ")) & (data < 0x7F)
            is_boundary[1:-2] |= (
                is_space[1:-1]
                & ~is_space[:-2]
                & (is_visible[:-2] | is_visible[2:])
                & ~is_boundary[2:-1]
            )
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def _encoded(self, words: pa.Array) -> pa.StructArray:
        """Encode space-prefixed words with both tokenizers. The space is stripped for B, which adds its own."""
        a_ids = encode_texts(words.cast(pa.large_string()), self.a)
        stripped_words = [word[1:] for word in words.to_numpy(zero_copy_only=False)]
        b_ids = pa.array(self.b.encode(stripped_words, num_threads=1), a_ids.type)
        decoded_by_side = _ids_to_bytes(a_ids, self.a.tokens), _ids_to_bytes(
            b_ids, self.b_tokens
        )
        is_exact = pc.and_(*(pc.equal(words, decoded) for decoded in decoded_by_side))
        return pa.StructArray.from_arrays(
            [a_ids, b_ids, is_exact], type=_ENCODED_WORD_TYPE
        )


def _align_windows(
    encoded: pa.StructArray,
    word_idx: np.ndarray,
    text_offsets: np.ndarray,
    token_sizes: dict[str, np.ndarray],
    n_words: int,
) -> Iterator[Alignment]:
    """Align texts whose words are at ``word_idx`` in ``encoded``. Yields one window even if there are no words."""
    for start in range(0, max(1, len(word_idx)), n_words):
        words = word_idx[start : start + n_words]
        offsets = (text_offsets - start).clip(0, len(words))
        yield Alignment.of(
            *(
                Tokens.of(encoded.field(side).take(words), offsets, token_sizes[side])
                for side in "ab"
            )
        )


def _ids_to_bytes(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    data, bounds = get_string_buffers(tokens.take(ids.values))
    return binary_array(data, bounds[ids.offsets.to_numpy()])


@dataclass(frozen=True)
class CommonPairs:
    """Sorted token id ``pairs``, their document frequencies, and whether each is the best match for its A id."""

    pairs: np.ndarray
    n_docs: np.ndarray
    is_best: np.ndarray

    def scores(
        self, windows: Iterable[Alignment], id_strings: pa.Array
    ) -> pa.StructArray:
        """Aggregate each text's links over the common pairs, and list the pairs of unmatched links as ``rare_pairs``."""
        totals, rare_pairs, serialized = zip(
            *(
                (*self._totals(window), window.notation(id_strings))
                for window in windows
            )
        )
        groups = pc.binary_slice(
            binary_array(*_concat_windows(serialized)), 0, -1
        ).cast(pa.string())
        names = [
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "rare_pairs",
            "groups",
        ]
        return pa.StructArray.from_arrays(
            [*sum(totals), list_array(*_concat_windows(rare_pairs)), groups], names
        )

    def _totals(
        self, alignment: Alignment
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the six numeric fields of :meth:`scores` as matrix rows, and the rare pairs with per-text offsets."""
        (pairs, link_to_pair), offsets = alignment.id_pairs(), alignment.link_offsets
        positions = np.searchsorted(self.pairs, pairs)
        is_common = positions < len(self.pairs)
        is_common[is_common] = self.pairs[positions[is_common]] == pairs[is_common]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            pair_values = np.zeros(len(pairs), np.int64)
            pair_values[is_common] = values[positions[is_common]]
            return np.diff(lengths_to_offsets(pair_values[link_to_pair])[offsets])

        rare_links = np.flatnonzero(~is_common[link_to_pair])
        counts = np.diff(
            [alignment.a.offsets, alignment.b.offsets, alignment.group_offsets, offsets]
        )
        totals = np.vstack(
            (counts, sum_per_text(self.is_best), sum_per_text(self.n_docs))
        )
        return totals, (
            pairs[link_to_pair[rare_links]],
            np.searchsorted(rare_links, offsets),
        )


def _concat_windows(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the values and sum the per-text offsets of consecutive windows over the same texts."""
    values, offsets = zip(*parts)
    return np.concatenate(values), sum(offsets)
