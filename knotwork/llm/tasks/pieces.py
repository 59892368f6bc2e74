"""Pre-tokenization for byte-level BPE: splits texts into pieces before any merges are applied.

A piece is a run of letters, digits or other symbols, with an optional leading space; an English
contraction; a run of whitespace; or a special token.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from knotwork.llm.tasks.texts import map_characters

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)

# Suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, which defines the file format.

    Its Unicode version may differ from Python's.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
    return next(
        (
            char_class
            for char_class, example in examples
            if len(split(example + character)) == 1
        ),
        _BLANK,
    )


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    for start, stop in pairwise(offsets.tolist() if special_tokens else ()):
        yield from (match.span() for match in pattern.finditer(data.data, start, stop))


def _mark_piece_starts(
    char_classes: np.ndarray, first_bytes: np.ndarray, forced_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a piece. ``forced_boundaries`` includes the end of the input."""
    is_boundary = forced_boundaries.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_whitespace = char_classes == _BLANK
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~forced_boundaries[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (first_bytes[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_boundary[:-1] & (first_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~forced_boundaries[matches + distance]]
            matches = matches[first_bytes[matches + distance] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of the pieces of the UTF-8 texts stored at ``offsets`` in ``data``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spans = list(_find_special_token_spans(data, offsets, special_tokens))
    is_boundary[np.array(spans, np.intp)] = True
    is_lead_byte = np.append(data & 0xC0 != 0x80, True)
    first_bytes = data[is_lead_byte[:-1]]
    char_classes = np.array(
        [_classify_character(chr(code)) for code in range(0x80)], np.uint8
    )[first_bytes & 0x7F]
    char_classes[first_bytes >= 0x80] = map_characters(
        data[data >= 0x80].tobytes().decode(), _classify_character, np.uint8
    )
    is_boundary[is_lead_byte] = _mark_piece_starts(
        char_classes, first_bytes, is_boundary[is_lead_byte]
    )
    for start, stop in spans:
        is_boundary[start + 1 : stop] = False
    return np.flatnonzero(is_boundary)
