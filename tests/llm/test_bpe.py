"""Tests for BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm import bpe, queries
from knotwork.llm.tasks.merging import decode_ids, encode_texts
from tests.llm.corpora import read_sample_rows

FRAGMENTS = [
    *"'stmdrevlaA1 \n\t.é字🙂 　\x85\x1ć",
    "<|endoftext|>",
    "<|",
    "  ",
    "the",
    "===",
    "aaaa",
]
TEXTS = st.text(max_size=30) | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
)


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=60)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=30))
def test_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == [encode_ids(tokenizer, text) for text in texts]
    assert decode_ids(ids, vocabulary).to_pylist() == [text or "" for text in texts]


def test_repeated_tokens_merge_left_to_right(vocabulary, tokenizer):
    texts = [
        unit * length
        for unit in ("a", "-", ".", " ", "\n", "0", "ab", "ÃÂ", "=-")
        for length in range(1, 70)
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        encode_ids(tokenizer, text) for text in texts
    ]


def test_tokens_do_not_cross_text_boundaries(vocabulary, tokenizer):
    texts = ["skipped", "we'", "ll ", "go<|endof", "text|>", "\n", "\n", "x"]
    assert encode_texts(pa.array(texts)[1:], vocabulary).to_pylist() == [
        encode_ids(tokenizer, text) for text in texts[1:]
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
