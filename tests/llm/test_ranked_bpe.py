"""Tests for the recursive SQL implementation of BPE against ``tiktoken``."""

import hashlib
import random
import struct
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, normalizers

from knotwork.llm import queries, ranked_bpe
from knotwork.llm.tasks import contraction, memory
from knotwork.llm.tasks.contraction import RankCoder
from tests.llm.corpora import read_sample_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(token_ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return ranked_bpe.load_ranks(queries.tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def coder(ranks):
    return RankCoder(ranks)


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        Path(queries.tokenizer_path(queries.RANKS_FILE)).read_bytes().splitlines(),
    )
    return make_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in lines}
    )


def assert_round_trip(coder, reference_encoding, texts):
    ids = coder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]
    assert coder.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" \n\t'stlrevmd1é.\x1c\x85\xa0"), max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(coder, library, texts):
    assert_round_trip(coder, library, texts)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_pretokenizer_unicode_classes_match_tiktoken(kind):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    remove_unmatched = normalizers.Replace(Regex(f"[^{kind}]+"), "").normalize_str
    matched = "".join(
        remove_unmatched(characters[i : i + 2000])
        for i in range(0, len(characters), 2000)
    )
    assert set(matched) == set(encoding.decode(encoding.encode_ordinary(characters)))


def test_windowed_encoding_of_long_words_matches_tiktoken(coder, library):
    rng = random.Random(0)
    repetitive_texts = [
        f"{prefix}{unit * 3001}"
        for unit in ("a", " ", "-", "ab", "hah", "0", "字", "\n")
        for prefix in ("", " x", "e")
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("abcdefghijklmnopqrst", "an", "的一是不了", ".-")
    ]
    assert_round_trip(coder, library, repetitive_texts + random_texts)


@pytest.mark.parametrize("seed", range(5))
def test_handles_arbitrary_rank_order_and_tokens_unreachable_by_merges(
    monkeypatch, seed
):
    monkeypatch.setattr(contraction, "WINDOW_BYTES", 8)
    monkeypatch.setattr(contraction, "WINDOW_OVERLAP", 2)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    token_ranks = SINGLE_BYTES | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = [token.decode() for token in tokens] + [
        "".join(rng.choices("abc", k=size)) for size in range(1, 60, 3)
    ]
    assert_round_trip(
        RankCoder(ranked_bpe.build_ranks(token_ranks)),
        make_tiktoken_encoding(token_ranks),
        texts,
    )


def test_cache_eviction_and_chunked_decoding_preserve_results(
    coder, library, monkeypatch
):
    monkeypatch.setattr(memory, "REMEMBERED_BYTES", 200)
    monkeypatch.setattr(contraction, "_DECODE_IDS", 7)
    for batch in range(4):
        assert_round_trip(
            coder,
            library,
            ["", f"unremembered wordiness {batch} " * 5, "", "Grüße, 世界"],
        )


def test_decode_skips_null_and_unknown_ids(coder):
    token_id = int(coder.ranks.byte_ids[ord("a")])
    ids = pa.array(
        [None, [], [-1, 10**6], [token_id, None, 10**6, token_id]], pa.list_(pa.int32())
    )
    assert coder.decode(ids).to_pylist() == [b"", b"", b"", b"aa"]


def test_build_ranks_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        ranked_bpe.build_ranks({b"a": 0})
