"""Tests for cross-tokenizer alignment against a byte-level reference built on ``tokenizers`` and ``sentencepiece``."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from knotwork.llm import alignment, queries
from knotwork.llm.tasks.intervals import CommonPairs, pair_counts
from tests.llm.corpora import make_documents_df, read_sample_rows

TRICKY_TEXTS = [
    "a▁b",
    "<s> <unk> <0x41> <|endoftext|>",
    " ",
    "  two  spaces ",
    "end  ",
    "tab\t it's\n\n x",
    "🙂字",
]


@pytest.fixture(scope="module")
def paths():
    return [
        queries.tokenizer_path(name)
        for name in (queries.VOCABULARY_FILE, queries.PIECE_MODEL_FILE)
    ]


@pytest.fixture(scope="module")
def tokenizers(paths):
    return alignment.load_tokenizers(*paths)


@pytest.fixture(scope="module")
def numerals(tokenizers):
    return tokenizers.numerals()


@pytest.fixture(scope="module")
def plain(paths):
    """Return a reference implementation of ``align`` that encodes whole texts with the two libraries."""
    bpe = Tokenizer.from_file(paths[0])
    sp_model = SentencePieceProcessor(model_file=paths[1])
    bpe.encode_special_tokens = True

    def piece_to_bytes(id_):
        piece = sp_model.id_to_piece(id_)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def build_spans(ids, sizes):
        bounds = pairwise(accumulate(sizes, initial=0))
        return [
            {"id": id_, "start": start, "end": end}
            for id_, (start, end) in zip(ids, bounds)
        ]

    def reference_align(text):
        b_ids = sp_model.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return {"a": [], "b": [], "groups": [], "links": []}
        encoded = bpe.encode(f" {text}", add_special_tokens=False)
        a = build_spans(encoded.ids, map(len, encoded.tokens))
        b = build_spans(b_ids, (len(piece_to_bytes(id_)) for id_ in b_ids))
        byte_to_token = (
            [
                idx
                for idx, token in enumerate(side)
                for _ in range(token["start"], token["end"])
            ]
            for side in (a, b)
        )
        links = sorted(set(zip(*byte_to_token)))
        boundaries = [(0, 0)] + [
            (i + 1, j + 1) for i, j in links if a[i]["end"] == b[j]["end"]
        ]
        groups = [
            {"a_first": i, "n_a": k - i, "b_first": j, "n_b": m - j}
            for (i, j), (k, m) in pairwise(boundaries)
        ]
        return {
            "a": a,
            "b": b,
            "groups": groups,
            "links": [{"a": i, "b": j} for i, j in links],
        }

    return reference_align


def linked_ids(aligned):
    return [
        (aligned["a"][link["a"]]["id"], aligned["b"][link["b"]]["id"])
        for link in aligned["links"]
    ]


def notation(aligned):
    def format_side(side, group):
        start = group[f"{side}_first"]
        return ",".join(
            str(token["id"])
            for token in aligned[side][start : start + group[f"n_{side}"]]
        )

    return ";".join(
        f"{format_side('a', group)}|{format_side('b', group)}"
        for group in aligned["groups"]
    )


def reference_scores(rows, reference_align, corpus=None):
    counts = Counter(
        pair
        for _, text in corpus or rows
        for pair in set(linked_ids(reference_align(text)))
    )
    max_counts, scores = defaultdict(int), []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, text in rows:
        aligned = reference_align(text)
        n_best = sum(
            0 < counts[pair] == max_counts[pair[0]] for pair in linked_ids(aligned)
        )
        count_sum = sum(counts[pair] for pair in linked_ids(aligned))
        scores.append(
            (doc_id, *map(len, aligned.values()), n_best, count_sum, notation(aligned))
        )
    return scores


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(st.none() | st.text() | st.text("  \n\xa0'sthe1é字"), max_size=6),
    by_word=st.booleans(),
)
def test_tokens_groups_and_links_match_reference(tokenizers, plain, texts, by_word):
    tokenizer_pair = replace(tokenizers, by_word=by_word)
    actual = [
        row
        for aligned in tokenizer_pair.align(pa.array(texts, pa.string()))
        for row in aligned.details().to_pylist()
    ]
    assert actual == list(map(plain, texts))


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.none() | st.text("   \nab字▁", max_size=40), min_size=1, max_size=5
    ),
    n_words=st.integers(1, 6),
)
def test_windowed_counts_and_scores_match_whole_text_reference(
    tokenizers, numerals, plain, texts, n_words
):
    column = pa.array(texts, pa.string())
    counts = Counter()
    for windows in tokenizers.align_in_windows(column, n_words):
        for table in pair_counts(windows):
            counts.update(dict(zip(*table.to_pydict().values())))
    pairs_by_text = [
        [a_id << 32 | b_id for a_id, b_id in linked_ids(plain(text))] for text in texts
    ]
    assert counts == Counter(pair for pairs in pairs_by_text for pair in set(pairs))

    known_pairs = sorted(counts)[::2]
    n_docs = np.array([counts[pair] for pair in known_pairs], np.int64)
    common_pairs = CommonPairs(
        np.array(known_pairs, np.int64), n_docs, is_best=n_docs > 1
    )
    score_batches = (
        common_pairs.scores(windows, numerals)
        for windows in tokenizers.align_in_windows(column, n_words)
    )
    assert [
        tuple(row.values()) for batch in score_batches for row in batch.to_pylist()
    ] == [
        (
            *map(len, plain(text).values()),
            sum(counts[pair] > 1 for pair in pairs if pair in known_pairs),
            sum(counts[pair] for pair in pairs if pair in known_pairs),
            [pair for pair in pairs if pair not in known_pairs],
            notation(plain(text)),
        )
        for text, pairs in zip(texts, pairs_by_text)
    ]


def test_long_text_is_split_into_windows_and_counted_once_per_pair(tokenizers):
    [windows] = map(
        list, tokenizers.align_in_windows(pa.array([" ".join(["long"] * 10_000)]), 1000)
    )
    assert [len(window.link_a) for window in windows] == [1000] * 10
    assert [table["n_docs"].to_pylist() for table in pair_counts(windows)] == [[1]] + [
        [0]
    ] * 9


def test_align_column_matches_reference(spark, tokenizers, plain):
    texts = [None, "", *TRICKY_TEXTS]
    aligned_df = make_documents_df(spark, enumerate(texts)).select(
        alignment.align("text", tokenizers).alias("found")
    )
    assert [row.found.asDict(recursive=True) for row in aligned_df.collect()] == list(
        map(plain, texts)
    )
