"""Tests for spelling variant detection against direct word comparison. All words are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm import queries
from knotwork.llm.tasks.grams import GramDictionary
from tests.llm.corpora import read_sample_rows


def extract_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(occurrences, min_length=6, min_count=5, min_ratio=5):
    """Return the expected ``group_spellings`` rows, using single-character deletions to find words one edit apart."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if n >= min_count and len(word) >= min_length
    }
    neighbors = defaultdict(set)
    deletion_index = defaultdict(list)
    for word in counts:
        for i in range(len(word)):
            shortened = word[:i] + word[i + 1 :]
            for neighbor in deletion_index[i, shortened] + [shortened] * (
                shortened in counts
            ):
                neighbors[word].add(neighbor)
                neighbors[neighbor].add(word)
            deletion_index[i, shortened].append(word)
    top_neighbor = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.text("ab^", min_size=1, max_size=90),
    st.integers(0, 90),
    st.sampled_from("ab$"),
    st.booleans(),
    st.dictionaries(
        st.text("ab^$", min_size=2, max_size=4), st.integers(1, 9), max_size=80
    ),
    st.integers(2, 6),
)
def test_single_edit_stays_within_signature_bounds_for_any_dictionary(
    word, position, letter, is_substitution, gram_counts, max_gram_length
):
    position %= len(word) + (not is_substitution)
    edited = word[:position] + letter + word[position + is_substitution :]
    dictionary = GramDictionary(gram_counts, max_gram_length)
    probes = [
        row for row in dictionary.postings(pa.array([word])).to_pylist() if row["probe"]
    ]
    entries = dictionary.postings(pa.array([edited])).to_pylist()
    probe, entry = next(
        (probe, entry)
        for probe in probes
        for entry in entries
        if probe["list"] == entry["list"]
    )
    assert (probe["signature"] & ~entry["signature"]).bit_count() <= probe["affected"]
    assert (entry["signature"] & ~probe["signature"]).bit_count() <= entry["affected"]
