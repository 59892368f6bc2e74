"""Tests for language model scoring against a dictionary-based n-gram reference model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from knotwork.llm import interpolation, queries
from knotwork.llm.tasks.mixtures import expectation_maximization
from tests.llm.corpora import make_documents_df, fold_of, read_sample_rows, split_words


def extract_trigrams(text):
    tokens = ["start", "start", *split_words(text), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in extract_trigrams(text)
            for start in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.types = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, ngram, weights):
        suffixes = [
            ngram[start:] for start in (2, 1, 0) if self.contexts[ngram[start:-1]]
        ]
        estimates = [
            1 / (len(self.types) + 1),
            *(self.counts[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes),
        ]
        bucket = (
            min(self.contexts[suffixes[-1][:-1]].bit_length(), 16) - 1
            if len(suffixes) > 1
            else 0
        )
        return sum(
            weight * estimate
            for weight, estimate in zip(weights[len(suffixes) - 1][bucket], estimates)
        )

    def unigram_figures(self, text):
        counts = [self.counts[ngram[2:]] for ngram in extract_trigrams(text)]
        total = self.contexts[()] + 0.5 * (len(self.types) + 1)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((n + 0.5) / total) for n in counts),
        )


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.1, 0.2], [0.2, 0.8, 0.1], [0.1, 0.1, 0.7]])
    mixture = [0.6, 0.3, 0.1]
    assert expectation_maximization(
        components, 1e6 * components @ mixture
    ) == pytest.approx(mixture, abs=1e-3)


def test_weights_favor_most_predictive_ngram_order(spark):
    def get_dominant_order(texts):
        scored = interpolation.score_documents(
            make_documents_df(spark, enumerate(texts)), lit(True), order=2
        )
        return scored.weights[1, 5].argmax()

    words = [f"w{i}" for i in range(300)]
    rng = np.random.default_rng(0)
    assert (
        get_dominant_order(
            " ".join(np.roll(words, 7 * doc_id)[:100]) for doc_id in range(150)
        )
        == 2
    )
    assert get_dominant_order(" ".join(rng.choice(words, 100)) for _ in range(150)) < 2


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, larger_data_dir
):
    texts = dict(read_sample_rows(larger_data_dir, "documents", "doc_id", "text"))
    model = ReferenceModel(
        text for doc_id, text in texts.items() if fold_of(doc_id, 5) != 1
    )
    rows = queries.language_model_scores(spark, larger_data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            fold_of(row.doc_id, 5) == 1,
            model.contexts[()],
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            model.unigram_figures(texts[row.doc_id])
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
