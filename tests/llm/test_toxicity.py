"""Tests for the toxicity classifier trained on document-level labels. The insults are made-up words."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm import queries
from knotwork.llm.tasks.sentences import Sentences, bags_of, fit_noisy_or
from tests import brute_force
from tests.llm.corpora import fold_of, generate_words, read_sample_rows

INSULTS = ("blorfhead", "snixxer", "wumbat")


def generate_sentences(seed, n_sentences, insult=None):
    sentences = [generate_words(1000 * seed + i, 8) for i in range(n_sentences)]
    if insult:
        random.Random(seed).choice(sentences).insert(3, insult)
    return ". ".join(map(" ".join, sentences)) + "."


def test_fitted_scores_match_toxic_rates_regardless_of_document_length():
    toxic_counts = {
        "ka. " * 2: 10,
        "ka. " * 200: 10,
        "ka. wumbat.": 70,
        "ka. " * 200 + "wumbat.": 70,
    }
    texts = pa.array([text for text in toxic_counts for _ in range(100)])
    features = Sentences.of(pa.array(["wumbat"])).features[:1]
    bags = pa.Table.from_struct_array(bags_of(texts, features)).append_column(
        "importance", [np.ones(400)]
    )
    bags = bags.append_column(
        "label",
        [[i < n_toxic for n_toxic in toxic_counts.values() for i in range(100)]],
    )
    model = fit_noisy_or(bags, features, np.ones(1), ridge=0.01, max_steps=5000)
    scores = model.assess(pa.array(toxic_counts), 1.0).field("score")
    assert scores.to_pylist() == pytest.approx([0.1, 0.1, 0.7, 0.7], abs=0.01)


def test_job_separates_toxic_and_clean_held_out_documents(spark, larger_data_dir):
    labels = dict(read_sample_rows(larger_data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, larger_data_dir).collect()
    assert all(
        row.held_out == (fold_of(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    clean_scores, toxic_scores = (
        [row.score for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        brute_force.area_under_roc(toxic_scores, clean_scores) >= 0.9
        and max(clean_scores) < 0.5
    )
