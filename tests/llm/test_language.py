"""Tests for language identification on synthetic languages and held-out documents."""

import random
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm import language, queries
from knotwork.llm.tasks.margins import (
    N_FEATURES,
    Choice,
    fit_svm,
    compute_ngram_profiles,
)
from tests.llm.corpora import (
    make_documents_df,
    fold_of,
    generate_words,
    read_sample_rows,
)

# Two pairs of closely related languages that differ by one syllable, plus a language with no known family.
SYLLABLES = {
    "da": ("sk", "en", "og", "til", "øj"),
    "sv": ("sk", "en", "og", "til", "öj"),
    "es": ("la", "que", "os", "de", "ción"),
    "pt": ("la", "que", "os", "de", "ção"),
    "xx": ("да", "нет", "ко"),
}
TRAINING_ROWS = [
    (10 * seed + lang_index, " ".join(generate_words(seed, 40, SYLLABLES[lang])), lang)
    for seed in range(30)
    for lang_index, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "zz"),
        (-2, "123", "zz"),
        (-3, "la la", None),
        (None, "la la", "zz"),
    ]
    return language.train_language_model(
        make_documents_df(spark, TRAINING_ROWS * 2 + invalid_rows), docs_per_language=20
    )


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = language.train_language_model(
        make_documents_df(spark, TRAINING_ROWS[::-1]).repartition(3),
        docs_per_language=20,
    )
    assert np.array_equal(retrained.families.weights, model.families.weights)


def test_profile_encodes_character_ngram_frequencies():
    normalized = " hej då hej "
    counts = Counter(
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )
    ((_, values),) = compute_ngram_profiles(pa.array(["Hej, då 42 HEJ"]))
    assert sorted(values**2) == pytest.approx(
        sorted(n / counts.total() for n in counts.values())
    )


def test_svm_converges_to_optimum_and_ties_resolve_to_first_label():
    examples = [(np.array([feature]), np.ones(1)) for feature in (0, 1)]
    weights = fit_svm(examples, np.array([1, -1]), cost=2.0, tolerance=1e-9)
    assert weights[:2] == pytest.approx([0.8, -0.8])
    assert Choice(["a", "b", "c"], np.zeros((N_FEATURES, 3))).decide(examples[0]) == (
        "a",
        0.5,
    )


def test_job_is_accurate_on_held_out_documents(spark, larger_data_dir):
    labels = dict(read_sample_rows(larger_data_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, larger_data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: fold_of(doc_id, 4) == 2 for doc_id in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )
