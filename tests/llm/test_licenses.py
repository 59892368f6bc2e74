"""Tests for the license classifier on unseen notices. Copyright holders and nonstandard licenses are fictional."""

import math
import re
import textwrap
from itertools import pairwise
from pathlib import Path
from pydoc_data.topics import topics

import numpy as np
import pytest

from knotwork.llm import license_texts, license_training, licenses, queries
from tests.llm.corpora import make_documents_df, read_sample_rows

NOTICES = {
    "This project is made available under the MIT licence, see the file COPYING.": "mit",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    "It may be shared under the terms of the GNU Lesser\nGeneral Public License as published.": "lgpl",
    "THE SERVER IS UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": "agpl",
    "Copyright 2031 Nobody Inc. Code provided under the Apache License 2.0.": "apache",
    "Photo by Nobody, used under CC BY-SA 3.0.": "cc-by-sa",
    "Content is shared under CC BY-NC 2.5.": "cc-by-nc",
    "(c) 2031 Nobody Inc. All rights reserved.": "proprietary",
    "Released under the Frobnitz Community License.": "unknown",
    "The general opened a public park, and all were free to use it.": "none",
    "Wir fahren mit dem Zug.": "none",
    "His driving license was in the car.": "none",
    "He renewed his fishing license under the new terms.": "none",
    "This file is not licensed under the MIT License.": "none",
    "It isn't under the GPL but is released under the BSD license.": "bsd",
    "Nobody wrote the GNU General Public License in a day.": "none",
    "This library is MIT-licensed.": "mit",
    "SPDX-License-Identifier: Frobnitz-1.0": "unknown",
}

TEXTS = {
    name: (family, text)
    for family, templates in license_texts.load_templates().items()
    for name, text in templates.items()
}


@pytest.fixture(scope="module")
def model(spark):
    """Train on an empty corpus, so the model learns only from the built-in examples."""
    return license_training.train_license_model(make_documents_df(spark, []))


def scan_texts(spark, model, texts):
    """Return the ``license`` and the ``families`` of each text."""
    result_df = licenses.scan_licenses(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [(row.license, row.families) for row in sorted(result_df.collect())]


def test_full_texts_match_only_their_family_regardless_of_formatting(spark, model):
    def format_as_comment(text):
        paragraphs = (
            textwrap.fill(" ".join(paragraph.split()), 50)
            for paragraph in text.split("\n\n")
        )
        return textwrap.indent(
            "Copyright 2031 Nobody.\nAll rights reserved.\n" + "\n\n".join(paragraphs),
            " * ",
        )

    formatters = (str, format_as_comment, lambda text: " ".join(text.upper().split()))
    cases = [
        (name, family, formatter(text))
        for name, (family, text) in TEXTS.items()
        for formatter in formatters
    ]
    results = scan_texts(spark, model, [text for *_, text in cases])
    assert [
        (name, actual)
        for (name, family, _), actual in zip(cases, results)
        if actual != (family, [family])
    ] == []


def test_detects_multiple_licenses_per_document_or_paragraph(spark, model):
    cases = {
        "SPDX-License-Identifier: MIT OR GPL-3.0": ["gpl", "mit"],
        "Licensed under the MIT License. Parts are licensed under the GNU General Public License.": [
            "gpl",
            "mit",
        ],
        f"{TEXTS['GPL-2.0'][1]}\n{TEXTS['LGPL-2.1'][1]}": ["gpl", "lgpl"],
        f"{TEXTS['Apache-2.0'][1]}\nThe icons are released under CC BY-SA 4.0.": [
            "apache",
            "cc-by-sa",
        ],
        "The photo is shared under CC BY 4.0.\nCopyright 2031 Nobody. All rights reserved.": [
            "cc-by",
            "proprietary",
        ],
    }
    assert [families for _, families in scan_texts(spark, model, cases)] == list(
        cases.values()
    )


def test_unseen_families_are_classified_as_unknown(spark, model):
    templates = {
        family: texts
        for family, texts in model.templates.items()
        if family not in ("epl", "psf", "zlib")
    }
    reduced_model = license_training.train_license_model(
        make_documents_df(spark, []), templates
    )
    masked_texts = [
        re.sub("(?i)eclipse|python|psf", "Frobnitz", TEXTS[name][1])
        for name in ("EPL-2.0", "PSF-2.0", "Zlib")
    ]
    assert [
        license for license, _ in scan_texts(spark, reduced_model, masked_texts)
    ] == ["unknown"] * 3
    assert model.calibration_error < 0.05


def test_classifies_system_license_files(spark, model):
    expected = {
        "Artistic": "unknown",
        "BSD": "bsd",
        "GFDL-1.2": "unknown",
        "GFDL-1.3": "unknown",
        "LGPL-2": "lgpl",
    }
    paths = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(path.exists() for path in paths):
        pytest.skip("this system has no copies of the common licences")
    results = scan_texts(spark, model, [path.read_text() for path in paths])
    assert results == [(family, [family]) for family in expected.values()]


def test_false_positive_rate_is_low_on_technical_documentation(spark, model):
    predictions = [license for license, _ in scan_texts(spark, model, topics.values())]
    assert set(predictions) <= {"none", "unknown"} and predictions.count(
        "unknown"
    ) <= 0.03 * len(predictions)


def test_paragraph_probabilities_match_reference_implementation(spark, model):
    def compute_probabilities(text):
        words = re.findall(
            r"[^\W\d]+|0",
            re.sub(r"\d+(\.\d+)*", " 0 ", text).lower().replace("licenc", "licens"),
        )
        features = {
            *words,
            *map(" ".join, pairwise(["^", *words, "$"])),
        } & model.weights.keys()
        logits = map(
            sum,
            zip(model.intercepts, *(model.weights[feature] for feature in features)),
        )
        return [1 / (1 + math.exp(-logit)) for logit in logits]

    texts = [text for text in NOTICES if not re.search("not|n't", text)]
    rows = licenses.classify_paragraphs(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    expected = {
        text: pytest.approx(probs)
        for text in texts
        if max((probs := compute_probabilities(text))[:2]) >= 0.5
    }
    assert {row.text: [row.notice, row.terms, *row.chances] for row in rows} == expected


def test_logistic_fit_recovers_noisy_label_rates_and_ignores_missing_labels():
    rows = [np.array([0]), np.array([1])] * 500
    targets = np.array([[1, 0], [0, np.nan]] * 400 + [[0, 1], [1, 1]] * 100)
    probs = license_training.sigmoid(
        license_training.fit_logistic(rows, targets, n_features=2, epochs=20)
    )
    assert probs == pytest.approx(np.array([[0.8, 0.2], [0.2, 1]]), abs=0.03)


def test_prediction_without_template_match_is_unknown(spark, model):
    fragment = "Redistribution and use in source and binary forms are permitted."
    (row,) = licenses.extract_license_statements(
        make_documents_df(spark, [(1, fragment)]), model
    ).collect()
    assert (row.predicted, row.family) == (
        "bsd",
        "unknown",
    ) and 0 < row.similarity < 0.7
