"""Tests for saving and loading classifiers, using synthetic weights and words."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from knotwork.llm.license_training import LicenseModel
from knotwork.llm.models import load_model, save_model
from knotwork.llm.tasks.margins import N_FEATURES, Choice, LanguageModel
from knotwork.llm.tasks.sentences import Sentences, ToxicityModel

TEXTS = pa.array(["Ka lo. You blorfhead!", "mi tu re", "", None])


def save_and_reload(spark, model, base_dir):
    save_model(spark, model, str(base_dir / "model"))
    return load_model(spark, str(base_dir / "model"))


@pytest.mark.parametrize(("cues", "bias"), [("blorfhead", -1 / 3), ("", -np.inf)])
def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path, cues, bias):
    features = Sentences.of(pa.array([cues])).features
    model = ToxicityModel(features, np.full(len(features), np.pi), bias, 1.5)
    assert save_and_reload(spark, model, tmp_path).assess(TEXTS, 0.0) == model.assess(
        TEXTS, 0.0
    )


def test_language_model_round_trip_preserves_predictions(spark, tmp_path):
    family_weights, language_weights = np.random.default_rng(0).standard_normal(
        (2, N_FEATURES, 1), np.float32
    )
    families = {
        "germanic": Choice(["da", "sv"], language_weights),
        "xx": Choice(["xx"], language_weights[:, :0]),
    }
    model = LanguageModel(Choice(list(families), family_weights), families)
    assert save_and_reload(spark, model, tmp_path).predict(TEXTS) == model.predict(
        TEXTS
    )


def test_license_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    model = LicenseModel(
        ["mit"],
        {"mit": [2.0, -0.1, 2.5]},
        [-1.0] * 3,
        {"mit": "mit"},
        {"mit": {"MIT": "text"}},
        0.02,
    )
    assert save_and_reload(spark, model, tmp_path) == model
    with pytest.raises(AnalysisException):
        save_and_reload(spark, model, tmp_path)


@pytest.mark.parametrize("content", ["", "{}"])
def test_load_model_rejects_non_model_files(spark, tmp_path, content):
    (tmp_path / "other.txt").write_text(content)
    with pytest.raises(ValueError, match="holds no model"):
        load_model(spark, str(tmp_path))
