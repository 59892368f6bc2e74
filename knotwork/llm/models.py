"""Save and load trained classifiers so they can be reused across corpora.

A model is serialized as a single JSON document containing only numbers and strings, so it is safe to load.
I/O goes through Spark's reader and writer, so models can be stored on any filesystem that Spark supports.
"""

import json
from dataclasses import is_dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from knotwork.llm.license_training import LicenseModel
from knotwork.llm.tasks.margins import Choice, LanguageModel
from knotwork.llm.tasks.sentences import ToxicityModel

Model = LanguageModel | LicenseModel | ToxicityModel

_TYPE_KEY = "$kind"
_BUILDERS = {
    builder.__name__: builder
    for builder in (Choice, LanguageModel, LicenseModel, ToxicityModel, np.array)
}


def _described(part: object) -> dict:
    if isinstance(part, np.ndarray):
        return {_TYPE_KEY: "array", "object": part.tolist(), "dtype": part.dtype.name}
    if is_dataclass(part) and type(part).__name__ in _BUILDERS:
        return {_TYPE_KEY: type(part).__name__, **vars(part)}
    raise TypeError(f"a {type(part).__name__} is not part of a model")


def _rebuilt(fields: dict) -> object:
    return _BUILDERS[fields.pop(_TYPE_KEY)](**fields) if _TYPE_KEY in fields else fields


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a toxicity, language or licence model to the directory ``path``, which must not already exist."""
    spark.createDataFrame(
        pa.table({"value": [json.dumps(model, default=_described)]})
    ).write.text(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. It produces exactly the same scores as the original."""
    row = spark.read.text(path).first()
    model = row and json.loads(row.value, object_hook=_rebuilt)
    if not isinstance(model, Model):
        raise ValueError(f"{path} holds no model")
    return model
