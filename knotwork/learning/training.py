"""Helpers for fitting, saving and applying supervised models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from knotwork.plans.snapshots import snapshot

logger = logging.getLogger(__name__)

# Newton's method typically converges in about ten iterations, but never on a small, perfectly separable dataset.
_MAX_NEWTON_STEPS = 100


def is_held_out(vertex_id: str) -> str:
    """Return a SQL predicate that assigns one in five ids to the holdout set."""
    return f"{vertex_id} % 5 = 0"


def build_logistic_regression() -> Estimator:
    """Return a logistic regression estimator that uses Newton's method, which needs few passes over the data."""
    return GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=_MAX_NEWTON_STEPS, tol=1e-6
    )


def warn_if_not_converged(model: Model, n_iterations: int) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if n_iterations >= model.getMaxIter():
        logger.warning(
            "%s has not converged in %d iterations", type(model).__name__, n_iterations
        )


def fit_and_predict(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_path: str,
) -> DataFrame:
    """Train on the rows that have a ``label`` and are not ``held_out``, then add ``prediction`` to all rows.

    If the training rows have fewer than two distinct labels, the model predicts a constant. The model is
    saved to ``model_path``, which must not already exist.
    """
    train_label = "if(held_out, NULL, double(label))"
    dataset = snapshot(
        examples, lowest=f"min({train_label})", highest=f"max({train_label})"
    )
    if dataset.metrics["lowest"] == dataset.metrics["highest"]:
        constant = dataset.metrics["lowest"] or 0.0
        model = PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double('{constant}') AS prediction FROM __THIS__"
                )
            ]
        )
    else:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = Pipeline(stages=[assembler, estimator]).fit(
            dataset.df.where(f"{train_label} IS NOT NULL")
        )
        if isinstance(estimator, GeneralizedLinearRegression):
            warn_if_not_converged(
                model.stages[-1], model.stages[-1].summary.numIterations
            )
    model.save(model_path)
    return model.transform(dataset.df)
