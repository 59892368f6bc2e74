"""Link prediction for candidate vertex pairs (Liben-Nowell and Kleinberg, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from knotwork.functions.measures import truncate_to_significant_digits
from knotwork.learning.training import (
    fit_and_predict,
    is_held_out,
    build_logistic_regression,
)
from knotwork.operators.overlap import score_pairs
from knotwork.operators.prepare import SimpleGraph

# All features are symmetric in ``src`` and ``dst``.
PAIR_FEATURES = {
    "lower_degree": "log1p(least(src_degree, dst_degree))",
    "higher_degree": "log1p(greatest(src_degree, dst_degree))",
    "any_shared": "int(common_neighbors > 0)",
    "shared": "log1p(common_neighbors)",
    "shared_fraction": "sqrt(jaccard)",
    "shared_by_log_rarity": "log1p(adamic_adar)",
    "shared_by_rarity": "sqrt(log1p(resource_allocation))",
    "already_linked": "adjacent",
}


def add_pair_features(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the ``PAIR_FEATURES`` columns to the rows of ``pairs`` that have distinct endpoints."""
    scored_pairs = score_pairs(SimpleGraph.of(edges), pairs)
    return scored_pairs.selectExpr(
        *pairs.columns,
        *(f"double({sql}) AS {name}" for name, sql in PAIR_FEATURES.items()),
    )


def predict_links(edges: DataFrame, pairs: DataFrame, model_path: str) -> DataFrame:
    """Train on ``pair_id, src, dst, linked`` rows and return ``pair_id, held_out, score``.

    ``score`` is the predicted probability of a link. The holdout split is keyed on the smaller vertex id,
    so a duplicate pair cannot appear in both the training and holdout sets.
    """
    labeled_pairs = pairs.selectExpr(
        "pair_id",
        "src",
        "dst",
        "if(linked IN (0, 1), linked, NULL) AS label",
        f"{is_held_out('least(src, dst)')} AS held_out",
    )
    predictions = fit_and_predict(
        add_pair_features(edges, labeled_pairs),
        list(PAIR_FEATURES),
        build_logistic_regression(),
        model_path,
    )
    return predictions.selectExpr(
        "pair_id",
        "held_out",
        f"{truncate_to_significant_digits('prediction', 7)} AS score",
    )
