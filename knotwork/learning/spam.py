"""Spam account classification based on contact patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.functions.measures import (
    clustering,
    pair_count,
    truncate_to_significant_digits,
)
from knotwork.learning.training import (
    fit_and_predict,
    is_held_out,
    build_logistic_regression,
)
from knotwork.operators.prepare import CANONICAL_PAIR_EXPRS, SimpleGraph, clean_edges
from knotwork.operators.triangles import edge_triangles

# Aggregations over an account's edges. A "stranger" is a neighbor that shares no common neighbors with the account.
ACCOUNT_FEATURES = {
    "contacted": "log1p(count_if(sent > 0))",
    "contacted_by": "log1p(count_if(received > 0))",
    "mutual": "log1p(count_if(sent > 0 AND received > 0))",
    "weight_sent": "log1p(sum(sent))",
    "weight_received": "log1p(sum(received))",
    "strangers_contacted": "log1p(count_if(sent > 0 AND triangles = 0))",
    "stranger_share": "avg(int(triangles = 0))",
    "outgoing_share": "avg(int(sent > 0))",
    "closed_ties": "log1p(sum(triangles))",
    "clustering": clustering(
        "sum(triangles) / 2", pair_count("count(*)"), undefined=0.0
    ),
    "neighbor_degree": "avg(ln(other_degree))",
}


def compute_account_features(edges: DataFrame) -> DataFrame:
    """Return ``id`` and the ``ACCOUNT_FEATURES`` for every vertex in ``edges``."""
    graph = SimpleGraph.of(edges)
    directed_weights = (
        clean_edges(edges)
        .selectExpr(
            *CANONICAL_PAIR_EXPRS,
            "if(src < dst, weight, 0) AS forth",
            "if(src > dst, weight, 0) AS back",
        )
        .groupBy("src", "dst")
        .agg(expr("sum(forth) AS forth"), expr("sum(back) AS back"))
    )
    src_cols = "src, forth, back, dst_degree"
    dst_cols = "dst, back, forth, src_degree"
    unpivot_expr = (
        f"stack(2, {src_cols}, {dst_cols}) AS (id, sent, received, other_degree)"
    )
    incident_edges = (
        edge_triangles(graph)
        .join(directed_weights, ["src", "dst"])
        .selectExpr(unpivot_expr, "triangles")
    )
    features = incident_edges.groupBy("id").agg(
        *(expr(f"{sql} AS {name}") for name, sql in ACCOUNT_FEATURES.items())
    )
    return graph.vertices.df.select("id").join(features, "id", "left").fillna(0.0)


def classify_spam_vertices(
    edges: DataFrame, spam_labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on ``id, is_spam`` labels and return ``id, held_out, score`` for every account.

    An account with conflicting labels is treated as spam. ``score`` is the predicted probability of
    spam; the labels of held-out accounts do not affect it.
    """
    labels = (
        spam_labels.where("is_spam IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(is_spam) AS label"))
    )
    examples = (
        compute_account_features(edges)
        .join(labels, "id", "left")
        .selectExpr("*", f"{is_held_out('id')} AS held_out")
    )
    predictions = fit_and_predict(
        examples, list(ACCOUNT_FEATURES), build_logistic_regression(), model_path
    )
    return predictions.selectExpr(
        "id", "held_out", f"{truncate_to_significant_digits('prediction', 7)} AS score"
    )
