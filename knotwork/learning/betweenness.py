"""Betweenness prediction from features of a vertex's two-hop neighborhood."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.functions.measures import (
    clustering,
    pair_count,
    truncate_to_significant_digits,
)
from knotwork.learning.training import fit_and_predict, is_held_out
from knotwork.operators.all_pairs import Sources
from knotwork.operators.betweenness import compute_vertex_betweenness
from knotwork.operators.prepare import SimpleGraph, both_ways
from knotwork.operators.triangles import edge_triangles
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import snapshot

_WEDGES = pair_count("count(*)")
_OPEN_WEDGES = f"({_WEDGES} - sum(triangles) DIV 2)"
_CLUSTERING = clustering("sum(triangles) / 2", _WEDGES, undefined=0.0)

# Aggregations over a vertex's edges. ``onward`` is the number of vertices exactly two hops away via
# the edge, and the ``other_`` columns describe the neighbor at its other endpoint.
LOCAL_FEATURES = {
    "is_broker": "1",
    "degree": "ln(count(*))",
    "open_wedges": f"log1p({_OPEN_WEDGES})",
    "clustering": _CLUSTERING,
    "in_no_triangle": "int(sum(triangles) = 0)",
    "bridges": "log1p(count_if(triangles = 0 AND onward > 0))",
    "has_bridge": "int(count_if(triangles = 0 AND onward > 0) > 0)",
    "leaves": "log1p(count_if(other_degree = 1))",
    "onward": "log1p(sum(onward))",
    "onward_by_bridges": "log1p(sum(if(triangles = 0, onward, 0)))",
    "onward_but_widest": "log1p(sum(onward) - max(onward))",
    "narrowest_onward": "log1p(min(onward))",
    "neighbor_degree": "avg(ln(other_degree))",
    "neighbor_clustering": "avg(other_clustering)",
    "broker_neighbors": "log1p(count_if(other_degree > 1 AND other_clustering < 1))",
}


def compute_local_features(graph: SimpleGraph) -> DataFrame:
    """Return ``id`` and the ``LOCAL_FEATURES`` for every vertex.

    A vertex whose neighbors form a clique is not interior to any shortest path, so all its features are 0.
    """
    with shuffle_partitions_for(graph.spark, 2 * graph.edges.rows):
        arcs = both_ways(snapshot(edge_triangles(graph)).df, "triangles")
        neighbor_stats = arcs.groupBy("dst").agg(
            expr("count(*) AS other_degree"), expr(f"{_CLUSTERING} AS other_clustering")
        )
        enriched_arcs = lookup_join(arcs, snapshot(neighbor_stats), "dst").selectExpr(
            "*", "other_degree - 1 - triangles AS onward"
        )
    features = enriched_arcs.groupBy(expr("src AS id")).agg(
        *(
            expr(f"if({_OPEN_WEDGES} > 0, double({sql}), 0) AS {name}")
            for name, sql in LOCAL_FEATURES.items()
        )
    )
    return graph.vertices.df.select("id").join(features, "id", "left").fillna(0.0)


def predict_betweenness(edges: DataFrame, model_path: str) -> DataFrame:
    """Fit a regression on ``ln(1 + betweenness)`` using a graph small enough to compute exact scores.

    The saved model can then score the output of :func:`compute_local_features` for a much larger graph.
    Returns ``id, betweenness, held_out, predicted_log``.
    """
    graph = SimpleGraph.of(edges)
    exact_scores = compute_vertex_betweenness(Sources.every_vertex(graph))
    labels = exact_scores.selectExpr(
        "*", "log1p(betweenness) AS label", f"{is_held_out('id')} AS held_out"
    )
    estimator = LinearRegression(solver="normal", regParam=0.001)
    predictions = fit_and_predict(
        compute_local_features(graph).join(labels, "id"),
        list(LOCAL_FEATURES),
        estimator,
        model_path,
    )
    prediction_expr = f"{truncate_to_significant_digits('greatest(prediction, 0)', 7)} AS predicted_log"
    return predictions.selectExpr("id", "betweenness", "held_out", prediction_expr)
