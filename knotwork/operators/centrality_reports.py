"""Reports that compare several centrality measures on the simple undirected graph."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.functions.measures import (
    TIE_TOLERANCE,
    clustering,
    truncate_to_significant_digits,
)
from knotwork.operators.all_pairs import Sources
from knotwork.operators.distances import CLOSENESS_FORMULAS
from knotwork.operators.prepare import SimpleGraph
from knotwork.operators.triangles import vertex_triangles
from knotwork.plans.ranking import top_n_per_group, with_prefix_sum
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import snapshot

# SQL expression for each measure, on a scale that does not depend on the rest of the graph.
_MEASURE_EXPRS = {
    "betweenness": "betweenness",
    "closeness": CLOSENESS_FORMULAS["component"],
    "clustering": clustering("triangles", "wedges", undefined=None),
    "degree": "double(degree)",
}


def _compute_path_measures(graph: SimpleGraph) -> DataFrame:
    """Return ``id, degree, component, reachable, farness, betweenness``."""
    sources = Sources.every_vertex(graph)
    # Distances are symmetric, so the betweenness search also yields farness.
    measures = sources.vertex_loads().selectExpr(
        "id", "reached_by AS reachable", "hops AS farness", "load / 2 AS betweenness"
    )
    return sources.members.df.select("id", "degree", "component").join(measures, "id")


def _compute_all_measures(graph: SimpleGraph) -> DataFrame:
    return _compute_path_measures(graph).join(
        vertex_triangles(graph).drop("degree"), "id"
    )


def _unpivot_measures_expr(*measures: str) -> str:
    stack_args = ", ".join(f"'{name}', {_MEASURE_EXPRS[name]}" for name in measures)
    return f"stack({len(measures)}, {stack_args}) AS (measure, score)"


def centrality_profile(edges: DataFrame) -> DataFrame:
    """Return ``id, component, degree_centrality, clustering, closeness, betweenness``."""
    graph = SimpleGraph.of(edges)
    n_other_vertices = graph.vertices.rows - 1
    return _compute_all_measures(graph).selectExpr(
        "id",
        "component",
        f"try_divide(degree, {n_other_vertices}) AS degree_centrality",
        f"{clustering('triangles', 'wedges')} AS clustering",
        f"{CLOSENESS_FORMULAS['global'].format(others=n_other_vertices)} AS closeness",
        "betweenness",
    )


def top_central_vertices(edges: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` vertices of every component by degree, closeness and betweenness.

    Returns ``measure, id, component, score, rank`` for positive scores. Tied vertices share a rank
    and are all kept.
    """
    if top < 1:
        raise ValueError(f"top must be at least 1, not {top}")
    unpivot_expr = _unpivot_measures_expr("degree", "closeness", "betweenness")
    scores = snapshot(
        _compute_path_measures(SimpleGraph.of(edges))
        .selectExpr("id", "component", unpivot_expr)
        .where("score > 0")
    )
    keys = ["component", "measure"]
    with shuffle_partitions_for(edges.sparkSession, scores.rows):
        top_rows = top_n_per_group(scores.df, keys, "score DESC", top)
        top_scores = snapshot(
            top_rows.groupBy(*keys).agg(expr("collect_list(score) AS best"))
        )
    rank_expr = f"1 + size(filter(best, other -> other > score * (1 + {TIE_TOLERANCE}))) AS rank"
    return (
        lookup_join(scores.df, top_scores, keys)
        .selectExpr("measure", "id", "component", "score", rank_expr)
        .where(f"rank <= {top}")
    )


def centrality_rank_correlation(edges: DataFrame) -> DataFrame:
    """Return Spearman's correlation for each pair of measures, over the vertices of degree 2 or more.

    Scores are first truncated to nine significant digits, so that floating-point noise does not break ties.
    Returns ``measure_a, measure_b, n_vertices, correlation``; the correlation is null for a constant measure.
    """
    raw_scores = (
        _compute_all_measures(SimpleGraph.of(edges))
        .where("degree >= 2")
        .selectExpr("id", _unpivot_measures_expr(*_MEASURE_EXPRS))
    )
    scores = snapshot(
        raw_scores.selectExpr(
            "id", "measure", f"{truncate_to_significant_digits('score', 9)} AS score"
        )
    )
    n_vertices = scores.rows // len(_MEASURE_EXPRS)
    with shuffle_partitions_for(edges.sparkSession, scores.rows):
        tie_counts = scores.df.groupBy("measure", "score").agg(
            expr("count(*) AS n_tied")
        )
        # Each log-scale bucket spans about 0.1%, so it holds at most a million distinct nine-digit scores.
        bucket_expr = "floor(1000 * ln(greatest(score, 1e-300)))"
        cumulative_counts = with_prefix_sum(
            tie_counts, "n_tied", bucket_expr, "score", keys=["measure"]
        )
        centred_rank_expr = f"total_before + (n_tied - {n_vertices}) / 2 AS rank"
        ranks = snapshot(
            cumulative_counts.selectExpr("measure", "score", centred_rank_expr)
        )
    ranks_by_vertex = (
        lookup_join(scores.df, ranks, ["measure", "score"])
        .groupBy("id")
        .agg(
            *(
                expr(f"max(if(measure = '{name}', rank, NULL)) AS {name}")
                for name in _MEASURE_EXPRS
            )
        )
    )
    correlation_structs = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_vertices,"
        f" try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS correlation)"
        for a, b in combinations(_MEASURE_EXPRS, 2)
    )
    return ranks_by_vertex.agg(
        expr(f"array({correlation_structs}) AS pairs")
    ).selectExpr("inline(pairs)")
