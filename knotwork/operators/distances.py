"""Unweighted shortest-path distances and derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators import block_search
from knotwork.operators.all_pairs import Sources
from knotwork.operators.paths import reach, select_root_vertices, shortest_path_counts
from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.skew import lookup_join, join_endpoint_attributes
from knotwork.plans.snapshots import Snapshot, union_all

# Closeness SQL template for each normalization; {others} is the graph's vertex count minus one.
CLOSENESS_FORMULAS = {
    "global": "try_divide({others}, farness)",
    "component": "try_divide(reachable - 1, farness)",
    "wasserman_faust": "try_divide(pow(reachable - 1, 2), double({others}) * farness)",
}


def shortest_path_lengths(
    edges: DataFrame, roots: DataFrame | None = None, directed: bool = False
) -> DataFrame:
    """Return ``root, id, dist`` for every vertex reachable from a root, including the root itself.

    If ``roots`` is omitted, every vertex is a root and the result has one row per connected pair.
    """
    if roots is None:
        return Sources.every_vertex(SimpleGraph.of(edges, directed)).distances()
    return shortest_path_counts(edges, roots, directed).drop("n_paths")


def closeness_centrality(
    edges: DataFrame, normalization: str = "global", directed: bool = False
) -> DataFrame:
    """Return exact ``id, reachable, farness, closeness, harmonic``.

    ``reachable`` counts the vertices reachable from ``id``, including itself. ``farness`` sums the
    distances to them and ``harmonic`` sums the reciprocals. ``closeness`` is null if ``farness`` is 0,
    and otherwise depends on ``normalization``:

    * ``"global"``: ``(N - 1) / farness``. Small components score highest, possibly above 1.
    * ``"component"``: ``(reachable - 1) / farness``, the reciprocal of the mean distance.
    * ``"wasserman_faust"``: the ``"component"`` score scaled by the reachable fraction of the graph,
      which makes it comparable across components.
    """
    if normalization not in CLOSENESS_FORMULAS:
        raise ValueError(
            f"normalization must be one of {sorted(CLOSENESS_FORMULAS)}, not {normalization!r}"
        )
    graph = SimpleGraph.of(edges, directed)
    closeness_expr = CLOSENESS_FORMULAS[normalization].format(
        others=graph.vertices.rows - 1
    )
    totals = Sources.every_vertex(graph).distance_totals()
    return totals.selectExpr(
        "id", "reachable", "farness", f"{closeness_expr} AS closeness", "harmonic"
    )


def component_path_summary(edges: DataFrame) -> DataFrame:
    """Return ``component, n_vertices, n_edges, diameter, radius, center, mean_distance``.

    ``center`` is the smallest id with minimum eccentricity. ``mean_distance`` is null for an isolated vertex.
    """
    sources = Sources.every_vertex(SimpleGraph.of(edges))
    return (
        sources.distance_totals()
        .join(sources.members.df, "id")
        .groupBy("component")
        .agg(
            expr("count(*) AS n_vertices"),
            expr("max(component_edges) AS n_edges"),
            expr("max(eccentricity) AS diameter"),
            expr("min(eccentricity) AS radius"),
            expr("min(struct(eccentricity, id)).id AS center"),
            expr(
                "try_divide(sum(double(farness)), sum(double(reachable - 1))) AS mean_distance"
            ),
        )
    )


def _landmark_distances(
    graph: SimpleGraph, roots: Snapshot, pairs: DataFrame
) -> DataFrame:
    """Return ``pair_id, to_src, to_dst`` per pair and landmark.

    Every pair has at least one row; ``to_dst`` is null unless the landmark reaches both endpoints.
    For large graphs, each endpoint is joined to an array of distances, which is exploded only after the shuffles.
    """
    if block_search.should_use_blocks(graph, roots):
        distance_arrays = block_search.compute_distance_arrays(graph, roots)
        joined = union_all(
            join_endpoint_attributes(pairs, batch, "dists", how="left")
            for batch in distance_arrays
        )
        common_landmarks_expr = "filter(arrays_zip(src_dists, dst_dists), hops -> hops.src_dists >= 0 AND hops.dst_dists >= 0)"
        return joined.selectExpr(
            "pair_id", f"inline_outer({common_landmarks_expr}) AS (to_src, to_dst)"
        )
    reached = reach(graph, roots)
    to_src, to_dst = (
        reached.select("root", f"id AS {endpoint}", f"dist AS to_{endpoint}")
        for endpoint in ("src", "dst")
    )
    joined = lookup_join(pairs, to_src, "src", "left")
    return lookup_join(
        joined, to_dst, ["dst", "root"], "left", keys_like=pairs.select("dst")
    )


def landmark_distance_bounds(
    edges: DataFrame, landmarks: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute distance bounds for each ``pair_id, src, dst`` using the triangle inequality.

    Returns ``pair_id, n_roots, lower_bound, upper_bound`` for pairs with ``src != dst``.
    ``n_roots`` counts the landmarks that reach both endpoints; if there are none, the bounds are null.
    """
    graph = SimpleGraph.of(edges)
    valid_pairs = pairs.where("src != dst").select("pair_id", "src", "dst")
    distances = _landmark_distances(
        graph, select_root_vertices(graph, landmarks), valid_pairs
    )
    return distances.groupBy("pair_id").agg(
        expr("int(count(to_dst)) AS n_roots"),
        expr("max(abs(to_src - to_dst)) AS lower_bound"),
        expr("min(to_src + to_dst) AS upper_bound"),
    )
