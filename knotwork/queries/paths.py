"""Shortest-path queries: from the ``roots`` in ``links``, and between all pairs in ``site_links``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import (
    betweenness,
    centrality_reports,
    distances,
    paths,
    resumable,
    routes,
)
from knotwork.operators.prepare import graph_vertices
from knotwork.plans.workspace import new_scratch_path
from knotwork.queries.sql_fragments import (
    ALL_SOURCES_CTE,
    CLOSENESS_SCORES_SQL,
    FARNESS_CTE,
    LINK_EDGES_CTE,
    BFS_CTE,
    ROOT_SOURCES_CTE,
    SHORTEST_PATH_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    SITE_EDGES_CTE,
    TRIANGLES_CTE,
    build_statement,
    path_flows_sql,
)
from knotwork.queries.tables import materialize_table, table

BROKER_HOPS = 3
SPLITTING_CUTS = 3
MAX_GROUP_SOURCES = 8192

_FROM_ROOTS = (LINK_EDGES_CTE, SIMPLE_GRAPH_CTE, ROOT_SOURCES_CTE, BFS_CTE)
_FROM_ALL = (SITE_EDGES_CTE, SIMPLE_GRAPH_CTE, ALL_SOURCES_CTE, BFS_CTE)


def _load_links_and_roots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "links"), table(spark, data_dir, "roots")


def shortest_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each root to every reachable account."""
    return distances.shortest_path_lengths(*_load_links_and_roots(spark, data_dir))


SHORTEST_PATH_LENGTHS_SQL = build_statement(
    *_FROM_ROOTS, "SELECT root, id, dist FROM reach"
)


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortest paths from each root to every reachable account."""
    return paths.shortest_path_counts(*_load_links_and_roots(spark, data_dir))


SHORTEST_PATH_COUNTS_SQL = build_statement(*_FROM_ROOTS, "SELECT * FROM reach")


def shortest_path_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each root's shortest-path DAG."""
    return paths.shortest_path_dag(*_load_links_and_roots(spark, data_dir))


SHORTEST_PATH_DAG_SQL = build_statement(
    *_FROM_ROOTS, SHORTEST_PATH_EDGES_CTE, "SELECT root, src, dst FROM routes"
)


def vertex_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root's dependency on every account: the shortest-path flow ending at or passing through it."""
    return paths.vertex_dependencies(*_load_links_and_roots(spark, data_dir))


VERTEX_DEPENDENCIES_SQL = build_statement(
    *_FROM_ROOTS, path_flows_sql(), "SELECT * FROM credits"
)


def edge_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root's dependency on every edge: the shortest-path flow along it."""
    return paths.edge_dependencies(*_load_links_and_roots(spark, data_dir))


EDGE_DEPENDENCIES_SQL = build_statement(
    *_FROM_ROOTS, path_flows_sql(), "SELECT * FROM flows"
)


def edge_betweenness_from_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness by summing the edge dependencies over all roots."""
    return betweenness.edge_betweenness_from_roots(
        *_load_links_and_roots(spark, data_dir)
    )


EDGE_BETWEENNESS_FROM_ROOTS_SQL = build_statement(
    *_FROM_ROOTS, path_flows_sql(), "SELECT * FROM edge_loads"
)


def landmark_distance_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper distance bounds for each candidate pair, using the roots as landmarks."""
    links, roots = _load_links_and_roots(spark, data_dir)
    return distances.landmark_distance_bounds(
        links, roots, table(spark, data_dir, "vertex_pairs")
    )


LANDMARK_DISTANCE_BOUNDS_SQL = build_statement(
    *_FROM_ROOTS,
    """
    SELECT pair_id, count(b.root)::INT AS n_roots, max(abs(a.dist - b.dist)) AS lower_bound,
           min(a.dist + b.dist) AS upper_bound
    FROM vertex_pairs LEFT JOIN reach a ON a.id = src LEFT JOIN reach b ON b.id = dst AND b.root = a.root
    WHERE src <> dst GROUP BY pair_id""",
)


def pair_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one shortest path for each candidate pair of accounts."""
    return routes.pair_routes(
        table(spark, data_dir, "links"), table(spark, data_dir, "vertex_pairs")
    )


def all_pairs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance between every connected pair of site vertices."""
    return distances.shortest_path_lengths(table(spark, data_dir, "site_links"))


ALL_PAIRS_DISTANCES_SQL = build_statement(
    *_FROM_ALL, "SELECT root, id, dist FROM reach"
)


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site vertex's closeness: the number of other vertices divided by the sum of its distances."""
    return distances.closeness_centrality(table(spark, data_dir, "site_links")).drop(
        "harmonic"
    )


CLOSENESS_CENTRALITY_SQL = build_statement(
    *_FROM_ALL, FARNESS_CTE, CLOSENESS_SCORES_SQL
)


def closeness_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wasserman-Faust closeness and harmonic centrality, which are comparable across sites."""
    return distances.closeness_centrality(
        table(spark, data_dir, "site_links"), "wasserman_faust"
    )


CLOSENESS_NORMALIZED_SQL = build_statement(
    *_FROM_ALL,
    FARNESS_CTE,
    """
    SELECT id, reachable, farness, pow(reachable - 1, 2) / nullif((count(*) OVER () - 1) * farness, 0) AS closeness,
           harmonic
    FROM farness""",
)


def component_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's size, diameter, radius, centre and mean distance."""
    return distances.component_path_summary(table(spark, data_dir, "site_links"))


COMPONENT_PATH_SUMMARY_SQL = build_statement(
    *_FROM_ALL,
    FARNESS_CTE,
    """
    SELECT component, count(*) AS n_vertices, (sum(degree) // 2)::BIGINT AS n_edges, max(eccentricity) AS diameter,
           min(eccentricity) AS radius, first(id ORDER BY eccentricity, id) AS center,
           sum(farness) / nullif(count(*) * (count(*) - 1), 0) AS mean_distance
    FROM farness JOIN vertices USING (id) GROUP BY component""",
)


def vertex_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness centrality of each site vertex."""
    return betweenness.vertex_betweenness(table(spark, data_dir, "site_links"))


VERTEX_BETWEENNESS_SQL = build_statement(
    *_FROM_ALL, path_flows_sql(), "SELECT * FROM vertex_loads"
)


def vertex_betweenness_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact vertex betweenness, treating ``site_links`` as a directed graph."""
    return betweenness.vertex_betweenness(
        table(spark, data_dir, "site_links"), directed=True
    )


VERTEX_BETWEENNESS_DIRECTED_SQL = build_statement(
    SITE_EDGES_CTE,
    "arcs AS MATERIALIZED (SELECT DISTINCT src AS id, dst AS other FROM edges)",
    "sources AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges)",
    BFS_CTE,
    path_flows_sql(),
    "SELECT id, 2 * betweenness AS betweenness FROM vertex_loads",
)


def k_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness of each site vertex over pairs at most ``BROKER_HOPS`` hops apart."""
    return betweenness.k_betweenness(table(spark, data_dir, "site_links"), BROKER_HOPS)


K_BETWEENNESS_SQL = build_statement(
    *_FROM_ALL, path_flows_sql(f"dist <= {BROKER_HOPS}"), "SELECT * FROM vertex_loads"
)


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness of each site edge, with one row per direction."""
    return betweenness.edge_betweenness(table(spark, data_dir, "site_links"))


EDGE_BETWEENNESS_SQL = build_statement(
    *_FROM_ALL, path_flows_sql(), "SELECT * FROM edge_loads"
)


def edge_betweenness_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact site edge betweenness in two or more batches of sources, checkpointing after each."""
    edges = table(spark, data_dir, "site_links")
    batch_size = min(
        MAX_GROUP_SOURCES, max(1, math.ceil(graph_vertices(edges).count() / 2))
    )
    return resumable.edge_betweenness_batched(
        edges, batch_size, new_scratch_path(spark, "edge-betweenness")
    )


EDGE_BETWEENNESS_BATCHED_SQL = EDGE_BETWEENNESS_SQL


def girvan_newman_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sites by removing their highest-betweenness edges for ``SPLITTING_CUTS`` iterations."""
    return betweenness.girvan_newman_split(
        table(spark, data_dir, "site_links"), SPLITTING_CUTS
    )


def centrality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table with four centrality measures for each site vertex."""
    return materialize_table(
        centrality_reports.centrality_profile(table(spark, data_dir, "site_links")),
        "centrality",
    )


_ALL_MEASURES = (
    *_FROM_ALL,
    FARNESS_CTE,
    path_flows_sql(),
    TRIANGLES_CTE,
    "measures AS (SELECT * FROM farness JOIN vertex_loads USING (id) JOIN closed USING (id))",
    """
    scores AS MATERIALIZED (
        SELECT id, component, degree, unnest(['betweenness', 'closeness', 'clustering', 'degree']) AS measure,
               unnest([betweenness, (reachable - 1) / nullif(farness, 0), clustering, degree]) AS score
        FROM measures
    )""",
)

CENTRALITY_PROFILE_SQL = build_statement(
    *_ALL_MEASURES,
    """
    SELECT id, component, degree / nullif(count(*) OVER () - 1, 0) AS degree_centrality,
           coalesce(clustering, -1) AS clustering, (count(*) OVER () - 1) / nullif(farness, 0) AS closeness, betweenness
    FROM measures""",
)


def top_central_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top three vertices by degree, closeness and betweenness."""
    return centrality_reports.top_central_vertices(
        table(spark, data_dir, "site_links"), top=3
    )


TOP_CENTRAL_VERTICES_SQL = build_statement(
    *_ALL_MEASURES,
    """
    SELECT measure, a.id, component, a.score, (1 + count(*) FILTER (b.score > a.score * (1 + 1e-9)))::INT AS rank
    FROM scores a JOIN scores b USING (component, measure)
    WHERE measure <> 'clustering' AND a.score > 0 GROUP BY measure, a.id, component, a.score HAVING rank <= 3""",
)


def centrality_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between each pair of centrality measures on the site vertices."""
    return centrality_reports.centrality_rank_correlation(
        table(spark, data_dir, "site_links")
    )


CENTRALITY_RANK_CORRELATION_SQL = build_statement(
    *_ALL_MEASURES,
    """
    ranks AS (
        SELECT id, measure, rank() OVER (PARTITION BY measure ORDER BY cut)
                            + (count(*) OVER (PARTITION BY measure, cut) - 1) / 2 AS place
        FROM (SELECT *, printf('%.8e', score)::DOUBLE AS cut FROM scores WHERE degree >= 2)
    ),
    names AS (SELECT unnest(['betweenness', 'closeness', 'clustering', 'degree']) AS measure),
    agreement AS (
        SELECT a.measure AS measure_a, b.measure AS measure_b, corr(a.place, b.place) AS r
        FROM ranks a JOIN ranks b USING (id) GROUP BY ALL
    )""",
    """
    SELECT a.measure AS measure_a, b.measure AS measure_b, (SELECT count(DISTINCT id) FROM ranks) AS n_vertices,
           if(isnan(r), NULL, r) AS correlation
    FROM names a JOIN names b ON a.measure < b.measure
    LEFT JOIN agreement ON measure_a = a.measure AND measure_b = b.measure""",
)
