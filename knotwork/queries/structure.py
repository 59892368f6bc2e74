"""Queries on basic graph structure: edge cleaning, degrees, triangles and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import (
    components,
    cooccurrence,
    cores,
    overlap,
    prepare,
    suggestions,
    triangles,
    trusses,
)
from knotwork.operators import degrees as degree_measures
from knotwork.operators import pagerank as random_walks
from knotwork.operators.changes import contacts
from knotwork.queries.sql_fragments import (
    CLUSTERING_SCORES_SQL,
    CONTACT_EDGES_CTE,
    DEGREE_SCORES_SQL,
    ENDPOINTS_CTE,
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    TRIANGLES_CTE,
    components_sql,
    build_statement,
)
from knotwork.queries.tables import materialize_table, table


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts that appear as an edge endpoint."""
    return prepare.graph_vertices(table(spark, data_dir, "links"))


GRAPH_VERTICES_SQL = build_statement(
    LINK_EDGES_CTE, ENDPOINTS_CTE, "SELECT DISTINCT id FROM ends"
)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account graph's vertex count, edge count and total weighted degree."""
    return degree_measures.graph_summary(table(spark, data_dir, "links"))


GRAPH_SUMMARY_SQL = build_statement(
    LINK_EDGES_CTE,
    ENDPOINTS_CTE,
    """
    SELECT count(DISTINCT id) AS n_vertices, count(*) // 2 AS n_edges, coalesce(sum(weight), 0)::BIGINT AS total_weight
    FROM ends""",
)


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge in both directions."""
    return prepare.symmetrize_edges(table(spark, data_dir, "links"))


SYMMETRIZE_EDGES_SQL = build_statement(
    LINK_EDGES_CTE, ENDPOINTS_CTE, "SELECT id AS src, other AS dst, weight FROM ends"
)


def dedupe_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the edges on ``(src, dst)``."""
    return prepare.dedupe_edges(table(spark, data_dir, "links"))


DEDUPE_EDGES_SQL = build_statement(
    LINK_EDGES_CTE, "SELECT DISTINCT src, dst FROM edges"
)


def merge_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parallel edges by summing their weights per ``(src, dst)``."""
    return prepare.merge_parallel_edges(table(spark, data_dir, "links"))


MERGE_PARALLEL_EDGES_SQL = build_statement(
    LINK_EDGES_CTE,
    "SELECT src, dst, sum(weight)::BIGINT AS weight FROM edges GROUP BY ALL",
)


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce ``links`` to a simple, undirected, weighted graph."""
    return prepare.canonical_edges(table(spark, data_dir, "links"))


CANONICAL_EDGES_SQL = build_statement(
    LINK_EDGES_CTE,
    ENDPOINTS_CTE,
    "SELECT id AS src, other AS dst, sum(weight)::BIGINT AS weight FROM ends WHERE id < other GROUP BY ALL",
)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's out-degree, in-degree and total degree."""
    return degree_measures.degrees(table(spark, data_dir, "links"))


DEGREES_SQL = build_statement(
    LINK_EDGES_CTE,
    """
    SELECT id, count(*) FILTER (sends) AS out_degree, count(*) FILTER (NOT sends) AS in_degree, count(*) AS degree
    FROM (SELECT src AS id, true AS sends FROM edges UNION ALL SELECT dst, false FROM edges) GROUP BY id""",
)


def weighted_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights of each account's outgoing and incoming edges."""
    return degree_measures.weighted_degrees(table(spark, data_dir, "links"))


WEIGHTED_DEGREES_SQL = build_statement(
    LINK_EDGES_CTE,
    """
    SELECT id, sum(sent)::BIGINT AS out_weight, sum(got)::BIGINT AS in_weight, sum(sent + got)::BIGINT AS node_weight
    FROM (SELECT src AS id, weight AS sent, 0 AS got FROM edges UNION ALL SELECT dst, 0, weight FROM edges)
    GROUP BY id""",
)


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's degree centrality: its degree divided by the number of other accounts."""
    return degree_measures.degree_centrality(table(spark, data_dir, "links"))


DEGREE_CENTRALITY_SQL = build_statement(
    LINK_EDGES_CTE, ENDPOINTS_CTE, DEGREE_SCORES_SQL
)


def monthly_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's degree centrality per month from the contact events."""
    return degree_measures.monthly_degree_centrality(
        contacts(table(spark, data_dir, "link_events"))
    )


MONTHLY_DEGREE_CENTRALITY_SQL = build_statement(
    CONTACT_EDGES_CTE,
    """
    monthly AS (
        SELECT month_start, id, count(*) AS degree
        FROM (SELECT date_trunc('month', event_time)::DATE AS month_start, unnest([src, dst]) AS id FROM edges)
        WHERE month_start IS NOT NULL GROUP BY ALL
    )""",
    """
    SELECT m.*, m.degree / nullif(count(*) OVER (PARTITION BY m.month_start) - 1, 0) AS degree_centrality,
           m.degree - coalesce(p.degree, 0) AS degree_change
    FROM monthly m LEFT JOIN monthly p ON p.id = m.id AND p.month_start + INTERVAL 1 MONTH = m.month_start""",
)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each account belongs to."""
    return triangles.triangle_counts(table(spark, data_dir, "links"))


TRIANGLE_COUNTS_SQL = build_statement(
    LINK_EDGES_CTE, SIMPLE_GRAPH_CTE, TRIANGLES_CTE, "SELECT id, triangles FROM closed"
)


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's ratio of triangles to wedges, including duplicate edges in the wedge count."""
    return triangles.clustering_coefficient(table(spark, data_dir, "links"))


CLUSTERING_COEFFICIENT_SQL = build_statement(
    LINK_EDGES_CTE, SIMPLE_GRAPH_CTE, TRIANGLES_CTE, CLUSTERING_SCORES_SQL
)


def simple_clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient: the fraction of its neighbour pairs that are adjacent."""
    return triangles.simple_clustering_coefficient(table(spark, data_dir, "links"))


SIMPLE_CLUSTERING_COEFFICIENT_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    TRIANGLES_CTE,
    "SELECT id, degree, wedges, coalesce(clustering, -1) AS clustering FROM closed",
)


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, with the mean clustering coefficient and neighbour degree per degree."""
    return triangles.clustering_by_degree(table(spark, data_dir, "links"))


CLUSTERING_BY_DEGREE_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    TRIANGLES_CTE,
    "around AS (SELECT a.id, avg(degree) AS mean FROM arcs a JOIN vertices v ON v.id = a.other GROUP BY a.id)",
    """
    SELECT degree, count(*) AS n_vertices,
           sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least,
           avg(clustering) AS mean_clustering, avg(mean) AS mean_neighbor_degree
    FROM closed LEFT JOIN around USING (id) GROUP BY degree""",
)


def edge_embeddedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbours of each pair of adjacent accounts."""
    return triangles.edge_embeddedness(table(spark, data_dir, "links"))


EDGE_EMBEDDEDNESS_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    TRIANGLES_CTE,
    "sides AS (SELECT unnest([ids[1], ids[1], ids[2]]) AS id, unnest([ids[2], ids[3], ids[3]]) AS other FROM corners)",
    """
    SELECT a.id AS src, a.other AS dst, count(s.id) AS triangles,
           count(s.id) / nullif(u.degree + v.degree - 2 - count(s.id), 0) AS overlap
    FROM arcs a JOIN vertices u ON u.id = a.id JOIN vertices v ON v.id = a.other
    LEFT JOIN sides s ON s.id = a.id AND s.other = a.other
    WHERE a.id < a.other GROUP BY a.id, a.other, u.degree, v.degree""",
)


def pair_neighbor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the common neighbour count, Jaccard similarity and Adamic-Adar index of each candidate pair."""
    return overlap.pair_neighbor_overlap(
        table(spark, data_dir, "links"), table(spark, data_dir, "vertex_pairs")
    )


PAIR_NEIGHBOR_OVERLAP_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    """
    candidates AS MATERIALIZED (SELECT pair_id, dst AS id, other FROM vertex_pairs JOIN arcs ON id = src),
    shared AS (
        SELECT pair_id, count(*) AS n, sum(1 / ln(degree)) AS rarity
        FROM candidates c SEMI JOIN arcs USING (id, other) JOIN vertices v ON v.id = c.other GROUP BY pair_id
    )""",
    """
    SELECT pair_id, coalesce(n, 0) AS common_neighbors, coalesce(n / (u.degree + v.degree - n), 0) AS jaccard,
           coalesce(rarity, 0) AS adamic_adar
    FROM vertex_pairs LEFT JOIN shared USING (pair_id)
    LEFT JOIN vertices u ON u.id = src LEFT JOIN vertices v ON v.id = dst WHERE src <> dst""",
)


def suggest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's top five non-adjacent accounts, ranked by common neighbour count."""
    return materialize_table(
        suggestions.suggest_links(table(spark, data_dir, "links"), top=5), "suggestions"
    )


SUGGEST_LINKS_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    """
    two_hops AS (
        SELECT a.id, b.other, count(*) AS n FROM arcs a JOIN arcs b ON b.id = a.other WHERE a.id <> b.other GROUP BY ALL
    )""",
    """
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY n DESC, other))::INTEGER AS rank,
           other AS candidate, n AS common_neighbors
    FROM two_hops ANTI JOIN arcs USING (id, other) QUALIFY rank <= 5""",
)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's weighted PageRank."""
    return materialize_table(
        random_walks.pagerank(table(spark, data_dir, "links"), damping=0.85), "pagerank"
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's k-core number, which is not inflated by having many low-degree neighbours."""
    return materialize_table(
        cores.core_numbers(table(spark, data_dir, "links")), "cores"
    )


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 4-truss community memberships (each edge is in at least two triangles); an account may have several."""
    return materialize_table(
        trusses.overlapping_communities(table(spark, data_dir, "links"), k=4),
        "memberships",
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of the account graph."""
    return components.connected_components(table(spark, data_dir, "links"))


CONNECTED_COMPONENTS_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    components_sql("labels", "vertices", "arcs"),
    "SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels",
)

HUBS_REMOVED = (0, 1, 10, 100)


def hub_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the connectivity of the account graph after removing its highest-degree accounts."""
    return components.hub_removal_impact(table(spark, data_dir, "links"), HUBS_REMOVED)


HUB_REMOVAL_IMPACT_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    *(
        f"""
        left_{k} AS MATERIALIZED (SELECT id FROM vertices ORDER BY degree DESC, id OFFSET {k}),
        arcs_{k} AS MATERIALIZED (SELECT * FROM arcs WHERE id IN (FROM left_{k}) AND other IN (FROM left_{k})),
        {components_sql(f"labels_{k}", f"left_{k}", f"arcs_{k}")}"""
        for k in HUBS_REMOVED
    ),
    " UNION ALL ".join(
        f"""
        SELECT {k} AS top_k, (SELECT count(*) // 2 FROM arcs_{k}) AS n_edges, count(*) AS n_components,
               coalesce(max(n), 0) AS largest_component
        FROM (SELECT count(*) AS n FROM labels_{k} GROUP BY component)"""
        for k in HUBS_REMOVED
    ),
)


def _load_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS basket", "l_partkey AS id"
    )


_BOUGHT_TOGETHER = """
items AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem),
together AS (
    SELECT a.l_partkey AS id, b.l_partkey AS other, count(*) AS weight
    FROM items a JOIN items b USING (l_orderkey) WHERE a.l_partkey <> b.l_partkey GROUP BY ALL
)"""


def copurchase_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's degree centrality in the co-purchase graph."""
    return cooccurrence.cooccurrence_degree_centrality(
        _load_order_baskets(spark, data_dir)
    )


COPURCHASE_DEGREE_CENTRALITY_SQL = build_statement(
    _BOUGHT_TOGETHER,
    """
    SELECT id, count(*) AS degree, sum(weight)::BIGINT AS node_weight,
           count(*) / (count(*) OVER () - 1) AS degree_centrality
    FROM together GROUP BY id""",
)


def copurchase_brand_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's contribution to the modularity of the co-purchase graph."""
    brands = table(spark, data_dir, "part").selectExpr(
        "p_partkey AS id", "p_brand AS label"
    )
    modularity_by_label = cooccurrence.cooccurrence_label_modularity(
        _load_order_baskets(spark, data_dir), brands
    )
    return modularity_by_label.withColumnRenamed("label", "brand")


COPURCHASE_BRAND_MODULARITY_SQL = build_statement(
    _BOUGHT_TOGETHER,
    """
    brands AS (
        SELECT a.p_brand AS brand, count(DISTINCT id) AS n_vertices,
               sum(if(id < other AND a.p_brand IS NOT DISTINCT FROM b.p_brand, weight, 0))::BIGINT AS inner_weight,
               sum(weight)::BIGINT AS sigma_tot
        FROM together LEFT JOIN part a ON a.p_partkey = id LEFT JOIN part b ON b.p_partkey = other GROUP BY ALL
    )""",
    """
    SELECT *, 2 * inner_weight / sum(sigma_tot) OVER () - pow(sigma_tot / sum(sigma_tot) OVER (), 2) AS modularity_share
    FROM brands""",
)
