"""Analyses of the communities declared in ``memberships`` and those detected by Louvain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.modularity import Mode
from knotwork.operators import (
    communities,
    community_reports,
    evolution,
    groupings,
    resumable,
)
from knotwork.operators import louvain as detection
from knotwork.plans.workspace import new_scratch_path
from knotwork.queries.sql_fragments import (
    ENDPOINTS_CTE,
    COMMUNITY_GRAPH_CTE,
    LINK_EDGES_CTE,
    BFS_CTE,
    ROOT_SOURCES_CTE,
    SIMPLE_GRAPH_CTE,
    components_sql,
    build_statement,
    path_flows_sql,
)
from knotwork.queries.tables import table

_CLAMPED = detection.LouvainOptions(mode=Mode.CLAMPED)

_GROUPED = (LINK_EDGES_CTE, ENDPOINTS_CTE, COMMUNITY_GRAPH_CTE)


def _load_links_and_memberships(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "links"), table(
        spark, data_dir, "memberships"
    ).select("id", "community")


def singleton_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its own community."""
    return communities.singleton_communities(table(spark, data_dir, "links"))


SINGLETON_COMMUNITIES_SQL = build_statement(
    LINK_EDGES_CTE,
    ENDPOINTS_CTE,
    """
    SELECT id, id AS community, sum(weight)::BIGINT AS sigma_tot, 0::BIGINT AS internal_weight,
           sum(weight)::BIGINT AS node_weight, false AS changed
    FROM ends GROUP BY id""",
)


def neighbor_community_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the link weight from each account to each adjacent declared community."""
    return communities.neighbor_community_weights(
        *_load_links_and_memberships(spark, data_dir)
    )


NEIGHBOR_COMMUNITY_WEIGHTS_SQL = build_statement(
    *_GROUPED,
    "SELECT id, other_community AS community, sum(weight)::BIGINT AS link_weight FROM ties GROUP BY ALL",
)


def community_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with the total weighted degree of its declared community."""
    return communities.community_totals(*_load_links_and_memberships(spark, data_dir))


COMMUNITY_TOTALS_SQL = build_statement(
    *_GROUPED, "SELECT id, community, sigma_tot FROM members"
)

_GAINS = """
gains AS (
    SELECT v.id, other_community AS candidate, v.m,
           sum(weight) * v.m - v.k * (o.sigma_tot - if(other_community = v.community, v.k, 0)) AS scaled
    FROM ties t JOIN members v ON v.id = t.id JOIN members o ON o.id = t.other
    GROUP BY v.id, v.community, v.k, v.m, other_community, o.sigma_tot
)"""


def modularity_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity gain of moving each account to each adjacent declared community."""
    return communities.modularity_gains(
        *_load_links_and_memberships(spark, data_dir), mode=Mode.CLAMPED
    )


MODULARITY_GAINS_SQL = build_statement(
    *_GROUPED, _GAINS, "SELECT id, candidate, scaled / m AS gain FROM gains"
)


def reassign_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accounts would leave their declared community in a downward and in an upward Louvain sweep."""
    return communities.reassign_communities(
        *_load_links_and_memberships(spark, data_dir), mode=Mode.CLAMPED
    )


REASSIGN_COMMUNITIES_SQL = build_statement(
    *_GROUPED,
    _GAINS,
    """
    picks AS (
        SELECT id, community,
               coalesce(last(candidate ORDER BY scaled, candidate) FILTER (scaled > 0), community) AS pick
        FROM gains JOIN members USING (id) GROUP BY id, community
    )""",
    """
    SELECT 'down' AS direction, id, least(pick, community) AS community, pick < community AS changed FROM picks
    UNION ALL SELECT 'up', id, greatest(pick, community), pick > community FROM picks""",
)


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard and clamped modularity of the declared communities."""
    return communities.modularity(*_load_links_and_memberships(spark, data_dir))


MODULARITY_SQL = build_statement(
    *_GROUPED,
    """
    terms AS (
        SELECT community, own / m - k * sigma_tot / (m * m) AS term
        FROM members JOIN (SELECT id, sum(if(community = other_community, weight, 0)) AS own FROM ties GROUP BY id)
        USING (id)
    )""",
    """
    SELECT count(DISTINCT community) AS n_communities, sum(term) AS modularity,
           sum(greatest(term, 0)) AS clamped_modularity
    FROM terms""",
)


def community_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each declared community into a single vertex."""
    return communities.community_vertices(*_load_links_and_memberships(spark, data_dir))


COMMUNITY_VERTICES_SQL = build_statement(
    *_GROUPED,
    """
    SELECT community AS id, sum(if(community = other_community, weight, 0))::BIGINT AS internal_weight,
           sum(if(community = other_community, 0, weight))::BIGINT AS node_weight, sum(weight)::BIGINT AS sigma_tot
    FROM ties GROUP BY community""",
)


def community_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted edges between declared communities."""
    return communities.community_edges(*_load_links_and_memberships(spark, data_dir))


COMMUNITY_EDGES_SQL = build_statement(
    *_GROUPED,
    """
    SELECT community AS src, other_community AS dst, sum(weight)::BIGINT AS weight
    FROM ties WHERE community < other_community GROUP BY ALL""",
)


def louvain_single_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fine-grained account communities with a single Louvain level."""
    return detection.louvain_single_level(table(spark, data_dir, "links"), _CLAMPED)


def louvain_stop_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost and quality of four stopping criteria on the account graph, saving the labels for each."""
    edges = table(spark, data_dir, "links")
    path = new_scratch_path(spark, "louvain-stops")
    return detection.louvain_stop_tuning(
        edges, path, min_progress=(1, 100), progress_counter=(1, 3)
    )


def refine_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the declared communities with Louvain sweeps, preserving their labels."""
    return detection.refine_communities(
        *_load_links_and_memberships(spark, data_dir), _CLAMPED
    )


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account communities with standard multi-level Louvain."""
    return detection.louvain(table(spark, data_dir, "links"))


def louvain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each level of standard Louvain on the account graph, to help choose a granularity."""
    return detection.louvain_levels(table(spark, data_dir, "links"))


def louvain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect teams within sites with standard multi-level Louvain."""
    return detection.louvain(table(spark, data_dir, "site_links"))


def louvain_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site vertex's community at every Louvain level, from individual teams to entire sites."""
    return detection.louvain_hierarchy(table(spark, data_dir, "site_links"))


def write_louvain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each level of clamped Louvain on the account graph and return the saved vertex states."""
    path = new_scratch_path(spark, "louvain-levels")
    return resumable.write_louvain_levels(
        table(spark, data_dir, "links"), path, _CLAMPED
    ).read("states")


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track account communities month by month as ``link_events`` are applied to the graph."""
    return evolution.community_evolution(
        table(spark, data_dir, "links"), table(spark, data_dir, "link_events")
    )


def snapshot_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track guest communities across the independent snapshots in ``monthly_links``."""
    return evolution.trace_communities(
        evolution.snapshot_communities(table(spark, data_dir, "monthly_links"))
    )


def community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each declared community's size, density, conductance and modularity contribution."""
    return community_reports.community_profile(
        *_load_links_and_memberships(spark, data_dir)
    )


COMMUNITY_PROFILE_SQL = build_statement(
    *_GROUPED,
    """
    totals AS (
        SELECT community, count(DISTINCT id) AS n, sum(weight) AS t, sum(sum(weight)) OVER () AS m,
               sum(if(community = other_community, weight, 0)) AS inside,
               count(DISTINCT (id, other)) FILTER (community = other_community AND id <> other) AS adjacent
        FROM ties GROUP BY community
    )""",
    """
    SELECT community, n AS n_vertices, (inside // 2)::BIGINT AS inner_weight, (t - inside)::BIGINT AS boundary_weight,
           (t - inside) / nullif(least(t, m - t), 0) AS conductance, adjacent / nullif(n * (n - 1), 0) AS density,
           inside / m - pow(t / m, 2) AS modularity_share
    FROM totals""",
)


def community_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-community z-scores and participation coefficients to distinguish local hubs from connectors."""
    return community_reports.community_roles(
        *_load_links_and_memberships(spark, data_dir)
    )


COMMUNITY_ROLES_SQL = build_statement(
    *_GROUPED,
    """
    spread AS (
        SELECT id, community, sum(if(community = other_community, w, 0))::BIGINT AS own_weight,
               1 - sum(w * w) / (sum(w) * sum(w)) AS participation
        FROM (SELECT id, community, other_community, sum(weight) AS w FROM ties GROUP BY ALL) GROUP BY id, community
    )""",
    """
    SELECT id, community, own_weight,
           (own_weight - avg(own_weight) OVER peers) / nullif(stddev_pop(own_weight) OVER peers, 0) AS z_score,
           participation
    FROM spread WINDOW peers AS (PARTITION BY community)""",
)


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three members of each declared community by internal degree."""
    return community_reports.community_leaders(
        *_load_links_and_memberships(spark, data_dir), top=3
    )


COMMUNITY_LEADERS_SQL = build_statement(
    *_GROUPED,
    """
    inside AS (
        SELECT community, id, count(DISTINCT other) FILTER (community = other_community AND id <> other) AS inner_degree
        FROM ties GROUP BY ALL
    )""",
    """
    SELECT community, (row_number() OVER (PARTITION BY community ORDER BY inner_degree DESC, id))::INT AS rank, id,
           inner_degree, inner_degree / (count(*) OVER (PARTITION BY community) - 1) AS inner_centrality
    FROM inside QUALIFY rank <= 3 AND inner_degree > 0""",
)


def community_bridge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edge betweenness between each pair of declared communities, using shortest paths from ``roots``."""
    return community_reports.community_bridge_load(
        *_load_links_and_memberships(spark, data_dir), table(spark, data_dir, "roots")
    )


COMMUNITY_BRIDGE_LOAD_SQL = build_statement(
    LINK_EDGES_CTE,
    SIMPLE_GRAPH_CTE,
    COMMUNITY_GRAPH_CTE,
    ROOT_SOURCES_CTE,
    BFS_CTE,
    path_flows_sql(),
    """
    SELECT a.community AS community_a, b.community AS community_b, count(*) AS n_edges,
           sum(betweenness) AS total_load, max(betweenness) AS max_load
    FROM edge_loads JOIN members a ON a.id = src JOIN members b ON b.id = dst
    GROUP BY ALL HAVING min(a.community) < min(b.community)""",
)


def split_disconnected_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each declared community into the connected components of its induced subgraph."""
    return community_reports.split_disconnected_communities(
        *_load_links_and_memberships(spark, data_dir)
    )


SPLIT_DISCONNECTED_COMMUNITIES_SQL = build_statement(
    *_GROUPED,
    "inside AS MATERIALIZED (SELECT DISTINCT id, other FROM ties WHERE community = other_community)",
    components_sql("pieces", "members", "inside"),
    """
    SELECT id, community, component AS piece, count(*) OVER (PARTITION BY component) AS piece_size,
           count(DISTINCT component) OVER (PARTITION BY community) AS n_pieces
    FROM members JOIN pieces USING (id)""",
)

_BOTH_LABELS = "labelled AS (SELECT id, min(community) AS c, min(prior_community) AS p FROM memberships GROUP BY id)"


def compare_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared communities with the prior year's using NMI and the adjusted Rand index."""
    return groupings.compare_partitions(table(spark, data_dir, "memberships"))


COMPARE_PARTITIONS_SQL = build_statement(
    _BOTH_LABELS,
    """
    sized AS (
        SELECT c, p, count(*) OVER () AS n, count(*) OVER (PARTITION BY c) AS a, count(*) OVER (PARTITION BY p) AS b,
               count(*) OVER (PARTITION BY c, p) AS s
        FROM labelled WHERE c IS NOT NULL AND p IS NOT NULL
    )""",
    """
    SELECT count(*) AS n_vertices, count(DISTINCT c) AS n_communities, count(DISTINCT p) AS n_prior,
           avg(ln(s * n / (a * b))) / nullif(avg(ln(n / a) + ln(n / b)) / 2, 0) AS nmi,
           (sum(s - 1) * sum(n - 1) - sum(a - 1) * sum(b - 1))
               / nullif(sum(a + b - 2) * sum(n - 1) / 2 - sum(a - 1) * sum(b - 1), 0) AS adjusted_rand
    FROM sized""",
)


def match_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each declared community to the prior-year community with the highest Jaccard similarity."""
    return groupings.match_communities(table(spark, data_dir, "memberships"))


MATCH_COMMUNITIES_SQL = build_statement(
    _BOTH_LABELS,
    """
    sized AS (
        SELECT c, p, count(*) OVER (PARTITION BY c) AS a, count(*) OVER (PARTITION BY p) AS b,
               count(p) OVER (PARTITION BY c, p) AS s
        FROM labelled
    )""",
    """
    SELECT c AS community, a AS n_members, p AS prior_community, s AS n_shared, s / (a + b - s) AS jaccard
    FROM sized WHERE c IS NOT NULL QUALIFY row_number() OVER (PARTITION BY c ORDER BY jaccard DESC, p) = 1""",
)
