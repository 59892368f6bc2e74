"""Reports on a given assignment of a graph's vertices to communities.

See :mod:`knotwork.operators.communities` for how the ``communities`` table is interpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.functions.measures import pair_count
from knotwork.functions.modularity import community_modularity
from knotwork.operators import block_search
from knotwork.operators.communities import CommunityGraph
from knotwork.operators.components import with_component_representatives
from knotwork.operators.paths import select_root_vertices, route_loads
from knotwork.operators.prepare import CANONICAL_PAIR_EXPRS, SimpleGraph
from knotwork.plans.ranking import top_n_per_group
from knotwork.plans.skew import lookup_join, join_endpoint_attributes, with_group_totals
from knotwork.plans.snapshots import Snapshot, snapshot

_INTRA_COMMUNITY_CONDITION = "src_community = dst_community AND src != dst"


def community_profile(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute each community's size, density and conductance.

    Returns ``community, n_vertices, inner_weight, boundary_weight, conductance, density,
    modularity_share``. The shares sum to the assignment's modularity.
    """
    graph = CommunityGraph.of(edges, communities)
    intra_edges = graph.labelled_edges().where("src_community = dst_community")
    vertices_and_edges = graph.vertices.df.select("community", "id", "k").unionByName(
        intra_edges.selectExpr(
            "src_community AS community", "weight", "src != dst AS is_link"
        ),
        allowMissingColumns=True,
    )
    totals = vertices_and_edges.groupBy("community").agg(
        expr("count(id) AS n_vertices"),
        expr("sum(k) AS sigma_tot"),
        expr("coalesce(sum(weight), 0) AS inner_weight"),
        expr("count_if(is_link) AS n_links"),
    )
    boundary_expr = "sigma_tot - 2 * inner_weight"
    return totals.selectExpr(
        "community",
        "n_vertices",
        "inner_weight",
        f"{boundary_expr} AS boundary_weight",
        f"try_divide({boundary_expr}, least(sigma_tot, {graph.total_weight} - sigma_tot)) AS conductance",
        f"try_divide(n_links, {pair_count('n_vertices')}) AS density",
        f"{community_modularity('inner_weight', 'sigma_tot', graph.total_weight)} AS modularity_share",
    )


def community_roles(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute within-community degree z-scores and participation coefficients (Guimerà and Amaral, 2005).

    Returns ``id, community, own_weight, z_score, participation``. ``z_score`` standardizes
    ``own_weight`` within the community and is null where all members are equal. ``participation``
    is 0 if all of the vertex's weight goes to one community and approaches 1 as it spreads over many.
    """
    graph = CommunityGraph.of(edges, communities)
    memberships = graph.vertices.select("id", "community AS home", "k")
    endpoints = graph.edges.df.selectExpr("explode(array(src, dst)) AS id")
    links = lookup_join(graph.community_links(), memberships, "id", keys_like=endpoints)
    vertices = links.groupBy("id", "home").agg(
        expr("sum(if(community = home, link_weight, 0)) AS own_weight"),
        expr("1 - sum(pow(link_weight / k, 2)) AS participation"),
    )
    with_community_stats = with_group_totals(
        vertices,
        graph.vertices.rows,
        ["home"],
        mean="avg(own_weight)",
        deviation="stddev_pop(own_weight)",
        lowest="min(own_weight)",
        highest="max(own_weight)",
    )
    z_score_expr = "if(lowest < highest, try_divide(own_weight - mean, deviation), NULL) AS z_score"
    return with_community_stats.selectExpr(
        "id", "home AS community", "own_weight", z_score_expr, "participation"
    )


def community_leaders(
    edges: DataFrame, communities: DataFrame, top: int = 3
) -> DataFrame:
    """Return each community's ``top`` members by intra-community degree; ties go to the smaller id.

    Returns ``community, rank, id, inner_degree, inner_centrality``. Members with no neighbour
    in their community are excluded.
    """
    graph = CommunityGraph.of(edges, communities)
    intra_edges = graph.labelled_edges().where(_INTRA_COMMUNITY_CONDITION)
    intra_degrees = (
        intra_edges.selectExpr(
            "src_community AS community", "explode(array(src, dst)) AS id"
        )
        .groupBy("community", "id")
        .agg(expr("count(*) AS inner_degree"))
    )
    community_sizes = graph.vertices.df.groupBy("community").agg(
        expr("count(*) AS n_vertices")
    )
    return (
        top_n_per_group(intra_degrees, ["community"], "inner_degree DESC, id", top)
        .join(community_sizes, "community")
        .selectExpr(
            "community",
            "rank",
            "id",
            "inner_degree",
            "inner_degree / (n_vertices - 1) AS inner_centrality",
        )
    )


def _compute_bridge_loads(
    graph: SimpleGraph, roots: Snapshot, labels: Snapshot
) -> DataFrame:
    """Return ``community_a < community_b, load`` for each inter-community edge that carries load."""
    src_label = "coalesce(src_community, src)"
    dst_label = "coalesce(dst_community, dst)"
    pair_exprs = (
        f"least({src_label}, {dst_label}) AS community_a",
        f"greatest({src_label}, {dst_label}) AS community_b",
    )
    if (
        "community",
        "bigint",
    ) not in labels.df.dtypes or not block_search.should_use_blocks(graph, roots):
        labelled_edges = join_endpoint_attributes(
            snapshot(route_loads(graph, roots)).df, labels, "community", how="left"
        )
        return labelled_edges.where(f"{src_label} != {dst_label}").selectExpr(
            *pair_exprs, "load"
        )
    memberships = graph.vertices.df.join(labels.df, "id", "left").selectExpr(
        "id", "coalesce(community, id) AS community"
    )
    arcs = block_search.inter_community_edge_loads(
        graph, roots, Snapshot(memberships, graph.vertices.rows)
    )
    # Repartition first: an edge has at most two arcs, so map-side aggregation would use memory for no benefit.
    arcs_by_edge = arcs.selectExpr(
        *pair_exprs, *CANONICAL_PAIR_EXPRS, "load"
    ).repartition("src", "dst")
    return arcs_by_edge.groupBy("src", "dst", "community_a", "community_b").agg(
        expr("sum(load) AS load")
    )


def community_bridge_load(
    edges: DataFrame, communities: DataFrame, roots: DataFrame
) -> DataFrame:
    """Sum the shortest-path load from ``roots`` on the edges between each pair of communities.

    Returns ``community_a < community_b, n_edges, total_load, max_load`` over the edges that carry load.
    """
    graph = SimpleGraph.of(edges)
    labels = snapshot(
        communities.groupBy("id").agg(
            expr("coalesce(min(community), bigint(id)) AS community")
        )
    )
    return (
        _compute_bridge_loads(graph, select_root_vertices(graph, roots), labels)
        .groupBy("community_a", "community_b")
        .agg(
            expr("count(*) AS n_edges"),
            expr("sum(load) AS total_load"),
            expr("max(load) AS max_load"),
        )
    )


def split_disconnected_communities(
    edges: DataFrame, communities: DataFrame
) -> DataFrame:
    """Split each community into the connected components of its induced subgraph.

    Returns ``id, community, piece, piece_size, n_pieces``, where ``piece`` is the component's smallest id.
    """
    graph = CommunityGraph.of(edges, communities)
    intra_edges = snapshot(
        graph.labelled_edges().where(_INTRA_COMMUNITY_CONDITION).select("src", "dst")
    )
    labelled_vertices = with_component_representatives(
        graph.vertices.df.select("id", "community"), intra_edges
    )
    n_rows = graph.vertices.rows
    components = with_group_totals(
        labelled_vertices, n_rows, ["leader"], piece="min(id)", piece_size="count(*)"
    )
    with_component_counts = with_group_totals(
        components, n_rows, ["community"], n_pieces="count_if(id = piece)"
    )
    return with_component_counts.select(
        "id", "community", "piece", "piece_size", "n_pieces"
    )
