"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each step ranks the vertices by a reseeded hash and merges every vertex into the lowest-ranked one
that it is known to be connected to. Each step eliminates a constant fraction of the vertices, so the
number of steps is logarithmic in the vertex count and does not depend on the graph's diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.sizing import partitions_for, shuffle_partitions_for
from knotwork.plans.skew import lookup_join, join_endpoint_attributes, with_group_totals
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot, union_all
from knotwork.tasks.leaders import local_leaders


def _assign_representatives(edges: Snapshot, step: int) -> DataFrame:
    """Return ``id, leader``. Components are first merged within each partition to avoid skew on hub vertices."""
    ranked_edges = edges.df.coalesce(
        partitions_for(edges.df.sparkSession, edges.rows)
    ).selectExpr(
        "src",
        "dst",
        f"xxhash64({step}, src) AS src_rank",
        f"xxhash64({step}, dst) AS dst_rank",
    )
    local_representatives = ranked_edges.mapInArrow(
        local_leaders, "id bigint, leader bigint"
    )
    return local_representatives.groupBy("id").agg(
        expr(f"min_by(leader, xxhash64({step}, leader)) AS leader")
    )


def _contract_edges(edges: DataFrame, representatives: Snapshot) -> DataFrame:
    """Return the distinct edges that remain after merging every vertex into its representative."""
    joined = join_endpoint_attributes(edges, representatives, "leader").where(
        "src_leader != dst_leader"
    )
    pairs = joined.selectExpr(
        "least(src_leader, dst_leader) AS src",
        "greatest(src_leader, dst_leader) AS dst",
    )
    return pairs.distinct()


def _resolve_representatives(df: DataFrame, representatives: Snapshot) -> DataFrame:
    """Replace each row's ``leader`` with that vertex's own representative, if it has one."""
    joined = lookup_join(
        df, representatives.select("id AS leader", "leader AS higher"), "leader", "left"
    )
    return joined.withColumn("leader", expr("coalesce(higher, leader)")).drop("higher")


def with_component_representatives(vertices: DataFrame, edges: Snapshot) -> DataFrame:
    """Add a ``leader`` column that two vertices share if and only if ``edges`` connect them."""
    spark, mappings = vertices.sparkSession, []
    while edges.rows:
        with shuffle_partitions_for(spark, edges.rows):
            mappings.append(
                loop_snapshot(_assign_representatives(edges, step=len(mappings)))
            )
            edges = snapshot(_contract_edges(edges.df, mappings[-1]))
    while len(mappings) > 1:
        coarse, fine = mappings.pop(), mappings.pop()
        with shuffle_partitions_for(spark, fine.rows):
            mappings.append(snapshot(_resolve_representatives(fine.df, coarse)))
    singletons = vertices.selectExpr("*", "id AS leader")
    return _resolve_representatives(singletons, mappings[0]) if mappings else singletons


def component_members(graph: SimpleGraph, **metrics: str) -> Snapshot:
    """Return ``id, degree, component, component_size, component_edges``, ignoring edge direction.

    A component is identified by its smallest id. ``metrics`` are aggregate expressions to evaluate on the result.
    """
    labelled_vertices = with_component_representatives(graph.vertices.df, graph.edges)
    with shuffle_partitions_for(graph.spark, graph.vertices.rows):
        members = with_group_totals(
            labelled_vertices,
            graph.vertices.rows,
            ["leader"],
            component="min(id)",
            component_size="count(*)",
            degree_sum="sum(degree)",
        )
        return snapshot(
            members.selectExpr(
                "id",
                "degree",
                "component",
                "component_size",
                "degree_sum DIV 2 AS component_edges",
            ),
            **metrics,
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component, component_size``, where ``component`` is the smallest id reachable."""
    return component_members(SimpleGraph.of(edges)).df.select(
        "id", "component", "component_size"
    )


def hub_removal_impact(
    edges: DataFrame, top_ks: Sequence[int] = (0, 1, 10, 100)
) -> DataFrame:
    """Summarize the graph after removing its ``top_k`` highest-degree vertices, for each of ``top_ks``.

    Ties go to the smaller id. Returns ``top_k, n_edges, n_components, largest_component``.

    The whole graph is labelled once, for the largest ``top_k``. Hubs are then restored in batches,
    and each batch only has to merge the components found so far.
    """
    if not top_ks or min(top_ks) < 0:
        raise ValueError("top_ks must list one or more non-negative counts")
    graph = SimpleGraph.of(edges)
    cutoffs = sorted(set(top_ks), reverse=True)
    hubs = graph.vertices.df.orderBy(desc("degree"), "id").limit(cutoffs[0])
    hub_ranks = snapshot(
        hubs.selectExpr("id", "row_number() OVER (ORDER BY degree DESC, id) AS place")
    )
    non_hub_rank = cutoffs[0] + 1
    vertices = lookup_join(graph.vertices.df, hub_ranks, "id", "left").fillna(
        {"place": non_hub_rank}
    )
    pending_edges = join_endpoint_attributes(
        graph.edges.df, hub_ranks, "place", how="left"
    ).selectExpr(
        "src",
        "dst",
        f"least(src_place, dst_place, {non_hub_rank}) AS place",
        "1L AS n_edges",
    )

    reports, components, n_edges = [], [], 0
    for top_k, prev_top_k in zip(cutoffs, [non_hub_rank, *cutoffs]):
        restore_condition = f"place > {top_k} AND place <= {prev_top_k}"
        contracted_vertices = union_all(
            [
                vertices.where(restore_condition).selectExpr("id", "1L AS size"),
                *components,
            ]
        )
        restored_edges = snapshot(
            pending_edges.where(restore_condition), n_edges="coalesce(sum(n_edges), 0)"
        )
        representatives = snapshot(
            with_component_representatives(contracted_vertices, restored_edges)
        )
        n_edges += restored_edges.metrics["n_edges"]
        components = [
            representatives.df.groupBy(expr("leader AS id")).agg(
                expr("sum(size) AS size")
            )
        ]
        reports.append(
            components[0].selectExpr(
                f"{top_k} AS top_k",
                f"{n_edges}L AS n_edges",
                "count(*) AS n_components",
                "coalesce(max(size), 0) AS largest_component",
            )
        )
        if top_k != cutoffs[-1]:
            pending_edges = snapshot(
                _remap_pending_edges(
                    pending_edges.where(f"place <= {top_k}"), representatives
                )
            ).df
    return union_all(reports)


def _remap_pending_edges(
    pending_edges: DataFrame, representatives: Snapshot
) -> DataFrame:
    """Remap the edges of removed hubs to component representatives and merge the resulting duplicates."""
    endpoint_cols = (
        expr(f"coalesce({endpoint}_leader, {endpoint}) AS {endpoint}")
        for endpoint in ("src", "dst")
    )
    joined = join_endpoint_attributes(
        pending_edges, representatives, "leader", how="left"
    )
    return joined.groupBy(*endpoint_cols, "place").agg(expr("sum(n_edges) AS n_edges"))
