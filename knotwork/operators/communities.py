"""The steps of modularity optimisation, each usable with any community assignment.

An assignment is a table ``id, community`` with an optional ``internal_weight``, the weight that an
earlier contraction merged into the vertex. A vertex with several rows belongs to its smallest
non-null community, and one with none uses its own id as its community. Ids without edges
are ignored unless they have internal weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from knotwork.functions.modularity import Mode, scaled_modularity_gain, unscale_gain
from knotwork.operators.degrees import weighted_degrees
from knotwork.operators.prepare import both_ways, checkpoint_pairs, undirected_edges
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join, join_endpoint_attributes, with_group_totals
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot

# How a vertex's best candidate must compare with its current label for the vertex to move.
MOVE_DIRECTION_OPERATORS = {"down": "<", "up": ">"}

# The candidate with the highest positive gain; ties go to the larger label.
BEST_CANDIDATE_EXPR = (
    "max(if(scaled_gain > 0, struct(scaled_gain, candidate), NULL)).candidate"
)


@dataclass(frozen=True)
class CommunityGraph:
    """A weighted undirected graph whose vertices are assigned to communities.

    Attributes:
        edges: ``src <= dst, weight``, one row for each pair.
        vertices: ``id, community, k, internal_weight``, where ``k`` is the internal weight plus the
            weight of the vertex's edges, with self-loops counted twice. May also include the community's
            ``sigma_tot`` and the ``own_weight`` of the vertex's edges into it, if already computed.
        total_weight: the sum of all ``k``.
        crossing: a snapshot of :meth:`edges_between`, if already computed.
    """

    edges: Snapshot
    vertices: Snapshot
    total_weight: int
    crossing: Snapshot | None = None

    @classmethod
    def of(
        cls, edges: DataFrame, communities: DataFrame | None = None
    ) -> CommunityGraph:
        """Build the graph with one scan of each input. Defaults to singleton communities."""
        merged_edges = checkpoint_pairs(undirected_edges(edges))
        endpoints = merged_edges.df.selectExpr(
            "explode(array(src, dst)) AS id",
            "bigint(NULL) AS community",
            "weight",
            "0L AS internal_weight",
        )
        if communities is not None:
            endpoints = endpoints.unionByName(_memberships_as_endpoints(communities))
        vertices = endpoints.groupBy("id").agg(
            expr("coalesce(min(community), id) AS community"),
            expr("sum(weight) + max(internal_weight) AS k"),
            expr("max(internal_weight) AS internal_weight"),
        )
        vertex_snapshot = snapshot(vertices.where("k > 0"), total_weight="sum(k)")
        return cls(
            merged_edges, vertex_snapshot, vertex_snapshot.metrics["total_weight"] or 0
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the graph belongs to."""
        return self.edges.df.sparkSession

    def states(self) -> DataFrame:
        """Return ``id, community, sigma_tot, internal_weight, node_weight`` for every vertex."""
        totals = self.vertices.df
        if "sigma_tot" not in totals.columns:
            totals = with_group_totals(
                totals, self.vertices.rows, ["community"], sigma_tot="sum(k)"
            )
        return totals.selectExpr(
            "id",
            "community",
            "sigma_tot",
            "internal_weight",
            "k - internal_weight AS node_weight",
        )

    def labelled_edges(self) -> DataFrame:
        """Return the edges with ``src_community`` and ``dst_community``."""
        return join_endpoint_attributes(self.edges.df, self.vertices, "community")

    def community_links(self) -> DataFrame:
        """Return ``id, community, link_weight, loop_weight`` for each community adjacent to a vertex."""
        arcs = both_ways(self.edges.df, "weight")
        labelled_arcs = lookup_join(
            arcs, self.vertices.select("id AS dst", "community"), "dst"
        )
        return labelled_arcs.groupBy(expr("src AS id"), "community").agg(
            expr("sum(weight) AS link_weight"),
            expr("sum(if(src = dst, weight, 0)) AS loop_weight"),
        )

    def gains(self, mode: Mode) -> DataFrame:
        """Return ``id, candidate, scaled_gain``: each adjacent community's gain times ``M``."""
        totals = self.vertices.df.groupBy(expr("community AS candidate")).agg(
            expr("sum(k) AS sigma_tot")
        )
        candidates = snapshot(
            self.community_links().withColumnRenamed("community", "candidate")
        ).df
        links = lookup_join(candidates, self.vertices, "id")
        links = lookup_join(
            links,
            snapshot(totals),
            "candidate",
            keys_like=candidates.select("candidate"),
        )
        own_community_adjustment = (
            "-loop_weight" if mode is Mode.STANDARD else "internal_weight"
        )
        gain_expr = scaled_modularity_gain(
            f"link_weight + if(candidate = community, {own_community_adjustment}, 0)",
            "k",
            "sigma_tot - if(candidate = community, k, 0)",
            self.total_weight,
        )
        return links.selectExpr("id", "candidate", f"{gain_expr} AS scaled_gain")

    def _states_with_own_weight(self) -> DataFrame:
        if "own_weight" in self.vertices.df.columns:
            return self.vertices.df.selectExpr(
                "*", "k - internal_weight AS node_weight"
            )
        intra_edges = self.labelled_edges().where("src_community = dst_community")
        intra_endpoints = intra_edges.selectExpr(
            "explode(array(src, dst)) AS id", "weight"
        )
        return self.states().join(
            intra_endpoints.groupBy("id").agg(expr("sum(weight) AS own_weight")),
            "id",
            "left",
        )

    def quality(self) -> DataFrame:
        """Return one row: ``n_communities, modularity, clamped_modularity``."""
        term_expr = scaled_modularity_gain(
            "internal_weight + coalesce(own_weight, 0)",
            "internal_weight + node_weight",
            "sigma_tot",
            self.total_weight,
        )
        terms = self._states_with_own_weight().selectExpr(
            "community", "node_weight", f"{term_expr} AS term"
        )
        clamped_sum_expr = "sum(if(node_weight > 0, greatest(term, 0), 0))"
        return terms.agg(
            expr("count(DISTINCT community) AS n_communities"),
            expr(f"{unscale_gain('sum(term)', self.total_weight)} AS modularity"),
            expr(
                f"{unscale_gain(clamped_sum_expr, self.total_weight)} AS clamped_modularity"
            ),
        )

    def edges_between(self) -> DataFrame:
        """Return ``src < dst, weight`` for each pair of adjacent communities."""
        inter_edges = self.labelled_edges().where("src_community != dst_community")
        return inter_edges.groupBy(
            expr("least(src_community, dst_community) AS src"),
            expr("greatest(src_community, dst_community) AS dst"),
        ).agg(expr("sum(weight) AS weight"))

    def contracted(self) -> tuple[CommunityGraph, Fraction]:
        """Contract each community into one vertex in a singleton community, preserving its total ``k``.

        Also returns the assignment's exact standard modularity, computed in the same pass as the new vertices.
        """
        with shuffle_partitions_for(self.spark, self.edges.rows + self.vertices.rows):
            edges = self.crossing or loop_snapshot(self.edges_between())
            members = self.vertices.df.selectExpr(
                "community AS id", "k", "0L AS weight"
            )
            boundary_endpoints = edges.df.selectExpr(
                "explode(array(src, dst)) AS id", "0L AS k", "weight"
            )
            vertices = (
                members.unionByName(boundary_endpoints)
                .groupBy("id")
                .agg(
                    expr("id AS community"),
                    expr("sum(k) AS k"),
                    expr("sum(k - weight) AS internal_weight"),
                )
            )
            term_expr = scaled_modularity_gain(
                "internal_weight", "k", "k", self.total_weight
            )
            vertex_snapshot = loop_snapshot(
                vertices, surplus=f"string(coalesce(sum({term_expr}), 0))"
            )
        modularity_score = Fraction(
            int(vertex_snapshot.metrics["surplus"]), max(self.total_weight, 1) ** 2
        )
        return (
            CommunityGraph(edges, vertex_snapshot, self.total_weight),
            modularity_score,
        )


def _memberships_as_endpoints(communities: DataFrame) -> DataFrame:
    """Convert community assignments to the edge endpoint schema, so that one aggregation can merge the two."""
    columns = communities.columns
    community_expr = "community" if "community" in columns else "NULL"
    internal_weight_expr = (
        "coalesce(internal_weight, 0)" if "internal_weight" in columns else "0"
    )
    return communities.where("id IS NOT NULL").selectExpr(
        "bigint(id) AS id",
        f"bigint({community_expr}) AS community",
        "0L AS weight",
        f"bigint({internal_weight_expr}) AS internal_weight",
    )


def singleton_communities(edges: DataFrame) -> DataFrame:
    """Return Louvain's initial state, with every vertex in its own community.

    Returns ``id, community, sigma_tot, internal_weight, node_weight, changed``.
    """
    return weighted_degrees(edges).selectExpr(
        "id",
        "id AS community",
        "node_weight AS sigma_tot",
        "0L AS internal_weight",
        "node_weight",
        "false AS changed",
    )


def neighbor_community_weights(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Sum each vertex's edge weights by adjacent community, counting self-loops twice.

    Returns ``id, community, link_weight``.
    """
    return CommunityGraph.of(edges, communities).community_links().drop("loop_weight")


def community_totals(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Return the total weighted degree of each vertex's community: ``id, community, sigma_tot``."""
    return (
        CommunityGraph.of(edges, communities)
        .states()
        .select("id", "community", "sigma_tot")
    )


def modularity_gains(
    edges: DataFrame, communities: DataFrame, mode: str = Mode.STANDARD
) -> DataFrame:
    """Score every community adjacent to a vertex by ``link_weight - k * sigma_tot / M``.

    ``sigma_tot`` excludes the vertex itself. Returns ``id, candidate, gain``.
    """
    graph = CommunityGraph.of(edges, communities)
    gain_expr = f"try_divide(double(scaled_gain), {graph.total_weight}) AS gain"
    return graph.gains(Mode(mode)).selectExpr("id", "candidate", gain_expr)


def reassign_communities(
    edges: DataFrame,
    communities: DataFrame,
    direction: str | None = None,
    mode: str = Mode.STANDARD,
) -> DataFrame:
    """Synchronously move each vertex to the adjacent community with the highest positive gain.

    With ``direction="down"`` a vertex moves only to a smaller label and with ``"up"`` only to a
    larger one, which prevents two neighbours from swapping indefinitely. ``None`` returns both outcomes.
    Returns ``direction, id, community, changed``.
    """
    if direction is not None and direction not in MOVE_DIRECTION_OPERATORS:
        raise ValueError(f"direction must be 'down', 'up' or None, not {direction!r}")
    graph = CommunityGraph.of(edges, communities)
    best_candidates = (
        graph.gains(Mode(mode))
        .groupBy("id")
        .agg(expr(f"{BEST_CANDIDATE_EXPR} AS pick"))
    )
    outcome_structs = ", ".join(
        f"struct('{name}' AS direction, coalesce(pick {operator} community, false) AS changed)"
        for name, operator in MOVE_DIRECTION_OPERATORS.items()
        if direction in (None, name)
    )
    return (
        graph.vertices.df.join(best_candidates, "id", "left")
        .selectExpr("*", f"inline(array({outcome_structs}))")
        .selectExpr(
            "direction", "id", "if(changed, pick, community) AS community", "changed"
        )
    )


def modularity(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute an assignment's modularity in both modes: ``n_communities, modularity, clamped_modularity``.

    Both scores are null for a graph without edges.
    """
    return CommunityGraph.of(edges, communities).quality()


def community_vertices(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Contract each community into a vertex: ``id, internal_weight, node_weight, sigma_tot``.

    ``internal_weight`` is twice the intra-community weight and ``node_weight`` the weight of edges
    to other communities. With :func:`community_edges` this is the input of the next Louvain level.
    """
    contracted_graph, _ = CommunityGraph.of(edges, communities).contracted()
    return contracted_graph.vertices.df.selectExpr(
        "id", "internal_weight", "k - internal_weight AS node_weight", "k AS sigma_tot"
    )


def community_edges(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Return the weighted inter-community edges as ``src < dst, weight``."""
    return CommunityGraph.of(edges, communities).edges_between()
