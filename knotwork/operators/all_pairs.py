"""Multi-source shortest paths, scaling up to all pairs of vertices.

Paths never leave a connected component, so Spark first labels the components and then partitions the
work by component and by source. Each component's edge count selects one of two strategies:

* A component with at most ``MAX_TASK_EDGES`` edges is replicated to one task per split of its
  sources. The tasks search in memory and Spark aggregates their partial results. Only edges and
  results are shuffled, never the far more numerous source-vertex pairs.
* A larger component is never loaded into a single task. It uses the join-based or block-based search in
  :mod:`knotwork.operators.paths` or :mod:`knotwork.operators.bit_search`, with its sources processed
  in batches to limit the size of the shuffles and the saved state.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators import block_search
from knotwork.operators.bit_search import BLOCK_BITS, count_targets_by_distance
from knotwork.operators.components import component_members
from knotwork.operators.paths import reach, shortest_path_flows, route_loads
from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.ranking import assign_ranks
from knotwork.plans.sizing import partitions_for, shuffle_partitions_for
from knotwork.plans.skew import lookup_join, with_group_totals
from knotwork.plans.snapshots import Snapshot, snapshot, union_all
from knotwork.tasks.searches import ComponentSources

logger = logging.getLogger(__name__)

# Maximum edge count of a component that a task loads into memory, at about 200 bytes per edge.
MAX_TASK_EDGES = 1_000_000

# Approximate limit on the rows shuffled by one batch of joins, at one row per source and arc.
MAX_BATCH_ROWS = 2_000_000_000

# Target about 500,000 source-edge visits per task, with enough sources to amortize replicating the edges.
_TARGET_SPLIT_COUNT = (
    "ceil(n_sources / least(256, greatest(32, 500000 DIV (component_edges + 1))))"
)

# Maximum replicas of a component per core, regardless of its source count.
COPIES_PER_CORE = 2

# Approximate number of edges packed into each array that is replicated to the splits.
_EDGES_PER_PACK = 10_000

# Number of in-memory source-edge visits that cost about as much as shuffling one row.
_VISITS_PER_ROW = 100


def _workload_aggregates(is_source_expr: str) -> dict[str, str]:
    """Return SQL aggregates for the edge count of the largest component with a source and the total in-memory visits."""
    edge_count_expr = f"if({is_source_expr}, component_edges, 0)"
    return {
        "max_edges": f"coalesce(max({edge_count_expr}), 0)",
        "visits": f"coalesce(sum(if(component_edges <= {MAX_TASK_EDGES}, double({edge_count_expr}), 0)), 0)",
    }


@dataclass(frozen=True)
class Sources:
    """A graph's connected components and the source vertices to search from.

    Attributes:
        members: the output of :func:`~knotwork.operators.components.component_members`, plus
            ``is_source`` and the component's ``n_sources``.
        max_depth: ignore paths longer than this many hops.
    """

    graph: SimpleGraph
    members: Snapshot
    max_depth: int | None = None

    @classmethod
    def every_vertex(cls, graph: SimpleGraph, max_depth: int | None = None) -> Sources:
        """Label the graph's components and make every vertex a source."""
        members = component_members(graph, **_workload_aggregates("true"))
        return cls(
            graph,
            members.select("*", "true AS is_source", "component_size AS n_sources"),
            max_depth,
        )

    def only(self, source_ids: DataFrame) -> Sources:
        """Restrict the sources to ``source_ids``, a table of distinct ``id`` values."""
        source_flags = source_ids.selectExpr("id", "true AS is_source")
        flagged = (
            self.members.df.drop("is_source", "n_sources")
            .join(source_flags, "id", "left")
            .fillna(False)
        )
        with shuffle_partitions_for(self.graph.spark, self.members.rows):
            with_counts = with_group_totals(
                flagged,
                self.members.rows,
                ["component"],
                n_sources="count_if(is_source)",
            )
            return replace(
                self, members=snapshot(with_counts, **_workload_aggregates("is_source"))
            )

    def around(self, source_ids: Snapshot) -> Sources:
        """Like :meth:`only`, but also drop components with no source. Those are scanned but not shuffled."""
        all_members = self.members.df.drop("is_source", "n_sources")
        with shuffle_partitions_for(self.graph.spark, self.graph.edges.rows):
            sources_by_component = lookup_join(
                all_members, source_ids.select("id"), "id", "left_semi"
            ).groupBy("component")
            matched_members = lookup_join(
                all_members,
                snapshot(sources_by_component.agg(expr("count(*) AS n_sources"))),
                "component",
            )
            flagged = lookup_join(
                matched_members,
                source_ids.select("id", "true AS is_source"),
                "id",
                "left",
            ).fillna(False)
            members = snapshot(
                flagged, max_degree="max(degree)", **_workload_aggregates("is_source")
            )
            edges = snapshot(
                lookup_join(
                    self.graph.edges.df, members.select("id AS src"), "src", "left_semi"
                )
            )
        return Sources(
            SimpleGraph(edges, members.select("id", "degree"), self.graph.directed),
            members,
            self.max_depth,
        )

    def distances(self) -> DataFrame:
        """Return ``root, id, dist`` for every source and each vertex reachable from it."""
        return self._search(
            ComponentSources.distances,
            _compute_distances,
            "root bigint, id bigint, dist int",
        )

    def distance_totals(self) -> DataFrame:
        """Return ``id, reachable, farness, harmonic, eccentricity``. Every vertex must be a source."""
        schema = "root bigint, dist int, n_vertices bigint"
        return (
            self._search(
                ComponentSources.distance_counts,
                _count_distances,
                schema,
                sources_per_row=BLOCK_BITS,
            )
            .groupBy(expr("root AS id"))
            .agg(
                expr("sum(n_vertices) AS reachable"),
                expr("sum(n_vertices * dist) AS farness"),
                expr("coalesce(sum(try_divide(n_vertices, dist)), 0) AS harmonic"),
                expr("max(dist) AS eccentricity"),
            )
        )

    def vertex_loads(self) -> DataFrame:
        """Return ``id, load, reached_by, hops`` for every vertex.

        ``load`` is the shortest-path flow from the sources through the vertex. ``reached_by`` counts the
        sources that reach it, and ``hops`` sums their distances to it.
        """
        schema = "id bigint, load double, reached_by bigint, hops bigint"
        zero_loads = self.members.df.selectExpr(
            "id", "0D AS load", "0L AS reached_by", "0L AS hops"
        )
        partials = self._search(
            ComponentSources.vertex_loads, _compute_vertex_loads, schema
        ).unionByName(zero_loads)
        return partials.groupBy("id").agg(
            *(expr(f"sum({name}) AS {name}") for name in zero_loads.columns[1:])
        )

    def edge_loads(self) -> DataFrame:
        """Return ``src, dst, load`` for every edge that carries shortest-path flow from the sources."""
        partials = self._search(
            ComponentSources.edge_loads,
            route_loads,
            "src bigint, dst bigint, load double",
        )
        return partials.groupBy("src", "dst").agg(expr("sum(load) AS load"))

    def arc_loads(self) -> DataFrame:
        """Return ``id, neighbor, n_users, load, squares`` for every arc on a shortest path from a source.

        ``n_users`` counts the sources that use the arc. ``load`` is the sum of their flows on it and ``squares``
        the sum of squared flows. Both exclude the unit of flow that ``id`` itself sends to ``neighbor``.
        """
        schema = (
            "id bigint, neighbor bigint, n_users bigint, load double, squares double"
        )
        partials = self._search(ComponentSources.arc_loads, _compute_arc_loads, schema)
        return partials.groupBy("id", "neighbor").agg(
            *(expr(f"sum({name}) AS {name}") for name in partials.columns[2:])
        )

    def _search(
        self,
        in_memory_search: Callable[[ComponentSources], Iterator[pa.RecordBatch]],
        distributed_search: Callable[[SimpleGraph, Snapshot, int | None], DataFrame],
        schema: str,
        sources_per_row: int = 1,
    ) -> DataFrame:
        """Run the in-memory and distributed searches and union their partial results."""
        directed = self.graph.directed
        max_depth = self.max_depth

        def search_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from in_memory_search(
                ComponentSources(
                    pa.Table.from_batches(list(batches)), directed, max_depth
                )
            )

        partials = [
            self._shares()
            .groupBy("task", "component", "share")
            .applyInArrow(search_split, schema)
        ]
        partials += [
            snapshot(distributed_search(graph, roots, max_depth)).df
            for graph, roots in self._batches(sources_per_row)
        ]
        return union_all(partials)

    def _shares(self) -> DataFrame:
        """Hash the sources of each component that fits in a task into splits, and replicate its edges to each split.

        Returns ``task, component, share`` (the split index) with either one ``source`` or one array of ``edges``.
        """
        # Few rows trigger a lot of computation, so base the partition count on estimated work rather than data size.
        spark = self.graph.spark
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            partitions_for(
                spark,
                self.graph.edges.rows
                + int(self.members.metrics["visits"]) // _VISITS_PER_ROW,
            ),
        )
        in_memory_members = self.members.where(
            f"component_edges <= {MAX_TASK_EDGES} AND n_sources > 0"
        )
        n_splits_expr = f"int(least({_TARGET_SPLIT_COUNT}, {COPIES_PER_CORE * spark.sparkContext.defaultParallelism}))"
        component_lookup = in_memory_members.select(
            "id AS src", "component", "component_edges", f"{n_splits_expr} AS n_shares"
        )
        packed_edges = (
            lookup_join(self.graph.edges.df, component_lookup, "src")
            .selectExpr(
                "*",
                f"pmod(hash(src, dst), component_edges DIV {_EDGES_PER_PACK} + 1) AS pack",
            )
            .repartition(n_partitions, "component", "pack")
            .groupBy("component", "pack", "n_shares")
            .agg(expr("flatten(collect_list(array(src, dst))) AS edges"))
        )
        replicated_edges = packed_edges.selectExpr(
            "component", "explode(sequence(0, n_shares - 1)) AS share", "edges"
        )
        sources = in_memory_members.df.where("is_source").selectExpr(
            "component", f"pmod(hash(id), {n_splits_expr}) AS share", "id AS source"
        )
        # Assign a component's splits to consecutive tasks. They are few and large, so hash collisions would cause skew.
        task_expr = (
            f"int(pmod(bigint(hash(component)) + share, {n_partitions})) AS task"
        )
        rows = replicated_edges.unionByName(sources, allowMissingColumns=True)
        return rows.selectExpr("*", task_expr).repartitionById(n_partitions, "task")

    def _batches(self, sources_per_row: int) -> Iterator[tuple[SimpleGraph, Snapshot]]:
        """Yield the subgraph of oversized components paired with each batch of its ``id, rank`` sources."""
        if self.members.metrics["max_edges"] <= MAX_TASK_EDGES:
            return
        vertices = snapshot(
            self.members.df.where(
                f"component_edges > {MAX_TASK_EDGES} AND n_sources > 0"
            ),
            max_degree="max(degree)",
            visits="sum(double(n_sources) * (degree + 1))",
        )
        edges = snapshot(
            lookup_join(
                self.graph.edges.df, vertices.select("id AS src"), "src", "left_semi"
            )
        )
        graph = SimpleGraph(edges, vertices.select("id", "degree"), self.graph.directed)
        sources = assign_ranks(vertices.where("is_source"))
        batch_size = sources_per_row * math.ceil(
            sources.rows * MAX_BATCH_ROWS / vertices.metrics["visits"]
        )
        for offset in range(0, sources.rows, batch_size):
            logger.info(
                "searching oversized components: %d of %d sources done",
                offset,
                sources.rows,
            )
            batch = sources.df.selectExpr("id", f"rank - {offset} AS rank").where(
                f"rank BETWEEN 1 AND {batch_size}"
            )
            yield graph, Snapshot(batch, min(batch_size, sources.rows - offset))


def _compute_distances(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None
) -> DataFrame:
    return reach(graph, roots, max_depth).df.drop("n_paths")


def _count_distances(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None
) -> DataFrame:
    """Count distances from every vertex to this batch of roots.

    Over all batches, this covers the same pairs as searching from the roots.
    """
    by_distance = count_targets_by_distance(
        graph, roots, roots.rows, max_depth
    ).groupBy(expr("id AS root"), "dist")
    return by_distance.agg(expr("sum(n_targets) AS n_vertices"))


def _compute_vertex_loads(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None
) -> DataFrame:
    if block_search.should_use_blocks(graph, roots):
        return block_search.vertex_loads(graph, roots, max_depth)
    by_vertex = reach(graph, roots, max_depth, credit=True).df.groupBy("id")
    return by_vertex.agg(
        expr("sum(if(dist > 0, credit - 1, 0)) AS load"),
        expr("count(*) AS reached_by"),
        expr("sum(dist) AS hops"),
    )


def _compute_arc_loads(
    graph: SimpleGraph, roots: Snapshot, max_depth: int | None
) -> DataFrame:
    if block_search.should_use_blocks(graph, roots):
        return block_search.arc_loads(graph, roots, max_depth, first_unit=False)
    flows = shortest_path_flows(graph, roots, max_depth).withColumn(
        "flow", expr("flow - int(root = src)")
    )
    return flows.groupBy(expr("src AS id"), expr("dst AS neighbor")).agg(
        expr("count(*) AS n_users"),
        expr("sum(flow) AS load"),
        expr("sum(flow * flow) AS squares"),
    )
