"""Long-running jobs that checkpoint their progress and resume from it when rerun."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from knotwork.operators.all_pairs import Sources
from knotwork.operators.betweenness import format_edge_betweenness
from knotwork.operators.communities import CommunityGraph
from knotwork.operators.louvain import (
    Level,
    LevelReport,
    LouvainOptions,
    report_table,
    run_levels,
)
from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.ranking import assign_ranks
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.snapshots import Snapshot, snapshot
from knotwork.sources.store import MERGE_SUM, TableSpec, TableStore

# Sources in a component get consecutive ranks. Large components are salted so each bucket can be sorted in one task.
_COMPONENT_SALT_EXPR = (
    "struct(component, pmod(xxhash64(id), component_size DIV 100000 + 1))"
)

# Fan-out of the recursive graph split, which avoids a full graph scan for every batch.
_PARTS_PER_CUT = 16

BETWEENNESS_TABLES = {
    "loads": TableSpec(
        "src bigint, dst bigint, load double", ("src", "dst"), merge=MERGE_SUM
    )
}

LOUVAIN_TABLES = {
    "states": TableSpec(
        "level int, id bigint, community bigint, sigma_tot bigint, internal_weight bigint, node_weight bigint"
    ),
    "edges": TableSpec("level int, src bigint, dst bigint, weight bigint"),
    "levels": TableSpec(
        "level int, passes int, n_communities bigint, modularity double"
    ),
}


def _iter_source_groups(
    sources: Sources, ranks: DataFrame, batch_ids: range, batch_size: int
) -> Iterator[tuple[int, Sources]]:
    """Yield the id and sources of each batch of ``batch_size`` consecutive ranks, restricted to its components."""
    step = math.ceil(len(batch_ids) / _PARTS_PER_CUT)
    for chunk in (
        batch_ids[start : start + step] for start in range(0, len(batch_ids), step)
    ):
        chunk_ranks = ranks.where(
            f"(rank - 1) DIV {batch_size} BETWEEN {chunk[0]} AND {chunk[-1]}"
        )
        if len(chunk) == 1:
            yield chunk[0], sources.around(Snapshot(chunk_ranks, batch_size))
        else:
            chunk_snapshot = snapshot(chunk_ranks)
            yield from _iter_source_groups(
                sources.around(chunk_snapshot), chunk_snapshot.df, chunk, batch_size
            )


def edge_betweenness_batched(
    edges: DataFrame,
    batch_size: int,
    path: str,
    both_directions: bool = True,
    halve: bool = False,
) -> DataFrame:
    """Compute exact edge betweenness in batches of ``batch_size`` source vertices.

    Each batch's partial scores are committed under ``path``, and a restarted job skips committed
    batches. Sources are batched by component, so a batch traverses, shuffles and writes only
    its own subgraph. The result matches
    :func:`~knotwork.operators.betweenness.edge_betweenness`.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    graph = SimpleGraph.of(edges)
    job = f"edge betweenness of {graph.edges.digest()} on {graph.vertices.digest()} by component in {batch_size}s"
    store = TableStore(graph.spark, path, BETWEENNESS_TABLES, job)
    pending_batches = range(
        store.version + 1, math.ceil(graph.vertices.rows / batch_size)
    )
    if pending_batches:
        all_sources = Sources.every_vertex(graph)
        ranks = assign_ranks(all_sources.members, together=_COMPONENT_SALT_EXPR)
        for batch_id, sources in _iter_source_groups(
            all_sources, ranks.df, pending_batches, batch_size
        ):
            store.commit({"loads": sources.edge_loads()}, version=batch_id)
    return format_edge_betweenness(store.read("loads"), both_directions, halve)


def _load_level_reports(store: TableStore) -> list[LevelReport]:
    return [
        LevelReport(*row)
        for row in store.read("levels").orderBy("level").take(store.version + 1)
    ]


def _load_level_graph(store: TableStore, level: int) -> CommunityGraph:
    edges = store.read("edges").where(f"level = {level}").drop("level")
    states = store.read("states").where(f"level = {level}")
    vertices = states.selectExpr(
        "id", "community", "internal_weight + node_weight AS k", "internal_weight"
    )
    vertex_snapshot = snapshot(vertices, total_weight="sum(k)")
    return CommunityGraph(
        snapshot(edges), vertex_snapshot, vertex_snapshot.metrics["total_weight"]
    )


def read_louvain_levels(store: TableStore) -> list[Level]:
    """Load the output of :func:`write_louvain_levels` for :func:`~knotwork.operators.louvain.final_labels`."""
    graphs = {
        report: _load_level_graph(store, report.level)
        for report in _load_level_reports(store)
    }
    return [
        Level(report, graph, standard_modularity=graph.contracted()[1])
        for report, graph in graphs.items()
    ]


def write_louvain_levels(
    edges: DataFrame, path: str, options: LouvainOptions = LouvainOptions()
) -> TableStore:
    """Run multi-level Louvain and commit every level under ``path``.

    A restarted job resumes from the last committed level. Returns the store containing the
    ``states``, ``edges`` and ``levels`` tables; see ``LOUVAIN_TABLES`` for their schemas.
    """
    graph = CommunityGraph.of(edges)
    store = TableStore(
        graph.spark,
        path,
        LOUVAIN_TABLES,
        job=f"levels of {graph.edges.digest()} with {options}",
    )
    committed_reports = _load_level_reports(store)
    if committed_reports:
        if not options.wants_another_level(committed_reports):
            return store
        graph, _ = _load_level_graph(store, store.version).contracted()
    for level in run_levels(graph, options, earlier=committed_reports):
        level_expr = f"{level.report.level} AS level"
        with shuffle_partitions_for(graph.spark, level.graph.vertices.rows):
            store.commit(
                {
                    "states": level.graph.states().selectExpr(level_expr, "*"),
                    "edges": level.graph.edges.df.selectExpr(level_expr, "*"),
                    "levels": report_table(graph.spark, [level.report]),
                }
            )
    return store
