"""Graph analytics on Spark DataFrames.

This package exports the core operators. See the README for the modules that provide reports,
estimates, streaming jobs and models.
"""

from knotwork.operators.betweenness import (
    edge_betweenness,
    edge_betweenness_from_roots,
    girvan_newman_split,
    k_betweenness,
    vertex_betweenness,
)
from knotwork.operators.communities import (
    community_edges,
    community_totals,
    community_vertices,
    modularity,
    modularity_gains,
    neighbor_community_weights,
    reassign_communities,
    singleton_communities,
)
from knotwork.operators.components import connected_components
from knotwork.operators.cores import core_numbers
from knotwork.operators.degrees import (
    degree_centrality,
    degrees,
    graph_summary,
    weighted_degrees,
)
from knotwork.operators.distances import closeness_centrality, shortest_path_lengths
from knotwork.operators.paths import (
    edge_dependencies,
    shortest_path_counts,
    shortest_path_dag,
    vertex_dependencies,
)
from knotwork.operators.prepare import (
    canonical_edges,
    dedupe_edges,
    graph_vertices,
    merge_parallel_edges,
    symmetrize_edges,
)
from knotwork.operators.resumable import edge_betweenness_batched, write_louvain_levels
from knotwork.operators.triangles import (
    clustering_coefficient,
    simple_clustering_coefficient,
    triangle_counts,
)
from knotwork.operators.trusses import overlapping_communities
from knotwork.session import build_session
from knotwork.sources.edge_files import read_edge_list, read_edge_list_strict
from knotwork.sources.text_output import write_edge_list, write_vertex_scores

__all__ = [
    "build_session",
    "canonical_edges",
    "closeness_centrality",
    "clustering_coefficient",
    "community_edges",
    "community_totals",
    "community_vertices",
    "connected_components",
    "core_numbers",
    "dedupe_edges",
    "degree_centrality",
    "degrees",
    "edge_betweenness",
    "edge_betweenness_batched",
    "edge_betweenness_from_roots",
    "edge_dependencies",
    "girvan_newman_split",
    "graph_summary",
    "graph_vertices",
    "k_betweenness",
    "merge_parallel_edges",
    "modularity",
    "modularity_gains",
    "neighbor_community_weights",
    "overlapping_communities",
    "read_edge_list",
    "read_edge_list_strict",
    "reassign_communities",
    "shortest_path_counts",
    "shortest_path_dag",
    "shortest_path_lengths",
    "simple_clustering_coefficient",
    "singleton_communities",
    "symmetrize_edges",
    "triangle_counts",
    "vertex_betweenness",
    "vertex_dependencies",
    "weighted_degrees",
    "write_edge_list",
    "write_louvain_levels",
    "write_vertex_scores",
]
