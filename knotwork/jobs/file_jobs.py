"""Batch jobs on edge-list files. Each job writes its result and also returns it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.modularity import Mode
from knotwork.operators.betweenness import (
    edge_betweenness,
    k_betweenness,
    vertex_betweenness,
)
from knotwork.operators.communities import CommunityGraph
from knotwork.operators.degrees import degree_centrality
from knotwork.operators.distances import closeness_centrality
from knotwork.operators.louvain import (
    LouvainOptions,
    final_labels,
    report_table,
    run_levels,
)
from knotwork.operators.prepare import symmetrize_edges
from knotwork.operators.resumable import (
    edge_betweenness_batched,
    read_louvain_levels,
    write_louvain_levels,
)
from knotwork.operators.triangles import clustering_coefficient
from knotwork.plans.snapshots import snapshot
from knotwork.sources.edge_files import (
    read_edge_list,
    read_edge_list_strict,
    read_numbered_lines,
    validate_edge_files,
)
from knotwork.sources.text_output import write_edge_list, write_vertex_scores


@dataclass(frozen=True)
class FileJob:
    """Input and output configuration for a job.

    Attributes:
        input_path: an edge-list file, directory or glob.
        output_path: the base directory. The job creates a new subdirectory for each output.
        sep: the delimiter between the two ids on a line.
        partitions: the number of partitions for the input.
        fail_on_malformed: fail on a malformed line instead of quarantining it in ``malformed``.
        single_file: whether to write each output as a single file, which uses only one task. ``None`` selects
            the job's default: a single file for the four vertex metrics, and part files for the other jobs.
    """

    spark: SparkSession
    input_path: str
    output_path: str
    sep: str = " "
    partitions: int | None = None
    fail_on_malformed: bool = False
    single_file: bool | None = None

    def read(self, strict: bool = False) -> DataFrame:
        """Read the edges from ``input_path``."""
        malformed_path = (
            None if self.fail_on_malformed else f"{self.output_path}/malformed"
        )
        reader = read_edge_list_strict if strict else read_edge_list
        return reader(
            self.spark, self.input_path, self.sep, self.partitions, malformed_path
        )

    def write_scores(
        self, df: DataFrame, column: str, name: str = "scores"
    ) -> DataFrame:
        """Materialize ``df``, write its ``id`` and ``column``, and return the materialized DataFrame."""
        materialized = snapshot(df).df
        write_vertex_scores(
            materialized.select("id", column),
            f"{self.output_path}/{name}",
            self.single_file is not False,
        )
        return materialized

    def write_edges(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df``, write it as an edge list, and return the materialized DataFrame."""
        materialized = snapshot(df).df
        write_edge_list(
            materialized, f"{self.output_path}/{name}", self.single_file is not False
        )
        return materialized

    def usually_in_parts(self) -> FileJob:
        """Return a copy of the job that writes part files unless a single file was explicitly requested."""
        return replace(self, single_file=bool(self.single_file))


def run_degree_centrality(job: FileJob) -> DataFrame:
    """Write every vertex's degree centrality to ``scores``."""
    return job.write_scores(degree_centrality(job.read()), "degree_centrality")


def run_clustering_coefficient(job: FileJob) -> DataFrame:
    """Write every vertex's local clustering coefficient to ``scores``."""
    return job.write_scores(clustering_coefficient(job.read()), "clustering")


def run_closeness_centrality(job: FileJob, normalization: str = "global") -> DataFrame:
    """Write every vertex's closeness to ``scores`` and the symmetrized edge list to ``edges``."""
    edges = job.write_edges(symmetrize_edges(job.read()), "edges")
    return job.write_scores(
        closeness_centrality(edges, normalization).drop("harmonic"), "closeness"
    )


def run_vertex_betweenness(
    job: FileJob, directed: bool = False, max_hops: int | None = None
) -> DataFrame:
    """Write every vertex's betweenness to ``scores``."""
    edges = job.read()
    scores = (
        vertex_betweenness(edges, directed)
        if max_hops is None
        else k_betweenness(edges, max_hops, directed)
    )
    return job.write_scores(scores, "betweenness")


def run_edge_betweenness(
    job: FileJob, batch_size: int | None = None, state_path: str | None = None
) -> DataFrame:
    """Write every edge's betweenness, in both directions, to ``scores``.

    If ``batch_size`` is set, source vertices are processed in batches of that size and partial scores are
    checkpointed under ``state_path``. Rerunning with the same ``state_path`` skips completed batches.
    """
    if (batch_size is None) != (state_path is None):
        raise ValueError("batch_size and state_path must be given together")
    edges = job.read()
    scores = (
        edge_betweenness(edges)
        if batch_size is None
        else edge_betweenness_batched(edges, batch_size, state_path)
    )
    return job.usually_in_parts().write_edges(scores, "scores")


def run_louvain(
    job: FileJob,
    mode: str = Mode.CLAMPED,
    state_path: str | None = None,
    **stops: float,
) -> DataFrame:
    """Write every vertex's community to ``communities`` and each level's modularity to ``levels``.

    Lines must have exactly two ids, so that a weight column is never silently ignored. If ``state_path``
    is set, every level is checkpointed there and an interrupted run resumes from the last saved level.
    ``stops`` are stopping criteria passed to ``LouvainOptions``, such as ``min_progress`` and ``progress_counter``.
    """
    edges = job.read(strict=True)
    options = LouvainOptions(Mode(mode), **stops)
    if state_path is None:
        levels = list(run_levels(CommunityGraph.of(edges), options))
    else:
        levels = read_louvain_levels(write_louvain_levels(edges, state_path, options))
    reports = report_table(job.spark, [level.report for level in levels])
    reports.coalesce(1).write.csv(f"{job.output_path}/levels", header=True)
    labels = final_labels(job.spark, levels, options.mode)
    return job.usually_in_parts().write_scores(labels, "community", "communities")


def run_validation(job: FileJob) -> DataFrame:
    """Write per-file counts of malformed lines, self-loops and duplicates to ``report``."""
    report = snapshot(
        validate_edge_files(read_numbered_lines(job.spark, job.input_path), job.sep)
    ).df
    report.write.csv(f"{job.output_path}/report", header=True)
    return report
