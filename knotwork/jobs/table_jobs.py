"""Batch jobs on Parquet tables and streaming jobs on file sources."""

from __future__ import annotations

from pyspark.sql import SparkSession

from knotwork.functions.events import EVENT_SCHEMA
from knotwork.queries.catalog import ANALYSES
from knotwork.streaming.centrality import (
    DailyHubs,
    LiveClustering,
    LiveDegreeCentrality,
)
from knotwork.streaming.communities import LiveCommunities, WeeklyModularity
from knotwork.streaming.edges import EdgeFileIngest, NewEdges

STREAM_JOBS = {
    "edge-files": EdgeFileIngest,
    "degree": LiveDegreeCentrality,
    "daily-hubs": DailyHubs,
    "new-edges": NewEdges,
    "modularity": WeeklyModularity,
    "clustering": LiveClustering,
    "communities": LiveCommunities,
}

_JOBS_WITH_REFERENCE_TABLE = (NewEdges, WeeklyModularity)


def run_analysis(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> None:
    """Run the built-in analysis ``name`` and write its result to a new Parquet directory."""
    ANALYSES[name](spark, data_dir).write.parquet(output_path)


def run_stream(
    spark: SparkSession,
    name: str,
    input_path: str,
    state_path: str,
    against: str | None = None,
    every: str | None = None,
    output_path: str | None = None,
) -> None:
    """Run the streaming job ``name`` on files arriving in ``input_path``.

    Args:
        state_path: the directory for the job's state tables. Rerun with the same path to resume.
        against: the path of the Parquet reference table required by ``new-edges`` and ``modularity``.
        every: the trigger interval. If omitted, the job processes all available files and stops.
        output_path: a new directory to which the result is written as Parquet when the job stops.
    """
    job_cls = STREAM_JOBS[name]
    if (job_cls in _JOBS_WITH_REFERENCE_TABLE) != (against is not None):
        raise ValueError(
            f"{name} {'needs a' if against is None else 'takes no'} table to compare against"
        )
    job = (
        job_cls(spark, state_path)
        if against is None
        else job_cls(spark, state_path, spark.read.parquet(against))
    )
    reader = spark.readStream
    stream = (
        reader.text(input_path)
        if job_cls is EdgeFileIngest
        else reader.schema(EVENT_SCHEMA).parquet(input_path)
    )
    job.start(stream, every).awaitTermination()
    if output_path is not None:
        job.result().write.parquet(output_path)
