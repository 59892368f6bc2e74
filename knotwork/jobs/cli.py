"""Command-line interface: ``python -m knotwork JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.modularity import Mode
from knotwork.jobs import file_jobs, table_jobs
from knotwork.operators.distances import CLOSENESS_FORMULAS
from knotwork.queries.catalog import ANALYSES
from knotwork.session import build_session

AddCommand = Callable[..., argparse.ArgumentParser]


def _run_file_job(
    job: Callable[..., DataFrame], spark: SparkSession, **options: Any
) -> None:
    io_options = {
        field.name: options.pop(field.name)
        for field in fields(file_jobs.FileJob)
        if field.name in options
    }
    job(file_jobs.FileJob(spark, **io_options), **options)


def _add_file_commands(add_command: AddCommand) -> None:
    def add_job(
        name: str, job: Callable[..., DataFrame], summary: str, sep: str = " "
    ) -> argparse.ArgumentParser:
        command = add_command(name, help=summary, description=summary)
        command.set_defaults(run=partial(_run_file_job, job))
        command.add_argument("input_path", help="an edge-list file, folder or glob")
        command.add_argument("output_path", help="the folder for the results")
        command.add_argument(
            "--sep",
            default=sep,
            help="the character between two ids (default: '%(default)s')",
        )
        return command

    def add_metric_job(
        name: str, job: Callable[..., DataFrame], summary: str, sep: str = " "
    ) -> argparse.ArgumentParser:
        command = add_job(name, job, summary, sep)
        command.add_argument(
            "--partitions", type=int, help="spread the input over this many partitions"
        )
        command.add_argument(
            "--fail-on-malformed", action="store_true", help="stop at a malformed line"
        )
        command.add_argument(
            "--single-file",
            action=argparse.BooleanOptionalAction,
            help="write one file (default: for vertex measures)",
        )
        return command

    add_job(
        "validate",
        file_jobs.run_validation,
        "count malformed, looping and repeated lines",
    )
    add_metric_job("degree", file_jobs.run_degree_centrality, "degree centrality")
    add_metric_job(
        "clustering",
        file_jobs.run_clustering_coefficient,
        "local clustering coefficient",
    )
    closeness = add_metric_job(
        "closeness", file_jobs.run_closeness_centrality, "closeness centrality", sep=","
    )
    closeness.add_argument(
        "--normalization", choices=list(CLOSENESS_FORMULAS), default="global"
    )
    betweenness = add_metric_job(
        "vertex-betweenness", file_jobs.run_vertex_betweenness, "vertex betweenness"
    )
    betweenness.add_argument(
        "--directed", action="store_true", help="paths follow edge direction"
    )
    betweenness.add_argument(
        "--max-hops", type=int, help="count only pairs at most this far apart"
    )
    edge_betweenness = add_metric_job(
        "edge-betweenness", file_jobs.run_edge_betweenness, "edge betweenness"
    )
    edge_betweenness.add_argument(
        "--batch-size", type=int, help="take this many sources at a time"
    )
    edge_betweenness.add_argument(
        "--state-path", help="save each batch here, and skip those already saved"
    )
    louvain = add_metric_job(
        "louvain", file_jobs.run_louvain, "multi-level Louvain communities"
    )
    louvain.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.CLAMPED.value
    )
    louvain.add_argument(
        "--state-path",
        help="save each level here, and continue from the last one saved",
    )
    for option, arg_type, help_text in (
        (
            "--min-progress",
            int,
            "a pass stalls unless its moves fall by more than this (default: 1)",
        ),
        (
            "--progress-counter",
            int,
            "end a level with the first stall beyond this many (default: 1)",
        ),
        (
            "--min-gain",
            float,
            "run another level only after a larger rise in modularity (default: 0.001)",
        ),
        ("--max-levels", int, "run at most this many levels"),
    ):
        louvain.add_argument(
            option, type=arg_type, default=argparse.SUPPRESS, help=help_text
        )


def _add_table_commands(add_command: AddCommand) -> None:
    analysis = add_command(
        "analyze",
        help="run a ready-made analysis on a folder of Parquet tables",
        epilog="analyses:\n"
        + "\n".join(
            f"  {name}: {function.__doc__}" for name, function in ANALYSES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    analysis.set_defaults(run=table_jobs.run_analysis)
    analysis.add_argument(
        "name", choices=list(ANALYSES), metavar="NAME", help="one of the analyses below"
    )
    analysis.add_argument("data_dir", help="the folder that holds the tables")
    analysis.add_argument("output_path", help="a new folder for the result, as Parquet")

    stream = add_command(
        "follow", help="keep stored measures current from a folder of arriving files"
    )
    stream.set_defaults(run=table_jobs.run_stream)
    stream.add_argument("name", choices=list(table_jobs.STREAM_JOBS))
    stream.add_argument(
        "input_path", help="the folder in which change logs or edge-list files arrive"
    )
    stream.add_argument(
        "state_path",
        help="the job's stored tables; give the same folder again to resume",
    )
    stream.add_argument(
        "--against",
        help="a Parquet table: known edges for new-edges, a grouping for modularity",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--output-path", help="a new folder for the result once the input has run dry"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="knotwork", description="Graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_file_commands(subparsers.add_parser)
    _add_table_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("knotwork").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)
